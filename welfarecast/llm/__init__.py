"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operator with its general interface and, at its end, the table
query that applies it to the whole input table.
"""
