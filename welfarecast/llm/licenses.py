"""License notices in documents.

Texts are read in overlapping windows of ``WINDOW`` word pairs that start every ``STEP``
words. Each piece of ``STEP`` pairs of a notice lies wholly in one window of a text that
quotes it, where it makes up half the pairs. Each band hashes the pairs anew and holds the
smallest hash, which is then the piece's own with a probability of one half; that all
``BANDS`` disagree has a probability of 2 ** -BANDS. A window counts if it holds the whole
piece, of which a notice quoted for the most part has one at least. The notices found that way
are confirmed by the part of their shingles that stand in the text around the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welfarecast.llm.columns import plain_word_hashes, positions
from welfarecast.llm.common import small, stored, table

WINDOW, STEP, BANDS = 8, 4, 12

# Notices by which documents state their license, under SPDX identifiers: short lines, the
# usual headers, and passages of the texts. Each is cut so that the notice of a related
# license or another version, which differs in a word, holds less than four fifths of it.
NOTICES = [
    ("0BSD", "for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "provided with the distribution. THIS SOFTWARE IS PROVIDED"),
    # Both texts begin with these words.
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "Legal Code CC0 1.0 Universal"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "The MIT License (MIT) Copyright (c)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
]
for _id, _name, _version, _day in [("GPL-2.0", "General", "2", "June"), ("GPL-3.0", "General", "3", "29"), ("LGPL-2.0", "Library General", "2", "June"),
                                   ("LGPL-2.1", "Lesser General", "2.1", "February"), ("LGPL-3.0", "Lesser General", "3", "29"), ("AGPL-3.0", "Affero General", "3", "19")]:
    NOTICES += [(_id, text) for text in (
        f"the GNU {_name} Public License, version {_version}",
        f"GNU {_name} Public License v{_version if '.' in _version else _version + '.0'}",
        f"GNU {_name} Public License Version {_version}, {_day}",
        f"under the terms of the GNU {_name} Public License version {_version} as published by the Free Software Foundation",
        f"under the terms of the GNU {_name} Public License as published by the Free Software Foundation; version {_version} of the License",
        f"under the terms of the GNU {_name} Public License as published by the Free Software Foundation, either version {_version} of the License")]
for _id, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                   ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _reach in (("4.0", "International"), ("3.0", "Unported")):
        NOTICES += [(f"CC-{_id}-{_version}", text) for text in (
            f"Licensed under CC {_id} {_version}.", f"under a Creative Commons {_name} {_version} {_reach} License", f"Creative Commons {_name} {_version} {_reach} Public License")]


def _windows(hashed: DataFrame, pairs: int, words: int, *keys: str) -> DataFrame:
    """Pairs and bands of every window of so many word pairs that has ``words`` words at least."""
    pair = [F.when(F.get("words", F.col("at") + i + 1).isNotNull(),
                   F.xxhash64(F.get("words", F.col("at") + i), F.get("words", F.col("at") + i + 1))).alias(f"p{i}") for i in range(pairs)]
    smallest = [F.when(F.col(f"p{i}").isNotNull(), F.xxhash64(f"p{i}", "number")) for i in range(pairs)] + [F.lit(None)]
    return (hashed.select(*keys, "words", positions("words", words, STEP).alias("at")).select(*keys, "at", *pair)
            .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
            .select(*keys, "at", F.array(*[f"p{i}" for i in range(pairs)]).alias("pairs"), F.xxhash64("number", F.least(*smallest)).alias("band")))


def license_notices(documents: DataFrame, notices: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """Return doc_id, license_id and containment for every license a document quotes.

    ``containment`` is the part of a notice's word shingles that stand in the document
    close together, whatever the punctuation, and must be 0.6 at least for the search to find
    them all; the best notice of a license counts. ``notices`` has license_id and text; a
    notice of fewer words than a shingle matches nothing. Null and empty texts quote nothing.
    Repeated rows give the same result once. An empty table gives no rows. Other columns are
    ignored.
    """
    shingles = F.expr(f"transform(sequence(0, size(words) - {shingle_words}), i -> xxhash64(slice(words, i + 1, {shingle_words})))")
    templates = notices.select("license_id", plain_word_hashes("text").alias("words")).where(F.size("words") >= shingle_words)
    templates = stored(templates.select("license_id", "words", F.array_distinct(shingles).alias("shingles"), F.xxhash64("license_id", "words").alias("notice")), "notices")
    bands = small(stored(_windows(templates, STEP, STEP + 1, "notice").select("notice", "band", F.col("pairs").alias("piece")).distinct(), "bands"))
    whole = F.size(F.array_except("piece", "pairs")) == 0
    lengths = templates.select("notice", F.size("words").alias("length"))
    hits = stored(_windows(documents.select("doc_id", plain_word_hashes("text").alias("words")), WINDOW, 2, "doc_id").join(bands, "band").where(whole)
                  .select("doc_id", "notice", "at").distinct().join(small(lengths), "notice")
                  .groupBy("doc_id").agg(F.collect_list(F.struct("notice", "at", "length")).alias("hits")), "hits")
    near = F.expr(f"slice(words, greatest(at - length, 0) + 1, 2 * length + {WINDOW})")
    return (documents.select("doc_id", "text").join(small(hits), "doc_id")
            .select("doc_id", plain_word_hashes("text").alias("words"), "hits")
            .select("doc_id", "words", F.explode("hits").alias("hit")).select("doc_id", "words", "hit.*")
            .select("doc_id", "notice", near.alias("words")).where(F.size("words") >= shingle_words)
            .select("doc_id", "notice", shingles.alias("found"))
            .join(small(templates.select("license_id", "notice", "shingles")), "notice")
            .select("doc_id", "license_id", F.expr("size(array_intersect(shingles, found)) / size(shingles)").alias("containment"))
            .where(F.col("containment") >= containment)
            .groupBy("doc_id", "license_id").agg(F.max("containment").alias("containment")))


def license_notices_table(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that documents name by one of the usual notices."""
    notices = spark.createDataFrame(NOTICES, "license_id string, text string")
    return license_notices(table(spark, root, "documents"), notices)
