"""Decontamination, license notices, toxicity and URL filters."""

import random

import numpy as np
from llm_text import prose

from welfarecast.llm.decontamination import contaminated_documents
from welfarecast.llm.licenses import NOTICES, license_notices
from welfarecast.llm.toxicity import score_severity, train_severity, without_toxic
from welfarecast.llm.urls import RULES, filter_urls


def test_decontamination_tolerates_substitutions(spark):
    item = prose(7, 20)
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    half = item[:10] + prose(8, 10)
    docs = [(0, " ".join(prose(9, 30) + item)), (1, " ".join(changed + prose(10, 30)).upper()), (2, " ".join(half)), (3, None), (4, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item)), (6, "too short"), (7, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, round(r.overlap, 2)) for r in contaminated_documents(docs, items).collect()} == {(0, 5, 1.0), (1, 5, 0.8)}


def test_decontamination_finds_long_passages(spark):
    """A part of a long item, and items with a word put in or left out in the middle."""
    long, short = prose(11, 59), prose(12, 16)
    texts = [prose(13, 20) + long[7:52] + prose(14, 20), long[:30] + ["new"] + long[30:], short[:8] + ["new"] + short[8:], short[:8] + short[9:], long[:9] + prose(15, 30)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(long)), (6, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.overlap, 2) for r in contaminated_documents(docs, items).collect()}
    assert found == {(0, 5): 0.76, (1, 5): 1.0, (2, 6): 1.0, (3, 6): 0.94}


def test_decontamination_equals_brute_force(spark):
    """Items of 5 to 15 words with any words replaced, in texts that also repeat one very often."""
    chance = random.Random(8)
    items = {size: prose(700 + size, size) for size in range(5, 16)}
    rows = [(i, " ".join(["other"] * (i < 5) + ["changed" if at == i else w for at, w in enumerate(items[5])])) for i in range(6)]
    for i in range(6, 250):
        size = chance.randrange(5, 16)
        gone = set(chance.sample(range(size), chance.randrange(size // 4 + 2)))
        words = ["changed" if at in gone else w for at, w in enumerate(items[size])]
        rows.append((i, " ".join(["before"] * chance.randrange(4) + words + ["after"] * chance.randrange(4))))
    rows += [(900, " " + "\t".join(items[7]) + "\n"), (901, " ".join(items[12] * 10000)), (902, None), (903, "")]

    expected = {}
    for key, text in rows:
        words = (text or "").split()[:50]
        for size, item in items.items():
            best = max((sum(a == b for a, b in zip(item, words[at:at + size])) for at in range(len(words))), default=0)
            if 5 * best >= 4 * size:
                expected[key, size] = round(best / size, 9)
    docs = spark.createDataFrame([(*r, 1) for r in rows + rows[:3]], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(k, " ".join(w), "x") for k, w in items.items()], "item_id long, text string, words string")
    found = contaminated_documents(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id): round(r.overlap, 9) for r in found} == expected and len(found) == len(expected) > 100
    assert contaminated_documents(docs.limit(0), benchmark).isEmpty() and contaminated_documents(docs, benchmark.limit(0)).isEmpty()


def test_license_notices(spark):
    texts = [" ".join(prose(i, 15 + i)) + "\n" + text + "\n" + " ".join(prose(i + 50, 9)) for i, (_, text) in enumerate(NOTICES)]
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, "License"), (92, "licensed under the apple tree")], "doc_id long, text string")
    notices = spark.createDataFrame(NOTICES, "license_id string, text string")
    assert {(r.doc_id, r.license_id) for r in license_notices(docs, notices).collect()} == {(i, name) for i, (name, _) in enumerate(NOTICES)}


def test_license_notices_equal_brute_force(spark):
    """Quoted notices with words changed, put in and left out, by the shingles they still hold."""
    chance = random.Random(4)
    notices = [(f"L{i}", " ".join(prose(200 + i, 5 + 3 * i))) for i in range(12)] + [("L1", " ".join(prose(300, 30))), ("short", "a b c d"), ("none", None)]
    rows = [(998, None), (999, ""), (1000, " ".join([notices[0][1]] * 3000))]
    for i in range(150):
        words = notices[i % 13][1].split()
        for _ in range(chance.randrange(4)):
            at = chance.randrange(len(words))
            words[at:at + chance.choice((0, 1))] = ["new"] * chance.choice((0, 1))
        rows.append((i, " ".join(prose(400 + i, chance.randrange(30)) + words + prose(600 + i, chance.randrange(30)))))

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    expected = {}
    for key, text in rows:
        held = shingles(text)
        for name, notice in notices:
            own = shingles(notice)
            if own and len(own & held) >= 0.8 * len(own):
                expected[key, name] = max(expected.get((key, name), 0), len(own & held) / len(own))
    docs = spark.createDataFrame([(*r, "x") for r in rows + rows[5:9]], "doc_id long, text string, notice string")
    found = license_notices(docs, spark.createDataFrame(notices, "license_id string, text string")).collect()
    assert {(r.doc_id, r.license_id): round(r.containment, 9) for r in found} == {k: round(v, 9) for k, v in expected.items()}
    assert len(found) == len(expected) > 80
    assert license_notices(docs.limit(0), spark.createDataFrame(notices, "license_id string, text string")).isEmpty()


def test_license_headers_of_real_files(spark):
    texts = {
        "Apache-2.0": '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.',
        "MIT": "It is released under the MIT License, as is the rest.",
        "GPL-2.0": " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.",
        "GPL-3.0": "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
        "LGPL-2.1": "modify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.",
        "AGPL-3.0": "it under the terms of the GNU Affero General Public License as\npublished by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version.",
        "BSD-2-Clause": "and/or other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    notices = spark.createDataFrame(NOTICES, "license_id string, text string")
    assert {(r.doc_id, r.license_id) for r in license_notices(docs, notices).collect()} == set(enumerate(texts))


def test_severity_on_held_out_documents(spark):
    """The words zorg and blarg are made up to stand for insults."""
    chosen = np.random.default_rng(3)
    rows = []
    for i in range(600):
        words, toxic = prose(i, 40), int(i % 5 == 0)
        for _ in range(toxic * chosen.integers(1, 4)):
            words[chosen.integers(40)] = chosen.choice(["zorg", "Blarg!"])
        rows.append((i, " ".join(words), toxic))
    rows += [(900, None, 0), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_severity(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    found = {r.doc_id: r.toxic for r in score_severity(docs, model).collect()}
    held = [(found[i], bool(t)) for i, _, t in rows if 400 <= i < 900]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert found[900] is False and found[901] is False
    assert without_toxic(docs, model).columns == docs.columns


def test_url_rules_and_model(spark):
    urls = ["https://A.Example.org/es/x?q", "http://example.org/en/12#a", "http://shop.org/", "http://x.com/fr/a", "ftp://x.com/de/", "http://notorg/", "no scheme", None, "http://org?x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    assert [found[i].rule for i in range(9)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None, None]
    assert [found[i].verdict for i in range(5)] == ["block", "block", "allow", "allow", "block"]
    assert (found[0].host, found[0].path, found[7].host, found[8].path) == ("a.example.org", "/es/x", "", "")
    assert all(r.verdict in ("allow", "block") for r in found.values())
