"""The similarity join of shingle sets against brute force."""

import random
import re

import numpy as np
import pytest
from llm_text import prose

from welfarecast.llm import jaccard_join, linking

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(sets, percent):
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    held = {}
    for i, found in sets.items():
        for x in found:
            held.setdefault(x, []).append(i)
    for i, found in sets.items():
        for j in {j for x in found for j in held[x] if j < i}:
            if 100 * len(found & sets[j]) >= percent * len(found | sets[j]):
                a, b = root(i), root(j)
                label[max(a, b)] = min(a, b)
    return {i: root(i) for i in sets}


def edited(words, edits, chance):
    words = list(words)
    for _ in range(edits):
        at = chance.randrange(len(words) + 1)
        words[at:at + chance.choice((0, 1, 1))] = [f"e{chance.random()}"] * chance.choice((0, 1, 1))
    return words


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, monkeypatch, size, percent):
    """Copies with few edits of short and long texts, some around one common passage."""
    monkeypatch.setattr(jaccard_join, "LONG", 5)
    monkeypatch.setattr(linking, "BLOCK_BYTES", 20_000)
    chance = random.Random(size)
    common = prose(99, 90)
    texts = [None, "", "\n \t", "One two", "one TWO", "ÄB c d", "äb c d"]
    for seed, length in enumerate([4, 9, 10, 11, 13, 20, 21, 40, 80, 150, 400] * 2):
        base = prose(seed, length)
        texts += [" ".join(edited(base, chance.randrange(1 + length // 25), chance)) for _ in range(12)]
    texts += [" ".join(common + prose(1000 + i, 3 + i % 12)) for i in range(60)]
    texts += [" ".join(edited(common, i % 5, chance)) for i in range(40)]
    chance.shuffle(texts)
    docs = spark.createDataFrame([(3 * i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, key int").repartition(7)
    sets = {3 * i: shingles(text, size) for i, text in enumerate(texts)}
    found = jaccard_join.similar_documents(docs, size, percent / 100).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(x) for i, x in sets.items()}
    assert {r.doc_id: r.component_id for r in found} == components(sets, percent)


def test_empty_and_very_long(spark):
    schema = "doc_id long, text string"
    assert jaccard_join.similar_documents(spark.createDataFrame([], schema)).count() == 0
    long = prose(5, 60_000)
    docs = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(long[:30_000] + ["new"] + long[30_000:])), (3, " ".join(long[:20_000]))], schema)
    assert {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()} == {1: 1, 2: 1, 3: 3}


def test_links_join_a_group_without_all_pairs():
    sets = [np.unique(np.random.default_rng(i % 3).integers(0, 1 << 60, 200, dtype=np.uint64)) for i in range(900)]
    sets = [np.sort(np.concatenate((x[:-1], [np.uint64(i)]))) for i, x in enumerate(sets)]
    first = np.concatenate(([0], np.cumsum([len(x) for x in sets])))
    left, _ = linking.spanning_links(np.arange(900), np.concatenate(sets), first, 90)
    assert len(left) == 897
