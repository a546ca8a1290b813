"""Passages and near duplicates against brute force over small documents."""

import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from llm_text import prose

from welfarecast.llm.near_duplicates import _entries, _forest, _pairs, _similar, near_duplicates
from welfarecast.llm.substrings import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repeated_passages_equal_brute_force(odd_documents):
    rows = {r.doc_id: WORD.findall(r.text or "") for r in odd_documents.collect()}
    first = {}
    for key, words in sorted(rows.items()):
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), key)
    expected = {}
    for key, words in rows.items():
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < key for j in range(i, i + 13)}
        expected[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(odd_documents).collect()}
    assert found == expected
    assert found[1][1] == 120 and found[9][1] == 60


def test_near_duplicates(odd_documents):
    found = {r.doc_id: r for r in near_duplicates(odd_documents, shingle_words=4).collect()}
    assert len(found) == 12
    assert [found[i].component_id for i in (0, 1, 2)] == [0, 0, 0]
    assert found[6].component_id == found[7].component_id == 6 and found[6].n_shingles == 1
    assert all(found[i].kept and found[i].n_shingles == 0 for i in (3, 4, 5))
    assert found[8].kept and found[9].kept


def test_long_lists_lose_no_link(spark):
    """A group that is larger than a short list, in which one document is like one other only."""
    base = [f"w{i}" for i in range(200)]
    texts = [base[:i] + [f"x{i}"] + base[i + 1:] for i in range(0, 200, 4)]
    far = base[:20] + [f"y{i}" for i in range(20)] + base[40:]
    texts += [far, far[:100] + [f"z{i}" for i in range(12)] + far[112:]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(t[i:i + 4]) for i in range(len(t) - 3)} for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=4).collect()} == dict(enumerate(label))


def test_small_sets_share_a_list_in_every_arrangement(spark):
    """All ways in which the values that only one of two similar sets holds can be sorted."""
    rows = []
    for union in range(4, 17):
        for single in range(1, union // 5 + 1):
            for places in combinations(range(union), single):
                for sides in product((0, 1), repeat=single):
                    own = dict(zip(places, sides, strict=True))
                    first = 100 * len(rows)
                    rows += [[first + i for i in range(union) if own.get(i, side) == side] for side in (0, 1)]
    sketches = spark.createDataFrame([(i, len(x), x) for i, x in enumerate(rows)], "doc_id long, n_shingles long, sketch array<long>")
    assert {(r.a, r.b) for r in _pairs(_entries(sketches)).collect()} == {(i, i + 1) for i in range(0, len(rows), 2)}


def test_beginnings_of_documents_are_linked(spark):
    """Pairs of 100 shingles and the first 80 of them, of which the sketches hold a part."""
    texts = [" ".join(prose(i // 2, 103)[: 83 if i % 2 else 103]) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=4).collect()} == {i: i // 2 * 2 for i in range(800)}


def test_rest_of_long_lists_allows_for_unlucky_sketches():
    """Sets of 800 and 1,000 shingles at a similarity of 0.8 share 45 values of a sketch on
    average, and 36 in a few of a thousand pairs."""
    block = pa.table({"doc_id": [1, 2], "component_id": [1, 2], "n_shingles": [800, 1000], "searching": [True, False],
                      "sketch": pa.array([range(56), range(20, 76)], pa.list_(pa.int32()))})
    assert _similar(0.8)(block).to_pylist() == [{"a": 1, "b": 2}]


def test_a_forest_connects_what_all_pairs_connect():
    """Far fewer pairs than there are in a block of like documents, but the same components."""
    found = np.zeros((90, 70), bool)
    found[:60, :50] = True
    found[[60, 61, 62, 62], [50, 50, 51, 52]] = True
    pairs = list(_forest(found))
    assert len(pairs) == len(set(pairs)) == 60 + 50 - 1 + 2 + 2 and all(found[a, b] for a, b in pairs)


def test_a_large_group_of_near_copies(spark):
    """Hundreds of copies with a few changed words each, and others around half of the text."""
    base = prose(1, 200)
    texts = [" ".join(base[:i] + [f"x{i}"] + base[i + 1:]) for i in range(0, 200)]
    texts += [" ".join(base[:120] + prose(i, 30)) for i in range(2, 150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=4).collect()}
    assert found == {i: 0 if i < 200 else i for i in range(len(texts))}


def test_empty_tables(spark, odd_documents):
    none = odd_documents.limit(0)
    assert near_duplicates(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
