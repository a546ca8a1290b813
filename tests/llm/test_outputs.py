"""Source mixes, token files, web archives and vector search."""

import os
import zlib

import numpy as np
import pytest

from welfarecast.llm.mixing import mix_sources, mixed_documents, source_targets
from welfarecast.llm.tokens import token_index, write_tokens
from welfarecast.llm.vectors import top_inner_products
from welfarecast.llm.warc import read_warc, salvage, write_warc
from welfarecast.session import new_run_dir


def test_targets_share_what_is_above_the_limit():
    assert source_targets({"a": 10, "b": 100, None: 100}, (5, 2, 1), 1.5, 2.0) == {"a": 20.0, "b": pytest.approx(590 / 3), None: pytest.approx(295 / 3)}


def test_mix_meets_its_targets(odd_documents):
    rows = mix_sources(odd_documents).collect()
    assert len(rows) == 12
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(odd_documents).collect()))
    assert mixed_documents(odd_documents).columns == odd_documents.columns


def test_token_files_hold_the_tokenizers_ids(spark, odd_documents):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    more = spark.createDataFrame([(20, "It's  3 o'clock, we've\tgot <|endoftext|> \n\n a\nb c² ½x\r\n"), (21, "naïve—don't\n日本 語's 12a\0b"),
                                  (22, "a\tb\tc\n\n\nd"), (23, "a\u00a0b  c")], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").union(more)
    path = new_run_dir(spark, "tokens")
    write_tokens(docs, path, file, end=2)
    start, tokenizer = 0, Tokenizer.from_file(file)
    found = {r.doc_id: r for r in token_index(spark, path).collect()}
    for row in docs.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        got = found[row.doc_id]
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_archives_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    pages = spark.createDataFrame([(3, "http://a/ b", long), (1, None, long), (2, "http://c", None), (4, "http://d", "x"), (5, "http://e", "x")], "page_id long, url string, html string")
    path = new_run_dir(spark, "warc")
    write_warc(pages, path)
    found = {r.record_id: r for r in read_warc(spark, path).collect()}
    assert [found[f"<urn:page:{i}>"].type for i in (1, 2, 3, 4, 5)] == ["response", "response", "revisit", "response", "response"]
    assert found["<urn:page:1>"].payload.decode() == long
    assert found["<urn:page:3>"].refers_to == "<urn:page:1>" and found["<urn:page:3>"].payload_bytes == len(long.encode())


def test_archives_hold_a_gzip_member_for_each_record(spark):
    """Also where the size of a record fills all its bytes; together they take less space than the pages."""
    import gzip
    import zlib
    pages = spark.createDataFrame([(i, "http://a", f"<p>{i}</p>" * 500) for i in range(20)] + [(20, "http://b", "é" * (9 << 20))], "page_id long, url string, html string")
    path = new_run_dir(spark, "warc")
    write_warc(pages, path)
    files = [r.content for r in spark.read.format("binaryFile").load(path).collect()]
    members = []
    for rest in map(bytes, files):
        assert gzip.decompress(rest).count(b"WARC/1.1\r\n") > 0 or not rest
        while rest:
            unpack = zlib.decompressobj(31)
            members.append(unpack.decompress(rest))
            rest = unpack.unused_data
    assert sorted(m.count(b"WARC/1.1\r\n") for m in members) == [0] + [1] * 21
    assert sum(map(len, files)) < 20 * 2000
    found = {r.record_id: r.payload_bytes for r in read_warc(spark, path).select("record_id", "payload_bytes").collect()}
    assert len(found) == 21 and None not in found and found["<urn:page:20>"] == 18 << 20


def test_salvage_goes_on_behind_damage():
    """The damage is made up: a broken length, garbage, and a gzip member cut short."""
    import gzip
    record = lambda text: b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(text), text)
    broken = record(b"lost").replace(b": 4", b": 9")
    cut = gzip.compress(record(b"also lost"))[:-6]
    data = record(b"one") + broken + b"garbage" + gzip.compress(record(b"two")) + cut + record(b"three") + b"tail"
    found = list(salvage(data))
    assert [block for *_, headers, block in found if headers] == [b"one", b"two", b"three"]
    assert [end - start for start, end, headers, _ in found if headers is None] == [len(broken) + 7, len(cut), 4]
    assert [start for start, *_ in found[1:]] == [end for _, end, *_ in found[:-1]]


def test_salvage_reads_all_records_of_a_gzip_member():
    """An archive compressed as a whole; the wrong length of its first record is made up."""
    import gzip
    record = lambda text: b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(text), text)
    whole = gzip.compress(record(b"lost").replace(b": 4", b": 9") + record(b"one") + record(b"two"))
    found = list(salvage(whole + gzip.compress(record(b"three") + record(b"four"))))
    assert [headers and block for *_, headers, block in found] == [None, b"one", b"two", b"three", b"four"]
    assert {entry[:2] for entry in found[:3]} == {(0, len(whole))}


def test_top_vectors_equal_brute_force(spark):
    values = np.round(np.random.default_rng(1).normal(size=(300, 8)), 2)
    values[50:120] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(300, None), (350, [1.0, None]), (400, [float("nan")] * 8), (450, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole, expected = np.floor(values * 256).astype(int), []
    for q in range(0, 300, 50):
        score = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-score[i], i))[:5]
        expected += [(q, rank, i, score[i]) for rank, i in enumerate(best, 1)]
    found = top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(tuple(r) for r in found.collect()) == expected
