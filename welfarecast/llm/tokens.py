"""Token ids as Parquet list columns.

Documents are sorted by id and written in files that follow each other. Ids are
dictionary-encoded where that is shorter and delta-encoded else, in row groups of
``ROW_GROUP`` bytes with page indexes, so that a reader can select documents by id and
columns by name without reading the rest.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welfarecast.llm.common import table
from welfarecast.llm.text import slices
from welfarecast.session import new_run_dir

FILE_TEXT_BYTES = 32 << 20
ROW_GROUP = 16 << 20
CACHED_WORDS = 500_000

# A byte-level vocabulary writes bytes that are no visible characters as those from U+0100.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = {byte: 256 + place for place, byte in enumerate(x for x in range(256) if x not in _VISIBLE)}


class _Encoder(dict):
    """Little-endian 32-bit ids of the pieces of a text, encoded once each."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(file)
        self.model = self.tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        word = piece.rstrip(string.punctuation)
        if not word.removeprefix(" ").isalpha():
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        elif word == piece:
            # Letters are one unit, which the model can merge without the steps before it.
            ids = [x.id for x in self.model.tokenize(piece.encode().decode("latin-1").translate(_HIDDEN))]
        else:
            return self.setdefault(piece, self[word] + self[piece[len(word):]])
        return self.setdefault(piece, struct.pack(f"<{len(ids)}I", *ids))

    def encode(self, text: str) -> bytes:
        # Where a blank or line feed stands alone between other characters, tokens end. All
        # other white space is not printable.
        flat = text.replace("\n", " ")
        if not flat.isprintable() or "  " in flat or flat[:1] == " " or flat[-1:] == " ":
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        pieces = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        return b"".join(map(self.__getitem__, pieces))


def _encode(file: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = _Encoder(file), np.array([end], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [encoder.encode(text or "") + last for text in part["text"].to_pylist()]
                edges = np.cumsum([0, *[len(x) // 4 for x in ids]])
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                kept = part.drop_columns("text")
                yield pa.record_batch([*[c.combine_chunks() for c in kept.columns], pa.array(np.diff(edges), pa.int64()), lists],
                                      [*kept.column_names, "n_tokens", "ids"])
    return run


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Encode every text, append the id ``end`` and write the files at ``path``, which must
    not exist. Null texts are empty. Other columns than the text are kept as they are; the
    columns file, n_tokens and ids are added and replace columns of these names.
    ``tokenizer`` is a file that every executor can open. Ids are below 2 ** 31."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kept = documents.drop("file", "n_tokens", "ids")
    kept = (kept.repartitionByRange(total // FILE_TEXT_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
            .withColumn("file", F.spark_partition_id()))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    (kept.mapInArrow(_encode(tokenizer, end), f"{fields}, n_tokens long, ids array<int>")
     .write.option("parquet.block.size", ROW_GROUP).option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "true").option("compression", "snappy").parquet(path))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        values, edges = np.asarray(ids.flatten()).astype("<u4"), np.cumsum([0, *np.diff(np.asarray(ids.offsets))])
        sums = [zlib.crc32(values[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
        yield pa.record_batch([batch["file"], batch["doc_id"], pa.array(np.diff(edges), pa.int64()), pa.array(sums, pa.int64())],
                              ["file", "doc_id", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files and return doc_id, start, n_tokens and ids_crc32 of each document.

    ``start`` is the number of ids before the document in the order of the files, the
    checksum that of its ids as little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(path).select("file", "doc_id", "ids").mapInArrow(_checksums, "file int, doc_id long, n_tokens long, ids_crc32 long")
    files = spark.read.parquet(path).groupBy("file").agg(F.sum("n_tokens").alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("inside", F.coalesce(inside, F.lit(0))).join(F.broadcast(files), "file")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def token_files_table(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from it."""
    path = new_run_dir(spark, "tokens")
    write_tokens(table(spark, root, "documents").select("doc_id", "text", "lang", "source"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end=2)
    return token_index(spark, path)
