"""Headed CSV files that keep every value.

Texts come back exactly, with outer blanks, leading zeros, quotes and line breaks. A NULL
text is written as nothing, an empty one as a pair of quotes. Numbers are written in full
precision; where a delivery marks a missing number by ``NA``, it becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for an unquoted empty field while a file is read; texts don't hold this character.
_NOTHING = "\ufdd0"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a headed CSV folder (one part file per partition)."""
    (df.write.mode(mode).option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def normalize_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Lower-case every column name, then apply ``renames`` (lower-case name -> new name)."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    return lowered.withColumnsRenamed(renames) if renames else lowered


def _texts(spark: SparkSession, path: str, renames: dict[str, str] | None) -> DataFrame:
    """All columns as text. A file with line breaks in its values is read by one task."""
    raw = (spark.read.option("header", True).option("multiLine", True).option("lineSep", "\n").option("escape", '"')
           .option("nullValue", _NOTHING).csv(path))
    return normalize_names(raw, renames)


def _typed(name: str, kind: T.DataType):
    return F.col(name) if isinstance(kind, T.StringType) else F.trim(name).try_cast(kind).alias(name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Read the columns of ``schema`` from a headed CSV by name.

    The case of the names and the order of the columns don't matter; ``renames`` translates
    names of the file, in lower case. What doesn't read as a number becomes NULL.
    """
    raw = _texts(spark, path, renames)
    return raw.select(*[_typed(f.name, f.dataType) for f in schema])


def read_lookup(spark: SparkSession, path: str, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """The same for a lookup, whose repeated rows count once."""
    return read_csv(spark, path, schema, renames).distinct()


def read_counts(spark: SparkSession, path: str, kind: T.DataType) -> DataFrame:
    """A region table whose columns vary by delivery: ``gnd_id`` and numbers of one type."""
    raw = _texts(spark, path, None)
    return raw.select(*[_typed(c, T.LongType() if c == "gnd_id" else kind) for c in raw.columns])
