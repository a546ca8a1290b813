"""Census counts to within-family shares.

Census columns are named ``<family>_<category>``; each family ends with
``<family>_total``. Person and household structure families are not welfare signals
and are dropped; the seven housing families are turned into shares of the households
that answered with a named category (the ``other`` category is taken out of the total).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Families describing household structure, dropped before the index is built.
DROPPED_FAMILIES = ("age", "gen", "hou", "was")

# Housing and amenity families: cooking fuel, floor, lighting, roof, tenure, wall, water.
SHARE_FAMILIES = ("coo", "flo", "lig", "roo", "ten", "wal", "wat")


def family_of(column: str) -> str:
    return column[:3]


def drop_families(df: DataFrame, prefixes: Sequence[str] = DROPPED_FAMILIES,
                  suffixes: Sequence[str] = ()) -> DataFrame:
    """Drop columns starting with any of ``prefixes`` or ending with any of ``suffixes``."""
    keep = [c for c in df.columns
            if not any(c.startswith(p) for p in prefixes) and not any(c.endswith(s) for s in suffixes)]
    return df.select(*keep)


def share_columns(columns: Sequence[str], families: Sequence[str] = SHARE_FAMILIES) -> list[str]:
    """The category columns of ``families`` (not ``_other``, not ``_total``), in table order."""
    return [c for c in columns
            if family_of(c) in families and c.startswith(family_of(c) + "_")
            and not c.endswith("_other") and not c.endswith("_total")]


def exclude_other(df: DataFrame, families: Sequence[str] = SHARE_FAMILIES) -> DataFrame:
    """Take each family's ``_other`` count out of its ``_total`` and drop the ``_other`` column."""
    updates = {f"{fam}_total": F.col(f"{fam}_total") - F.col(f"{fam}_other")
               for fam in families if f"{fam}_other" in df.columns and f"{fam}_total" in df.columns}
    return df.withColumns(updates).drop(*[f"{fam}_other" for fam in families if f"{fam}_other" in df.columns])


def counts_to_shares(df: DataFrame, id_col: str = "gnd_id",
                     families: Sequence[str] = SHARE_FAMILIES) -> DataFrame:
    """Wide shares: each category count over ``<family>_total - <family>_other``.

    One projection; a NULL count, total or other, or a zero denominator gives NULL.
    """
    cols = share_columns(df.columns, families)
    out = [F.col(id_col)]
    for c in cols:
        fam = family_of(c)
        total, other = F.col(f"{fam}_total"), F.col(f"{fam}_other") if f"{fam}_other" in df.columns else F.lit(0)
        denom = (total - other).cast("double")
        out.append(F.try_divide(F.col(c).cast("double"), denom).alias(c))
    return df.select(*out)


def census_shares_wide(census: DataFrame, id_col: str = "gnd_id") -> DataFrame:
    """Structure families dropped, ``other`` taken out of each total, counts turned to shares."""
    return counts_to_shares(exclude_other(drop_families(census)), id_col)


def census_shares_long(census: DataFrame, id_col: str = "gnd_id") -> DataFrame:
    """Shares in long form: one row per (region, column)."""
    wide = census_shares_wide(census, id_col)
    cols = [c for c in wide.columns if c != id_col]
    return wide.unpivot([id_col], cols, "column", "share")
