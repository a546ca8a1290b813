"""Model frame preparation: joins, log transforms, split, predictor filters and scaling.

Region tables have one row per administrative region, so they are small next to the
call records, but every step still runs as a DataFrame job; only column-sized
summaries (means, value counts of the top two values, a correlation matrix) reach the
driver, where the greedy filter decisions are made.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welfarecast.functions.expressions import ln_one_plus, ln_positive, province_of
from welfarecast.operators.moments import pair_moments
from welfarecast.operators.towers import FEATURE_COLUMNS
from welfarecast.sources.tables import SATELLITE_COLUMNS

# Predictors that get ln(x): one mobile feature and three density-like covariates.
LOG_COLUMNS = ["radius_of_gyration", "population_density", "pregnancies", "births"]

# Predictors that get ln(1 + x): travel times, counts, distances, flags and cover shares.
LOG1P_COLUMNS = [
    "travel_time_major_cities", "population_count_worldpop", "population_count_ciesin", "elevation",
    "distance_roadways_trunk", "distance_roadways_primary", "distance_roadways_secondary",
    "distance_roadways_tertiary", "distance_waterways", "urban_rural_fb", "global_human_settlement",
    "protected_areas", "land_cover_grassland", "land_cover_wetland", "land_cover_bareland",
    "land_cover_water",
]

RAW_PREDICTORS = FEATURE_COLUMNS + SATELLITE_COLUMNS

TARGET = "pc_1"

# Seed and training share of the province-stratified split.
SPLIT_SEED = 2022
TRAIN_SHARE = 0.8

# Near-zero-variance thresholds: ratio of the two most frequent values, percent distinct.
FREQ_CUT = 19.0
UNIQUE_CUT = 10.0

# Absolute pairwise correlation above which one predictor of the pair is dropped.
CORRELATION_CUTOFF = 0.8


def transformed_name(c: str) -> str:
    return f"{c}_log" if c in LOG_COLUMNS or c in LOG1P_COLUMNS else c


PREDICTORS = [transformed_name(c) for c in RAW_PREDICTORS]


def join_model_inputs(mobile: DataFrame, satellite: DataFrame, target: DataFrame) -> DataFrame:
    """Region features inner-joined to satellite covariates, then left-joined to the target."""
    both = mobile.select("gnd_id", *FEATURE_COLUMNS).join(
        satellite.select("gnd_id", *SATELLITE_COLUMNS), "gnd_id", "inner")
    return both.join(target.select("gnd_id", TARGET), "gnd_id", "left").select(
        "gnd_id", *RAW_PREDICTORS, TARGET)


def combine_sources(mobile: DataFrame, satellite: DataFrame) -> DataFrame:
    """Region features left-joined to satellite covariates (regions without satellite rows keep NULLs)."""
    return mobile.select("gnd_id", *FEATURE_COLUMNS).join(
        satellite.select("gnd_id", *SATELLITE_COLUMNS), "gnd_id", "left")


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no missing value in ``cols``."""
    return df.na.drop(how="any", subset=list(cols))


def log_transform(df: DataFrame, log_cols: Sequence[str] = LOG_COLUMNS,
                  log1p_cols: Sequence[str] = LOG1P_COLUMNS) -> DataFrame:
    """``ln(x)`` for ``log_cols`` and ``ln(1 + x)`` for ``log1p_cols``, renamed ``<col>_log``.

    Values outside the log's domain become NULL; other columns pass through.
    """
    out = []
    for c in df.columns:
        if c in log_cols:
            out.append(ln_positive(c).alias(f"{c}_log"))
        elif c in log1p_cols:
            out.append(ln_one_plus(c).alias(f"{c}_log"))
        else:
            out.append(F.col(c))
    return df.select(*out)


def stratified_split(df: DataFrame, id_col: str = "gnd_id", share: float = TRAIN_SHARE,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Mark exactly ``ceil(share * n)`` regions of each province as training.

    Regions are ranked within their province by a seeded hash of their id (ties by id),
    so the choice is repeatable and does not depend on row order or partitioning. The
    window holds one province's regions, a bounded dimension.
    """
    prov = province_of(id_col)
    w_order = Window.partitionBy("province").orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col))
    w_all = Window.partitionBy("province")
    ranked = (df.select(id_col).withColumn("province", prov)
              .withColumn("_rank", F.row_number().over(w_order))
              .withColumn("_n", F.count(F.lit(1)).over(w_all)))
    return ranked.select(id_col, "province",
                         (F.col("_rank") <= F.ceil(F.col("_n") * F.lit(share))).alias("is_train"))


def near_zero_variance(df: DataFrame, cols: Sequence[str], freq_cut: float = FREQ_CUT,
                       unique_cut: float = UNIQUE_CUT) -> DataFrame:
    """Flag constant or nearly constant columns; NULL and NaN values are not counted.

    Values are counted per (column, value) after an unpivot; a window over each column's
    value counts picks the two most frequent.
    """
    cols = list(cols)
    n_rows = F.lit(df.count()).cast("double")
    long = (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], cols, "column", "value")
            .where(F.col("value").isNotNull() & ~F.isnan(F.col("value"))))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("column").orderBy(F.col("cnt").desc(), F.col("value"))
    ranked = counts.withColumn("_r", F.row_number().over(w))
    per_col = ranked.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.max(F.when(F.col("_r") == 1, F.col("cnt"))).alias("top1"),
        F.max(F.when(F.col("_r") == 2, F.col("cnt"))).alias("top2"))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(per_col, "column", "left").select(
        "column",
        F.when(F.coalesce(F.col("n_distinct"), F.lit(0)) < 2, F.lit(0.0))
         .otherwise(F.col("top1") / F.col("top2")).alias("freq_ratio"),
        (F.lit(100.0) * F.coalesce(F.col("n_distinct"), F.lit(0)) / n_rows).alias("percent_unique"),
        (F.coalesce(F.col("n_distinct"), F.lit(0)) <= 1).alias("zero_var"))
    return out.withColumn("nzv", F.col("zero_var") | ((F.col("freq_ratio") > freq_cut)
                                                       & (F.col("percent_unique") <= unique_cut)))


def greedy_correlation_drop(corr: np.ndarray, cutoff: float = CORRELATION_CUTOFF) -> list[int]:
    """Indices to drop so that no remaining pair's absolute correlation exceeds ``cutoff``.

    Columns are visited in order of their mean absolute correlation, highest first. For
    each pair above the cutoff, the first column goes if its mean correlation with the
    survivors exceeds the mean of the matrix without the second column's row; otherwise
    the second goes. Means skip the diagonal and dropped columns.
    """
    strength = np.abs(np.asarray(corr, dtype=float))
    known = np.isfinite(strength) & ~np.eye(len(strength), dtype=bool)
    strength = np.where(known, strength, 0.0)
    # Sums and counts over the columns that are left, so that means need no new pass.
    total, count = strength.sum(axis=1), known.sum(axis=1)
    queue = list(np.argsort(-total / np.maximum(count, 1), kind="stable"))
    gone: set[int] = set()
    while queue:
        first = queue.pop(0)
        for second in queue:
            if first in gone:
                break
            if second in gone or strength[first, second] <= cutoff:
                continue
            own = total[first] / count[first]
            others = (total.sum() - total[second]) / (count.sum() - count[second])
            loser = first if own > others else second
            gone.add(int(loser))
            total, count = total - strength[:, loser], count - known[:, loser]
            total[list(gone)] = count[list(gone)] = 0
    return sorted(gone)


def correlation_filter(df: DataFrame, cols: Sequence[str], cutoff: float = CORRELATION_CUTOFF) -> DataFrame:
    """One row per column with ``kept``; correlations are pairwise-complete Pearson."""
    cols = list(cols)
    spark = df.sparkSession
    if len(cols) < 2:
        return spark.createDataFrame([(c, True) for c in cols], "column string, kept boolean")
    corr = pair_moments(df, cols, pairwise=True).correlation()
    drop = set(greedy_correlation_drop(corr, cutoff))
    return spark.createDataFrame([(c, i not in drop) for i, c in enumerate(cols)],
                                 "column string, kept boolean")


SCALER_SCHEMA = T.StructType([T.StructField("column", T.StringType()),
                              T.StructField("mean", T.DoubleType()),
                              T.StructField("sd", T.DoubleType())])


@dataclass
class Scaler:
    """Training means and sample deviations; ``transform`` z-scores the listed columns."""

    columns: list[str]
    means: list[float | None]
    sds: list[float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        z = {c: (F.col(c) - F.lit(m)) / F.lit(s) if m is not None and s else F.lit(None).cast("double")
             for c, m, s in zip(self.columns, self.means, self.sds)}
        return df.withColumns(z)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(zip(self.columns, self.means, self.sds)), SCALER_SCHEMA)


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> Scaler:
    """Mean and sample standard deviation of each column over its non-NULL, non-NaN values."""
    cols = list(cols)
    if not cols:
        return Scaler([], [], [])
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    means = [row[f"m{i}"] for i in range(len(cols))]
    sds = [row[f"s{i}"] if row[f"s{i}"] is not None and not math.isnan(row[f"s{i}"]) else None
           for i in range(len(cols))]
    return Scaler(cols, means, sds)


@dataclass
class PreparedFrame:
    """Training and test rows with the kept, z-scored predictors."""

    frame: DataFrame          # gnd_id, split, kept predictors (scaled), pc_1
    kept: list[str]
    scaler: Scaler


def prepare_model_frame(inputs: DataFrame, split: DataFrame, predictors: Sequence[str] = PREDICTORS) -> PreparedFrame:
    """Filter and scale predictors using training rows only.

    Near-zero-variance columns go first, then the correlation filter runs on the
    survivors, then the scaler is fitted on the kept columns. Test rows never reach a fit.
    """
    data = inputs.join(split.select("gnd_id", "is_train"), "gnd_id", "inner")
    train = data.where(F.col("is_train")).select("gnd_id", *predictors, TARGET)
    nzv = near_zero_variance(train, predictors).collect()
    flagged = {r["column"] for r in nzv if r["nzv"]}
    survivors = [c for c in predictors if c not in flagged]
    kept_rows = correlation_filter(train, survivors).collect()
    kept_set = {r["column"] for r in kept_rows if r["kept"]}
    kept = [c for c in survivors if c in kept_set]
    scaler = fit_scaler(train, kept)
    frame = scaler.transform(data.select(
        "gnd_id", F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test")).alias("split"),
        *kept, TARGET))
    return PreparedFrame(frame, kept, scaler)


def long_frame(prepared: PreparedFrame) -> DataFrame:
    """One row per (region, column) for the kept predictors and the target."""
    cols = prepared.kept + [TARGET]
    return prepared.frame.unpivot(["gnd_id", "split"], cols, "column", "value")
