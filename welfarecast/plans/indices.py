"""Census shares, the four principal-component indices and the model inputs.

Region features come from the full CDR chain (``plans.cdr``) and are materialised
once per run, so the several passes of a fit never recompute the call roll-ups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welfarecast.operators import areal, calls as C, census as CS, prepare as PR, ranks, towers as TW
from welfarecast.operators.pca import PcaModel, fit_pca
from welfarecast.plans import cdr
from welfarecast.session import new_run_dir
from welfarecast.sources.csv_files import read_csv, write_csv
from welfarecast.sources.sinks import write_stage
from welfarecast.sources.tables import SATELLITE_COLUMNS, load_csv_tables, load_tables, read_cdr, read_parquet

PCA_SOURCES = ("census", "mobile", "satellite", "joint")

INDEX_SCHEMA = T.StructType([T.StructField("gnd_id", T.LongType()), T.StructField("pc_1", T.DoubleType())])


def materialize(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the run folder and read it back (cuts the lineage)."""
    path = f"{run_dir}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return read_parquet(df.sparkSession, path)


class RegionInputs:
    """Lazily built region-level tables of one run, each materialised once.

    The raw tables come from ``<name>.parquet`` below ``root``, or from ``tables``.
    ``calls`` are clean calls to use in place of those of the whole reporting period.
    """

    TABLES = ("cdr_calls", "cell_lookup", "tower_locations", "gnd_intersections", "gnd_areas", "census_counts", "satellite_covariates")

    def __init__(self, spark: SparkSession, root: str | None, run_dir: str | None = None,
                 tables: dict[str, DataFrame] | None = None, calls: DataFrame | None = None):
        self.spark = spark
        self.run = run_dir or new_run_dir(spark, "regions")
        self._cache: dict[str, object] = {}
        self.tables = load_tables(spark, root, *self.TABLES) if tables is None else tables
        self.calls = calls

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def clean_calls(self) -> DataFrame:
        if self.calls is not None:
            return self.calls
        t, period = self.tables, (cdr.PERIOD_START, cdr.PERIOD_END)
        path = write_stage(C.clean_calls(t["cdr_calls"], t["cell_lookup"], *period), self.run, "clean_calls", *period)
        return cdr.read_clean_calls(self.spark, path)

    def region_features(self) -> DataFrame:
        """Region features from the CDR chain, written once per run.

        The clean calls are written as a stage; the three feature families are read
        from it (column-pruned) and merged without writing their own stages, and the
        tower and region tables are written for the passes that follow.
        """
        def build():
            t = self.tables
            feats = TW.subscriber_features(self.clean_calls(), t["tower_locations"])
            towers = self.tower_hand_off(TW.tower_means(feats))
            weights = areal.overlay_weights(t["gnd_intersections"], t["gnd_areas"])
            return materialize(areal.areal_interpolate(towers, weights, value_key="tower_id"), self.run, "region_features")
        return self._memo("region_features", build)

    def tower_hand_off(self, towers: DataFrame) -> DataFrame:
        """Tower features as the region stage takes them over, with ``tower_id``."""
        return materialize(towers.withColumnRenamed("home_tower_id", "tower_id"), self.run, "tower_features")

    def satellite(self) -> DataFrame:
        return self.tables["satellite_covariates"]

    def census_shares_wide(self) -> DataFrame:
        return CS.census_shares_wide(self.tables["census_counts"])

    def census_model(self) -> PcaModel:
        def build():
            wide = self.census_shares_wide()
            return fit_pca(wide, [c for c in wide.columns if c != "gnd_id"])
        return self._memo("census_model", build)

    def census_index(self) -> DataFrame:
        return self.census_model().transform(self.census_shares_wide())

    def mobile_model(self) -> PcaModel:
        return self._memo("mobile_model", lambda: fit_pca(self.region_features(), TW.FEATURE_COLUMNS))

    def satellite_model(self) -> PcaModel:
        return self._memo("satellite_model", lambda: fit_pca(self.satellite(), SATELLITE_COLUMNS))

    def joint_input(self) -> DataFrame:
        return PR.combine_sources(self.region_features(), self.satellite())

    def joint_model(self) -> PcaModel:
        return self._memo("joint_model", lambda: fit_pca(self.joint_input(), TW.FEATURE_COLUMNS + SATELLITE_COLUMNS))

    def index(self, source: str) -> DataFrame:
        if source == "census":
            return self.census_index()
        if source == "mobile":
            return self.mobile_model().transform(self.region_features())
        if source == "satellite":
            return self.satellite_model().transform(self.satellite())
        return self.joint_model().transform(self.joint_input())

    def model(self, source: str) -> PcaModel:
        return {"census": self.census_model, "mobile": self.mobile_model,
                "satellite": self.satellite_model, "joint": self.joint_model}[source]()

    def model_inputs(self) -> DataFrame:
        def build():
            target = materialize(self.census_index(), self.run, "census_index")
            return materialize(PR.join_model_inputs(self.region_features(), self.satellite(), target),
                               self.run, "model_inputs")
        return self._memo("model_inputs", build)

    def log_inputs(self) -> DataFrame:
        return PR.log_transform(self.model_inputs())

    def split(self, seed: int = PR.SPLIT_SEED) -> DataFrame:
        return self._memo(("split", seed), lambda: materialize(PR.stratified_split(self.log_inputs(), seed=seed), self.run, f"split_{seed}"))


class DeliveredInputs(RegionInputs):
    """The same from lookups and region tables delivered as headed CSV; the tower features
    are handed over as CSV too, with upper-case names."""

    def __init__(self, spark: SparkSession, cdr_path: str, folder: str, run_dir: str | None = None):
        tables = load_csv_tables(spark, folder)
        super().__init__(spark, None, run_dir, {"cdr_calls": read_cdr(spark, cdr_path), **tables})
        for name in ("census_counts", "satellite_covariates"):
            self.tables[name] = materialize(tables[name], self.run, name)

    def tower_hand_off(self, towers: DataFrame) -> DataFrame:
        path = write_csv(towers.toDF(*[c.upper() for c in towers.columns]), f"{self.run}/tower_features")
        schema = T.StructType([T.StructField("tower_id", T.StringType()), *[T.StructField(c, T.DoubleType()) for c in TW.FEATURE_COLUMNS]])
        return read_csv(self.spark, path, schema, {"home_tower_id": "tower_id"})


# ---------------------------------------------------------------------------------------
# Table queries
# ---------------------------------------------------------------------------------------

def census_shares_table(spark: SparkSession, root: str) -> DataFrame:
    census = load_tables(spark, root, "census_counts")["census_counts"]
    return CS.census_shares_long(census)


def pca_census_index_table(spark: SparkSession, root: str) -> DataFrame:
    return RegionInputs(spark, root).index("census")


def pca_mobile_index_table(spark: SparkSession, root: str) -> DataFrame:
    return RegionInputs(spark, root).index("mobile")


def pca_satellite_index_table(spark: SparkSession, root: str) -> DataFrame:
    return RegionInputs(spark, root).index("satellite")


def pca_joint_index_table(spark: SparkSession, root: str) -> DataFrame:
    return RegionInputs(spark, root).index("joint")


def pca_loadings_table(spark: SparkSession, root: str) -> DataFrame:
    inputs = RegionInputs(spark, root)
    frames = [inputs.model(s).loadings_frame(spark, s) for s in PCA_SOURCES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def pca_indices_job(inputs: RegionInputs) -> dict[str, str]:
    """Fit the four indices and write one headed CSV per source."""
    return {s: write_csv(inputs.index(s).repartition(1), f"{inputs.run}/pca_{s}_index") for s in PCA_SOURCES}


def pca_indices_table(spark: SparkSession, root: str) -> DataFrame:
    inputs = RegionInputs(spark, root)
    paths = pca_indices_job(inputs)
    out = None
    for s, path in paths.items():
        part = read_csv(spark, path, INDEX_SCHEMA).select(F.lit(s).alias("source"), "gnd_id", "pc_1")
        out = part if out is None else out.unionByName(part)
    return out


def index_agreement(indices: DataFrame) -> DataFrame:
    """Pearson and Spearman correlation of each pair of indices over the regions of both.

    ``indices`` has source, gnd_id and pc_1. Pairs are named in the order of the sources.
    Both correlations are NULL for fewer than two regions or a constant index.
    """
    place = F.array_position(F.array(*[F.lit(s) for s in PCA_SOURCES]), F.col("source"))
    known = indices.where(F.col("pc_1").isNotNull()).select("gnd_id", place.alias("place"), "source", "pc_1")
    a, b = known.toDF("gnd_id", "place_a", "source_a", "x"), known.toDF("gnd_id", "place_b", "source_b", "y")
    pair = ["source_a", "source_b"]
    both = a.join(b, "gnd_id").where("place_a < place_b").select(*pair, "x", "y").checkpoint(eager=True)
    for value in ("x", "y"):
        ranks_of = ranks.value_positions(both, value, pair).select(*pair, value, F.col("mean_rank").alias(f"rank_{value}"))
        both = both.join(ranks_of, [*pair, value])

    def correlation(x: str, y: str):
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        both_vary = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), both_vary)))

    found = both.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"), correlation("x", "y").alias("pearson"),
                                    correlation("rank_x", "rank_y").alias("spearman"))
    names = [(s, t) for i, s in enumerate(PCA_SOURCES) for t in PCA_SOURCES[i + 1:]]
    return (indices.sparkSession.createDataFrame(names, "source_a string, source_b string").join(found, pair, "left")
            .select(*pair, F.coalesce("n", F.lit(0)).alias("n"), "pearson", "spearman"))


def index_agreement_table(spark: SparkSession, root: str) -> DataFrame:
    return index_agreement(pca_indices_table(spark, root))


def model_inputs_table(spark: SparkSession, root: str) -> DataFrame:
    return RegionInputs(spark, root).model_inputs()


def log_transformed_inputs_table(spark: SparkSession, root: str) -> DataFrame:
    return RegionInputs(spark, root).log_inputs()


def stratified_split_table(spark: SparkSession, root: str) -> DataFrame:
    return RegionInputs(spark, root).split()


def near_zero_variance_table(spark: SparkSession, root: str) -> DataFrame:
    return PR.near_zero_variance(RegionInputs(spark, root).log_inputs(), PR.PREDICTORS)


def correlation_filter_table(spark: SparkSession, root: str) -> DataFrame:
    inputs = RegionInputs(spark, root)
    logs = inputs.log_inputs()
    flagged = {r["column"] for r in PR.near_zero_variance(logs, PR.PREDICTORS).collect() if r["nzv"]}
    return PR.correlation_filter(logs, [c for c in PR.PREDICTORS if c not in flagged])


def fit_scaler_table(spark: SparkSession, root: str) -> DataFrame:
    return PR.fit_scaler(RegionInputs(spark, root).log_inputs(), PR.PREDICTORS).frame(spark)


def prepare_model_frame_table(spark: SparkSession, root: str) -> DataFrame:
    inputs = RegionInputs(spark, root)
    return PR.long_frame(PR.prepare_model_frame(inputs.log_inputs(), inputs.split()))


# Reference SQL (DuckDB) for census_shares: unpivot every count, then look up the
# family's total and other count by name.
CENSUS_SHARES_SQL = r"""
WITH long AS (
  SELECT gnd_id, col, cnt FROM census_counts
  UNPIVOT INCLUDE NULLS (cnt FOR col IN (COLUMNS(* EXCLUDE (gnd_id)))))
SELECT l.gnd_id, l.col AS "column",
       CASE WHEN l.cnt IS NULL OR t.cnt IS NULL OR o.cnt IS NULL OR t.cnt - o.cnt = 0 THEN NULL
            ELSE CAST(l.cnt AS DOUBLE) / (t.cnt - o.cnt) END AS share
FROM long l
JOIN long t ON t.gnd_id = l.gnd_id AND t.col = substr(l.col, 1, 3) || '_total'
JOIN long o ON o.gnd_id = l.gnd_id AND o.col = substr(l.col, 1, 3) || '_other'
WHERE substr(l.col, 1, 3) IN ('coo', 'flo', 'lig', 'roo', 'ten', 'wal', 'wat')
  AND NOT ends_with(l.col, '_other') AND NOT ends_with(l.col, '_total')"""
