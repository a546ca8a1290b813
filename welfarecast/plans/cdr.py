"""From raw call legs to tower and region features.

Two kinds of entry point live here:

* Jobs (``clean_calls_job``, ``feature_stages_job``, ``tower_features_job``,
  ``region_features_job``, ``monthly_tower_features_job``) take input paths, the
  period and an output folder, and write the stages the way a scheduled pipeline
  does: clean calls once per period, three feature stages, then headed CSV hand-offs.
* Table queries (``clean_calls_table`` and friends) take ``(spark, data_root)``, run
  the same operators over the tables below ``data_root`` and return a DataFrame.
  Queries whose job writes stages do so in a fresh folder under the session's
  checkpoint folder and return the data read back from the written output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welfarecast.operators import areal, calls as C, migration as MG, mobility as M, sketches as SK, social as S, towers as TW, usage as U
from welfarecast.session import new_run_dir, table_path
from welfarecast.sources.csv_files import read_csv, write_csv
from welfarecast.sources.sinks import write_stage
from welfarecast.sources.tables import (
    load_tables,
    read_areas,
    read_cdr,
    read_cell_lookup,
    read_intersections,
    read_parquet,
    read_tower_locations,
)

# The reporting period of the delivered records: January and February 2013.
PERIOD_START = 20130101
PERIOD_END = 20130301

# Calendar months of that period, for the tower-by-month panel.
MONTHS = [(20130101, 20130201), (20130201, 20130301)]

CLEAN_SCHEMA = T.StructType([
    T.StructField("subscriber_id", T.StringType()),
    T.StructField("other_id", T.StringType()),
    T.StructField("tower_id", T.StringType()),
    T.StructField("call_direction", T.StringType()),
    T.StructField("call_time_hhmm", T.IntegerType()),
    T.StructField("call_date_yyyymmdd", T.IntegerType()),
    T.StructField("call_duration", T.LongType()),
])

TOWER_FEATURE_SCHEMA = T.StructType(
    [T.StructField("home_tower_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in TW.FEATURE_COLUMNS])

REGION_FEATURE_SCHEMA = T.StructType(
    [T.StructField("gnd_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in TW.FEATURE_COLUMNS])


# ---------------------------------------------------------------------------------------
# Jobs over paths
# ---------------------------------------------------------------------------------------

def clean_calls_job(spark: SparkSession, cdr_path: str, cells_path: str, start: int, end: int,
                    out_root: str) -> str:
    """Clean one period of raw records and write the ``clean_calls`` stage; returns its path."""
    cdr = read_cdr(spark, cdr_path)
    cells = read_cell_lookup(spark, cells_path)
    return write_stage(C.clean_calls(cdr, cells, start, end), out_root, "clean_calls", start, end)


def clean_calls_by_period_job(spark: SparkSession, cdr_path: str, cells_path: str,
                              periods: list[tuple[int, int]], out_root: str) -> DataFrame:
    """Write the clean calls of several periods in one pass, partitioned by ``period_start``."""
    clean = C.clean_calls_by_period(read_cdr(spark, cdr_path), read_cell_lookup(spark, cells_path), periods)
    path = write_stage(clean, out_root, "clean_calls", min(s for s, _ in periods), max(e for _, e in periods), ["period_start"])
    return read_parquet(spark, path, T.StructType([*CLEAN_SCHEMA, T.StructField("period_start", T.IntegerType())]))


def rejects_job(spark: SparkSession, cdr_path: str, cells_path: str, start: int, end: int,
                out_root: str) -> str:
    """Write the raw legs that cleaning discards, with reasons, to a quarantine stage."""
    cdr = read_cdr(spark, cdr_path)
    cells = read_cell_lookup(spark, cells_path)
    return write_stage(C.reject_reasons(cdr, cells, start, end), out_root, "cdr_rejects", start, end)


def read_clean_calls(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, CLEAN_SCHEMA)


def feature_stages_job(spark: SparkSession, clean_path: str, towers_path: str, start: int, end: int,
                       out_root: str) -> dict[str, str]:
    """Write the usage, mobility and social stages from the clean calls stage.

    Usage and mobility come out of one roll-up of the calls, so they are written together
    first, with one row per subscriber, and their stages are taken from there.
    """
    calls = C.pack_parties(read_clean_calls(spark, clean_path))
    both = C.unpack_subscriber(M.usage_and_mobility_features(calls, read_tower_locations(spark, towers_path)))
    both = read_parquet(spark, write_stage(both, out_root, "usage_and_mobility", start, end))
    families = {"usage": both.select("subscriber_id", *U.USAGE_COLUMNS), "mobility": both.select("subscriber_id", *M.MOBILITY_COLUMNS),
                "social": C.unpack_subscriber(S.social_features(calls))}
    return {name: write_stage(features, out_root, f"{name}_features", start, end) for name, features in families.items()}


def merge_stages(spark: SparkSession, stages: dict[str, str]) -> DataFrame:
    """Zero-filled subscriber features from the three written stages."""
    families = [C.pack_subscriber(read_parquet(spark, stages[name])) for name in ("usage", "mobility", "social")]
    return C.unpack_subscriber(TW.assemble_features(*families))


def tower_features_job(spark: SparkSession, cdr_path: str, cells_path: str, towers_path: str,
                       start: int, end: int, out_root: str) -> str:
    """Raw records of one period to the headed CSV of tower features; returns its path."""
    clean = clean_calls_job(spark, cdr_path, cells_path, start, end, out_root)
    stages = feature_stages_job(spark, clean, towers_path, start, end, out_root)
    towers = TW.tower_means(merge_stages(spark, stages)).repartition(1)
    return write_csv(towers, f"{out_root}/tower_features_{start}_{end}")


def region_features_job(spark: SparkSession, tower_csv: str, intersections_path: str, areas_path: str,
                        out_path: str) -> str:
    """Tower features CSV to the headed CSV of region features."""
    towers = read_csv(spark, tower_csv, TOWER_FEATURE_SCHEMA)
    weights = areal.overlay_weights(read_intersections(spark, intersections_path), read_areas(spark, areas_path))
    return write_csv(areal.areal_interpolate(towers, weights).repartition(1), out_path)


def monthly_tower_features_job(spark: SparkSession, cdr_path: str, cells_path: str, towers_path: str,
                               periods: list[tuple[int, int]], out_root: str) -> str:
    """Tower features per period, written as one dataset partitioned by ``period_start``.

    One pass over the raw records writes a clean calls stage for each period, as a
    partition. Every later aggregate keys on (period, subscriber), so the features of all
    periods come out of one job.
    """
    calls = clean_calls_by_period_job(spark, cdr_path, cells_path, periods, out_root)
    towers = read_tower_locations(spark, towers_path)
    keys = ("period_start", "subscriber_id")
    feats = TW.subscriber_features(calls, towers, keys)
    panel = TW.tower_means(feats, prefix=("period_start",))
    out = f"{out_root}/tower_features_by_month"
    panel.write.mode("errorifexists").partitionBy("period_start").parquet(out)
    return out


# ---------------------------------------------------------------------------------------
# Table queries over a data folder
# ---------------------------------------------------------------------------------------

def _clean(spark: SparkSession, root: str, start: int = PERIOD_START, end: int = PERIOD_END) -> DataFrame:
    t = load_tables(spark, root, "cdr_calls", "cell_lookup")
    return C.clean_calls(t["cdr_calls"], t["cell_lookup"], start, end)


def _towers(spark: SparkSession, root: str) -> DataFrame:
    return load_tables(spark, root, "tower_locations")["tower_locations"]


def clean_calls_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean calls of the period, written as a stage and read back."""
    run = new_run_dir(spark, "clean")
    path = clean_calls_job(spark, table_path(root, "cdr_calls"), table_path(root, "cell_lookup"),
                           PERIOD_START, PERIOD_END, run)
    return read_clean_calls(spark, path)


def cdr_rejects_table(spark: SparkSession, root: str) -> DataFrame:
    """Discarded raw legs with reasons, written to a quarantine stage and read back."""
    run = new_run_dir(spark, "rejects")
    path = rejects_job(spark, table_path(root, "cdr_calls"), table_path(root, "cell_lookup"),
                       PERIOD_START, PERIOD_END, run)
    return read_parquet(spark, path)


def period_filter_table(spark: SparkSession, root: str) -> DataFrame:
    cdr = load_tables(spark, root, "cdr_calls")["cdr_calls"]
    return C.filter_period(cdr, PERIOD_START, PERIOD_END)


def resolved_calls_table(spark: SparkSession, root: str) -> DataFrame:
    cdr = load_tables(spark, root, "cdr_calls")["cdr_calls"]
    return C.resolve_calls(cdr, PERIOD_START, PERIOD_END)


def night_calls_table(spark: SparkSession, root: str) -> DataFrame:
    return C.night_calls(_clean(spark, root))


def located_calls_table(spark: SparkSession, root: str) -> DataFrame:
    return C.attach_location(_clean(spark, root), _towers(spark, root))


def subscribers_table(spark: SparkSession, root: str) -> DataFrame:
    return C.subscribers(_clean(spark, root))


def subscriber_centroid_table(spark: SparkSession, root: str) -> DataFrame:
    return M.subscriber_centroid(_clean(spark, root), _towers(spark, root))


def call_distances_table(spark: SparkSession, root: str) -> DataFrame:
    return M.call_distances(_clean(spark, root), _towers(spark, root))


def call_volume_table(spark: SparkSession, root: str) -> DataFrame:
    return U.call_volume(_clean(spark, root))


def night_usage_table(spark: SparkSession, root: str) -> DataFrame:
    return U.night_usage(_clean(spark, root))


def incoming_usage_table(spark: SparkSession, root: str) -> DataFrame:
    return U.incoming_usage(_clean(spark, root))


def _stage_of(spark: SparkSession, root: str, family: str) -> DataFrame:
    run = new_run_dir(spark, family)
    clean = clean_calls_job(spark, table_path(root, "cdr_calls"), table_path(root, "cell_lookup"),
                            PERIOD_START, PERIOD_END, run)
    calls = C.pack_parties(read_clean_calls(spark, clean))
    if family == "usage":
        df = U.usage_features(calls)
    elif family == "mobility":
        df = M.mobility_features(calls, _towers(spark, root))
    else:
        df = S.social_features(calls)
    return read_parquet(spark, write_stage(C.unpack_subscriber(df), run, f"{family}_features", PERIOD_START, PERIOD_END))


def usage_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Usage features from the clean calls stage, written as a stage and read back."""
    return _stage_of(spark, root, "usage")


def mobility_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Mobility features from the clean calls stage, written as a stage and read back."""
    return _stage_of(spark, root, "mobility")


def social_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Social features from the clean calls stage, written as a stage and read back."""
    return _stage_of(spark, root, "social")


def unique_towers_table(spark: SparkSession, root: str) -> DataFrame:
    return M.unique_towers(_clean(spark, root))


def radius_of_gyration_table(spark: SparkSession, root: str) -> DataFrame:
    return M.radius_of_gyration(_clean(spark, root), _towers(spark, root))


def spatial_entropy_table(spark: SparkSession, root: str) -> DataFrame:
    return M.spatial_entropy(_clean(spark, root))


def home_tower_table(spark: SparkSession, root: str) -> DataFrame:
    return M.home_tower(M.tower_rollup(_clean(spark, root)))


def tower_duration_shares_table(spark: SparkSession, root: str) -> DataFrame:
    return M.tower_duration_shares(_clean(spark, root))


def per_contact_usage_table(spark: SparkSession, root: str) -> DataFrame:
    return S.per_contact_usage(_clean(spark, root))


def contact_count_table(spark: SparkSession, root: str) -> DataFrame:
    return S.contact_count(_clean(spark, root))


def social_entropy_table(spark: SparkSession, root: str) -> DataFrame:
    return S.social_entropy(_clean(spark, root))


def contact_duration_shares_table(spark: SparkSession, root: str) -> DataFrame:
    return S.contact_duration_shares(_clean(spark, root))


def subscriber_features_table(spark: SparkSession, root: str) -> DataFrame:
    return TW.subscriber_features(_clean(spark, root), _towers(spark, root))


def tower_home_counts_table(spark: SparkSession, root: str) -> DataFrame:
    return TW.tower_home_counts(_clean(spark, root))


def tower_features_table(spark: SparkSession, root: str) -> DataFrame:
    """The staged pipeline: clean stage, three feature stages, tower means as headed CSV."""
    run = new_run_dir(spark, "towers")
    csv = tower_features_job(spark, table_path(root, "cdr_calls"), table_path(root, "cell_lookup"),
                             table_path(root, "tower_locations"), PERIOD_START, PERIOD_END, run)
    return read_csv(spark, csv, TOWER_FEATURE_SCHEMA)


def cdr_to_tower_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: raw records of the period to tower features in one run."""
    return tower_features_table(spark, root)


def overlay_weights_table(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, "gnd_intersections", "gnd_areas")
    return areal.overlay_weights(t["gnd_intersections"], t["gnd_areas"])


def region_overlay_coverage_table(spark: SparkSession, root: str) -> DataFrame:
    return areal.overlay_coverage(overlay_weights_table(spark, root))


def region_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Tower features carried to regions, written as a headed CSV and read back."""
    run = new_run_dir(spark, "regions")
    tower_csv = tower_features_job(spark, table_path(root, "cdr_calls"), table_path(root, "cell_lookup"),
                                   table_path(root, "tower_locations"), PERIOD_START, PERIOD_END, run)
    out = region_features_job(spark, tower_csv, table_path(root, "gnd_intersections"),
                              table_path(root, "gnd_areas"), f"{run}/region_features_{PERIOD_START}_{PERIOD_END}")
    return read_csv(spark, out, REGION_FEATURE_SCHEMA)


def cdr_to_region_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw records all the way to region features in one job."""
    return region_features_table(spark, root)


def monthly_tower_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Tower-by-month panel of tower features for January and February 2013."""
    run = new_run_dir(spark, "monthly")
    out = monthly_tower_features_job(spark, table_path(root, "cdr_calls"), table_path(root, "cell_lookup"),
                                     table_path(root, "tower_locations"), MONTHS, run)
    panel = spark.read.parquet(out)
    return panel.select(F.col("period_start").cast("int").alias("period_start"), "home_tower_id",
                        *TW.FEATURE_COLUMNS)


def home_tower_moves_table(spark: SparkSession, root: str) -> DataFrame:
    """Moves of home towers from January to February 2013."""
    calls = clean_calls_by_period_job(spark, table_path(root, "cdr_calls"), table_path(root, "cell_lookup"),
                                      MONTHS, new_run_dir(spark, "moves"))
    return MG.home_tower_moves(calls, MONTHS[0][0], MONTHS[1][0])


def home_tower_ties_table(spark: SparkSession, root: str) -> DataFrame:
    return MG.home_tower_ties(clean_calls_table(spark, root))


def tower_trips_table(spark: SparkSession, root: str) -> DataFrame:
    return MG.tower_trips(_clean(spark, root), _towers(spark, root))


def region_representation_table(spark: SparkSession, root: str) -> DataFrame:
    """Home counts of the period against the census's persons by gender, which add up to all."""
    t = load_tables(spark, root, "gnd_intersections", "census_counts")
    persons = t["census_counts"].select("gnd_id", F.col("gen_total").alias("persons"))
    return areal.region_representation(tower_home_counts_table(spark, root), t["gnd_intersections"], persons)


def approx_contact_count_table(spark: SparkSession, root: str) -> DataFrame:
    return SK.approx_contact_count(_clean(spark, root))


def approx_unique_towers_table(spark: SparkSession, root: str) -> DataFrame:
    return SK.approx_unique_towers(_clean(spark, root))


def cdr_quality_report_table(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, "cdr_calls", "cell_lookup")
    return C.quality_report(t["cdr_calls"], t["cell_lookup"], PERIOD_START, PERIOD_END)


def subscriber_active_days_table(spark: SparkSession, root: str) -> DataFrame:
    return U.active_days(_clean(spark, root))


def tower_features_weighted_table(spark: SparkSession, root: str) -> DataFrame:
    """Call-weighted tower profiles, the counterpart of the unweighted tower features."""
    return TW.tower_weighted_means(TW.subscriber_features(_clean(spark, root), _towers(spark, root)))
