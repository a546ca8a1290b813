"""The CDR-chain queries agree with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_dir, rows_of_duck, rows_of_spark
from welfarecast.plans import cdr, cdr_sql

CASES = [
    ("period_filter", cdr.period_filter_table, cdr_sql.PERIOD_FILTER_SQL),
    ("resolved_calls", cdr.resolved_calls_table, cdr_sql.RESOLVED_CALLS_SQL),
    ("clean_calls", cdr.clean_calls_table, cdr_sql.CLEAN_CALLS_SQL),
    ("cdr_rejects", cdr.cdr_rejects_table, cdr_sql.CDR_REJECTS_SQL),
    ("night_calls", cdr.night_calls_table, cdr_sql.NIGHT_CALLS_SQL),
    ("located_calls", cdr.located_calls_table, cdr_sql.LOCATED_CALLS_SQL),
    ("subscribers", cdr.subscribers_table, cdr_sql.SUBSCRIBERS_SQL),
    ("subscriber_centroid", cdr.subscriber_centroid_table, cdr_sql.SUBSCRIBER_CENTROID_SQL),
    ("call_distances", cdr.call_distances_table, cdr_sql.CALL_DISTANCES_SQL),
    ("call_volume", cdr.call_volume_table, cdr_sql.CALL_VOLUME_SQL),
    ("night_usage", cdr.night_usage_table, cdr_sql.NIGHT_USAGE_SQL),
    ("incoming_usage", cdr.incoming_usage_table, cdr_sql.INCOMING_USAGE_SQL),
    ("usage_features", cdr.usage_features_table, cdr_sql.USAGE_FEATURES_SQL),
    ("unique_towers", cdr.unique_towers_table, cdr_sql.UNIQUE_TOWERS_SQL),
    ("radius_of_gyration", cdr.radius_of_gyration_table, cdr_sql.RADIUS_OF_GYRATION_SQL),
    ("spatial_entropy", cdr.spatial_entropy_table, cdr_sql.SPATIAL_ENTROPY_SQL),
    ("home_tower", cdr.home_tower_table, cdr_sql.HOME_TOWER_SQL),
    ("mobility_features", cdr.mobility_features_table, cdr_sql.MOBILITY_FEATURES_SQL),
    ("tower_duration_shares", cdr.tower_duration_shares_table, cdr_sql.TOWER_DURATION_SHARES_SQL),
    ("per_contact_usage", cdr.per_contact_usage_table, cdr_sql.PER_CONTACT_USAGE_SQL),
    ("contact_count", cdr.contact_count_table, cdr_sql.CONTACT_COUNT_SQL),
    ("social_entropy", cdr.social_entropy_table, cdr_sql.SOCIAL_ENTROPY_SQL),
    ("contact_duration_shares", cdr.contact_duration_shares_table, cdr_sql.CONTACT_DURATION_SHARES_SQL),
    ("social_features", cdr.social_features_table, cdr_sql.SOCIAL_FEATURES_SQL),
    ("subscriber_features", cdr.subscriber_features_table, cdr_sql.SUBSCRIBER_FEATURES_SQL),
    ("tower_features", cdr.tower_features_table, cdr_sql.TOWER_FEATURES_SQL),
    ("tower_home_counts", cdr.tower_home_counts_table, cdr_sql.TOWER_HOME_COUNTS_SQL),
    ("overlay_weights", cdr.overlay_weights_table, cdr_sql.OVERLAY_WEIGHTS_SQL),
    ("region_overlay_coverage", cdr.region_overlay_coverage_table, cdr_sql.REGION_OVERLAY_COVERAGE_SQL),
    ("region_features", cdr.region_features_table, cdr_sql.REGION_FEATURES_SQL),
    ("monthly_tower_features", cdr.monthly_tower_features_table, cdr_sql.MONTHLY_TOWER_FEATURES_SQL),
    ("cdr_quality_report", cdr.cdr_quality_report_table, cdr_sql.CDR_QUALITY_REPORT_SQL),
    ("subscriber_active_days", cdr.subscriber_active_days_table, cdr_sql.SUBSCRIBER_ACTIVE_DAYS_SQL),
    ("home_tower_ties", cdr.home_tower_ties_table, cdr_sql.HOME_TOWER_TIES_SQL),
    ("home_tower_moves", cdr.home_tower_moves_table, cdr_sql.HOME_TOWER_MOVES_SQL),
    ("tower_trips", cdr.tower_trips_table, cdr_sql.TOWER_TRIPS_SQL),
    ("region_representation", cdr.region_representation_table, cdr_sql.REGION_REPRESENTATION_SQL),
    ("tower_features_weighted", cdr.tower_features_weighted_table, cdr_sql.TOWER_FEATURES_WEIGHTED_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, duck_sf001, name, query, sql):
    got = rows_of_spark(query(spark, data_dir("sf0.01")))
    want = rows_of_duck(duck_sf001, sql)
    assert_same_rows(got, want)


def test_rejects_and_clean_calls_add_up(spark):
    root = data_dir("sf0.01")
    raw = spark.read.parquet(f"{root}/cdr_calls.parquet").count()
    assert cdr.clean_calls_table(spark, root).count() + cdr.cdr_rejects_table(spark, root).count() == raw
