"""Readers for the raw inputs, with declared schemas where the layout is fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from welfarecast.session import table_path
from welfarecast.sources.csv_files import read_counts, read_csv, read_lookup

# Raw call legs as the operator delivers them (upper-case names, time as digits).
CDR_SCHEMA = T.StructType([
    T.StructField("CALL_DIRECTION_KEY", T.IntegerType()),
    T.StructField("ANUMBER", T.StringType()),
    T.StructField("OTHER_NUMBER", T.StringType()),
    T.StructField("CELL_ID", T.StringType()),
    T.StructField("CALL_TIME", T.StringType()),
    T.StructField("DURATION", T.LongType()),
])

CELL_LOOKUP_SCHEMA = T.StructType([
    T.StructField("cellid", T.StringType()),
    T.StructField("tower_id", T.StringType()),
])

TOWER_LOCATION_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

INTERSECTION_SCHEMA = T.StructType([
    T.StructField("gnd_id", T.LongType()),
    T.StructField("tower_id", T.StringType()),
    T.StructField("intersection_area", T.DoubleType()),
])

AREA_SCHEMA = T.StructType([
    T.StructField("gnd_id", T.LongType()),
    T.StructField("gnd_area", T.DoubleType()),
])

POLYGON_SCHEMA = T.StructType([
    T.StructField("code_7", T.LongType()),
    T.StructField("district", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

# The 30 satellite and GIS covariates per region, in delivery order.
SATELLITE_COLUMNS = [
    "population_density", "pregnancies", "births", "travel_time_major_cities",
    "population_count_worldpop", "population_count_ciesin", "elevation",
    "distance_roadways_trunk", "distance_roadways_primary", "distance_roadways_secondary",
    "distance_roadways_tertiary", "distance_waterways", "urban_rural_fb",
    "global_human_settlement", "protected_areas", "land_cover_grassland", "land_cover_wetland",
    "land_cover_bareland", "land_cover_water", "aridity_index", "evapotranspiration",
    "nighttime_lights", "vegetation", "distance_roadways_motorway", "urban_rural_ciesin",
    "land_cover_woodland", "land_cover_cropland", "land_cover_urban", "precipitation",
    "temperature",
]

SATELLITE_SCHEMA = T.StructType(
    [T.StructField("gnd_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in SATELLITE_COLUMNS])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table or an earlier stage; a declared schema skips footer inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_cdr(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, CDR_SCHEMA)


def read_cell_lookup(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, CELL_LOOKUP_SCHEMA)


def read_tower_locations(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TOWER_LOCATION_SCHEMA)


def read_intersections(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, INTERSECTION_SCHEMA)


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, AREA_SCHEMA)


def read_satellite(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, SATELLITE_SCHEMA)


def read_polygons(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, POLYGON_SCHEMA)


def read_census(spark: SparkSession, path: str) -> DataFrame:
    """Census counts: ``gnd_id`` then one count column per family category.

    The category columns vary by census, so the file's own schema is used.
    """
    return read_parquet(spark, path)


def load_csv_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the lookups and region tables delivered as headed CSV below ``folder``.

    Each lies in ``<name>.csv``. The cell lookup names its towers ``1k_cell``.
    """
    def path(name: str) -> str:
        return f"{folder.rstrip('/')}/{name}.csv"

    return {
        "cell_lookup": read_lookup(spark, path("cell_lookup"), CELL_LOOKUP_SCHEMA, {"1k_cell": "tower_id"}),
        "tower_locations": read_lookup(spark, path("tower_locations"), TOWER_LOCATION_SCHEMA),
        "gnd_intersections": read_csv(spark, path("gnd_intersections"), INTERSECTION_SCHEMA),
        "gnd_areas": read_csv(spark, path("gnd_areas"), AREA_SCHEMA),
        "satellite_covariates": read_csv(spark, path("satellite_covariates"), SATELLITE_SCHEMA),
        "census_counts": read_counts(spark, path("census_counts"), T.LongType()),
    }


def load_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read the named raw tables below ``root`` with their declared schemas."""
    readers = {
        "cdr_calls": read_cdr,
        "cell_lookup": read_cell_lookup,
        "tower_locations": read_tower_locations,
        "gnd_intersections": read_intersections,
        "gnd_areas": read_areas,
        "census_counts": read_census,
        "satellite_covariates": read_satellite,
        "gnd_polygons": read_polygons,
    }
    return {n: readers.get(n, read_parquet)(spark, table_path(root, n)) for n in names}
