"""Sources and sinks: declared-schema readers and stage writers."""

from welfarecast.sources.csv_files import read_csv, read_lookup, write_csv
from welfarecast.sources.sinks import stage_name, write_stage
from welfarecast.sources.tables import (
    CDR_SCHEMA,
    SATELLITE_COLUMNS,
    load_csv_tables,
    load_tables,
    read_cdr,
    read_parquet,
)

__all__ = [
    "CDR_SCHEMA", "SATELLITE_COLUMNS", "load_csv_tables", "load_tables", "read_cdr",
    "read_lookup", "read_parquet", "read_csv", "stage_name", "write_csv", "write_stage",
]
