"""Call cleaning: period filter, party resolution, time split and tower attachment.

All steps are projections and filters plus one broadcast join against the cell
lookup, so cleaning runs as a single stage with no shuffle; the period filter compares
the raw text column with literals and is pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welfarecast.functions.expressions import is_night, packed_id, unpacked_id
from welfarecast.operators.joins import broadcast_if_small

RAW_COLUMNS = ["CALL_DIRECTION_KEY", "ANUMBER", "OTHER_NUMBER", "CELL_ID", "CALL_TIME", "DURATION"]

CLEAN_COLUMNS = ["subscriber_id", "other_id", "tower_id", "call_direction",
                 "call_time_hhmm", "call_date_yyyymmdd", "call_duration"]

RESOLVED_COLUMNS = ["subscriber_id", "other_id", "cell_id", "call_direction",
                    "call_time_hhmm", "call_date_yyyymmdd", "call_duration"]

# Direction keys as delivered: 1 is a call received by the subscriber, 2 one they made.
INCOMING_KEY = 1
OUTGOING_KEY = 2


def period_bounds(start: int, end: int) -> tuple[str, str]:
    """Text bounds of a period: ``start`` midnight inclusive, ``end`` midnight exclusive."""
    return f"{start:08d}000000", f"{end:08d}000000"


def in_period(start: int, end: int, time_col: str = "CALL_TIME") -> Column:
    """Text comparison of the raw call time with the period bounds (NULL time: NULL)."""
    lo, hi = period_bounds(start, end)
    t = F.col(time_col)
    return (t >= F.lit(lo)) & (t < F.lit(hi))


def filter_period(cdr: DataFrame, start: int, end: int) -> DataFrame:
    """Raw call legs whose text call time lies in ``[start, end)``; NULL times drop."""
    return cdr.where(in_period(start, end))


def split_call_time(cdr: DataFrame) -> DataFrame:
    """Characters 1-8 of the call time become the date, 9-12 the ``HHmm`` time of day.

    Either is NULL where those characters do not read as an integer.
    """
    t = F.col("CALL_TIME")
    return cdr.withColumns({
        "call_date_yyyymmdd": F.substring(t, 1, 8).try_cast("int"),
        "call_time_hhmm": F.substring(t, 9, 4).try_cast("int"),
        "call_duration": F.col("DURATION"),
    })


def resolve_parties(cdr: DataFrame) -> DataFrame:
    """Subscriber is ANUMBER for outgoing legs, else OTHER_NUMBER; the other party is
    ANUMBER for incoming legs, else OTHER_NUMBER. An unknown or NULL key makes both
    parties OTHER_NUMBER."""
    key = F.col("CALL_DIRECTION_KEY")
    return cdr.withColumns({
        "subscriber_id": F.when(key == OUTGOING_KEY, F.col("ANUMBER")).otherwise(F.col("OTHER_NUMBER")),
        "other_id": F.when(key == INCOMING_KEY, F.col("ANUMBER")).otherwise(F.col("OTHER_NUMBER")),
    })


def label_direction(cdr: DataFrame) -> DataFrame:
    """``Incoming`` for key 1, otherwise ``Outgoing`` (unknown and NULL keys included)."""
    key = F.col("CALL_DIRECTION_KEY")
    return cdr.withColumn("call_direction",
                          F.when(key == INCOMING_KEY, F.lit("Incoming")).otherwise(F.lit("Outgoing")))


def resolve_calls(cdr: DataFrame, start: int, end: int) -> DataFrame:
    """In-period raw legs resolved to parties, direction, date and time of day."""
    out = label_direction(resolve_parties(split_call_time(filter_period(cdr, start, end))))
    return out.select(*[c if c != "cell_id" else F.col("CELL_ID").alias("cell_id")
                        for c in RESOLVED_COLUMNS])


def distinct_cells(cells: DataFrame) -> DataFrame:
    """The cell lookup with repeated rows counted once."""
    return cells.select("cellid", "tower_id").distinct()


def attach_tower(resolved: DataFrame, cells: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Place each call at the tower of its cell; calls on unknown cells drop.

    Cell ids match exactly (case and spaces count). The lookup is a dimension table
    and is broadcast after a size check.
    """
    lookup = broadcast_if_small(distinct_cells(cells))
    joined = resolved.join(lookup, resolved["cell_id"] == lookup["cellid"], "inner")
    return joined.select(*columns)


def clean_calls(cdr: DataFrame, cells: DataFrame, start: int, end: int) -> DataFrame:
    """Raw call legs of one period as clean calls seen from the subscriber's side.

    One row per kept raw row: repeated raw rows stay repeated and ids are kept exactly
    as delivered.
    """
    return attach_tower(resolve_calls(cdr, start, end), cells)


def clean_calls_by_period(cdr: DataFrame, cells: DataFrame, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """:func:`clean_calls` of several periods from one pass over the raw legs.

    ``period_start`` leads each row; a call in two overlapping periods comes once for each.
    """
    start, end = min(s for s, _ in periods), max(e for _, e in periods)
    inside = F.array(*[F.when(in_period(s, e), F.lit(s)) for s, e in periods])
    keyed = filter_period(cdr, start, end).withColumn("period_start", F.explode(F.array_compact(inside)))
    resolved = label_direction(resolve_parties(split_call_time(keyed))).withColumnRenamed("CELL_ID", "cell_id")
    return attach_tower(resolved, cells, ["period_start", *CLEAN_COLUMNS])


def reject_reasons(cdr: DataFrame, cells: DataFrame, start: int, end: int) -> DataFrame:
    """The raw legs that :func:`clean_calls` discards, with the reason.

    ``out_of_period`` for a NULL or out-of-period call time, otherwise
    ``unknown_cell`` for a NULL cell or one missing from the lookup. Rejected rows plus
    clean calls add up to the raw row count.
    """
    known = broadcast_if_small(distinct_cells(cells).select(F.col("cellid").alias("_known_cell")).distinct())
    joined = cdr.join(known, cdr["CELL_ID"] == known["_known_cell"], "left")
    reason = (F.when(~F.coalesce(in_period(start, end), F.lit(False)), F.lit("out_of_period"))
              .when(F.col("_known_cell").isNull(), F.lit("unknown_cell")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*RAW_COLUMNS, "reason"))


def pack_parties(calls: DataFrame) -> DataFrame:
    """Clean calls with both parties' ids packed, so that roll-ups by party shuffle less."""
    return calls.withColumns({c: packed_id(c) for c in ("subscriber_id", "other_id")})


def pack_subscriber(features: DataFrame) -> DataFrame:
    """Rows per subscriber with the id packed, so that joins by subscriber shuffle less."""
    return features.withColumn("subscriber_id", packed_id("subscriber_id"))


def unpack_subscriber(features: DataFrame) -> DataFrame:
    """Rows per subscriber, computed from packed ids, with the id as delivered."""
    return features.withColumn("subscriber_id", unpacked_id("subscriber_id"))


def night_calls(calls: DataFrame) -> DataFrame:
    """Clean calls made from 21:00 through 04:59."""
    return calls.where(is_night("call_time_hhmm"))


def distinct_locations(towers: DataFrame) -> DataFrame:
    """Tower locations with repeated rows counted once."""
    return towers.select("location_id", "latitude", "longitude").distinct()


def attach_location(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Add tower coordinates; calls at towers without a location keep NULL coordinates."""
    loc = broadcast_if_small(distinct_locations(towers))
    joined = calls.join(loc, calls["tower_id"] == loc["location_id"], "left")
    return joined.select(*calls.columns, "latitude", "longitude")


def subscribers(calls: DataFrame) -> DataFrame:
    """Distinct non-NULL subscriber ids, compared exactly."""
    return calls.select("subscriber_id").where(F.col("subscriber_id").isNotNull()).distinct()


def quality_report(cdr: DataFrame, cells: DataFrame, start: int, end: int) -> DataFrame:
    """Data quality of one delivery: one row per outcome (``kept``, ``out_of_period``,
    ``unknown_cell``) with its row count, share of all raw rows and counts of rows with
    a malformed call time, a NULL party, a zero or a negative duration.

    One pass over the raw rows with a broadcast of the known cells.
    """
    known = broadcast_if_small(distinct_cells(cells).select(F.col("cellid").alias("_known_cell")).distinct())
    joined = cdr.join(known, cdr["CELL_ID"] == known["_known_cell"], "left")
    outcome = (F.when(~F.coalesce(in_period(start, end), F.lit(False)), F.lit("out_of_period"))
               .when(F.col("_known_cell").isNull(), F.lit("unknown_cell"))
               .otherwise(F.lit("kept")))
    one = F.lit(1).cast("bigint")
    malformed = ~F.coalesce(F.col("CALL_TIME").rlike("^[0-9]{14}$"), F.lit(False))
    party_null = F.col("ANUMBER").isNull() | F.col("OTHER_NUMBER").isNull()
    counts = joined.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.when(malformed, one)), F.lit(0).cast("bigint")).alias("malformed_time_rows"),
        F.coalesce(F.sum(F.when(party_null, one)), F.lit(0).cast("bigint")).alias("null_party_rows"),
        F.coalesce(F.sum(F.when(F.col("DURATION") == 0, one)), F.lit(0).cast("bigint")).alias("zero_duration_rows"),
        F.coalesce(F.sum(F.when(F.col("DURATION") < 0, one)), F.lit(0).cast("bigint")).alias("negative_duration_rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("outcome", "rows", (F.col("rows") / total).alias("share"), "malformed_time_rows",
                         "null_party_rows", "zero_duration_rows", "negative_duration_rows")
