"""Flows between towers: moves of homes from one period to the next, social ties and daily trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welfarecast.functions.expressions import all_not_null, haversine_km
from welfarecast.operators.calls import distinct_locations, night_calls, pack_parties
from welfarecast.operators.joins import broadcast_if_small, frequent_keys, salted_join
from welfarecast.operators.mobility import home_tower, tower_rollup


def home_tower_moves(calls: DataFrame, before: int, after: int) -> DataFrame:
    """How many subscribers moved home between two periods, by pair of towers.

    ``calls`` are clean calls of both periods with their ``period_start``; the homes of both
    come from one roll-up. Subscribers with a home in only one period are left out; those
    who stayed count under two equal ids. ``share`` is the part of all from the same tower.
    """
    keys = ("period_start", "subscriber_id")
    homes = home_tower(tower_rollup(calls, keys), keys)

    def home_in(period: int):
        return F.max(F.when(F.col("period_start") == period, F.col("home_tower_id")))

    moves = (homes.groupBy("subscriber_id").agg(home_in(before).alias("from_tower_id"), home_in(after).alias("to_tower_id"))
             .where("from_tower_id is not null and to_tower_id is not null")
             .groupBy("from_tower_id", "to_tower_id").agg(F.count(F.lit(1)).alias("subscriber_count")))
    leaving = F.sum("subscriber_count").over(Window.partitionBy("from_tower_id"))
    return moves.withColumn("share", F.col("subscriber_count") / leaving)


def home_tower_ties(calls: DataFrame) -> DataFrame:
    """How much the residents of one tower's area call with those of another.

    Calls are rolled up to pairs of parties before both ends are placed at their homes, so a
    bulk caller brings a row for each contact, not for each call; the joins split parties
    with very many contacts. Calls with a party that has no home are left out.
    """
    calls = pack_parties(calls)
    homes = home_tower(tower_rollup(night_calls(calls))).select("subscriber_id", "home_tower_id").checkpoint(eager=True)
    contact_pairs = (calls.where("subscriber_id is not null and other_id is not null").groupBy("subscriber_id", "other_id")
                     .agg(F.count(F.lit(1)).alias("calls")).checkpoint(eager=True))
    pairs = contact_pairs
    for party, tower in (("subscriber_id", "tower_id"), ("other_id", "other_tower_id")):
        # Counted before any join, so that the first join runs once.
        pairs = salted_join(pairs, homes.toDF(party, tower), [party], "inner", frequent_keys(contact_pairs, party))
    return pairs.groupBy("tower_id", "other_tower_id").agg(
        F.sum("calls").alias("call_count"), F.count(F.lit(1)).alias("contact_pairs"))


def tower_trips(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Trips that successive calls of a day reveal, by pair of towers.

    A subscriber's calls of one minute make a stop, at the smallest tower id; two stops in
    a row at different towers make a trip. Calls without subscriber, date or time are left
    out. The window sees at most one row for each minute of a subscriber's day, however many
    calls they make. ``distance_km`` is NULL where a tower has no known location.
    """
    day = ["subscriber_id", "call_date_yyyymmdd"]
    minute = [*day, "call_time_hhmm"]
    stops = calls.where(all_not_null(minute)).groupBy(*minute).agg(F.min("tower_id").alias("from_tower_id"))
    following = F.lead("from_tower_id").over(Window.partitionBy(*day).orderBy("call_time_hhmm"))
    pair = ["from_tower_id", "to_tower_id"]
    trips = (stops.withColumn("to_tower_id", following).where("from_tower_id <> to_tower_id")
             .groupBy(*pair, "subscriber_id").agg(F.count(F.lit(1)).alias("trips"))
             .groupBy(*pair).agg(F.sum("trips").alias("trip_count"), F.count(F.lit(1)).alias("subscriber_count")))
    places = broadcast_if_small(distinct_locations(towers))
    for end in ("from", "to"):
        trips = trips.join(places.toDF(f"{end}_tower_id", f"{end}_latitude", f"{end}_longitude"), f"{end}_tower_id", "left")
    distance = haversine_km("from_latitude", "from_longitude", "to_latitude", "to_longitude")
    return trips.select(*pair, "trip_count", "subscriber_count", distance.alias("distance_km"))
