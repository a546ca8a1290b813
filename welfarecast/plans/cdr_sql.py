"""Reference SQL (DuckDB dialect) for the CDR chain, used to test the Spark queries.

Each constant states one query's result directly over the raw tables, registered as
views under their table names. The statements are deliberately naive: per-call
centroids, entropies summed from explicit shares, ``count(DISTINCT ...)``. They share
nothing with the roll-up plans of the Spark operators, so agreement is evidence.
"""

from __future__ import annotations

_CLEAN_TEMPLATE = """
cells AS (SELECT DISTINCT cellid, tower_id FROM cell_lookup),
inper_{tag} AS (
  SELECT * FROM cdr_calls
  WHERE CALL_TIME >= '{start}000000' AND CALL_TIME < '{end}000000'),
resolved_{tag} AS (
  SELECT CASE WHEN CALL_DIRECTION_KEY = 2 THEN ANUMBER ELSE OTHER_NUMBER END AS subscriber_id,
         CASE WHEN CALL_DIRECTION_KEY = 1 THEN ANUMBER ELSE OTHER_NUMBER END AS other_id,
         CELL_ID AS cell_id,
         CASE WHEN CALL_DIRECTION_KEY = 1 THEN 'Incoming' ELSE 'Outgoing' END AS call_direction,
         TRY_CAST(substr(CALL_TIME, 9, 4) AS INTEGER) AS call_time_hhmm,
         TRY_CAST(substr(CALL_TIME, 1, 8) AS INTEGER) AS call_date_yyyymmdd,
         DURATION AS call_duration
  FROM inper_{tag}),
clean_{tag} AS (
  SELECT r.subscriber_id, r.other_id, c.tower_id, r.call_direction, r.call_time_hhmm,
         r.call_date_yyyymmdd, r.call_duration
  FROM resolved_{tag} r JOIN cells c ON r.cell_id = c.cellid),
calls_{tag} AS (SELECT * FROM clean_{tag} WHERE subscriber_id IS NOT NULL)"""

_FEATURES_TEMPLATE = """
loc AS (SELECT DISTINCT location_id, latitude, longitude FROM tower_locations),
located_{tag} AS (
  SELECT k.*, l.latitude, l.longitude FROM calls_{tag} k LEFT JOIN loc l ON k.tower_id = l.location_id),
centre_{tag} AS (
  SELECT subscriber_id, avg(latitude) AS center_latitude, avg(longitude) AS center_longitude
  FROM located_{tag} GROUP BY subscriber_id),
dist_{tag} AS (
  SELECT l.subscriber_id, l.tower_id,
         2 * 6378.137 * asin(CASE WHEN sqrt(h) > 1 THEN 1 ELSE sqrt(h) END) AS distance_km
  FROM (SELECT l.subscriber_id, l.tower_id,
               pow(sin(radians(c.center_latitude - l.latitude) / 2), 2)
               + cos(radians(l.latitude)) * cos(radians(c.center_latitude))
                 * pow(sin(radians(c.center_longitude - l.longitude) / 2), 2) AS h
        FROM located_{tag} l JOIN centre_{tag} c ON l.subscriber_id = c.subscriber_id) l),
usage_{tag} AS (
  SELECT subscriber_id,
         count(*) AS call_count,
         avg(call_duration) AS avg_call_duration,
         CAST(sum(CASE WHEN call_time_hhmm >= 2100 OR call_time_hhmm < 500 THEN 1 END) AS BIGINT)
           AS nighttime_call_count,
         avg(CASE WHEN call_time_hhmm >= 2100 OR call_time_hhmm < 500 THEN call_duration END)
           AS avg_nighttime_call_duration,
         CAST(sum(CASE WHEN call_direction = 'Incoming' THEN 1 END) AS BIGINT) AS incoming_call_count,
         avg(CASE WHEN call_direction = 'Incoming' THEN call_duration END) AS avg_incoming_call_duration
  FROM calls_{tag} GROUP BY subscriber_id),
night_days_{tag} AS (
  SELECT subscriber_id, tower_id, count(DISTINCT call_date_yyyymmdd) AS home_days
  FROM calls_{tag} WHERE call_time_hhmm >= 2100 OR call_time_hhmm < 500
  GROUP BY subscriber_id, tower_id),
home_{tag} AS (
  SELECT subscriber_id, tower_id AS home_tower_id, home_days FROM (
    SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY home_days DESC, tower_id ASC) AS rn
    FROM night_days_{tag}) WHERE rn = 1),
tower_keys_{tag} AS (
  SELECT subscriber_id, tower_id AS k, CAST(sum(call_duration) AS BIGINT) AS d
  FROM calls_{tag} GROUP BY subscriber_id, tower_id),
contact_keys_{tag} AS (
  SELECT subscriber_id, other_id AS k, CAST(sum(call_duration) AS BIGINT) AS d, count(*) AS n
  FROM calls_{tag} GROUP BY subscriber_id, other_id),
tower_entropy_{tag} AS ({tower_entropy}),
contact_entropy_{tag} AS ({contact_entropy}),
mobility_{tag} AS (
  SELECT s.subscriber_id, h.home_tower_id,
         (SELECT sqrt(sum(d.distance_km * d.distance_km) / count(d.distance_km)) FROM dist_{tag} d
          WHERE d.subscriber_id = s.subscriber_id AND d.distance_km IS NOT NULL) AS radius_of_gyration,
         (SELECT count(DISTINCT tower_id) FROM calls_{tag} c WHERE c.subscriber_id = s.subscriber_id)
           AS unique_tower_count,
         e.entropy AS spatial_entropy
  FROM (SELECT DISTINCT subscriber_id FROM calls_{tag}) s
  LEFT JOIN home_{tag} h ON s.subscriber_id = h.subscriber_id
  LEFT JOIN tower_entropy_{tag} e ON s.subscriber_id = e.subscriber_id),
social_{tag} AS (
  SELECT s.subscriber_id,
         (SELECT avg(n) FROM contact_keys_{tag} c WHERE c.subscriber_id = s.subscriber_id)
           AS avg_call_count_per_contact,
         (SELECT avg(d) FROM contact_keys_{tag} c WHERE c.subscriber_id = s.subscriber_id)
           AS avg_call_duration_per_contact,
         (SELECT count(DISTINCT other_id) FROM calls_{tag} c WHERE c.subscriber_id = s.subscriber_id)
           AS contact_count,
         e.entropy AS social_entropy
  FROM (SELECT DISTINCT subscriber_id FROM calls_{tag}) s
  LEFT JOIN contact_entropy_{tag} e ON s.subscriber_id = e.subscriber_id),
subscriber_features_{tag} AS (
  SELECT u.subscriber_id, m.home_tower_id,
         u.call_count, coalesce(u.avg_call_duration, 0) AS avg_call_duration,
         coalesce(u.nighttime_call_count, 0) AS nighttime_call_count,
         coalesce(u.avg_nighttime_call_duration, 0) AS avg_nighttime_call_duration,
         coalesce(u.incoming_call_count, 0) AS incoming_call_count,
         coalesce(u.avg_incoming_call_duration, 0) AS avg_incoming_call_duration,
         coalesce(m.radius_of_gyration, 0) AS radius_of_gyration,
         coalesce(m.unique_tower_count, 0) AS unique_tower_count,
         coalesce(m.spatial_entropy, 0) AS spatial_entropy,
         coalesce(s.avg_call_count_per_contact, 0) AS avg_call_count_per_contact,
         coalesce(s.avg_call_duration_per_contact, 0) AS avg_call_duration_per_contact,
         coalesce(s.contact_count, 0) AS contact_count,
         coalesce(s.social_entropy, 0) AS social_entropy
  FROM usage_{tag} u
  LEFT JOIN mobility_{tag} m ON u.subscriber_id = m.subscriber_id
  LEFT JOIN social_{tag} s ON u.subscriber_id = s.subscriber_id),
tower_features_{tag} AS (
  SELECT home_tower_id,
         avg(call_count) AS call_count, avg(avg_call_duration) AS avg_call_duration,
         avg(nighttime_call_count) AS nighttime_call_count,
         avg(avg_nighttime_call_duration) AS avg_nighttime_call_duration,
         avg(incoming_call_count) AS incoming_call_count,
         avg(avg_incoming_call_duration) AS avg_incoming_call_duration,
         avg(radius_of_gyration) AS radius_of_gyration, avg(unique_tower_count) AS unique_tower_count,
         avg(spatial_entropy) AS spatial_entropy,
         avg(avg_call_count_per_contact) AS avg_call_count_per_contact,
         avg(avg_call_duration_per_contact) AS avg_call_duration_per_contact,
         avg(contact_count) AS contact_count, avg(social_entropy) AS social_entropy
  FROM subscriber_features_{tag} WHERE home_tower_id IS NOT NULL GROUP BY home_tower_id)"""

# Normalised entropy straight from its definition: explicit shares p = d / D, the sum
# of -p ln p over p > 0, divided by ln of the number of non-NULL keys.
_ENTROPY_TEMPLATE = """
  SELECT t.subscriber_id,
         CASE WHEN t.n_keys > 1 AND t.total IS NOT NULL AND t.total <> 0 THEN
           -sum(CASE WHEN CAST(k.d AS DOUBLE) / t.total > 0
                     THEN (CAST(k.d AS DOUBLE) / t.total) * ln(CAST(k.d AS DOUBLE) / t.total) END)
           / ln(t.n_keys) END AS entropy
  FROM (SELECT subscriber_id, sum(d) AS total, count(k) AS n_keys FROM {keys} GROUP BY subscriber_id) t
  JOIN {keys} k ON k.subscriber_id = t.subscriber_id
  GROUP BY t.subscriber_id, t.n_keys, t.total"""

_FEATURE_NAMES = ("call_count, avg_call_duration, nighttime_call_count, avg_nighttime_call_duration, "
                  "incoming_call_count, avg_incoming_call_duration, radius_of_gyration, unique_tower_count, "
                  "spatial_entropy, avg_call_count_per_contact, avg_call_duration_per_contact, "
                  "contact_count, social_entropy")


def _ctes(tag: str, start: int, end: int, features: bool = True) -> str:
    text = _CLEAN_TEMPLATE.format(tag=tag, start=start, end=end)
    if features:
        text += "," + _FEATURES_TEMPLATE.format(
            tag=tag,
            tower_entropy=_ENTROPY_TEMPLATE.format(keys=f"tower_keys_{tag}"),
            contact_entropy=_ENTROPY_TEMPLATE.format(keys=f"contact_keys_{tag}"))
    return text


_P = _ctes("p", 20130101, 20130301)
_P_CLEAN = _ctes("p", 20130101, 20130301, features=False)

PERIOD_FILTER_SQL = """
SELECT * FROM cdr_calls WHERE CALL_TIME >= '20130101000000' AND CALL_TIME < '20130301000000'"""

RESOLVED_CALLS_SQL = f"WITH {_P_CLEAN} SELECT * FROM resolved_p"

CLEAN_CALLS_SQL = f"WITH {_P_CLEAN} SELECT * FROM clean_p"

CDR_REJECTS_SQL = """
SELECT r.*, CASE WHEN CALL_TIME IS NULL OR CALL_TIME < '20130101000000' OR CALL_TIME >= '20130301000000'
                 THEN 'out_of_period' ELSE 'unknown_cell' END AS reason
FROM cdr_calls r
WHERE CALL_TIME IS NULL OR CALL_TIME < '20130101000000' OR CALL_TIME >= '20130301000000'
   OR CELL_ID IS NULL OR CELL_ID NOT IN (SELECT cellid FROM cell_lookup)"""

NIGHT_CALLS_SQL = f"""WITH {_P_CLEAN}
SELECT * FROM clean_p WHERE call_time_hhmm >= 2100 OR call_time_hhmm < 500"""

LOCATED_CALLS_SQL = f"""WITH {_P_CLEAN},
loc AS (SELECT DISTINCT location_id, latitude, longitude FROM tower_locations)
SELECT k.*, l.latitude, l.longitude FROM clean_p k LEFT JOIN loc l ON k.tower_id = l.location_id"""

SUBSCRIBERS_SQL = f"WITH {_P_CLEAN} SELECT DISTINCT subscriber_id FROM calls_p"

SUBSCRIBER_CENTROID_SQL = f"WITH {_P} SELECT * FROM centre_p"

CALL_DISTANCES_SQL = f"WITH {_P} SELECT * FROM dist_p"

CALL_VOLUME_SQL = f"WITH {_P} SELECT subscriber_id, call_count, avg_call_duration FROM usage_p"

NIGHT_USAGE_SQL = f"""WITH {_P}
SELECT subscriber_id, nighttime_call_count, avg_nighttime_call_duration FROM usage_p"""

INCOMING_USAGE_SQL = f"""WITH {_P}
SELECT subscriber_id, incoming_call_count, avg_incoming_call_duration FROM usage_p"""

USAGE_FEATURES_SQL = f"WITH {_P} SELECT * FROM usage_p"

UNIQUE_TOWERS_SQL = f"WITH {_P} SELECT subscriber_id, unique_tower_count FROM mobility_p"

RADIUS_OF_GYRATION_SQL = f"WITH {_P} SELECT subscriber_id, radius_of_gyration FROM mobility_p"

SPATIAL_ENTROPY_SQL = f"WITH {_P} SELECT subscriber_id, spatial_entropy FROM mobility_p"

HOME_TOWER_SQL = f"WITH {_P} SELECT * FROM home_p"

MOBILITY_FEATURES_SQL = f"WITH {_P} SELECT * FROM mobility_p"

TOWER_DURATION_SHARES_SQL = f"""WITH {_P}
SELECT k.subscriber_id, k.k AS tower_id, k.d AS tower_call_duration, t.total AS total_call_duration,
       CASE WHEN t.total IS NULL OR t.total = 0 OR k.d IS NULL THEN NULL
            ELSE CAST(k.d AS DOUBLE) / t.total END AS share
FROM tower_keys_p k
JOIN (SELECT subscriber_id, CAST(sum(d) AS BIGINT) AS total FROM tower_keys_p GROUP BY 1) t
  ON k.subscriber_id = t.subscriber_id"""

PER_CONTACT_USAGE_SQL = f"""WITH {_P}
SELECT subscriber_id, avg_call_count_per_contact, avg_call_duration_per_contact FROM social_p"""

CONTACT_COUNT_SQL = f"WITH {_P} SELECT subscriber_id, contact_count FROM social_p"

SOCIAL_ENTROPY_SQL = f"WITH {_P} SELECT subscriber_id, social_entropy FROM social_p"

CONTACT_DURATION_SHARES_SQL = f"""WITH {_P}
SELECT k.subscriber_id, k.k AS other_id, k.d AS contact_call_duration, t.total AS total_call_duration,
       CASE WHEN t.total IS NULL OR t.total = 0 OR k.d IS NULL THEN NULL
            ELSE CAST(k.d AS DOUBLE) / t.total END AS share
FROM contact_keys_p k
JOIN (SELECT subscriber_id, CAST(sum(d) AS BIGINT) AS total FROM contact_keys_p GROUP BY 1) t
  ON k.subscriber_id = t.subscriber_id"""

SOCIAL_FEATURES_SQL = f"WITH {_P} SELECT * FROM social_p"

SUBSCRIBER_FEATURES_SQL = f"WITH {_P} SELECT * FROM subscriber_features_p"

TOWER_FEATURES_SQL = f"WITH {_P} SELECT * FROM tower_features_p"

TOWER_HOME_COUNTS_SQL = f"""WITH {_P}
SELECT home_tower_id, count(*) AS subscriber_count FROM home_p GROUP BY home_tower_id"""

OVERLAY_WEIGHTS_SQL = """
SELECT i.gnd_id, i.tower_id, i.intersection_area, a.gnd_area,
       CASE WHEN a.gnd_area IS NULL OR a.gnd_area = 0 THEN NULL
            ELSE i.intersection_area / a.gnd_area END AS weight
FROM gnd_intersections i LEFT JOIN gnd_areas a ON i.gnd_id = a.gnd_id"""

REGION_OVERLAY_COVERAGE_SQL = f"""
WITH w AS ({OVERLAY_WEIGHTS_SQL})
SELECT gnd_id, count(*) AS tower_count,
       CASE WHEN count(weight) = count(*) THEN sum(weight) END AS coverage
FROM w WHERE gnd_id <> 0 GROUP BY gnd_id"""


def _region_sum(c: str) -> str:
    return f"CASE WHEN count(t.{c} * w.weight) = count(*) THEN sum(t.{c} * w.weight) END AS {c}"


REGION_FEATURES_SQL = f"""WITH {_P},
w AS ({OVERLAY_WEIGHTS_SQL})
SELECT w.gnd_id, {", ".join(_region_sum(c.strip()) for c in _FEATURE_NAMES.split(","))}
FROM w LEFT JOIN tower_features_p t ON w.tower_id = t.home_tower_id
WHERE w.gnd_id <> 0 GROUP BY w.gnd_id"""

CDR_TO_TOWER_FEATURES_SQL = TOWER_FEATURES_SQL

CDR_TO_REGION_FEATURES_SQL = REGION_FEATURES_SQL

_BY_MONTH = f"""{_ctes("jan", 20130101, 20130201)},
{_ctes("feb", 20130201, 20130301).replace("cells AS (SELECT DISTINCT cellid, tower_id FROM cell_lookup),", "", 1)
                                  .replace("loc AS (SELECT DISTINCT location_id, latitude, longitude FROM tower_locations),", "", 1)}"""

MONTHLY_TOWER_FEATURES_SQL = f"""WITH {_BY_MONTH}
SELECT 20130101 AS period_start, * FROM tower_features_jan
UNION ALL
SELECT 20130201 AS period_start, * FROM tower_features_feb"""

CDR_QUALITY_REPORT_SQL = """
WITH labelled AS (
  SELECT r.*,
         CASE WHEN CALL_TIME IS NULL OR CALL_TIME < '20130101000000' OR CALL_TIME >= '20130301000000'
                THEN 'out_of_period'
              WHEN CELL_ID IS NULL OR CELL_ID NOT IN (SELECT cellid FROM cell_lookup) THEN 'unknown_cell'
              ELSE 'kept' END AS outcome
  FROM cdr_calls r)
SELECT outcome, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (WHERE CALL_TIME IS NULL OR NOT regexp_full_match(CALL_TIME, '[0-9]{14}'))
         AS malformed_time_rows,
       count(*) FILTER (WHERE ANUMBER IS NULL OR OTHER_NUMBER IS NULL) AS null_party_rows,
       count(*) FILTER (WHERE DURATION = 0) AS zero_duration_rows,
       count(*) FILTER (WHERE DURATION < 0) AS negative_duration_rows
FROM labelled GROUP BY outcome"""

SUBSCRIBER_ACTIVE_DAYS_SQL = f"""WITH {_P_CLEAN}
SELECT subscriber_id,
       count(DISTINCT call_date_yyyymmdd) AS active_days,
       count(DISTINCT CASE WHEN call_time_hhmm >= 2100 OR call_time_hhmm < 500 THEN call_date_yyyymmdd END)
         AS night_days,
       min(call_date_yyyymmdd) AS first_date, max(call_date_yyyymmdd) AS last_date
FROM calls_p GROUP BY subscriber_id"""


TOWER_FEATURES_WEIGHTED_SQL = f"""WITH {_P}
SELECT home_tower_id, count(*) AS subscriber_count, CAST(sum(call_count) AS BIGINT) AS call_total,
       {", ".join(f"sum(CAST({c} AS DOUBLE) * call_count) / sum(call_count) AS {c}" for c in _FEATURE_NAMES.replace(" ", "").split(","))}
FROM subscriber_features_p WHERE home_tower_id IS NOT NULL GROUP BY home_tower_id"""

HOME_TOWER_TIES_SQL = f"""WITH {_P}
SELECT a.home_tower_id AS tower_id, b.home_tower_id AS other_tower_id, count(*) AS call_count,
       count(DISTINCT (k.subscriber_id, k.other_id)) AS contact_pairs
FROM clean_p k JOIN home_p a ON k.subscriber_id = a.subscriber_id JOIN home_p b ON k.other_id = b.subscriber_id
GROUP BY 1, 2"""

HOME_TOWER_MOVES_SQL = f"""WITH {_BY_MONTH},
moves AS (
  SELECT j.home_tower_id AS from_tower_id, f.home_tower_id AS to_tower_id, count(*) AS subscriber_count
  FROM home_jan j JOIN home_feb f ON j.subscriber_id = f.subscriber_id GROUP BY 1, 2)
SELECT *, subscriber_count / (SELECT sum(subscriber_count) FROM moves o WHERE o.from_tower_id = m.from_tower_id) AS share
FROM moves m"""

TOWER_TRIPS_SQL = f"""WITH {_P},
stops AS (
  SELECT subscriber_id, call_date_yyyymmdd AS day, call_time_hhmm AS minute, min(tower_id) AS tower
  FROM calls_p WHERE call_date_yyyymmdd IS NOT NULL AND call_time_hhmm IS NOT NULL GROUP BY 1, 2, 3),
trips AS (
  SELECT a.tower AS from_tower_id, b.tower AS to_tower_id, a.subscriber_id
  FROM stops a ASOF JOIN stops b ON a.subscriber_id = b.subscriber_id AND a.day = b.day AND a.minute < b.minute
  WHERE a.tower <> b.tower)
SELECT from_tower_id, to_tower_id, count(*) AS trip_count, count(DISTINCT subscriber_id) AS subscriber_count,
       2 * 6378.137 * asin(sqrt(any_value(
         pow(sin(radians(t.latitude - f.latitude) / 2), 2) + cos(radians(f.latitude)) * cos(radians(t.latitude))
         * pow(sin(radians(t.longitude - f.longitude) / 2), 2)))) AS distance_km
FROM trips LEFT JOIN loc f ON from_tower_id = f.location_id LEFT JOIN loc t ON to_tower_id = t.location_id
GROUP BY 1, 2"""

REGION_REPRESENTATION_SQL = f"""WITH {_P},
homes AS (SELECT home_tower_id, count(*) AS n FROM home_p GROUP BY 1),
land AS (SELECT * FROM gnd_intersections WHERE gnd_id <> 0),
areas AS (SELECT tower_id, sum(intersection_area) AS area FROM land GROUP BY 1 HAVING sum(intersection_area) <> 0),
ids AS (SELECT gnd_id FROM land UNION SELECT gnd_id FROM census_counts WHERE gnd_id <> 0),
placed AS (
  SELECT ids.gnd_id, coalesce((
    SELECT sum(h.n * l.intersection_area / a.area) FROM land l JOIN areas a ON a.tower_id = l.tower_id
    JOIN homes h ON h.home_tower_id = l.tower_id WHERE l.gnd_id = ids.gnd_id), 0.0) AS subscribers
  FROM ids),
counted AS (
  SELECT p.*, c.gen_total AS persons, p.subscribers / nullif(c.gen_total, 0) AS penetration
  FROM placed p LEFT JOIN census_counts c ON c.gnd_id = p.gnd_id)
SELECT *, penetration / (SELECT nullif(sum(subscribers), 0) / sum(persons) FROM counted WHERE penetration IS NOT NULL) AS representation
FROM counted"""
