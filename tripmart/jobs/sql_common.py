"""Shared pieces of the DuckDB SQL that states what jobs return.

Each job with such SQL keeps it beside its code as ``<JOB>_SQL``; the
statements read the input tables registered as views under their names
(``trip_records``, ``prior_trips``, ``prior_times``, ``prior_stations``,
``prior_riders``, ``prior_bikes``). They are written independently of the
Spark plans: plain SQL with window functions where an order matters.
"""

from __future__ import annotations


def trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def parse_time(col: str) -> str:
    """The accepted time forms as a DuckDB expression; anything else is NULL."""
    t = trim_sql(col)
    return (
        f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$') "
        f"THEN try_cast({t} AS TIMESTAMP) "
        f"WHEN regexp_matches({t}, '^\\d{{2}}\\.\\d{{2}}\\.\\d{{4}} \\d{{2}}:\\d{{2}}$') "
        f"THEN try_strptime({t}, '%d.%m.%Y %H:%M') "
        f"WHEN regexp_matches({t}, '^\\d{{2}}\\.\\d{{2}}\\.\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
        f"THEN try_strptime({t}, '%d.%m.%Y %H:%M:%S') END)"
    )


def calendar_parts_sql(ts: str) -> str:
    return (
        f"CAST(day({ts}) AS INT) AS day, CAST(weekofyear({ts}) AS INT) AS iso_week, "
        f"CAST(month({ts}) AS INT) AS month, CAST(year({ts}) AS INT) AS year, "
        f"CAST(hour({ts}) AS INT) AS hour, CAST(minute({ts}) AS INT) AS minute, "
        f"CAST(floor(second({ts})) AS INT) AS second"
    )


STARTED, ENDED = parse_time("started_at"), parse_time("ended_at")

# Staged rows with parsed times and lower-cased types.
PREPARED_TRIPS = f"""SELECT *, {STARTED} AS start_ts, {ENDED} AS end_ts,
       lower(member_casual) AS rider_type, lower(rideable_type) AS bike_type
FROM trip_records"""

# Complete start and end sightings, starts first (role_order 0).
COMPLETE_SIGHTINGS = f"""SELECT 0 AS role_order, 'start' AS role, ride_id, received_at, start_ts,
       start_station_id AS station_code, start_station_name AS station_name,
       start_lat AS latitude, start_lng AS longitude
FROM ({PREPARED_TRIPS}) p
WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
UNION ALL
SELECT 1, 'end', ride_id, received_at, start_ts, end_station_id, end_station_name, end_lat, end_lng
FROM ({PREPARED_TRIPS}) p
WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL"""

# First complete sighting per code.
FIRST_SIGHTINGS = f"""SELECT station_code, station_name, longitude, latitude FROM (
  SELECT *, row_number() OVER (PARTITION BY station_code
      ORDER BY role_order, start_ts NULLS LAST, ride_id, station_name, latitude, longitude) AS rn
  FROM ({COMPLETE_SIGHTINGS}) s) WHERE rn = 1"""

DISTINCT_INSTANTS = f"""SELECT DISTINCT ts FROM (SELECT start_ts AS ts FROM ({PREPARED_TRIPS}) a UNION ALL SELECT end_ts FROM ({PREPARED_TRIPS}) b)"""

FRESH_STATIONS = f"SELECT row_number() OVER (ORDER BY station_code) AS station_key, * FROM ({FIRST_SIGHTINGS}) f"
FRESH_TIMES = f"SELECT row_number() OVER (ORDER BY ts NULLS LAST) AS time_key, ts FROM ({DISTINCT_INSTANTS}) i"
FRESH_RIDERS = f"SELECT row_number() OVER (ORDER BY rider_type NULLS LAST) AS rider_key, rider_type FROM (SELECT DISTINCT rider_type FROM ({PREPARED_TRIPS}) p) d"
FRESH_BIKES = f"SELECT row_number() OVER (ORDER BY bike_type NULLS LAST) AS bike_key, bike_type FROM (SELECT DISTINCT bike_type FROM ({PREPARED_TRIPS}) p) d"

# Fact rows of a fresh star with left lookups (NULL matches NULL members, never a station).
LEFT_LOOKUP_FACT = f"""SELECT DISTINCT p.ride_id, ts1.time_key AS start_time_key, ts2.time_key AS end_time_key,
       r.rider_key, s1.station_key AS start_station_key, s2.station_key AS end_station_key, b.bike_key
FROM ({PREPARED_TRIPS}) p
LEFT JOIN ({FRESH_TIMES}) ts1 ON p.start_ts IS NOT DISTINCT FROM ts1.ts
LEFT JOIN ({FRESH_TIMES}) ts2 ON p.end_ts IS NOT DISTINCT FROM ts2.ts
LEFT JOIN ({FRESH_RIDERS}) r ON p.rider_type IS NOT DISTINCT FROM r.rider_type
LEFT JOIN ({FRESH_BIKES}) b ON p.bike_type IS NOT DISTINCT FROM b.bike_type
LEFT JOIN ({FRESH_STATIONS}) s1 ON p.start_station_id = s1.station_code
LEFT JOIN ({FRESH_STATIONS}) s2 ON p.end_station_id = s2.station_code"""

# Business rows of the fresh load: both codes are station codes; ride ids with two rows, and rides that share all values, held back.
FRESH_LOAD_ROWS = f"""WITH c AS (
  SELECT DISTINCT ride_id, start_ts AS started_at, end_ts AS ended_at, rider_type, bike_type,
         start_station_id AS start_station_code, end_station_id AS end_station_code
  FROM ({PREPARED_TRIPS}) p
  WHERE start_station_id IN (SELECT station_code FROM ({FIRST_SIGHTINGS}) f)
    AND end_station_id IN (SELECT station_code FROM ({FIRST_SIGHTINGS}) f))
SELECT * FROM c QUALIFY count(*) OVER (PARTITION BY ride_id) = 1 AND count(*) OVER (
  PARTITION BY started_at, ended_at, rider_type, bike_type, start_station_code, end_station_code) = 1"""


def top10_sql(select: str, keys: tuple[str, str]) -> str:
    a, b = keys
    return f"{select} GROUP BY {a}, {b} ORDER BY trips DESC, {a} ASC NULLS LAST, {b} ASC NULLS LAST LIMIT 10"

_KEYS = "start_time_key, end_time_key, rider_key, start_station_key, end_station_key, bike_key"


def _new_members(table: str, key: str, value: str, source: str) -> str:
    return f"""SELECT (SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY {value} NULLS LAST) AS {key}, {value}
    FROM ({source}) d WHERE NOT EXISTS (SELECT 1 FROM {table} x WHERE x.{value} IS NOT DISTINCT FROM d.{value})"""


def _lowest(table: str, new: str, key: str, value: str) -> str:
    return f"""SELECT {value}, min({key}) AS {key} FROM (SELECT {value}, {key} FROM {table} UNION ALL SELECT {value}, {key} FROM {new}) u GROUP BY {value}"""


def incremental_ctes(rider_col: str = "rider_type", bike_col: str = "bike_type", skip_stored: bool = True) -> str:
    """CTEs of a load onto the stored star: new members, extended lookups, keyed rows, candidates and quarantine.

    ``rider_col`` and ``bike_col`` name the staged values looked up (lower-cased
    by default); members are always the lower-cased values.
    """
    skip = "WHERE ride_id NOT IN (SELECT ride_id FROM prior_trips)" if skip_stored else ""
    return f"""p AS ({PREPARED_TRIPS}),
t_new AS ({_new_members('prior_times', 'time_key', 'ts', DISTINCT_INSTANTS)}),
t_all AS ({_lowest('prior_times', 't_new', 'time_key', 'ts')}),
r_new AS ({_new_members('prior_riders', 'rider_key', 'rider_type', 'SELECT DISTINCT rider_type FROM p')}),
r_all AS ({_lowest('prior_riders', 'r_new', 'rider_key', 'rider_type')}),
b_new AS ({_new_members('prior_bikes', 'bike_key', 'bike_type', 'SELECT DISTINCT bike_type FROM p')}),
b_all AS ({_lowest('prior_bikes', 'b_new', 'bike_key', 'bike_type')}),
s_new AS (SELECT (SELECT coalesce(max(station_key), 0) FROM prior_stations) + row_number() OVER (ORDER BY station_code) AS station_key,
          station_code, station_name, longitude, latitude
          FROM ({FIRST_SIGHTINGS}) f WHERE station_code NOT IN (SELECT station_code FROM prior_stations)),
s_all AS ({_lowest('prior_stations', 's_new', 'station_key', 'station_code')}),
keyed AS (SELECT p.*, t1.time_key AS start_time_key, t2.time_key AS end_time_key, r.rider_key,
                 s1.station_key AS start_station_key, s2.station_key AS end_station_key, b.bike_key
          FROM p JOIN t_all t1 ON p.start_ts IS NOT DISTINCT FROM t1.ts JOIN t_all t2 ON p.end_ts IS NOT DISTINCT FROM t2.ts
          JOIN r_all r ON p.{rider_col} IS NOT DISTINCT FROM r.rider_type JOIN b_all b ON p.{bike_col} IS NOT DISTINCT FROM b.bike_type
          JOIN s_all s1 ON p.start_station_id = s1.station_code JOIN s_all s2 ON p.end_station_id = s2.station_code),
cand AS (SELECT DISTINCT ride_id, {_KEYS} FROM keyed {skip}),
q_ride AS (SELECT ride_id FROM cand GROUP BY ride_id HAVING count(*) > 1),
single AS (SELECT * FROM cand WHERE ride_id NOT IN (SELECT ride_id FROM q_ride)),
q_pk AS (SELECT ride_id FROM single JOIN (SELECT {_KEYS} FROM cand GROUP BY ALL HAVING count(DISTINCT ride_id) > 1) g USING ({_KEYS})
         UNION SELECT ride_id FROM single JOIN (SELECT DISTINCT {_KEYS} FROM prior_trips) pt USING ({_KEYS})),
fact_new AS (SELECT * FROM single WHERE ride_id NOT IN (SELECT ride_id FROM q_pk))"""


def after_load(select: str) -> str:
    """A query over the star after the incremental load: ``fact``, ``times``, ``stations``, ``riders`` and ``bikes``."""
    return f"""WITH {incremental_ctes()},
fact AS (SELECT ride_id, {_KEYS} FROM prior_trips UNION ALL SELECT ride_id, {_KEYS} FROM fact_new),
times AS (SELECT time_key, hour FROM prior_times UNION ALL SELECT time_key, CAST(hour(ts) AS INT) FROM t_new),
stations AS (SELECT station_key, station_name FROM prior_stations UNION ALL SELECT station_key, station_name FROM s_new),
riders AS (SELECT rider_key, rider_type FROM prior_riders UNION ALL SELECT rider_key, rider_type FROM r_new),
bikes AS (SELECT bike_key, bike_type FROM prior_bikes UNION ALL SELECT bike_key, bike_type FROM b_new)
{select}"""


# Staged rows with a missing or unknown station in a fresh load, and the ride ids it quarantines.
FRESH_STATION_CODES = f"SELECT station_code FROM ({FIRST_SIGHTINGS}) f"
FRESH_QUARANTINE = f"""SELECT ride_id FROM (
  SELECT DISTINCT ride_id, start_ts, end_ts, rider_type, bike_type, start_station_id, end_station_id FROM ({PREPARED_TRIPS}) p
  WHERE start_station_id IN ({FRESH_STATION_CODES}) AND end_station_id IN ({FRESH_STATION_CODES})) c
  QUALIFY count(*) OVER (PARTITION BY ride_id) > 1
    OR count(*) OVER (PARTITION BY start_ts, end_ts, rider_type, bike_type, start_station_id, end_station_id) > 1"""


def truncate_code_sql(col: str) -> str:
    """A station code truncated to an integer; 0 for NULL and non-numeric text."""
    return f"coalesce(CASE WHEN regexp_matches({col}, '^[+-]?\\d+(\\.\\d+)?$') THEN try_cast(regexp_extract({col}, '^([+-]?\\d+)', 1) AS BIGINT) END, 0)"
