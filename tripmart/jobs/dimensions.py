"""Dimension jobs: fresh and incremental builds, and the alternative designs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.common import staged, stored, warehouse_with_prior
from tripmart.jobs.sql_common import (
    COMPLETE_SIGHTINGS,
    DISTINCT_INSTANTS,
    FIRST_SIGHTINGS,
    FRESH_BIKES,
    FRESH_RIDERS,
    FRESH_TIMES,
    PREPARED_TRIPS,
    calendar_parts_sql,
    incremental_ctes,
)
from tripmart.operators.keys import base_key, dense_keys
from tripmart.operators.lookups import anti_join_new
from tripmart.plans import variants
from tripmart.plans.dimensions import (
    category_members,
    category_values,
    first_sightings,
    instants,
    station_members,
    time_members,
)
from tripmart.plans.loads import BatchLoad
from tripmart.plans.staging import prepare, station_sightings
from tripmart.sources.tables import Warehouse


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return time_members(instants(prepare(staged(spark, folder))), 0)


def dim_time_no_null(spark: SparkSession, folder: str) -> DataFrame:
    return time_members(instants(prepare(staged(spark, folder))).where("ts IS NOT NULL"), 0)


def dim_rider(spark: SparkSession, folder: str) -> DataFrame:
    return category_members(category_values(prepare(staged(spark, folder)), "rider_type", "rider_type"), "rider_type", "rider_key", 0)


def dim_bike(spark: SparkSession, folder: str) -> DataFrame:
    return category_members(category_values(prepare(staged(spark, folder)), "bike_type", "bike_type"), "bike_type", "bike_key", 0)


def dim_rider_raw(spark: SparkSession, folder: str) -> DataFrame:
    return variants.raw_members(prepare(staged(spark, folder)), "member_casual", "rider_type", "rider_key")


def new_station_rows(prepared: DataFrame, stations: DataFrame) -> DataFrame:
    """Keyed rows for station codes the stored dimension lacks, each from its first complete sighting."""
    fresh = anti_join_new(first_sightings(prepared), stations, "station_code", null_matches=False)
    return station_members(fresh, base_key(stations, "station_key")).checkpoint(eager=True)


def dim_station(spark: SparkSession, folder: str) -> DataFrame:
    """New stations of staging against the stored dimension, appended to it when there are any."""
    wh = Warehouse.scratch(spark)
    wh.append("dim_station", stored(spark, folder)["dim_station"])
    rows = new_station_rows(prepare(staged(spark, folder)), wh.read("dim_station"))
    wh.append_if_any("dim_station", rows)
    return rows


def station_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new stations and never update stored ones; returns the dimension afterwards."""
    wh = Warehouse.scratch(spark)
    wh.append("dim_station", stored(spark, folder)["dim_station"])
    wh.append_if_any("dim_station", new_station_rows(prepare(staged(spark, folder)), wh.read("dim_station")))
    return wh.read("dim_station")


def new_station_codes(spark: SparkSession, folder: str) -> DataFrame:
    codes = station_sightings(prepare(staged(spark, folder))).select("station_code").distinct()
    return anti_join_new(codes, stored(spark, folder)["dim_station"], "station_code", null_matches=False)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys for the instants staging adds to the stored time dimension."""
    times = stored(spark, folder)["dim_time"]
    fresh = anti_join_new(instants(prepare(staged(spark, folder))), times, "ts")
    return dense_keys(fresh, "time_key", ["ts"], base_key(times, "time_key"), scalable=True).select("time_key", "ts")


def dim_station_variants(spark: SparkSession, folder: str) -> DataFrame:
    return variants.station_variants(station_sightings(prepare(staged(spark, folder))))


def dim_station_int_code(spark: SparkSession, folder: str) -> DataFrame:
    return variants.int_code_stations(prepare(staged(spark, folder)))


def dim_station_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return variants.name_keyed_stations(prepare(staged(spark, folder)))


def dim_validity(spark: SparkSession, folder: str, load_ts: str = "2025-07-01 00:00:00") -> DataFrame:
    star = stored(spark, folder)
    riders = variants.with_validity(star["dim_rider"], "rider", "rider_key", "rider_type", load_ts)
    bikes = variants.with_validity(star["dim_bike"], "bike", "bike_key", "bike_type", load_ts)
    return riders.unionByName(bikes)


def dimension_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Append each dimension's new members to the stored star; report candidates and additions."""
    wh = warehouse_with_prior(spark, folder)
    load = BatchLoad(wh, staged(spark, folder))
    delta = load.append_dimensions()
    names = {"time": "dim_time", "rider": "dim_rider", "bike": "dim_bike", "station": "dim_station"}
    parts = []
    for dim, table in names.items():
        cand = delta.candidates[dim].agg(F.count(F.lit(1)).alias("candidates"))
        parts.append(cand.select(F.lit(dim).alias("dimension"), "candidates", F.lit(load.load.counts.get(table, 0)).cast("long").alias("added")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB SQL stating what the jobs above return, compared with them by the tests.

DIM_TIME_SQL = (
    f"SELECT t.time_key, t.ts, {calendar_parts_sql('t.ts')} FROM ({FRESH_TIMES}) t"
)

DIM_TIME_NO_NULL_SQL = (
    f"SELECT row_number() OVER (ORDER BY ts) AS time_key, ts, {calendar_parts_sql('ts')} FROM ({DISTINCT_INSTANTS}) i WHERE ts IS NOT NULL"
)

DIM_RIDER_SQL = (
    FRESH_RIDERS
)

DIM_BIKE_SQL = (
    FRESH_BIKES
)

DIM_RIDER_RAW_SQL = (
    "SELECT row_number() OVER (ORDER BY rider_type) AS rider_key, rider_type FROM "
        "(SELECT DISTINCT member_casual AS rider_type FROM trip_records WHERE member_casual IS NOT NULL)"
)

NEW_STATION_CODES_SQL = (
    f"SELECT DISTINCT station_code FROM ({COMPLETE_SIGHTINGS}) s WHERE station_code NOT IN (SELECT station_code FROM prior_stations)"
)

DIM_STATION_SQL = (
    f"""SELECT (SELECT max(station_key) FROM prior_stations) + row_number() OVER (ORDER BY station_code) AS station_key,
        station_code, station_name, longitude, latitude
        FROM ({FIRST_SIGHTINGS}) f WHERE station_code NOT IN (SELECT station_code FROM prior_stations)"""
)

DIM_STATION_VARIANTS_SQL = (
    f"""SELECT station_code, station_name, latitude, longitude, count(*) AS sightings,
        count(*) OVER (PARTITION BY station_code) AS variants
        FROM ({COMPLETE_SIGHTINGS}) s GROUP BY station_code, station_name, latitude, longitude"""
)

DIM_STATION_BY_NAME_SQL = (
    f"""SELECT row_number() OVER (ORDER BY station_name) AS station_key, station_name, longitude, latitude FROM (
        SELECT coalesce(start_station_name, 'Unknown') AS station_name, start_lng AS longitude, start_lat AS latitude,
               row_number() OVER (PARTITION BY coalesce(start_station_name, 'Unknown')
                   ORDER BY start_ts NULLS LAST, ride_id, start_lat NULLS LAST, start_lng NULLS LAST) AS rn
        FROM ({PREPARED_TRIPS}) p) WHERE rn = 1"""
)

SURROGATE_KEYS_SQL = (
    f"""SELECT (SELECT max(time_key) FROM prior_times) + row_number() OVER (ORDER BY ts NULLS LAST) AS time_key, ts
        FROM ({DISTINCT_INSTANTS}) i WHERE NOT EXISTS (SELECT 1 FROM prior_times t WHERE t.ts IS NOT DISTINCT FROM i.ts)"""
)

DIM_VALIDITY_SQL = (
    """SELECT 'rider' AS dimension, rider_key AS member_key, rider_type AS member_value,
        TIMESTAMP '2025-07-01 00:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to FROM prior_riders
        UNION ALL SELECT 'bike', bike_key, bike_type, TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '9999-12-31 00:00:00' FROM prior_bikes"""
)

STATION_INSERT_IF_ABSENT_SQL = f"""WITH {incremental_ctes()}
SELECT station_key, station_code, station_name, longitude, latitude FROM prior_stations
UNION ALL SELECT station_key, station_code, station_name, longitude, latitude FROM s_new"""

DIMENSION_TRANSFORM_SQL = f"""WITH {incremental_ctes()}
SELECT 'time' AS dimension, (SELECT count(*) FROM ({DISTINCT_INSTANTS}) i) AS candidates, (SELECT count(*) FROM t_new) AS added
UNION ALL SELECT 'rider', (SELECT count(*) FROM (SELECT DISTINCT rider_type FROM p) d), (SELECT count(*) FROM r_new)
UNION ALL SELECT 'bike', (SELECT count(*) FROM (SELECT DISTINCT bike_type FROM p) d), (SELECT count(*) FROM b_new)
UNION ALL SELECT 'station', (SELECT count(*) FROM ({FIRST_SIGHTINGS}) f), (SELECT count(*) FROM s_new)"""

DIM_STATION_INT_CODE_SQL = f"""WITH p AS ({PREPARED_TRIPS}),
s AS (SELECT 0 AS ro, start_station_id AS code, start_station_name AS name, start_lat AS lat, start_lng AS lng, start_ts, ride_id FROM p
      UNION ALL SELECT 1, end_station_id, end_station_name, end_lat, end_lng, start_ts, ride_id FROM p),
v AS (SELECT *, coalesce(CASE WHEN regexp_matches(replace(code, '.', ''), '^[+-]?\\d+$') THEN try_cast(replace(code, '.', '') AS BIGINT) END, 0) AS code_value
      FROM s WHERE name IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL)
SELECT row_number() OVER (ORDER BY code_value) AS station_key, code_value AS station_code, name AS station_name, lng AS longitude, lat AS latitude
FROM (SELECT *, row_number() OVER (PARTITION BY code_value ORDER BY ro, start_ts NULLS LAST, ride_id, name, lat, lng) AS rn FROM v) WHERE rn = 1"""
