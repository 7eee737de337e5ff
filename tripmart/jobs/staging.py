"""Staging jobs: typing, scalar rules, lookups, storage and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import (
    calendar_parts as parts,
    code_strict_int,
    code_strip_dot,
    code_truncate,
    lower_category,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    repair_coordinate,
    scale_microdegrees,
)
from tripmart.jobs.common import staged, stored
from tripmart.jobs.sql_common import COMPLETE_SIGHTINGS, ENDED, STARTED, calendar_parts_sql
from tripmart.plans import monitoring, reports
from tripmart.plans.staging import prepare, station_sightings as sightings, typed_staging
from tripmart.sources.tables import Warehouse, read_parquet_table


def typed_load(wh: Warehouse, raw: DataFrame, table: str = "stg_trips") -> int:
    """Append typed staging rows without dedup; returns rows whose non-empty time text failed to parse."""
    typed = typed_staging(raw)
    wh.append(table, typed.select(*schemas.STAGING.fieldNames()))
    bad = None
    for c in schemas.TIME_COLUMNS:
        cond = (F.length(F.regexp_replace(F.col(c), r"^\s+|\s+$", "")) > 0) & parse_timestamp_lenient(c).isNull()
        bad = cond if bad is None else bad | cond
    return raw.where(bad).count()


def staging_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.scratch(spark)
    typed_load(wh, staged(spark, folder))
    return wh.read("stg_trips")


def timestamp_parse_lenient(spark: SparkSession, folder: str) -> DataFrame:
    raw = staged(spark, folder)
    return raw.select("ride_id", "received_at", *[parse_timestamp_lenient(c).alias(c) for c in schemas.TIME_COLUMNS])


def timestamp_parse_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Fails when the rows are computed if any non-NULL time text does not parse."""
    raw = staged(spark, folder)
    return raw.select("ride_id", "received_at", *[parse_timestamp_strict(c).alias(c) for c in schemas.TIME_COLUMNS])


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    ts = staged(spark, folder).select(parse_timestamp_lenient("started_at").alias("ts")).where("ts IS NOT NULL").distinct()
    return ts.withColumns(parts("ts"))


def category_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    raw = staged(spark, folder)
    return raw.select(
        "ride_id", "received_at", lower_category("rideable_type").alias("rideable_type"), lower_category("member_casual").alias("member_casual")
    )


def station_sightings(spark: SparkSession, folder: str) -> DataFrame:
    s = sightings(prepare(staged(spark, folder)))
    return s.select(
        "role", "ride_id", "received_at", F.col("start_ts").alias("started_at"), "station_code", "station_name", "latitude", "longitude"
    )


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    raw = staged(spark, folder)
    return raw.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_code")).distinct()


def station_code_strip_dot(spark: SparkSession, folder: str) -> DataFrame:
    return _codes(spark, folder).withColumn("code_value", code_strip_dot("station_code"))


def station_code_truncate(spark: SparkSession, folder: str) -> DataFrame:
    return _codes(spark, folder).withColumn("code_value", code_truncate("station_code"))


def station_code_strict_int(spark: SparkSession, folder: str) -> DataFrame:
    """Fails when the rows are computed if any code is NULL or not numeric."""
    return _codes(spark, folder).withColumn("code_value", code_strict_int("station_code"))


def coordinate_microdegree_scale(spark: SparkSession, folder: str) -> DataFrame:
    raw = staged(spark, folder)
    return raw.select("ride_id", "received_at", *[scale_microdegrees(c).alias(c) for c in schemas.COORDINATE_COLUMNS])


def fill_unknown_station_names(spark: SparkSession, folder: str) -> DataFrame:
    raw = staged(spark, folder)
    names = ["start_station_name", "end_station_name"]
    return raw.select("ride_id", "received_at", *names).fillna("Unknown", subset=names)


def distinct_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder).distinct()


def distinct_category_values(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.distinct_category_values(staged(spark, folder))


def duplicate_ride_report(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.duplicate_rides(staged(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.late_arrivals(staged(spark, folder))


def approx_distinct_rides_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.approx_distinct_rides_per_file(staged(spark, folder))


def trip_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.trip_duration_quantiles(staged(spark, folder))


def approx_peak_hour_station(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.peak_hour_station_codes(staged(spark, folder))


def _repeated_or_lowest(df: DataFrame) -> str | None:
    """A ride id to trace: the lowest one staged more than once, else the lowest."""
    counts = df.groupBy("ride_id").agg(F.count(F.lit(1)).alias("n"))
    row = counts.agg(F.min(F.when(F.col("n") > 1, F.col("ride_id"))).alias("r"), F.min("ride_id").alias("m")).first()
    return row["r"] or row["m"]


def staging_ride_lookup(spark: SparkSession, folder: str, ride_id: str | None = None) -> DataFrame:
    raw = staged(spark, folder)
    return reports.lookup_ride(raw, ride_id or _repeated_or_lowest(raw))


def fact_ride_lookup(spark: SparkSession, folder: str, ride_id: str | None = None) -> DataFrame:
    fact = stored(spark, folder)["fact_trip"]
    return reports.lookup_ride(fact, ride_id or _repeated_or_lowest(fact))


def station_key_lookup(spark: SparkSession, folder: str, key_text: str | None = None) -> DataFrame:
    stations = stored(spark, folder)["dim_station"]
    if key_text is None:
        key_text = f" {stations.agg(F.max('station_key')).first()[0]} "
    return reports.lookup_station_key(stations, key_text)


STORED_TABLES = ["trip_records", "prior_trips", "prior_times", "prior_stations", "prior_riders", "prior_bikes"]


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_row_counts({t: read_parquet_table(spark, folder, t) for t in STORED_TABLES})


def table_preview(spark: SparkSession, folder: str, table: str = "prior_stations") -> DataFrame:
    return reports.preview(read_parquet_table(spark, folder, table))


def stored_keys_or_empty(spark: SparkSession, folder: str, table: str = "dim_station") -> DataFrame:
    """Station codes of a stored station dimension; a missing table reads as empty."""
    wh = Warehouse.scratch(spark)
    wh.append("dim_station", stored(spark, folder)["dim_station"])
    return wh.read_or_empty(table, schemas.DIM_STATION).select("station_code")


def staging_append(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows appended twice to one staging table, the second time with columns reordered."""
    wh = Warehouse.scratch(spark)
    typed = typed_staging(staged(spark, folder)).select(*schemas.STAGING.fieldNames())
    wh.append("stg_trips", typed)
    wh.append("stg_trips", typed.select(*reversed(typed.columns)))
    return wh.read("stg_trips")


def staging_coordinate_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Store staging, rewrite its coordinates in place, and read the rewritten table."""
    wh = Warehouse.scratch(spark)
    wh.append("stg_trips", staged(spark, folder))
    wh.replace_columns("stg_trips", {c: repair_coordinate(c) for c in schemas.COORDINATE_COLUMNS})
    return wh.read("stg_trips").select("ride_id", "received_at", *schemas.COORDINATE_COLUMNS)


# DuckDB SQL stating what the jobs above return, compared with them by the tests.

TIMESTAMP_PARSE_LENIENT_SQL = (
    f"SELECT ride_id, received_at, {STARTED} AS started_at, {ENDED} AS ended_at FROM trip_records"
)

CALENDAR_PARTS_SQL = (
    f"SELECT ts, {calendar_parts_sql('ts')} FROM (SELECT DISTINCT {STARTED} AS ts FROM trip_records) WHERE ts IS NOT NULL"
)

CATEGORY_LOWERCASE_SQL = (
    "SELECT ride_id, received_at, lower(rideable_type) AS rideable_type, lower(member_casual) AS member_casual FROM trip_records"
)

COORDINATE_MICRODEGREE_SCALE_SQL = (
    "SELECT ride_id, received_at, start_lat / 1e6 AS start_lat, start_lng / 1e6 AS start_lng, "
        "end_lat / 1e6 AS end_lat, end_lng / 1e6 AS end_lng FROM trip_records"
)

FILL_UNKNOWN_STATION_NAMES_SQL = (
    "SELECT ride_id, received_at, coalesce(start_station_name, 'Unknown') AS start_station_name, "
        "coalesce(end_station_name, 'Unknown') AS end_station_name FROM trip_records"
)

DISTINCT_STAGING_ROWS_SQL = (
    "SELECT DISTINCT * FROM trip_records"
)

DISTINCT_CATEGORY_VALUES_SQL = (
    "SELECT 'rideable_type' AS column_name, rideable_type AS value, count(*) AS rows FROM trip_records GROUP BY rideable_type "
        "UNION ALL SELECT 'member_casual', member_casual, count(*) FROM trip_records GROUP BY member_casual"
)

STATION_SIGHTINGS_SQL = (
    f"SELECT role, ride_id, received_at, start_ts AS started_at, station_code, station_name, latitude, longitude FROM ({COMPLETE_SIGHTINGS}) s"
)

STATION_CODE_STRIP_DOT_SQL = (
    """SELECT code AS station_code,
        coalesce(CASE WHEN regexp_matches(replace(code, '.', ''), '^[+-]?\\d+$') THEN try_cast(replace(code, '.', '') AS BIGINT) END, 0) AS code_value
        FROM (SELECT start_station_id AS code FROM trip_records UNION SELECT end_station_id FROM trip_records)"""
)

STATION_CODE_TRUNCATE_SQL = (
    """SELECT code AS station_code,
        coalesce(CASE WHEN regexp_matches(code, '^[+-]?\\d+(\\.\\d+)?$') THEN try_cast(regexp_extract(code, '^([+-]?\\d+)', 1) AS BIGINT) END, 0) AS code_value
        FROM (SELECT start_station_id AS code FROM trip_records UNION SELECT end_station_id FROM trip_records)"""
)

DUPLICATE_RIDE_REPORT_SQL = (
    """WITH v AS (SELECT ride_id, count(DISTINCT (ride_id, rideable_type, started_at, ended_at, start_station_name,
            start_station_id, end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual)) AS versions
            FROM trip_records GROUP BY ride_id)
        SELECT t.ride_id, count(*) AS rows, any_value(v.versions) AS versions, count(DISTINCT source_file) AS files,
               min(received_at) AS first_received, max(received_at) AS last_received,
               CASE WHEN any_value(v.versions) = 1 THEN 'copy' ELSE 'changed' END AS kind
        FROM trip_records t JOIN v ON t.ride_id = v.ride_id GROUP BY t.ride_id HAVING count(*) > 1"""
)

LATE_ARRIVAL_REPORT_SQL = (
    f"""SELECT source_file, CAST(date_trunc('month', {STARTED}) AS TIMESTAMP) AS start_month, count(*) AS rows,
        count(*) FILTER (WHERE received_at > {STARTED} + INTERVAL 24 HOUR) AS late_rows FROM trip_records GROUP BY ALL"""
)

TABLE_ROW_COUNTS_SQL = (
    """SELECT 'trip_records' AS table_name, count(*) AS row_count FROM trip_records
        UNION ALL SELECT 'prior_trips', count(*) FROM prior_trips UNION ALL SELECT 'prior_times', count(*) FROM prior_times
        UNION ALL SELECT 'prior_stations', count(*) FROM prior_stations UNION ALL SELECT 'prior_riders', count(*) FROM prior_riders
        UNION ALL SELECT 'prior_bikes', count(*) FROM prior_bikes"""
)

STAGING_TYPED_LOAD_SQL = f"""SELECT ride_id, rideable_type, {STARTED} AS started_at, {ENDED} AS ended_at, start_station_name, start_station_id,
    end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, source_file, received_at FROM trip_records"""

STAGING_APPEND_SQL = f"SELECT * FROM ({STAGING_TYPED_LOAD_SQL}) a UNION ALL SELECT * FROM ({STAGING_TYPED_LOAD_SQL}) b"

STAGING_COORDINATE_REWRITE_SQL = """SELECT ride_id, received_at,
    CASE WHEN abs(start_lat) > 180 THEN start_lat / pow(10, floor(log10(abs(start_lat))) - 1) ELSE start_lat END AS start_lat,
    CASE WHEN abs(start_lng) > 180 THEN start_lng / pow(10, floor(log10(abs(start_lng))) - 1) ELSE start_lng END AS start_lng,
    CASE WHEN abs(end_lat) > 180 THEN end_lat / pow(10, floor(log10(abs(end_lat))) - 1) ELSE end_lat END AS end_lat,
    CASE WHEN abs(end_lng) > 180 THEN end_lng / pow(10, floor(log10(abs(end_lng))) - 1) ELSE end_lng END AS end_lng
FROM trip_records"""

STAGING_RIDE_LOOKUP_SQL = """SELECT * FROM trip_records WHERE ride_id = (
    SELECT coalesce(min(CASE WHEN n > 1 THEN ride_id END), min(ride_id)) FROM (SELECT ride_id, count(*) AS n FROM trip_records GROUP BY ride_id) c)"""

FACT_RIDE_LOOKUP_SQL = """SELECT * FROM prior_trips WHERE ride_id = (
    SELECT coalesce(min(CASE WHEN n > 1 THEN ride_id END), min(ride_id)) FROM (SELECT ride_id, count(*) AS n FROM prior_trips GROUP BY ride_id) c)"""

STATION_KEY_LOOKUP_SQL = "SELECT * FROM prior_stations WHERE station_key = (SELECT max(station_key) FROM prior_stations)"

STORED_KEYS_OR_EMPTY_SQL = "SELECT station_code FROM prior_stations"
