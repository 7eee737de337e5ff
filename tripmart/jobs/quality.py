"""Integrity jobs over the stored star and the staged batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import code_strip_dot, code_truncate
from tripmart.jobs.common import staged, stored
from tripmart.jobs.sql_common import ENDED, STARTED
from tripmart.operators.quality import check_foreign_keys, check_length, check_primary_key
from tripmart.plans.staging import typed_staging


def check_unique_ride_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ride ids that would occur twice in the fact: stored rows plus distinct typed staged rows."""
    fact = stored(spark, folder)["fact_trip"]
    typed = typed_staging(staged(spark, folder)).select(*schemas.TRIP_COLUMNS).distinct()
    counted = fact.select("ride_id", F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
        typed.select("ride_id", F.lit(0).alias("s"), F.lit(1).alias("t"))
    )
    per_ride = counted.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(F.sum("s").alias("stored"), F.sum("t").alias("staged"))
    return per_ride.where(F.col("stored") + F.col("staged") > 1).select("ride_id", F.col("stored").cast("long"), F.col("staged").cast("long"))


def check_primary_key_fact(spark: SparkSession, folder: str) -> DataFrame:
    return check_primary_key(stored(spark, folder)["fact_trip"], schemas.FACT_KEYS, distinct_of="ride_id")


def check_foreign_keys_fact(spark: SparkSession, folder: str) -> DataFrame:
    star = stored(spark, folder)
    refs = {fk: (star[table], pk) for fk, (table, pk) in schemas.FACT_REFERENCES.items()}
    return check_foreign_keys(star["fact_trip"], refs)


def length_violations(raw: DataFrame) -> DataFrame:
    """Staged text longer than its staging column or the warehouse column it feeds allows."""
    staging = check_length(raw, schemas.STAGING_LIMITS).withColumn("level", F.lit("staging"))
    feeds = {c: schemas.WAREHOUSE_LIMITS[w] for c, w in schemas.FEEDS.items()}
    warehouse = check_length(raw, feeds).withColumn("level", F.lit("warehouse"))
    cols = ["level", "column_name", "value", "max_length", "length"]
    return staging.select(*cols).unionByName(warehouse.select(*cols))


def check_length_limits(spark: SparkSession, folder: str) -> DataFrame:
    return length_violations(staged(spark, folder))


def truncated_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Integer values that two or more distinct station codes map to, under each rule."""
    raw = staged(spark, folder)
    codes = raw.select(F.explode(F.array("start_station_id", "end_station_id")).alias("code")).distinct()
    rules = codes.select(
        F.inline(
            F.array(
                F.struct(F.lit("strip_dot").alias("rule"), code_strip_dot("code").alias("code_value")),
                F.struct(F.lit("truncate").alias("rule"), code_truncate("code").alias("code_value")),
            )
        )
    )
    per_value = rules.groupBy("rule", "code_value").agg(F.count(F.lit(1)).alias("codes"))
    return per_value.where(F.col("codes") >= 2)


# DuckDB SQL stating what the jobs above return, compared with them by the tests.

CHECK_PRIMARY_KEY_FACT_SQL = (
    """SELECT start_time_key, end_time_key, rider_key, start_station_key, end_station_key, bike_key,
        count(*) AS rows, count(DISTINCT ride_id) AS rides FROM prior_trips GROUP BY ALL
        HAVING count(*) > 1 OR start_time_key IS NULL OR end_time_key IS NULL OR rider_key IS NULL
            OR start_station_key IS NULL OR end_station_key IS NULL OR bike_key IS NULL"""
)

CHECK_FOREIGN_KEYS_FACT_SQL = (
    """
        SELECT 'start_time_key' AS key_column, start_time_key AS key_value, count(*) AS orphan_rows FROM prior_trips
          WHERE start_time_key IS NOT NULL AND start_time_key NOT IN (SELECT time_key FROM prior_times) GROUP BY 2
        UNION ALL SELECT 'end_time_key', end_time_key, count(*) FROM prior_trips
          WHERE end_time_key IS NOT NULL AND end_time_key NOT IN (SELECT time_key FROM prior_times) GROUP BY 2
        UNION ALL SELECT 'rider_key', rider_key, count(*) FROM prior_trips
          WHERE rider_key IS NOT NULL AND rider_key NOT IN (SELECT rider_key FROM prior_riders) GROUP BY 2
        UNION ALL SELECT 'start_station_key', start_station_key, count(*) FROM prior_trips
          WHERE start_station_key IS NOT NULL AND start_station_key NOT IN (SELECT station_key FROM prior_stations) GROUP BY 2
        UNION ALL SELECT 'end_station_key', end_station_key, count(*) FROM prior_trips
          WHERE end_station_key IS NOT NULL AND end_station_key NOT IN (SELECT station_key FROM prior_stations) GROUP BY 2
        UNION ALL SELECT 'bike_key', bike_key, count(*) FROM prior_trips
          WHERE bike_key IS NOT NULL AND bike_key NOT IN (SELECT bike_key FROM prior_bikes) GROUP BY 2"""
)

CHECK_UNIQUE_RIDE_IDS_SQL = (
    f"""WITH staged AS (
          SELECT DISTINCT ride_id, rideable_type, {STARTED} AS s, {ENDED} AS e, start_station_name, start_station_id,
                 end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual FROM trip_records),
        counted AS (SELECT ride_id, 1 AS st, 0 AS sg FROM prior_trips UNION ALL SELECT ride_id, 0, 1 FROM staged)
        SELECT ride_id, sum(st)::BIGINT AS stored, sum(sg)::BIGINT AS staged FROM counted WHERE ride_id IS NOT NULL
        GROUP BY ride_id HAVING count(*) > 1"""
)

TRUNCATED_CODE_COLLISIONS_SQL = (
    """WITH codes AS (SELECT start_station_id AS code FROM trip_records UNION SELECT end_station_id FROM trip_records),
        v AS (SELECT 'strip_dot' AS rule,
                coalesce(CASE WHEN regexp_matches(replace(code, '.', ''), '^[+-]?\\d+$') THEN try_cast(replace(code, '.', '') AS BIGINT) END, 0) AS code_value
              FROM codes
              UNION ALL SELECT 'truncate',
                coalesce(CASE WHEN regexp_matches(code, '^[+-]?\\d+(\\.\\d+)?$') THEN try_cast(regexp_extract(code, '^([+-]?\\d+)', 1) AS BIGINT) END, 0)
              FROM codes)
        SELECT rule, code_value, count(*) AS codes FROM v GROUP BY ALL HAVING count(*) >= 2"""
)


def _length_rows(level: str, limits: dict[str, int]) -> str:
    parts = [
        f"SELECT '{level}' AS level, '{c}' AS column_name, {c} AS value, {n} AS max_length, CAST(length({c}) AS INT) AS length FROM trip_records"
        for c, n in limits.items()
    ]
    return " UNION ALL ".join(parts)


CHECK_LENGTH_LIMITS_SQL = f"""SELECT DISTINCT * FROM (
  {_length_rows('staging', schemas.STAGING_LIMITS)}
  UNION ALL {_length_rows('warehouse', {c: schemas.WAREHOUSE_LIMITS[w] for c, w in schemas.FEEDS.items()})}) x
WHERE length > max_length"""
