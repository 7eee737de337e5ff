"""Fact jobs: left, integer-code, name-keyed and keyed facts, rejects and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.jobs.common import staged, stored, warehouse_with_prior
from tripmart.jobs.sql_common import (
    COMPLETE_SIGHTINGS,
    DISTINCT_INSTANTS,
    FRESH_BIKES,
    FRESH_QUARANTINE,
    FRESH_RIDERS,
    FRESH_STATION_CODES,
    FRESH_STATIONS,
    FRESH_TIMES,
    LEFT_LOOKUP_FACT,
    PREPARED_TRIPS,
    incremental_ctes,
    truncate_code_sql,
)
from tripmart.operators.lookups import BROADCAST_IDS, broadcast_if_small, ids_of, lookup
from tripmart.operators.quality import check_not_null
from tripmart.plans import variants
from tripmart.plans.dimensions import dimension_delta
from tripmart.plans.facts import left_fact
from tripmart.plans.loads import BatchLoad, plan_in_memory
from tripmart.plans.staging import prepare, station_sightings
from tripmart.sources.tables import Warehouse


def fresh_dimensions(prepared: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions of a star built from this batch alone."""
    return dimension_delta(prepared, {}).new


def left_lookup_fact(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepare(staged(spark, folder))
    return left_fact(prepared, fresh_dimensions(prepared))


def fact_trip_left(spark: SparkSession, folder: str) -> DataFrame:
    return left_lookup_fact(spark, folder)


def complete_key_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Left-lookup fact rows whose six keys all resolved; the others go to a reject table."""
    fact = left_lookup_fact(spark, folder).checkpoint(eager=True)
    complete = None
    for k in schemas.FACT_KEYS:
        cond = F.col(k).isNotNull()
        complete = cond if complete is None else complete & cond
    wh = Warehouse.scratch(spark)
    wh.append_if_any("fact_key_rejects", fact.where(~complete))
    return fact.where(complete)


def check_not_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return check_not_null(left_lookup_fact(spark, folder), schemas.FACT_KEYS, ["ride_id"]).distinct()


def fact_trip_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return variants.keyed_fact(left_lookup_fact(spark, folder))


def int_code_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged ride, the fact rows an integer-code station match would produce."""
    prepared = prepare(staged(spark, folder))
    return variants.int_code_fanout(prepared, fresh_dimensions(prepared)["dim_station"])


def fact_trip_int_code(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows of a star that matches stations by truncated integer code, one per matching pair of stations."""
    prepared = prepare(staged(spark, folder))
    return variants.int_code_fact(prepared, fresh_dimensions(prepared)).rows()


def fact_trip_by_name(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepare(staged(spark, folder), normalize=False)
    return variants.name_keyed_fact(prepared, variants.name_keyed_dimensions(prepared))


def trip_keys_sql_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Rider, bike and station keys from the stored dimensions by SQL equality: NULL finds nothing."""
    star = stored(spark, folder)
    rows = prepare(staged(spark, folder)).select("ride_id", "received_at", "rider_type", "bike_type", "start_station_id", "end_station_id")
    r = lookup(rows, star["dim_rider"], "rider_type", "rider_type", "rider_key", "rider_key", null_matches=False)
    r = lookup(r, star["dim_bike"], "bike_type", "bike_type", "bike_key", "bike_key", null_matches=False)
    r = lookup(r, star["dim_station"], "start_station_id", "station_code", "station_key", "start_station_key", null_matches=False)
    r = lookup(r, star["dim_station"], "end_station_id", "station_code", "station_key", "end_station_key", null_matches=False)
    return r.select("ride_id", "received_at", "rider_key", "bike_key", "start_station_key", "end_station_key")


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows the fresh load drops, with the reason."""
    return plan_in_memory(staged(spark, folder)).rejects


def _incremental(spark: SparkSession, folder: str):
    wh = warehouse_with_prior(spark, folder)
    raw = staged(spark, folder)
    load = BatchLoad(wh, raw)
    plan, written = load.run()
    return wh, raw, load, plan, written


def reconciliation(raw: DataFrame, stored_fact: DataFrame, written: dict[str, DataFrame]) -> DataFrame:
    """Trace every staged ride id: stored before, quarantined, loaded or rejected."""
    rides = raw.groupBy("ride_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    # Only rows of rides staged more than once need to be compared in full.
    repeated = ids_of(rides.where("staged_rows > 1")).withColumnRenamed("ride_id", "_id")
    rows = raw.select(*schemas.TRIP_COLUMNS).join(repeated, F.col("ride_id").eqNullSafe(F.col("_id")), "left_semi").distinct()
    different = broadcast_if_small(rows.groupBy(F.col("ride_id").alias("_id")).agg(F.count(F.lit(1)).alias("n")), BROADCAST_IDS)
    per_ride = rides.join(different, F.col("ride_id").eqNullSafe(F.col("_id")), "left")
    per_ride = per_ride.select("ride_id", "staged_rows", F.coalesce("n", F.lit(1)).alias("distinct_rows"))
    was_stored = per_ride.select("ride_id").join(stored_fact.select("ride_id"), "ride_id", "left_semi").withColumn("s", F.lit(1))
    held = written["quarantine"].select("ride_id").distinct().withColumn("q", F.lit(1))
    loaded = written["fact_trip"].select("ride_id").distinct().withColumn("l", F.lit(1))
    out = per_ride.join(was_stored, "ride_id", "left").join(held, "ride_id", "left").join(loaded, "ride_id", "left")
    status = (
        F.when(F.col("s").isNotNull(), "stored")
        .when(F.col("q").isNotNull(), "quarantined")
        .when(F.col("l").isNotNull(), "loaded")
        .otherwise("rejected")
    )
    return out.select("ride_id", "staged_rows", "distinct_rows", status.alias("status"))


def staging_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh, raw, load, plan, written = _incremental(spark, folder)
    before = stored(spark, folder)["fact_trip"]
    return reconciliation(raw, before, {"quarantine": plan.quarantine.quarantined, "fact_trip": written["fact_trip"]})


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stations seen and new, fact rows added, rides rejected and quarantined by the incremental load, as its log has them."""
    _, _, load, _, _ = _incremental(spark, folder)
    names = {"stations_seen": "stations_seen", "stations_new": "dim_station", "facts_added": "fact_trip"}
    names |= {n: n for n in ("rides_rejected", "rides_quarantined")}
    return spark.createDataFrame([tuple(load.load.counts.get(n, 0) for n in names.values())], ", ".join(f"{k} bigint" for k in names))


# DuckDB SQL stating what the jobs above return, compared with them by the tests.

FACT_TRIP_LEFT_SQL = (
    LEFT_LOOKUP_FACT
)

COMPLETE_KEY_FILTER_SQL = (
    f"""SELECT * FROM ({LEFT_LOOKUP_FACT}) f WHERE start_time_key IS NOT NULL AND end_time_key IS NOT NULL
        AND rider_key IS NOT NULL AND start_station_key IS NOT NULL AND end_station_key IS NOT NULL AND bike_key IS NOT NULL"""
)

TRIP_KEYS_SQL_NULLS_SQL = (
    """SELECT t.ride_id, t.received_at, r.rider_key, b.bike_key, s1.station_key AS start_station_key, s2.station_key AS end_station_key
        FROM trip_records t
        LEFT JOIN (SELECT rider_type, min(rider_key) AS rider_key FROM prior_riders GROUP BY 1) r ON lower(t.member_casual) = r.rider_type
        LEFT JOIN (SELECT bike_type, min(bike_key) AS bike_key FROM prior_bikes GROUP BY 1) b ON lower(t.rideable_type) = b.bike_type
        LEFT JOIN prior_stations s1 ON t.start_station_id = s1.station_code
        LEFT JOIN prior_stations s2 ON t.end_station_id = s2.station_code"""
)

FACT_REJECTS_SQL = f"""SELECT * FROM (
  SELECT ride_id, started_at, ended_at, start_station_id, end_station_id,
    CASE WHEN start_station_id IS NULL OR start_station_id NOT IN ({FRESH_STATION_CODES}) THEN 'start_station'
         WHEN end_station_id IS NULL OR end_station_id NOT IN ({FRESH_STATION_CODES}) THEN 'end_station'
         WHEN ride_id IN ({FRESH_QUARANTINE}) THEN 'conflict' END AS reason
  FROM (SELECT DISTINCT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name,
               end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual FROM trip_records) r) x
WHERE reason IS NOT NULL"""

STAGING_FACT_RECONCILIATION_SQL = f"""WITH {incremental_ctes()},
per_ride AS (SELECT ride_id, count(*) AS staged_rows,
       count(DISTINCT (ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name,
                       end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual)) AS distinct_rows
       FROM trip_records GROUP BY ride_id)
SELECT ride_id, staged_rows, distinct_rows,
  CASE WHEN ride_id IN (SELECT ride_id FROM prior_trips) THEN 'stored'
       WHEN ride_id IN (SELECT ride_id FROM q_ride UNION SELECT ride_id FROM q_pk) THEN 'quarantined'
       WHEN ride_id IN (SELECT ride_id FROM fact_new) THEN 'loaded' ELSE 'rejected' END AS status
FROM per_ride"""

LOAD_COUNTS_SQL = f"""WITH {incremental_ctes()}
SELECT (SELECT count(DISTINCT station_code) FROM ({COMPLETE_SIGHTINGS}) s) AS stations_seen,
       (SELECT count(*) FROM s_new) AS stations_new,
       (SELECT count(*) FROM fact_new) AS facts_added,
       (SELECT count(DISTINCT ride_id) FROM p WHERE ride_id NOT IN (SELECT ride_id FROM prior_trips)
          AND (start_station_id IS NULL OR start_station_id NOT IN (SELECT station_code FROM s_all)
               OR end_station_id IS NULL OR end_station_id NOT IN (SELECT station_code FROM s_all))) AS rides_rejected,
       (SELECT count(*) FROM (SELECT ride_id FROM q_ride UNION SELECT ride_id FROM q_pk) q) AS rides_quarantined"""

CHECK_NOT_NULL_KEYS_SQL = f"""SELECT DISTINCT ride_id, key_column FROM (
  SELECT ride_id, 'start_time_key' AS key_column, start_time_key IS NULL AS missing FROM ({LEFT_LOOKUP_FACT}) f
  UNION ALL SELECT ride_id, 'end_time_key', end_time_key IS NULL FROM ({LEFT_LOOKUP_FACT}) f
  UNION ALL SELECT ride_id, 'rider_key', rider_key IS NULL FROM ({LEFT_LOOKUP_FACT}) f
  UNION ALL SELECT ride_id, 'start_station_key', start_station_key IS NULL FROM ({LEFT_LOOKUP_FACT}) f
  UNION ALL SELECT ride_id, 'end_station_key', end_station_key IS NULL FROM ({LEFT_LOOKUP_FACT}) f
  UNION ALL SELECT ride_id, 'bike_key', bike_key IS NULL FROM ({LEFT_LOOKUP_FACT}) f) u WHERE missing"""

FACT_TRIP_KEYED_SQL = f"""SELECT row_number() OVER (ORDER BY ride_id, start_time_key NULLS LAST, end_time_key NULLS LAST, rider_key NULLS LAST,
       start_station_key NULLS LAST, end_station_key NULLS LAST, bike_key NULLS LAST) AS trip_key, *
FROM ({LEFT_LOOKUP_FACT}) f"""

FACT_TRIP_BY_NAME_SQL = f"""WITH p AS ({PREPARED_TRIPS}),
t AS (SELECT row_number() OVER (ORDER BY ts) AS time_key, ts FROM ({DISTINCT_INSTANTS}) i WHERE ts IS NOT NULL),
r AS (SELECT row_number() OVER (ORDER BY v) AS rider_key, v FROM (SELECT DISTINCT member_casual AS v FROM p WHERE member_casual IS NOT NULL) d),
b AS (SELECT row_number() OVER (ORDER BY v) AS bike_key, v FROM (SELECT DISTINCT rideable_type AS v FROM p WHERE rideable_type IS NOT NULL) d),
s AS (SELECT row_number() OVER (ORDER BY station_name) AS station_key, station_name
      FROM (SELECT DISTINCT coalesce(start_station_name, 'Unknown') AS station_name FROM p) d)
SELECT t1.time_key AS start_time_key, t2.time_key AS end_time_key, r.rider_key, s1.station_key AS start_station_key,
       s2.station_key AS end_station_key, b.bike_key
FROM p JOIN t t1 ON p.start_ts = t1.ts JOIN t t2 ON p.end_ts = t2.ts JOIN r ON p.member_casual = r.v JOIN b ON p.rideable_type = b.v
JOIN s s1 ON coalesce(p.start_station_name, 'Unknown') = s1.station_name
JOIN s s2 ON coalesce(p.end_station_name, 'Unknown') = s2.station_name"""

FACT_TRIP_INT_CODE_SQL = f"""WITH stations AS (SELECT station_key, {truncate_code_sql('station_code')} AS code_int FROM ({FRESH_STATIONS}) s)
SELECT DISTINCT p.ride_id, t1.time_key AS start_time_key, t2.time_key AS end_time_key, r.rider_key,
       s1.station_key AS start_station_key, s2.station_key AS end_station_key, b.bike_key
FROM ({PREPARED_TRIPS}) p
JOIN ({FRESH_TIMES}) t1 ON p.start_ts IS NOT DISTINCT FROM t1.ts JOIN ({FRESH_TIMES}) t2 ON p.end_ts IS NOT DISTINCT FROM t2.ts
JOIN ({FRESH_RIDERS}) r ON p.rider_type IS NOT DISTINCT FROM r.rider_type JOIN ({FRESH_BIKES}) b ON p.bike_type IS NOT DISTINCT FROM b.bike_type
JOIN stations s1 ON {truncate_code_sql('start_station_id')} = s1.code_int JOIN stations s2 ON {truncate_code_sql('end_station_id')} = s2.code_int"""
INT_CODE_FANOUT_SQL = f"""WITH per_int AS (SELECT {truncate_code_sql('station_code')} AS code_int, count(*) AS matches
                 FROM ({FRESH_STATIONS}) s GROUP BY 1),
rides AS (SELECT DISTINCT ride_id, start_station_id, end_station_id FROM trip_records),
coded AS (SELECT *, {truncate_code_sql('start_station_id')} AS start_int, {truncate_code_sql('end_station_id')} AS end_int FROM rides)
SELECT c.ride_id, c.start_station_id, c.end_station_id, c.start_int, c.end_int,
       coalesce(s.matches, 0) AS start_matches, coalesce(e.matches, 0) AS end_matches,
       coalesce(s.matches, 0) * coalesce(e.matches, 0) AS fact_rows
FROM coded c LEFT JOIN per_int s ON c.start_int = s.code_int LEFT JOIN per_int e ON c.end_int = e.code_int"""
