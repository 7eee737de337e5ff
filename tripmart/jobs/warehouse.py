"""Warehouse load jobs and the reports over the loaded star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.jobs.common import empty_warehouse, staged, stored, warehouse_with_prior
from tripmart.jobs.sql_common import FIRST_SIGHTINGS, FRESH_LOAD_ROWS, after_load, incremental_ctes, top10_sql
from tripmart.plans import reports
from tripmart.plans.dimensions import dimension_delta, extended
from tripmart.plans.facts import resolve
from tripmart.plans.loads import DIMENSIONS, BatchLoad, load_in_order, plan_in_memory
from tripmart.plans.staging import prepare
from tripmart.sources.tables import DROP_ORDER, PRIOR_STAR, Warehouse


def entry_peak_hour_station(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star from staging alone, without writes, and report the peak hour and station pairs."""
    plan = plan_in_memory(staged(spark, folder))
    return reports.peak_hour_station(plan.fact, plan.dims["dim_time"], plan.dims["dim_station"])


def warehouse_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all staged trips into an empty star; returns the fact rows with business values."""
    load = BatchLoad(empty_warehouse(spark), staged(spark, folder))
    plan, written = load.run()
    return written["fact_trip"].select("ride_id", *_BUSINESS_OUT)


_BUSINESS_OUT = ["started_at", "ended_at", "rider_type", "bike_type", "start_station_code", "end_station_code"]


def incremental(spark: SparkSession, folder: str):
    """Run the incremental load of staging onto a copy of the stored star."""
    wh = warehouse_with_prior(spark, folder)
    load = BatchLoad(wh, staged(spark, folder))
    plan, written = load.run()
    return wh, load, plan, written


def warehouse_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging onto the stored star; returns the new fact rows."""
    _, _, _, written = incremental(spark, folder)
    return written["fact_trip"].select("ride_id", *schemas.FACT_KEYS)


def _after_load(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    wh, _, _, _ = incremental(spark, folder)
    return {t: wh.read(t) for t in [*DIMENSIONS, "fact_trip"]}


def peak_hour_station_after_load(spark: SparkSession, folder: str) -> DataFrame:
    star = _after_load(spark, folder)
    return reports.peak_hour_station(star["fact_trip"], star["dim_time"], star["dim_station"])


def peak_hour_rider_after_load(spark: SparkSession, folder: str) -> DataFrame:
    star = _after_load(spark, folder)
    return reports.peak_hour_rider(star["fact_trip"], star["dim_time"], star["dim_rider"])


def bike_type_usage_after_load(spark: SparkSession, folder: str) -> DataFrame:
    star = _after_load(spark, folder)
    return reports.bike_type_usage(star["fact_trip"], star["dim_bike"])


def drop_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the given tables as a warehouse, tear it down, and report what each table held."""
    wh = Warehouse.scratch(spark)
    wh.import_tables({**stored(spark, folder), "stg_trips": staged(spark, folder)})
    wh.create_star()
    given = PRIOR_STAR | {"stg_trips": "trip_records"}
    held = [(given[t], n, wh.read(t).count(), t) for n, t in enumerate(DROP_ORDER, 1)]
    wh.drop_star()
    rows = [(name, n, count, wh.exists(table)) for name, n, count, table in held]
    return spark.createDataFrame(rows, "table_name string, drop_order int, rows_dropped long, remains boolean")


def peak_hour_station(spark: SparkSession, folder: str) -> DataFrame:
    star = stored(spark, folder)
    return reports.peak_hour_station(star["fact_trip"], star["dim_time"], star["dim_station"])


def peak_hour_rider(spark: SparkSession, folder: str) -> DataFrame:
    star = stored(spark, folder)
    return reports.peak_hour_rider(star["fact_trip"], star["dim_time"], star["dim_rider"])


def bike_type_usage(spark: SparkSession, folder: str) -> DataFrame:
    star = stored(spark, folder)
    return reports.bike_type_usage(star["fact_trip"], star["dim_bike"])


def trips_by_rider_and_bike(spark: SparkSession, folder: str) -> DataFrame:
    star = stored(spark, folder)
    return reports.trips_by_rider_and_bike(star["fact_trip"], star["dim_rider"], star["dim_bike"])


def star_denormalize(spark: SparkSession, folder: str) -> DataFrame:
    star = stored(spark, folder)
    return reports.star_denormalize(star["fact_trip"], star)


def fact_trip_load(spark: SparkSession, folder: str, normalize: bool = True) -> DataFrame:
    """Resolve the keys of staged rides against the stored dimensions extended by this batch."""
    star = stored(spark, folder)
    dims = {t: star[t] for t in DIMENSIONS}
    plan = plan_in_memory(staged(spark, folder), dims, normalize=normalize)
    return plan.resolution.loaded.select("ride_id", *schemas.FACT_KEYS).distinct()


def fact_trip_load_raw_case(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`fact_trip_load`, matching rider and bike types exactly as staged."""
    star, rows = stored(spark, folder), staged(spark, folder)
    dims = {t: star[t] for t in DIMENSIONS}
    # Members are those of the normalised batch, as the dimension build adds them.
    members = extended(dims, dimension_delta(prepare(rows), dims).new)
    return resolve(prepare(rows, normalize=False), members).loaded.select("ride_id", *schemas.FACT_KEYS).distinct()


def warehouse_batch_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging file by file onto the stored star; returns each added fact row with its file."""
    added = load_in_order(warehouse_with_prior(spark, folder), staged(spark, folder))
    return added.select("ride_id", "source_file", *schemas.FACT_KEYS)


def warehouse_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging file by file, then count what a reader of each version finds in each table."""
    wh = warehouse_with_prior(spark, folder)
    load_in_order(wh, staged(spark, folder))
    given = F.create_map(*[F.lit(name) for pair in PRIOR_STAR.items() for name in pair])
    return wh.version_sizes().select("version", F.col("batch").alias("source_file"), given[F.col("table_name")].alias("table_name"), "row_count")


def report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The trip totals that the loads of all files have kept current beside the fact."""
    wh = warehouse_with_prior(spark, folder)
    load_in_order(wh, staged(spark, folder))
    return wh.trip_totals()


# DuckDB SQL stating what the jobs above return, compared with them by the tests.

WAREHOUSE_INITIAL_LOAD_SQL = (
    FRESH_LOAD_ROWS
)

ENTRY_PEAK_HOUR_STATION_SQL = (
    top10_sql(
        f"""SELECT CAST(hour(b.started_at) AS INT) AS hour, s.station_name, count(*) AS trips
        FROM ({FRESH_LOAD_ROWS}) b JOIN ({FIRST_SIGHTINGS}) s ON b.start_station_code = s.station_code""",
        ("hour", "station_name"),
    )
)

PEAK_HOUR_STATION_SQL = (
    top10_sql(
        """SELECT t.hour, s.station_name, count(*) AS trips FROM prior_trips f
        JOIN prior_times t ON f.start_time_key = t.time_key JOIN prior_stations s ON f.start_station_key = s.station_key""",
        ("hour", "station_name"),
    )
)

PEAK_HOUR_RIDER_SQL = (
    top10_sql(
        """SELECT t.hour, r.rider_type, count(*) AS trips FROM prior_trips f
        JOIN prior_times t ON f.start_time_key = t.time_key JOIN prior_riders r ON f.rider_key = r.rider_key""",
        ("hour", "rider_type"),
    )
)

BIKE_TYPE_USAGE_SQL = (
    """SELECT b.bike_type, count(*) AS trips FROM prior_trips f JOIN prior_bikes b ON f.bike_key = b.bike_key
        GROUP BY b.bike_type ORDER BY trips DESC, b.bike_type ASC NULLS LAST"""
)

TRIPS_BY_RIDER_AND_BIKE_SQL = (
    """SELECT r.rider_type, b.bike_type, count(*) AS trips FROM prior_trips f
        JOIN prior_riders r ON f.rider_key = r.rider_key JOIN prior_bikes b ON f.bike_key = b.bike_key GROUP BY ALL"""
)

STAR_DENORMALIZE_SQL = (
    """SELECT f.ride_id, t1.ts AS started_at, t2.ts AS ended_at, r.rider_type, b.bike_type,
        s1.station_code AS start_station_code, s1.station_name AS start_station_name,
        s2.station_code AS end_station_code, s2.station_name AS end_station_name
        FROM prior_trips f JOIN prior_times t1 ON f.start_time_key = t1.time_key JOIN prior_times t2 ON f.end_time_key = t2.time_key
        JOIN prior_riders r ON f.rider_key = r.rider_key JOIN prior_bikes b ON f.bike_key = b.bike_key
        JOIN prior_stations s1 ON f.start_station_key = s1.station_key JOIN prior_stations s2 ON f.end_station_key = s2.station_key"""
)

WAREHOUSE_INCREMENTAL_LOAD_SQL = f"WITH {incremental_ctes()} SELECT * FROM fact_new"

FACT_TRIP_LOAD_SQL = f"WITH {incremental_ctes(skip_stored=False)} SELECT * FROM cand"

FACT_TRIP_LOAD_RAW_CASE_SQL = f"WITH {incremental_ctes('member_casual', 'rideable_type', skip_stored=False)} SELECT * FROM cand"

PEAK_HOUR_STATION_AFTER_LOAD_SQL = after_load(
    top10_sql(
        """SELECT t.hour, s.station_name, count(*) AS trips FROM fact f
        JOIN times t ON f.start_time_key = t.time_key JOIN stations s ON f.start_station_key = s.station_key""",
        ("hour", "station_name"),
    )
)

PEAK_HOUR_RIDER_AFTER_LOAD_SQL = after_load(
    top10_sql(
        """SELECT t.hour, r.rider_type, count(*) AS trips FROM fact f
        JOIN times t ON f.start_time_key = t.time_key JOIN riders r ON f.rider_key = r.rider_key""",
        ("hour", "rider_type"),
    )
)

BIKE_TYPE_USAGE_AFTER_LOAD_SQL = after_load(
    """SELECT b.bike_type, count(*) AS trips FROM fact f JOIN bikes b ON f.bike_key = b.bike_key
    GROUP BY b.bike_type ORDER BY trips DESC, b.bike_type ASC NULLS LAST"""
)
