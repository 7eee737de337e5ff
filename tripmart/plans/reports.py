"""Reports over a star: peak hours, rider and bike usage, lookups and row counts.

Every report joins the fact to the dimensions on surrogate keys. The time
dimension is as large as the fact, so its join is a shuffle join on pruned
columns (key and hour only); the bounded dimensions are broadcast by the
planner. Aggregates are partial before their shuffle, and top-k reports keep
only k rows per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.aggregates import group_count, order_desc, top_k


def _start_hours(fact: DataFrame, times: DataFrame, *cols: str) -> DataFrame:
    hours = times.select(F.col("time_key").alias("start_time_key"), "hour")
    return fact.select("start_time_key", *cols).join(hours, "start_time_key")


def peak_hour_station(fact: DataFrame, times: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (start hour, start station name) pairs; codes sharing a name merge."""
    names = stations.select(F.col("station_key").alias("start_station_key"), "station_name")
    rows = _start_hours(fact, times, "start_station_key").join(names, "start_station_key")
    return top_k(group_count(rows, ["hour", "station_name"]), "trips", ["hour", "station_name"], k)


def peak_hour_rider(fact: DataFrame, times: DataFrame, riders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (start hour, rider type) pairs; a NULL rider type is a group."""
    types = riders.select("rider_key", "rider_type")
    rows = _start_hours(fact, times, "rider_key").join(types, "rider_key")
    return top_k(group_count(rows, ["hour", "rider_type"]), "trips", ["hour", "rider_type"], k)


def bike_type_usage(fact: DataFrame, bikes: DataFrame) -> DataFrame:
    """Trips per bike type, most used first.

    The fact is counted per bike key first (a handful of rows), so the join
    to the bike dimension never sees fact-sized input.
    """
    per_key = fact.groupBy("bike_key").agg(F.count(F.lit(1)).alias("n"))
    typed = per_key.join(bikes.select("bike_key", "bike_type"), "bike_key")
    usage = typed.groupBy("bike_type").agg(F.sum("n").alias("trips"))
    return order_desc(usage, "trips", ["bike_type"])


def reports_from_totals(totals: DataFrame, dims: Mapping[str, DataFrame], k: int = 10) -> dict[str, DataFrame]:
    """The two peak hour reports and the bike type usage, from trip totals instead of the fact."""
    stations = dims["dim_station"].select(F.col("station_key").alias("start_station_key"), "station_name")
    timed, trips = totals.where("has_time"), F.sum("trips").alias("trips")
    by_station = timed.join(stations, "start_station_key").groupBy("hour", "station_name").agg(trips)
    by_rider = timed.join(dims["dim_rider"], "rider_key").groupBy("hour", "rider_type").agg(trips)
    return {
        "peak_hour_station": top_k(by_station, "trips", ["hour", "station_name"], k),
        "peak_hour_rider": top_k(by_rider, "trips", ["hour", "rider_type"], k),
        "bike_type_usage": order_desc(totals.join(dims["dim_bike"], "bike_key").groupBy("bike_type").agg(trips), "trips", ["bike_type"]),
    }


def trips_by_rider_and_bike(fact: DataFrame, riders: DataFrame, bikes: DataFrame) -> DataFrame:
    """Trips per (rider type, bike type) pair; the fact is counted per key pair first."""
    per_key = fact.groupBy("rider_key", "bike_key").agg(F.count(F.lit(1)).alias("n"))
    typed = per_key.join(riders.select("rider_key", "rider_type"), "rider_key").join(
        bikes.select("bike_key", "bike_type"), "bike_key"
    )
    return typed.groupBy("rider_type", "bike_type").agg(F.sum("n").alias("trips"))


def star_denormalize(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """One wide row per fact row, with inner joins on all six keys."""
    t = dims["dim_time"]
    s = dims["dim_station"]
    out = (
        fact.join(t.select(F.col("time_key").alias("start_time_key"), F.col("ts").alias("started_at")), "start_time_key")
        .join(t.select(F.col("time_key").alias("end_time_key"), F.col("ts").alias("ended_at")), "end_time_key")
        .join(dims["dim_rider"].select("rider_key", "rider_type"), "rider_key")
        .join(dims["dim_bike"].select("bike_key", "bike_type"), "bike_key")
        .join(
            s.select(
                F.col("station_key").alias("start_station_key"),
                F.col("station_code").alias("start_station_code"),
                F.col("station_name").alias("start_station_name"),
            ),
            "start_station_key",
        )
        .join(
            s.select(
                F.col("station_key").alias("end_station_key"),
                F.col("station_code").alias("end_station_code"),
                F.col("station_name").alias("end_station_name"),
            ),
            "end_station_key",
        )
    )
    return out.select(
        "ride_id",
        "started_at",
        "ended_at",
        "rider_type",
        "bike_type",
        "start_station_code",
        "start_station_name",
        "end_station_code",
        "end_station_name",
    )


def lookup_ride(df: DataFrame, ride_id: str) -> DataFrame:
    """All rows of one ride id, compared as exact text (pushed down to the scan)."""
    return df.where(F.col("ride_id") == F.lit(ride_id))


def lookup_station_key(stations: DataFrame, key_text: str) -> DataFrame:
    """The station with the given surrogate key, given as text; non-integer text matches nothing."""
    text = F.regexp_replace(F.lit(key_text), r"^\s+|\s+$", "")
    key = F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("long"))
    return stations.where(F.col("station_key") == key)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, counted in one job per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` actual rows of a table, in no particular order."""
    return df.limit(n)
