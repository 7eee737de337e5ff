"""Trip fact builders: resolve the six surrogate keys of each staged ride.

Lookups against the bounded dimensions (station, rider, bike) come first and
are broadcast by the planner when small. The two lookups against the
fact-sized time dimension come last, on pruned columns, and only against the
stored instants that the batch actually uses.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators.lookups import broadcast_if_small, lookup_large, lookup_stored, lowest_key, null_member_key, stored_keys, value_range, within
from tripmart.session import at_once
from tripmart.sources.tables import store

KEY_REASONS = [
    ("start_station_key", "start_station"),
    ("end_station_key", "end_station"),
    ("start_time_key", "start_time"),
    ("end_time_key", "end_time"),
    ("rider_key", "rider"),
    ("bike_key", "bike"),
]

BUSINESS_COLUMNS = {
    "started_at": "start_ts",
    "ended_at": "end_ts",
    "rider_type": "rider_type",
    "bike_type": "bike_type",
    "start_station_code": "start_station_id",
    "end_station_code": "end_station_id",
}


def resolve_small_keys(prepared: DataFrame, dims: dict[str, DataFrame], null_matches: bool = True) -> DataFrame:
    """Left lookups of station, rider and bike keys.

    Stations match on exact code text and NULL never matches; riders and bikes
    match NULL to a NULL member when ``null_matches``.
    """
    stations, riders, bikes = at_once(
        lambda: stored_keys(dims["dim_station"], "station_code", "station_key"),
        lambda: stored_keys(dims["dim_rider"], "rider_type", "rider_key"),
        lambda: stored_keys(dims["dim_bike"], "bike_type", "bike_key"),
    )
    r = lookup_stored(prepared, stations, "start_station_id", "start_station_key", null_matches=False)
    r = lookup_stored(r, stations, "end_station_id", "end_station_key", null_matches=False)
    r = lookup_stored(r, riders, "rider_type", "rider_key", null_matches=null_matches)
    return lookup_stored(r, bikes, "bike_type", "bike_key", null_matches=null_matches)


def stored_times(df: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Each instant of ``df`` once, with its key (the lowest, if stored twice), or NULL if ``dim_time`` lacks it."""
    used = df.select(F.explode(F.array("start_ts", "end_ts")).alias("ts")).where(F.col("ts").isNotNull()).distinct()
    # Only stored instants inside the batch's range can match; the range prunes the scan.
    in_range = dim_time.where(within("ts", value_range(df, ["start_ts", "end_ts"])))
    return store(used.join(lowest_key(in_range, "ts", "time_key"), "ts", "left"))


def resolve_time_keys(df: DataFrame, dim_time: DataFrame, null_matches: bool = True) -> DataFrame:
    """Left lookups of the start and end time keys (lowest key for an instant stored twice)."""
    times = stored_times(df, dim_time)
    null_key = null_member_key(dim_time, "ts", "time_key") if null_matches else F.lit(None).cast("long")
    r = lookup_large(df, times, "start_ts", "ts", "time_key", "start_time_key", null_key)
    return lookup_large(r, times, "end_ts", "ts", "time_key", "end_time_key", null_key)


def reject_reason(missing: Mapping[str, Column] | None = None) -> Column:
    """The first missing key of a row, in lookup order, or NULL if all resolved.

    ``missing`` tells of keys that are not among the columns whether they are missing.
    """
    lacks = {key: F.col(key).isNull() for key, _ in KEY_REASONS if key not in (missing or {})} | dict(missing or {})
    return F.coalesce(*[F.when(lacks[key], F.lit(name)) for key, name in KEY_REASONS])


@dataclass
class Resolution:
    """Staged rows split into resolved fact candidates and rows lacking a key."""

    loaded: DataFrame
    rejected: DataFrame


def resolve(prepared: DataFrame, dims: dict[str, DataFrame], null_matches: bool = True, near: bool = False) -> Resolution:
    """Resolve keys with left lookups and split rows into loaded and rejected.

    Bounded dimensions are looked up first, where the rows are. Only rows that
    found all of these keys go on to the time lookups, which move rows, and only
    with the columns of a fact row. ``loaded`` (ride id, the six keys and business
    values, each different row once, and whether another ride ``shares_keys``) is
    stored in the shared folder. ``rejected`` (the staged trip columns and a
    ``reason``) is worked out when used.

    ``near`` says that the time dimension given holds all times of these rows, and
    little beyond their months, so it is looked up as it is.
    """
    small, times, null_key = at_once(
        lambda: resolve_small_keys(prepared, dims, null_matches),
        lambda: dims["dim_time"] if near else stored_times(prepared, dims["dim_time"]),
        lambda: null_member_key(dims["dim_time"], "ts", "time_key") if null_matches else F.lit(None).cast("long"),
    )
    known = reduce(and_, [F.col(k).isNotNull() for k in schemas.FACT_KEYS[2:]])

    def timed(rows: DataFrame) -> DataFrame:
        start = lookup_large(rows, times, "start_ts", "ts", "time_key", "start_time_key", null_key)
        return lookup_large(start, times, "end_ts", "ts", "time_key", "end_time_key", null_key)

    narrow = small.where(known).select("ride_id", *BUSINESS_COLUMNS.values(), *schemas.FACT_KEYS[2:])
    found = timed(narrow).where("start_time_key IS NOT NULL AND end_time_key IS NOT NULL")
    different = found.select("ride_id", *schemas.FACT_KEYS, *BUSINESS_COLUMNS.values()).distinct()
    # Rows lie together by end time since the last lookup, so rides with the same keys are compared where they are.
    alike = Window.partitionBy("end_ts", *schemas.FACT_KEYS)
    shared = F.coalesce(F.min("ride_id").over(alike) < F.max("ride_id").over(alike), F.lit(False))
    loaded = store(different.withColumn("shares_keys", shared))

    if near:
        missing = {f"{end}_time_key": F.col(f"{end}_ts").isNull() & null_key.isNull() for end in ("start", "end")}
        reasons = small.select(*schemas.TRIP_COLUMNS, reject_reason(missing).alias("reason"))
        return Resolution(loaded=loaded, rejected=reasons.where("reason IS NOT NULL"))
    # Times that the dimension lacks are few, and none where it was extended by these rows.
    unknown = broadcast_if_small(times.where("time_key IS NULL").select("ts"))
    lacking = small.withColumn("_known", known & (null_key.isNotNull() | (F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())))
    for ts in ("start_ts", "end_ts"):
        gaps = unknown.select(F.col("ts").alias(f"_no_{ts}"))
        lacking = lacking.join(gaps, F.col(ts) == F.col(f"_no_{ts}"), "left")
    lacking = lacking.where("NOT _known OR _no_start_ts IS NOT NULL OR _no_end_ts IS NOT NULL")
    keyed = timed(lacking.select(*schemas.TRIP_COLUMNS, "start_ts", "end_ts", *schemas.FACT_KEYS[2:]))
    rejected = keyed.select(*schemas.TRIP_COLUMNS, reject_reason().alias("reason"))
    return Resolution(loaded=loaded, rejected=rejected)


def fact_rows(loaded: DataFrame) -> DataFrame:
    """Distinct fact rows over ride id and the six keys."""
    return loaded.select("ride_id", *schemas.FACT_KEYS).distinct()


def business_rows(loaded: DataFrame) -> DataFrame:
    """Distinct fact rows with business values in place of keys."""
    return loaded.select("ride_id", *[F.col(src).alias(dst) for dst, src in BUSINESS_COLUMNS.items()]).distinct()


def left_fact(prepared: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with left lookups: every staged ride survives, an unmatched key is NULL."""
    small = resolve_small_keys(prepared, dims)
    timed = resolve_time_keys(small.select("ride_id", "start_ts", "end_ts", *schemas.FACT_KEYS[2:]), dims["dim_time"])
    return fact_rows(timed)
