"""Dimension builders: candidate members, new members and their surrogate keys.

Every builder works incrementally: members already stored keep their keys,
new members are numbered from the stored maximum plus one in business-key
order (NULL last), and a member is never stored twice. A fresh load is the
same computation against empty stored dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import calendar_parts
from tripmart.operators.keys import base_key, dense_keys
from tripmart.operators.lookups import anti_join_new, value_range, within
from tripmart.operators.rows import first_by
from tripmart.plans.staging import station_sightings
from tripmart.session import at_once, keep_unions_apart

# The order in which a station's sightings compete: start before end, then
# start time (NULL last), then ride id, name and position.
SIGHTING_ORDER = ["role_order", "start_ts", "ride_id", "station_name", "latitude", "longitude"]


def instants(prepared: DataFrame) -> DataFrame:
    """Distinct start and end instants, NULL included if any time is NULL."""
    return prepared.select(F.explode(F.array("start_ts", "end_ts")).alias("ts")).distinct()


def with_calendar_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumns(calendar_parts(ts))


def time_members(new_instants: DataFrame, base) -> DataFrame:
    """Time dimension rows for new instants, keyed from ``base + 1`` in ts order, NULL last."""
    keyed = dense_keys(new_instants.select("ts"), "time_key", ["ts"], base, scalable=True)
    return with_calendar_parts(keyed).select(*schemas.DIM_TIME.fieldNames())


def category_values(prepared: DataFrame, col: str, out: str) -> DataFrame:
    """Distinct values of a categorical column, NULL included."""
    return prepared.select(F.col(col).alias(out)).distinct()


def category_members(new_values: DataFrame, value: str, key: str, base) -> DataFrame:
    """Keyed rows for new values in code-point order, NULL last (a bounded domain)."""
    return dense_keys(new_values, key, [value], base).select(key, value)


def first_sightings(prepared: DataFrame) -> DataFrame:
    """One row per station code: its first complete sighting.

    The moment of the first sighting is found first: a moment has a fixed width,
    so Spark combines the sightings by hashing. Only those of that moment, few of
    all, are then compared by texts, for which Spark has to sort them.
    """
    sightings = station_sightings(prepared)
    untimed = F.col("start_ts").isNull().alias("_untimed")
    moments = sightings.groupBy("station_code", "role_order", untimed).agg(F.min("start_ts").alias("start_ts"))
    # One row per station.
    first = F.broadcast(first_by(moments, ["station_code"], SIGHTING_ORDER[:2], SIGHTING_ORDER[:2]).toDF("_code", "_role", "_ts"))
    at_first = (F.col("station_code") == F.col("_code")) & (F.col("role_order") == F.col("_role")) & F.col("start_ts").eqNullSafe(F.col("_ts"))
    return first_by(
        sightings.join(first, at_first, "left_semi"),
        ["station_code"],
        SIGHTING_ORDER,
        ["station_name", "longitude", "latitude"],
    )


def station_members(new_firsts: DataFrame, base) -> DataFrame:
    """Keyed station rows for new codes, in code order."""
    return dense_keys(new_firsts, "station_key", ["station_code"], base).select(*schemas.DIM_STATION.fieldNames())


@dataclass
class DimensionDelta:
    """Candidate and new members of the four dimensions for one batch."""

    candidates: dict[str, DataFrame]
    new: dict[str, DataFrame]
    # Counts the station codes seen while the new stations are worked out.
    stations_seen: Observation


def dimension_delta(prepared: DataFrame, stored: dict[str, DataFrame | None], largest_keys: dict[str, int] | None = None) -> DimensionDelta:
    """Candidates from staging and the keyed new members each stored dimension lacks.

    ``stored`` maps ``dim_time``, ``dim_rider``, ``dim_bike`` and ``dim_station``
    to the stored table or ``None`` for an empty star. Times, riders and bikes
    compare NULL-safely; station codes compare as exact text. With the
    ``largest_keys`` of the stored dimensions, the stored times need only hold
    the months of this batch and the NULL member.
    """
    def base(table: str, key: str):
        return base_key(stored.get(table), key) if largest_keys is None else F.lit(largest_keys.get(table, 0)).cast("long")

    cand_time = instants(prepared)
    cand_rider = category_values(prepared, "rider_type", "rider_type")
    cand_bike = category_values(prepared, "bike_type", "bike_type")
    seen = Observation()
    cand_station = first_sightings(prepared).observe(seen, F.count(F.lit(1)).alias("stations"))

    def new_of(cand: DataFrame, table: str, col: str, right: str, s: DataFrame | None = None) -> DataFrame:
        s = stored.get(table) if s is None else s
        return cand if s is None else anti_join_new(cand, s, col, right, null_matches=table != "dim_station")

    # The stored time dimension grows with the fact; only its rows inside the
    # batch's time range (and the NULL member) can match, and that range is a
    # filter the Parquet scan applies to skip files and row groups.
    stored_times = stored.get("dim_time")
    if stored_times is not None and largest_keys is None:
        stored_times = stored_times.where(within("ts", value_range(prepared, ["start_ts", "end_ts"]), keep_null=True))
    # New members are computed once and read back by every lookup. Time members
    # are checkpointed by their key numbering; the others are bounded.
    new_time, new_rider, new_bike, new_station = at_once(
        lambda: time_members(new_of(cand_time, "dim_time", "ts", "ts", stored_times), base("dim_time", "time_key")),
        lambda: category_members(
            new_of(cand_rider, "dim_rider", "rider_type", "rider_type"), "rider_type", "rider_key", base("dim_rider", "rider_key")
        ).checkpoint(),
        lambda: category_members(
            new_of(cand_bike, "dim_bike", "bike_type", "bike_type"), "bike_type", "bike_key", base("dim_bike", "bike_key")
        ).checkpoint(),
        lambda: station_members(
            new_of(cand_station, "dim_station", "station_code", "station_code"), base("dim_station", "station_key")
        ).checkpoint(),
    )
    return DimensionDelta(
        candidates={"time": cand_time, "rider": cand_rider, "bike": cand_bike, "station": cand_station},
        new={"dim_time": new_time, "dim_rider": new_rider, "dim_bike": new_bike, "dim_station": new_station},
        stations_seen=seen,
    )


def extended(stored: dict[str, DataFrame | None], new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each stored dimension with its new members appended (without writing)."""
    out = {}
    keep_unions_apart(next(iter(new.values())).sparkSession)
    for table, rows in new.items():
        s = stored.get(table)
        out[table] = rows if s is None else s.select(*rows.columns).unionByName(rows)
    return out
