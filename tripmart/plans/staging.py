"""Staging rows: typing, normalisation and station sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import lower_category, parse_timestamp_lenient, parse_timestamp_strict
from tripmart.operators.rows import stack_roles


def typed_staging(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Raw staging rows with both times parsed to wall-clock timestamps, repeats kept."""
    parse = parse_timestamp_strict if strict else parse_timestamp_lenient
    return raw.withColumns({c: parse(c) for c in schemas.TIME_COLUMNS})


def prepare(raw: DataFrame, normalize: bool = True) -> DataFrame:
    """Raw staging rows plus the parsed values a load works with.

    Adds ``start_ts`` and ``end_ts`` (parsed times), and ``rider_type`` and
    ``bike_type`` (lower-cased, not trimmed, unless ``normalize=False``). The
    raw columns stay so that rejected rows can be reported as staged.
    """
    kind = lower_category if normalize else F.col
    return raw.withColumns(
        {
            "start_ts": parse_timestamp_lenient("started_at"),
            "end_ts": parse_timestamp_lenient("ended_at"),
            "rider_type": kind("member_casual"),
            "bike_type": kind("rideable_type"),
        }
    )


SIGHTING_ROLES = {
    "start": {
        "station_code": "start_station_id",
        "station_name": "start_station_name",
        "latitude": "start_lat",
        "longitude": "start_lng",
    },
    "end": {
        "station_code": "end_station_id",
        "station_name": "end_station_name",
        "latitude": "end_lat",
        "longitude": "end_lng",
    },
}


def station_sightings(prepared: DataFrame, keep: tuple[str, ...] = ("ride_id", "received_at", "start_ts")) -> DataFrame:
    """Start and end station of every row as one list of complete sightings, starts first.

    A sighting is complete when code, name, latitude and longitude are all
    non-NULL. ``role_order`` is 0 for a start and 1 for an end sighting.
    """
    stacked = stack_roles(prepared, SIGHTING_ROLES, keep=keep, ordinal_col="role_order")
    complete = F.col("station_code").isNotNull() & F.col("station_name").isNotNull()
    complete = complete & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return stacked.where(complete)
