"""Table schemas of the trip warehouse: raw staging, typed staging and the star.

Every table has an explicit ``StructType`` so that no job depends on type
inference. Station codes are text: ``4722.10`` and ``4722.1`` are different
stations, and inference would merge them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of a trip file, in file order.
TRIP_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

COORDINATE_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]
TIME_COLUMNS = ["started_at", "ended_at"]

# Arrival columns that staging adds to the trip columns.
ARRIVAL_COLUMNS = ["source_file", "received_at"]

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _trip_fields(time_type: T.DataType, coord_type: T.DataType) -> list[tuple[str, T.DataType]]:
    out = []
    for name in TRIP_COLUMNS:
        if name in TIME_COLUMNS:
            out.append((name, time_type))
        elif name in COORDINATE_COLUMNS:
            out.append((name, coord_type))
        else:
            out.append((name, S))
    return out


# Trip rows as the trip files deliver them: times are text.
RAW_TRIP = _struct(_trip_fields(S, D))
# Trip rows with every column as text, as a string-only CSV scan returns them.
TEXT_TRIP = _struct(_trip_fields(S, S))
# The typed staging table: times parsed to wall-clock timestamps.
TYPED_TRIP = _struct(_trip_fields(TS, D))

RAW_STAGING = _struct(_trip_fields(S, D) + [("source_file", S), ("received_at", TS)])
STAGING = _struct(_trip_fields(TS, D) + [("source_file", S), ("received_at", TS)])

DIM_TIME = _struct(
    [
        ("time_key", L),
        ("ts", TS),
        ("day", I),
        ("iso_week", I),
        ("month", I),
        ("year", I),
        ("hour", I),
        ("minute", I),
        ("second", I),
    ]
)
DIM_RIDER = _struct([("rider_key", L), ("rider_type", S)])
DIM_BIKE = _struct([("bike_key", L), ("bike_type", S)])
DIM_STATION = _struct(
    [
        ("station_key", L),
        ("station_code", S),
        ("station_name", S),
        ("longitude", D),
        ("latitude", D),
    ]
)

FACT_KEYS = [
    "start_time_key",
    "end_time_key",
    "rider_key",
    "start_station_key",
    "end_station_key",
    "bike_key",
]
FACT_TRIP = _struct([("ride_id", S)] + [(k, L) for k in FACT_KEYS])

# Rows a load could not place in the fact, with the reason.
FACT_REJECTS = _struct(
    [
        ("ride_id", S),
        ("started_at", S),
        ("ended_at", S),
        ("start_station_id", S),
        ("end_station_id", S),
        ("reason", S),
    ]
)
# Ride ids a load held back because their fact rows conflict.
FACT_QUARANTINE = _struct([("ride_id", S), ("reason", S)])

# Star tables, their schemas and their surrogate keys.
STAR = {
    "dim_time": (DIM_TIME, "time_key"),
    "dim_rider": (DIM_RIDER, "rider_key"),
    "dim_bike": (DIM_BIKE, "bike_key"),
    "dim_station": (DIM_STATION, "station_key"),
    "fact_trip": (FACT_TRIP, None),
}

# Which dimension each fact key points at.
FACT_REFERENCES = {
    "start_time_key": ("dim_time", "time_key"),
    "end_time_key": ("dim_time", "time_key"),
    "rider_key": ("dim_rider", "rider_key"),
    "start_station_key": ("dim_station", "station_key"),
    "end_station_key": ("dim_station", "station_key"),
    "bike_key": ("dim_bike", "bike_key"),
}

# Column length limits in characters: staging table, then warehouse tables.
STAGING_LIMITS = {
    "ride_id": 50,
    "rideable_type": 20,
    "start_station_name": 255,
    "start_station_id": 50,
    "end_station_name": 255,
    "end_station_id": 50,
    "member_casual": 20,
}
WAREHOUSE_LIMITS = {
    "station_name": 100,
    "station_code": 50,
    "rider_type": 20,
    "bike_type": 50,
    "ride_id": 50,
}
# The warehouse column each staging column feeds.
FEEDS = {
    "ride_id": "ride_id",
    "rideable_type": "bike_type",
    "start_station_name": "station_name",
    "end_station_name": "station_name",
    "start_station_id": "station_code",
    "end_station_id": "station_code",
    "member_casual": "rider_type",
}


def ddl(schema: T.StructType) -> str:
    """The schema as a column list for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
