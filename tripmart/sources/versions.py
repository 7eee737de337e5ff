"""Loads that readers see whole or not at all, and a star that can be read as any load left it.

Rows of the star's tables carry the load that wrote them, as a partition column.
A load is committed by one row in a log, written last; readers take only rows of
committed loads, so they see a load's dimensions, fact, totals and rejects at once.
What a stopped load has written stays unseen: running it again is a new load.

The log also keeps what a load would otherwise have to scan for: the largest key
of each table, and counts taken while the rows were written. One writer at a
time; any number of readers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas

LOAD, MONTH = "load_id", "in_month"

LOG = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField(LOAD, T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("largest_keys", T.MapType(T.StringType(), T.LongType())),
        T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
    ]
)

FILES = T.StructType([T.StructField("file_name", T.StringType())])
LEDGER = T.StructType([T.StructField("ride_id", T.StringType())])
TOTALS = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("has_time", T.BooleanType()),
        T.StructField("start_station_key", T.LongType()),
        T.StructField("rider_key", T.LongType()),
        T.StructField("bike_key", T.LongType()),
        T.StructField("trips", T.LongType()),
    ]
)

# Tables whose rows belong to loads, and those of them that grow with the rides and are split by month.
VERSIONED = {name: schema for name, (schema, _) in schemas.STAR.items()} | {
    "fact_rejects": schemas.FACT_REJECTS,
    "fact_quarantine": schemas.FACT_QUARANTINE,
    "loaded_rides": LEDGER,
    "trip_totals": TOTALS,
    "loaded_files": FILES,
}
BY_MONTH = {"dim_time", "fact_trip"}


@dataclass
class Load:
    """One committed load, or the one being written."""

    version: int
    load_id: str
    batch: str | None = None
    largest_keys: dict[str, int] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)

    def row(self) -> tuple:
        return self.version, self.load_id, self.batch, self.largest_keys, self.counts


def month_of(ts: str | Column) -> Column:
    """The month of a time as a number such as 202501, NULL for no time."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def months_of(rows: DataFrame, times: list[str]) -> list[int]:
    """The months in which any of the times lie: one number for each month, however many rows there are."""
    found = rows.select(F.explode(F.array(*[month_of(c) for c in times])).alias(MONTH)).where(f"{MONTH} IS NOT NULL")
    return sorted(r[0] for r in found.distinct().collect())


def partition_columns(table: str) -> list[str]:
    return [MONTH, LOAD] if table in BY_MONTH else [LOAD]


def visible(rows: DataFrame, table: str, loads: list[Load], months: list[int] | None) -> DataFrame:
    """The rows of the given loads, and of the given months or none; both only open the folders needed."""
    seen = rows.where(F.col(LOAD).isin([load.load_id for load in loads]))
    if months is not None and table in BY_MONTH:
        seen = seen.where(F.col(MONTH).isin(months) | F.col(MONTH).isNull())
    return seen


def with_times(fact: DataFrame, times: DataFrame) -> DataFrame:
    """Fact rows with their start time ``started_at`` and whether they have a time row at all."""
    starts = times.select(F.col("time_key").alias("start_time_key"), F.col("ts").alias("started_at"), F.lit(True).alias("has_time"))
    return fact.join(starts, "start_time_key", "left").withColumn("has_time", F.coalesce("has_time", F.lit(False)))


def trip_totals(fact: DataFrame) -> DataFrame:
    """Trips per start hour, station, rider and bike of fact rows with ``started_at`` and ``has_time``."""
    keys = ["has_time", "start_station_key", "rider_key", "bike_key"]
    return fact.groupBy(F.hour("started_at").alias("hour"), *keys).agg(F.count(F.lit(1)).alias("trips"))
