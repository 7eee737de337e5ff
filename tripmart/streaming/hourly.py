"""Rides per start hour and start station, counted as rows arrive.

A row counts if it arrives at most ``allowed_lateness_hours`` after its hour
ends, judged by its own arrival time. The watermark follows arrival times too,
so a start time far in the future, as a typing error may leave it, opens a
window of its own and closes none.

Spark's state store holds the rides of each open window. Once no row can count
for a window any more, its count is written and its rides are forgotten. Rows
are expected in order of arrival, give or take ``DISORDER``. Most stations see
only a few rides an hour, so all stations of an hour share one state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripmart.functions import epoch_seconds, parse_timestamp_lenient

DISORDER = "1 hour"
# Hours are numbered from the start of 1970, by the clock on the wall.
COUNTS = "hour long, station_code string, rides long"
# Each different ride of an hour, and the station that it started from.
RIDES = "stations array<string>, rides array<string>"


def closed_windows(stream: DataFrame, allowed_lateness_hours: int = 24) -> DataFrame:
    """A stream of ``hour``, ``station_code`` and ``rides``: each window once, when it can no longer change."""
    open_hours = allowed_lateness_hours + 1

    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stations, rides = state.get if state.exists else ([], [])
        known = pd.DataFrame({"station_code": stations, "ride_id": rides}, dtype=object)
        if state.hasTimedOut:
            state.remove()
            counts = known.groupby("station_code").size()
            yield pd.DataFrame({"hour": key[0], "station_code": counts.index, "rides": counts.to_numpy()})
            return
        known = pd.concat([known, *(batch[["station_code", "ride_id"]] for batch in batches)]).drop_duplicates()
        state.update((known["station_code"].tolist(), known["ride_id"].tolist()))
        state.setTimeoutTimestamp((int(key[0]) + open_hours) * 3_600_000)

    started = parse_timestamp_lenient("started_at")
    rows = stream.select(
        F.floor(epoch_seconds(started) / 3600).alias("hour"),
        F.col("start_station_id").alias("station_code"),
        "ride_id",
        epoch_seconds("received_at").alias("received"),
    )
    rows = rows.where((F.col("received") <= (F.col("hour") + open_hours) * 3600) & F.col("station_code").isNotNull() & F.col("ride_id").isNotNull())
    timed = rows.withColumn("arrived", F.timestamp_seconds("received")).withWatermark("arrived", DISORDER)
    groups = timed.select("hour", "station_code", "ride_id", "arrived").groupBy("hour")
    return groups.applyInPandasWithState(count, COUNTS, RIDES, "append", GroupStateTimeout.EventTimeTimeout)


def start_hourly_counts(stream: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Count what has arrived, write the windows that have closed to ``folder``, and stop."""
    counts = closed_windows(stream).writeStream.format("parquet").outputMode("append")
    return counts.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(folder)


def hourly_station_counts(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """``window_start``, ``station_code`` and ``rides`` of every window so far.

    Closed windows come from ``folder``, open ones from the state of the stopped stream.
    """
    state = spark.read.format("statestore").load(checkpoint)
    rides = state.selectExpr("key.hour", "inline(arrays_zip(value.groupState.stations, value.groupState.rides)) AS (station_code, ride_id)")
    still_open = rides.groupBy("hour", "station_code").agg(F.count(F.lit(1)).alias("rides"))
    counts = spark.read.schema(COUNTS).parquet(folder).unionByName(still_open)
    start = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, CAST(hour AS int))")
    return counts.select(start.alias("window_start"), "station_code", "rides")
