"""Hourly counts of a stream: windows close by arrival times, and open ones are read from the state."""

from datetime import datetime
from tripmart.schemas import TRIP_COLUMNS
from tripmart.streaming.hourly import hourly_station_counts, start_hourly_counts

SCHEMA = "ride_id string, started_at string, start_station_id string, received_at timestamp_ntz"
EIGHT = "2025-03-01 08:10:00"


def test_windows_close_once_and_late_rows_do_not_count(spark, tmp_path):
    source, counts, checkpoint = (str(tmp_path / n) for n in ("rows", "counts", "checkpoint"))

    def arrive(*rows):
        spark.createDataFrame(list(rows), SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        start_hourly_counts(stream, counts, checkpoint).awaitTermination()
        closed = {(r.hour % 24, r.station_code): r.rides for r in spark.read.parquet(counts).collect()}
        every = {(str(r.window_start), r.station_code): r.rides for r in hourly_station_counts(spark, counts, checkpoint).collect()}
        return closed, every

    at = lambda day, hour=9: datetime(2025, 3, day, hour)
    # The start in 2099 is a made-up typing error: it must not close the other windows.
    first = [("a", EIGHT, "S", at(1)), ("b", EIGHT, "S", at(1)), ("a", EIGHT, "S", at(1)), ("f", "2099-01-01 00:00:00", "S", at(1))]
    ignored = [("n", None, "S", at(1)), ("n", "no time", "S", at(1)), ("n", EIGHT, None, at(1)), (None, EIGHT, "S", at(1))]
    future = {("2099-01-01 00:00:00", "S"): 1}
    closed, every = arrive(*first, *ignored)
    assert closed == {} and every == {("2025-03-01 08:00:00", "S"): 2} | future

    # At nine on the next day, 25 hours after the hour began, a row still counts.
    closed, every = arrive(("c", EIGHT, "S", at(2)), ("a", EIGHT, "S", at(2)))
    assert closed == {} and every == {("2025-03-01 08:00:00", "S"): 3} | future

    closed, every = arrive(("d", EIGHT, "S", at(5)), ("e", "2025-03-05 07:00:00", "T", at(5)))
    assert closed == {(8, "S"): 3}
    assert every == {("2025-03-01 08:00:00", "S"): 3, ("2025-03-05 07:00:00", "T"): 1} | future
