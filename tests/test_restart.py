"""Runs stopped between any two writes and started again equal one that was never stopped."""

import datetime

import pytest

from tripmart import schemas
from tripmart.plans.loads import load_in_order
from tripmart.sources.tables import Warehouse
from tripmart.streaming.hourly import hourly_station_counts, start_hourly_counts
from tripmart.streaming.warehouse import load_stream_batch

T0 = datetime.datetime(2025, 3, 1, 12)


def trip(ride, start="2025-03-01 10:05:00", stations=("A1", "B2"), arrived=T0, file="f1"):
    """A made-up staged row."""
    a, b = stations
    end = "2025-03-01 10:20:00"
    return (ride, "classic_bike", start, end, f"{a} St", a, f"{b} St", b, 40.1, -73.1, 40.2, -73.2, "member", file, arrived)


@pytest.fixture
def staged(spark):
    kinds = {c: "double" for c in schemas.COORDINATE_COLUMNS}
    columns = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in schemas.TRIP_COLUMNS)
    return lambda rows: spark.createDataFrame(rows, f"{columns}, source_file string, received_at timestamp_ntz")


def stop_after(monkeypatch, appends, run):
    """Run until so many appends are done; returns whether the run was stopped."""
    done, append = [], Warehouse.append

    def failing(self, table, df):
        if len(done) == appends:
            raise InterruptedError
        done.append(table)
        append(self, table, df)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "append", failing)
        try:
            run()
        except InterruptedError:
            return True
    return False


def test_batch_sequence_and_stream_stopped_after_each_append(spark, staged, monkeypatch):
    rows = [trip("R1"), trip("R2", stations=("A1", None)), trip("R3"), trip("R3", start="2025-03-01 10:06:00"), trip("R4", file="f2")]
    early = [trip("R1", stations=("A1", "C3"), arrived=T0 - datetime.timedelta(hours=1)), trip("R2", stations=("C3", "A1"))]
    late = staged([*early, trip("R5", stations=("D4", "D4"), arrived=T0 + datetime.timedelta(hours=2))])
    runs = [
        (lambda wh: load_in_order(wh, staged(rows)), ["trip_totals", "fact_trip", "fact_rejects", "fact_quarantine"]),
        (lambda wh: load_stream_batch(wh, late), ["stream_loaded", "fact_trip"]),
    ]
    for run, tables in runs:
        content = lambda wh: {t: sorted(map(str, wh.read(t).collect())) for t in tables}
        whole = Warehouse.scratch(spark)
        run(whole)
        want = content(whole)
        assert want["fact_trip"]
        appends, stopped = 6, True  # the dimensions come before these
        while stopped:
            wh = Warehouse.scratch(spark)
            stopped = stop_after(monkeypatch, appends, lambda: run(wh))
            run(wh)
            assert content(wh) == want, appends
            appends += 1


def test_a_start_in_the_far_future_loses_no_window(spark, staged, tmp_path):
    source, counts, checkpoint = (str(tmp_path / n) for n in ("rows", "counts", "checkpoint"))
    first = staged([trip("R1"), trip("R9", start="2031-01-01 00:00:00")])
    second = staged([trip("R2"), trip("R3", start="2025-03-02 09:00:00"), trip("R4", arrived=T0 + datetime.timedelta(days=2))])
    for batch in (first, second, second):
        batch.coalesce(1).write.mode("append").parquet(source)
        start_hourly_counts(spark.readStream.schema(batch.schema).parquet(source), counts, checkpoint).awaitTermination()
    got = {(r.window_start.isoformat(), r.rides) for r in hourly_station_counts(spark, counts, checkpoint).collect()}
    assert got == {("2025-03-01T10:00:00", 2), ("2031-01-01T00:00:00", 1), ("2025-03-02T09:00:00", 1)}


def test_no_table_of_the_star_outlives_its_teardown(spark):
    wh = Warehouse.scratch(spark)
    wh.create_star()
    wh.drop_star()
    assert spark.sql(f"SHOW TABLES IN `{wh.database}`").count() == 0


def test_fresh_load_sets_different_rides_that_share_all_keys_aside(spark, staged):
    wh = Warehouse.scratch(spark)
    load_in_order(wh, staged([trip("R1"), trip("R2"), trip("R3", stations=("B2", "A1"))]))
    assert [r.ride_id for r in wh.read("fact_trip").collect()] == ["R3"]
    assert sorted(tuple(r) for r in wh.read("fact_quarantine").collect()) == [("R1", "primary_key"), ("R2", "primary_key")]
