"""A ten-row staging batch with known outputs for dimensions, fact, rejects and reports."""

import datetime as dt

import duckdb
import pytest

from tripmart import schemas
from tripmart.jobs.sql_common import FRESH_LOAD_ROWS, FRESH_QUARANTINE
from tripmart.plans import reports
from tripmart.plans.loads import plan_in_memory

# Made-up rides for the test: each exercises one rule (see the comments).
EDGE = [
    # ISO week 1 of calendar year 2024, fractional second; its end sighting of Beta loses to R02's start sighting.
    ("R01", "electric_bike", "2024-12-30 08:00:00.900", "2024-12-30 08:10:00", "Alpha", "100.06", "Beta", "100.10", 40.71, -73.91, 40.729, -73.929, "member"),
    # Starts at the instant R01 ends: both share one time row.
    ("R02", "classic_bike", "2024-12-30 08:10:00", "2024-12-30 08:20:00", "Beta", "100.10", "Alpha", "100.06", 40.72, -73.92, 40.71, -73.91, "casual"),
    # Mixed case; later coordinates for Alpha lose.
    ("R03", "Electric_Bike", "2025-01-01 08:30:00", "2025-01-01 08:40:00", "Alpha", "100.06", "Beta", "100.10", 40.711, -73.911, 40.72, -73.92, "MEMBER"),
    # No end time.
    ("R04", "electric_bike", "2025-01-01 09:00:00", None, "Alpha", "100.06", "Beta", "100.10", 40.71, -73.91, 40.72, -73.92, "member"),
    # No end station.
    ("R05", "electric_bike", "2025-01-01 09:10:00", "2025-01-01 09:20:00", "Alpha", "100.06", None, None, 40.71, -73.91, None, None, "member"),
    # An alphanumeric, end-only station.
    ("R06", "classic_bike", "2025-01-01 17:00:00", "2025-01-01 17:30:00", "Beta", "100.10", "Gamma", "JC001", 40.72, -73.92, 40.73, -74.03, "casual"),
    # A station never seen with coordinates.
    ("R07", "classic_bike", "2025-01-01 17:05:00", "2025-01-01 17:35:00", "Beta", "100.10", "Delta", "200.01", 40.72, -73.92, None, None, "member"),
    # No rider type; a round trip.
    ("R08", "docked_bike", "2025-01-01 18:00:00", "2025-01-01 18:10:00", "Alpha", "100.06", "Alpha", "100.06", 40.71, -73.91, 40.71, -73.91, None),
    # An exact copy, and a start inside a daylight-saving gap.
    ("R09", "electric_bike", "2025-03-09 02:30:00", "2025-03-09 03:10:00", "Beta", "100.10", "Alpha", "100.06", 40.72, -73.92, 40.71, -73.91, "member"),
    ("R09", "electric_bike", "2025-03-09 02:30:00", "2025-03-09 03:10:00", "Beta", "100.10", "Alpha", "100.06", 40.72, -73.92, 40.71, -73.91, "member"),
]


@pytest.fixture(scope="module")
def plan(spark):
    received = dt.datetime(2025, 4, 1)
    raw = spark.createDataFrame([r + ("edge.csv", received) for r in EDGE], schemas.RAW_STAGING)
    return plan_in_memory(raw)


def test_dimension_sizes(plan):
    assert plan.dims["dim_time"].count() == 17
    assert plan.dims["dim_rider"].count() == 3
    assert plan.dims["dim_bike"].count() == 3


def test_first_sightings_win(plan):
    rows = {tuple(r) for r in plan.dims["dim_station"].select("station_code", "station_name", "longitude", "latitude").collect()}
    assert rows == {("100.06", "Alpha", -73.91, 40.71), ("100.10", "Beta", -73.92, 40.72), ("JC001", "Gamma", -74.03, 40.73)}


def test_fact_and_rejects(plan):
    assert sorted(r[0] for r in plan.fact.collect()) == ["R01", "R02", "R03", "R04", "R06", "R08", "R09"]
    rejects = {(r.ride_id, r.reason) for r in plan.rejects.collect()}
    assert rejects == {("R05", "end_station"), ("R07", "end_station")}


def test_time_row_shared_and_null_member(plan):
    times = plan.dims["dim_time"]
    assert times.where("ts IS NULL").count() == 1
    assert times.orderBy("time_key").collect()[-1].ts is None


def test_reports(plan):
    dims = plan.dims
    q1 = [tuple(r) for r in reports.peak_hour_station(plan.fact, dims["dim_time"], dims["dim_station"]).collect()]
    assert q1 == [(8, "Alpha", 2), (2, "Beta", 1), (8, "Beta", 1), (9, "Alpha", 1), (17, "Beta", 1), (18, "Alpha", 1)]
    q2 = [tuple(r) for r in reports.peak_hour_rider(plan.fact, dims["dim_time"], dims["dim_rider"]).collect()]
    assert q2 == [(8, "member", 2), (2, "member", 1), (8, "casual", 1), (9, "member", 1), (17, "casual", 1), (18, None, 1)]
    q3 = [tuple(r) for r in reports.bike_type_usage(plan.fact, dims["dim_bike"]).collect()]
    assert q3 == [("electric_bike", 4), ("classic_bike", 2), ("docked_bike", 1)]


def test_results_do_not_depend_on_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        received = dt.datetime(2025, 4, 1)
        raw = spark.createDataFrame([r + ("edge.csv", received) for r in EDGE], schemas.RAW_STAGING)
        p = plan_in_memory(raw)
        q1 = [tuple(r) for r in reports.peak_hour_station(p.fact, p.dims["dim_time"], p.dims["dim_station"]).collect()]
        assert q1 == [(8, "Alpha", 2), (2, "Beta", 1), (8, "Beta", 1), (9, "Alpha", 1), (17, "Beta", 1), (18, "Alpha", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_fresh_load_holds_back_rides_that_share_all_keys(spark, tmp_path):
    received = dt.datetime(2025, 4, 1)
    first, twin = EDGE[0], ("R10", *EDGE[0][1:])
    # R11 has two versions, one of them equal to R02.
    versions = [("R11", *EDGE[1][1:]), ("R11", *EDGE[2][1:])]
    raw = spark.createDataFrame([r + ("edge.csv", received) for r in [first, twin, *EDGE[1:2], *EDGE[3:], *versions]], schemas.RAW_STAGING)
    raw.write.parquet(f"{tmp_path}/trip_records.parquet")
    plan = plan_in_memory(raw)
    assert sorted(r[0] for r in plan.fact.collect()) == ["R04", "R06", "R08", "R09"]
    assert {r.ride_id for r in plan.rejects.where("reason = 'conflict'").collect()} == {"R01", "R02", "R10", "R11"}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW trip_records AS SELECT * FROM '{tmp_path}/trip_records.parquet/*.parquet'")
    assert sorted(r[0] for r in con.execute(f"SELECT ride_id FROM ({FRESH_LOAD_ROWS})").fetchall()) == ["R04", "R06", "R08", "R09"]
    assert {r[0] for r in con.execute(FRESH_QUARANTINE).fetchall()} == {"R01", "R02", "R10", "R11"}
