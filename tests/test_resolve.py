"""Rides find their six keys, or the reason why not; only what a fact row needs is moved to find them."""

from tripmart import schemas
from tripmart.jobs import warehouse
from tripmart.jobs.facts import reconciliation
from tripmart.plans import facts
from tripmart.plans.facts import resolve
from tripmart.plans.staging import prepare
from tripmart.sources.tables import store


def test_rides_are_loaded_narrow_or_rejected_with_the_first_missing_key(spark):
    # Rides made up for this test: (id, start, end, start station, end station, rider).
    noon, one, late = "2025-01-01 12:00:00", "2025-01-01 13:00:00", "2025-01-02 09:00:00"
    rides = [
        ("good", noon, one, "A", "B", "member"), ("good", noon, one, "A", "B", "member"),
        ("start station", noon, one, "X", "Y", "member"), ("end station", noon, late, "A", None, "guest"),
        ("start time", late, late, "A", "B", "guest"), ("end time", noon, late, "A", "B", "member"),
        ("no time", None, one, "A", "B", "member"), ("rider", noon, one, "A", "B", "guest"),
    ]
    rows = spark.createDataFrame(rides, "ride_id string, started_at string, ended_at string, start_station_id string, end_station_id string, member_casual string")
    rows = rows.selectExpr("*", "'bike' AS rideable_type", "'' AS start_station_name", "'' AS end_station_name", *[f"0D AS {c}" for c in ("start_lat", "start_lng", "end_lat", "end_lng")])
    dims = {
        # Noon is stored twice: the lowest key counts.
        "dim_time": spark.createDataFrame([(3, noon), (1, noon), (2, one)], "time_key long, t string").selectExpr("time_key", "CAST(t AS timestamp_ntz) AS ts"),
        "dim_rider": spark.createDataFrame([(5, "member")], "rider_key long, rider_type string"),
        "dim_bike": spark.createDataFrame([(6, "bike")], "bike_key long, bike_type string"),
        "dim_station": spark.createDataFrame([(7, "A"), (8, "B")], "station_key long, station_code string"),
    }
    found = resolve(prepare(rows), dims)
    assert [tuple(r) for r in found.loaded.select("ride_id", *schemas.FACT_KEYS).collect()] == [("good", 1, 2, 5, 7, 8, 6)]
    assert not {"start_station_name", "started_at", "start_lat"} & set(found.loaded.columns)
    assert {r.ride_id: r.reason for r in found.rejected.collect()} == {
        "start station": "start_station", "end station": "end_station", "start time": "start_time",
        "end time": "end_time", "no time": "start_time", "rider": "rider",
    }


def test_a_load_looks_times_up_as_they_are_stored_and_marks_rides_with_the_same_keys(spark):
    # Rides made up for this test: (id, start, end, end station).
    noon, one = "2025-01-01 12:00:00", "2025-01-01 13:00:00"
    rides = [("a", noon, one, "A"), ("b", noon, one, "A"), ("c", noon, noon, "A"), ("c", noon, noon, "A"), ("d", None, one, "A"), ("e", noon, one, None)]
    rows = spark.createDataFrame(rides, "ride_id string, started_at string, ended_at string, end_station_id string")
    rows = rows.selectExpr("*", "'A' AS start_station_id", "'x' AS member_casual", "'x' AS rideable_type", "'' AS start_station_name", "'' AS end_station_name", *[f"0D AS {c}" for c in ("start_lat", "start_lng", "end_lat", "end_lng")])
    dims = {
        "dim_time": spark.createDataFrame([(1, noon), (2, one)], "time_key long, t string").selectExpr("time_key", "CAST(t AS timestamp_ntz) AS ts"),
        "dim_rider": spark.createDataFrame([(5, "x")], "rider_key long, rider_type string"),
        "dim_bike": spark.createDataFrame([(6, "x")], "bike_key long, bike_type string"),
        "dim_station": spark.createDataFrame([(7, "A")], "station_key long, station_code string"),
    }
    found = resolve(prepare(rows), dims, near=True)
    assert sorted((r.ride_id, r.shares_keys) for r in found.loaded.collect()) == [("a", True), ("b", True), ("c", False)]
    assert sorted((r.ride_id, r.reason) for r in found.rejected.collect()) == [("d", "start_time"), ("e", "end_station")]
    assert "time_key" not in found.rejected._jdf.queryExecution().optimizedPlan().toString()


def test_raw_case_rides_are_looked_up_once(spark, small_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(facts, "store", lambda rows: stored.append(rows.columns) or store(rows))
    warehouse.fact_trip_load_raw_case(spark, small_dir)
    assert len([columns for columns in stored if "ride_id" in columns]) == 1


def test_only_rides_staged_again_are_compared_in_full(spark):
    # Staged rows made up for this test; one has no ride id.
    rides = [("a", "x"), ("b", "x"), ("b", "x"), ("b", "y"), (None, "x"), (None, "y")]
    rows = spark.createDataFrame(rides, "ride_id string, end_station_name string")
    rows = rows.selectExpr("*", *[f"'' AS {c}" for c in schemas.TRIP_COLUMNS if c not in rows.columns])
    none = rows.select("ride_id").where("false")
    traced = reconciliation(rows, none, {"quarantine": none, "fact_trip": rows.where("ride_id = 'a'")})
    assert {tuple(r) for r in traced.collect()} == {("a", 1, 1, "loaded"), ("b", 3, 2, "rejected"), (None, 2, 2, "rejected")}
    plan = traced._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Aggregate" in step and "end_station_name" in step]
