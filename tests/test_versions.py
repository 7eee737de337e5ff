"""Readers see loads whole; loads read only the months and buckets that they need; totals stay current."""

import datetime

import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.plans import reports
from tripmart.plans.loads import BatchLoad, load_in_order
from tripmart.sources.tables import Warehouse


def trips(spark, rows, file="f1"):
    """Made-up staged rows from ride id, start time and stations."""
    at = datetime.datetime(2025, 3, 1)
    full = [(r, "bike", t, t, f"{a} St", a, f"{b} St", b, 40.1, -73.1, 40.2, -73.2, "member", file, at) for r, t, a, b in rows]
    return spark.createDataFrame(full, schemas.RAW_STAGING)


FIRST = [("R1", "2025-01-05 10:00:00", "A", "B"), ("R2", "2025-02-05 11:00:00", "B", "A"), ("R3", "2025-03-05 11:00:00", "B", "A"), ("R4", None, "A", "B")]
SECOND = [("R1", "2025-04-05 10:00:00", "A", "B"), ("R5", "2025-02-05 11:30:00", "C", "A"), ("R6", "2031-02-05 11:30:00", "C", "A"), ("R7", "2025-02-05 11:00:00", "X", "A")]


def sizes(star):
    return {name: df.count() for name, df in star.items()}


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse.scratch(spark)
    load_in_order(wh, trips(spark, FIRST))
    return wh


def test_a_load_is_seen_whole_and_earlier_versions_stay(spark, loaded):
    reader = Warehouse(spark, loaded.database)
    before = sizes(reader.star())
    load = BatchLoad(loaded, trips(spark, SECOND, "f2"), batch="f2")
    load.append_dimensions()
    assert sizes(reader.star()) == before and loaded.read("dim_station").count() == 4
    load.append_fact(load.plan())
    assert sizes(reader.star()) == before and reader.trip_totals().agg(F.sum("trips")).first()[0] == 4
    # The stopped load is run again, from its start.
    load_in_order(loaded, trips(spark, SECOND, "f2"))
    assert {r.ride_id for r in reader.star()["fact_trip"].collect()} == {f"R{n}" for n in range(1, 8)}
    assert sizes(reader.star(0)) == before
    found = {(r.version, r.batch, r.table_name): r.row_count for r in reader.version_sizes().collect()}
    assert found == {(v, f"f{v + 1}", t): n for v in (0, 1) for t, n in sizes(reader.star(v)).items()}
    full, totals = reader.star(), reports.reports_from_totals(reader.trip_totals(), reader.star())
    assert totals["peak_hour_station"].collect() == reports.peak_hour_station(full["fact_trip"], full["dim_time"], full["dim_station"]).collect()
    assert totals["peak_hour_rider"].collect() == reports.peak_hour_rider(full["fact_trip"], full["dim_time"], full["dim_rider"]).collect()
    assert totals["bike_type_usage"].collect() == reports.bike_type_usage(full["fact_trip"], full["dim_bike"]).collect()


def test_one_ride_in_the_far_future_opens_no_other_months(spark, loaded):
    load = BatchLoad(loaded, trips(spark, SECOND))
    load.append_dimensions(only=["dim_rider"])
    assert load.months == [202502, 202504, 203102]
    for table in ("dim_time", "fact_trip"):
        scan = loaded.read(table, months=load.months)
        plan = scan._jdf.queryExecution().executedPlan().toString()
        assert "in_month" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
        # Rides of January and March stay unread; those without a time are always looked at.
        if table == "fact_trip":
            assert not {"R1", "R3"} & {r.ride_id for r in scan.collect()} and "R4" in {r.ride_id for r in scan.collect()}


def test_only_the_batch_is_shuffled_to_stored_rides(spark, loaded):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ids = trips(spark, SECOND).select("ride_id")
        plan = ids.join(loaded.read("loaded_rides"), "ride_id", "left_semi")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    batch, stored = plan.split("SortMergeJoin")[1].split("FileScan")[0], plan.split("FileScan")[1]
    assert plan.count("Exchange") == 1 and "Exchange" in batch and "Bucketed: true" in stored


def test_a_rewrite_stopped_anywhere_leaves_a_whole_table(spark, monkeypatch):
    wh = Warehouse.scratch(spark)
    wh.append("stg_trips", spark.range(50).selectExpr("id", "id * 1.0 AS lat"))
    old, new = {(n, float(n)) for n in range(50)}, {(n, n + 1.0) for n in range(50)}
    rows = lambda: {(r.id, float(r.lat)) for r in wh.read("stg_trips").collect()}
    sql = type(spark).sql

    def stopping(self, text, *args, **options):
        if text.startswith("ALTER"):
            assert rows() == old
            if stop:
                raise InterruptedError
        return sql(self, text, *args, **options)

    monkeypatch.setattr(type(spark), "sql", stopping)
    stop = True
    with pytest.raises(InterruptedError):
        wh.replace_columns("stg_trips", {"lat": F.col("lat") + 1})
    assert rows() == old
    stop = False
    wh.replace_columns("stg_trips", {"lat": F.col("lat") + 1})
    assert rows() == new
    with pytest.raises(ValueError):
        wh.replace_columns("fact_trip", {})


def test_a_stored_batch_is_read_by_several_tasks(spark):
    from tripmart.sources.tables import store

    # All rows lie in one partition, as the rides of one month do in a table sorted by time.
    rows = spark.range(0, 4_000_000, 1, 1).selectExpr("id", "hash(id) AS mixed", "CAST(id % 2 AS int) AS part")
    batch = store(rows, by="part").where("part = 1")
    per_task = batch.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1 and sum(r[1] for r in per_task) == 2_000_000
