"""Incremental loads onto a stored star: repeatable, restartable and key-stable."""

import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.jobs import warehouse
from tripmart.plans.loads import BatchLoad
from tripmart.sources.tables import Warehouse, prior_star, read_parquet_table

TABLES = ["dim_time", "dim_rider", "dim_bike", "dim_station", "fact_trip"]


def star_rows(wh):
    return {t: sorted(map(tuple, wh.read(t).collect()), key=str) for t in TABLES}


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    wh = Warehouse.scratch(spark)
    wh.create_star()
    wh.import_tables(prior_star(spark, small_dir))
    raw = read_parquet_table(spark, small_dir, "trip_records")
    _, written = BatchLoad(wh, raw).run()
    return wh, raw, written


def test_stored_members_keep_keys(loaded, spark, small_dir):
    wh, _, _ = loaded
    prior = prior_star(spark, small_dir)
    for table in ["dim_station", "dim_rider", "dim_bike", "dim_time"]:
        before = {tuple(r) for r in prior[table].collect()}
        after = {tuple(r) for r in wh.read(table).collect()}
        assert before <= after


def test_keys_unique_and_codes_unique(loaded):
    wh, _, _ = loaded
    for table, (_, key) in schemas.STAR.items():
        if key:
            df = wh.read(table)
            assert df.count() == df.select(key).distinct().count()
    st = wh.read("dim_station")
    assert st.count() == st.select("station_code").distinct().count()


def test_new_rides_are_unique_and_not_stored_before(loaded, spark, small_dir):
    _, _, written = loaded
    fact = written["fact_trip"]
    assert fact.count() == fact.select("ride_id").distinct().count()
    prior_ids = prior_star(spark, small_dir)["fact_trip"].select("ride_id")
    assert fact.join(prior_ids, "ride_id", "left_semi").count() == 0


def test_repeated_run_adds_nothing(loaded):
    wh, raw, _ = loaded
    before = star_rows(wh)
    _, written = BatchLoad(wh, raw).run()
    assert written["fact_trip"].count() == 0
    assert star_rows(wh) == before


def test_restart_after_partial_dimensions_equals_one_run(loaded, spark, small_dir):
    wh, raw, written = loaded
    other = Warehouse.scratch(spark)
    other.create_star()
    other.import_tables(prior_star(spark, small_dir))
    BatchLoad(other, raw).append_dimensions(only=["dim_station", "dim_bike"])
    _, again = BatchLoad(other, raw).run()
    def key(r):
        return r.ride_id

    assert sorted(again["fact_trip"].select("ride_id", *schemas.FACT_KEYS).collect(), key=key) == sorted(
        written["fact_trip"].select("ride_id", *schemas.FACT_KEYS).collect(), key=key
    )
    assert star_rows(other) == star_rows(wh)


def test_time_lookup_uses_lowest_key(loaded, spark, small_dir):
    wh, _, written = loaded
    times = prior_star(spark, small_dir)["dim_time"]
    lowest = times.groupBy("ts").agg(F.min("time_key").alias("low"))
    fact = written["fact_trip"]
    used = fact.select(F.col("start_time_key").alias("time_key")).join(times, "time_key")
    assert used.join(lowest, "ts").where("time_key <> low").count() == 0


def test_batch_sequence_loads_each_ride_once_and_resumes(spark, small_dir):
    from tripmart.plans.loads import load_in_order

    wh = Warehouse.scratch(spark)
    wh.create_star()
    wh.import_tables(prior_star(spark, small_dir))
    raw = read_parquet_table(spark, small_dir, "trip_records")
    added = load_in_order(wh, raw).collect()
    ids = [r.ride_id for r in added]
    assert len(ids) == len(set(ids))
    prior_ids = {r.ride_id for r in prior_star(spark, small_dir)["fact_trip"].select("ride_id").collect()}
    assert not prior_ids & set(ids)
    fact = wh.read("fact_trip")
    assert fact.count() == len(prior_star(spark, small_dir)["fact_trip"].collect()) + len(ids)
    for table, (_, key) in schemas.STAR.items():
        if key:
            df = wh.read(table)
            assert df.count() == df.select(key).distinct().count()
    # Batches are recorded, so running again finds nothing left to load.
    again = load_in_order(wh, raw).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, added))
    assert wh.read("fact_trip").count() == fact.count()


@pytest.mark.parametrize("load", [warehouse.fact_trip_load, warehouse.fact_trip_load_raw_case])
def test_keys_are_found_when_joins_are_planned_anew(spark, small_dir, load):
    # Joins begin as sort-merge joins, and adaptive execution turns them into broadcasts.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m", "spark.sql.unionOutputPartitioning": "true"}
    want = load(spark, small_dir).count()
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert load(spark, small_dir).count() == want > 0
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
