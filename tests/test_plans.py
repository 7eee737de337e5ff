"""Plans stay JVM-side: no Python UDF, no cartesian product, scans read only the needed columns."""

import pytest

from tripmart.jobs import dimensions, facts, staging, warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [warehouse.peak_hour_station, warehouse.bike_type_usage, staging.duplicate_ride_report, dimensions.dim_station_variants,
     facts.trip_keys_sql_nulls, staging.late_arrival_report, staging.trip_duration_quantiles],
)
def test_no_python_and_no_cartesian(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_report_scan_prunes_columns(spark, small_dir):
    text = plan_text(warehouse.bike_type_usage(spark, small_dir))
    assert "ReadSchema: struct<bike_key:bigint>" in text


def test_ride_lookup_pushes_filter(spark, small_dir):
    text = plan_text(staging.staging_ride_lookup(spark, small_dir, "X"))
    assert "PushedFilters: [IsNotNull(ride_id), EqualTo(ride_id,X)]" in text


def test_stored_time_reads_are_bounded_to_the_batch(spark, small_dir):
    from tripmart.operators.lookups import value_range, within
    from tripmart.plans.staging import prepare
    from tripmart.sources.tables import read_parquet_table

    batch = prepare(read_parquet_table(spark, small_dir, "trip_records"))
    times = read_parquet_table(spark, small_dir, "prior_times")
    bounded = times.where(within("ts", value_range(batch, ["start_ts", "end_ts"]), keep_null=True))
    text = plan_text(bounded)
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(ts," in text


def test_only_the_earliest_sightings_are_sorted(spark, small_dir):
    from tripmart.plans.dimensions import first_sightings
    from tripmart.plans.staging import prepare
    from tripmart.sources.tables import read_parquet_table

    lines = plan_text(first_sightings(prepare(read_parquet_table(spark, small_dir, "trip_records")))).splitlines()
    # Sorting all sightings would not fit into memory: a join first leaves those of each station's first moment.
    sorts = [n for n, line in enumerate(lines) if "Sort [station_code" in line]
    left = [n for n, line in enumerate(lines) if "LeftSemi" in line]
    scans = [n for n, line in enumerate(lines) if "FileScan" in line]
    assert sorts and left and min(sorts) < left[0] < scans[0]
