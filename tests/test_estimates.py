"""Estimates stay within the error they promise; previews and the teardown report tell the truth."""

import os
from collections import Counter

import pytest

from compare import duck, rows_of
from tripmart.jobs import staging, warehouse
from tripmart.jobs.sql_common import ENDED, STARTED
from tripmart.schemas import TRIP_COLUMNS


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_rides_per_file_are_within_a_twentieth(spark, folder):
    exact = {f: (n, rows) for f, n, rows in duck(folder).execute(
        "SELECT source_file, count(DISTINCT ride_id), count(*) FROM trip_records GROUP BY 1").fetchall()}
    got = staging.approx_distinct_rides_per_file(spark, folder).collect()
    assert {r.source_file: r.rows for r in got} == {f: rows for f, (_, rows) in exact.items()} and len(got) == len(exact)
    for r in got:
        assert abs(r.approx_rides - exact[r.source_file][0]) <= 0.05 * exact[r.source_file][0], r


def test_busiest_hours_and_stations_are_near_their_exact_counts(spark, folder):
    exact = {(h, s): n for h, s, n in duck(folder).execute(
        f"""SELECT hour(ts), start_station_id, count(*) FROM (SELECT {STARTED} AS ts, start_station_id FROM trip_records)
        WHERE ts IS NOT NULL AND start_station_id IS NOT NULL GROUP BY ALL""").fetchall()}
    counted = sum(exact.values())
    got = {(r.hour, r.station_code): r.trips for r in staging.approx_peak_hour_station(spark, folder).collect()}
    assert len(got) == min(10, len(exact))
    assert all(abs(n - exact[group]) <= 0.001 * counted for group, n in got.items())
    tenth = sorted(exact.values(), reverse=True)[:10][-1]
    assert {group for group, n in exact.items() if n > tenth + 0.002 * counted} <= set(got)


def test_duration_quantiles_lie_between_their_neighbouring_ranks(spark, folder):
    bounds = ", ".join(f"quantile_disc(s, {q - 0.01:.2f}), quantile_disc(s, {q + 0.01:.2f})" for q in (0.5, 0.9, 0.99))
    exact = {row[0]: row[1:] for row in duck(folder).execute(
        f"""SELECT bike, count(*), {bounds} FROM (
            SELECT lower(rideable_type) AS bike, epoch({ENDED}) - epoch({STARTED}) AS s
            FROM (SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM trip_records))
        WHERE s >= 0 GROUP BY bike""").fetchall()}
    got = {r.bike_type: r for r in staging.trip_duration_quantiles(spark, folder).collect()}
    assert {bike: r.rides for bike, r in got.items()} == {bike: row[0] for bike, row in exact.items()}
    for bike, (_, *limits) in exact.items():
        for found, low, high in zip((got[bike].p50, got[bike].p90, got[bike].p99), limits[::2], limits[1::2]):
            assert low - 1e-6 <= found <= high + 1e-6, bike


@pytest.mark.parametrize("table", ["prior_trips", "prior_times", "prior_stations", "prior_riders", "prior_bikes"])
def test_previews_show_ten_stored_rows(spark, small_dir, table):
    stored = Counter(rows_of(spark.read.parquet(f"{small_dir}/{table}.parquet").collect()))
    shown = staging.table_preview(spark, small_dir, table)
    found = Counter(rows_of(shown.collect()))
    assert shown.columns == spark.read.parquet(f"{small_dir}/{table}.parquet").columns
    assert found.total() == min(10, stored.total()) and found <= stored


def test_teardown_reports_what_each_table_held(spark, folder):
    tables = ["prior_trips", "prior_times", "prior_bikes", "prior_riders", "prior_stations", "trip_records"]
    count = lambda t: duck(folder).execute(f"SELECT count(*) FROM {t}").fetchone()[0]
    got = sorted(map(tuple, warehouse.drop_star_tables(spark, folder).collect()), key=lambda r: r[1])
    assert got == [(t, n, count(t), False) for n, t in enumerate(tables, 1)]
