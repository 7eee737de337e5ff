"""CSV lines: exact line numbers, quoting, null tokens and the reasons for unusable lines."""

import csv
import io
import os
import tempfile

import pytest

from tripmart import schemas
from tripmart.plans.ingest import ingest_folder
from tripmart.sources import csv as trip_csv
from tripmart.sources.tables import Warehouse

HEADER = ",".join(schemas.TRIP_COLUMNS)
# Made-up trip lines for the test, with the dirt real files carry.
LINES = [
    "﻿" + HEADER,
    'A1,classic_bike,2025-01-01 05:45:17,2025-01-01 06:19:24,"Dune St & Union Pl, Annex",4722.10,"Say ""Hi"" Pl",6507.30,40697237,-73937962,40.62,-73.97,member',
    "A2,electric_bike,01.01.2025 06:17,01.01.2025 06:30,Mill Rd,NB0007,NA,NA,40.1,-73.2,NA,NA,casual\r",
    "",
    HEADER,
    "A3,classic_bike,2025-01-01 07:00:00,2025-01-01 07:05:00,Pier Ln,",
    'A4,classic_bike,2025-01-01 07:00:00,2025-01-01 07:05:00,"Pier Ln,3000.01',
    "A5,classic_bike,2025-01-01 07:00:00,2025-01-01 07:05:00,Pier Ln,3000.01,Mill Rd,3000.02,40.1,-73.2,40.2,-73.3,member,1",
    "A6,classic_bike,2025-01-01 07:00:00,2025-01-01 07:05:00,Pier Ln,3000.01,Mill Rd,3000.02,north,-73.2,40.2,-73.3,member",
    "\r",
]


def write_file(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines))


def test_lines_and_reasons(spark):
    folder = tempfile.mkdtemp(prefix="trip-csv-")
    write_file(folder, "a.csv", LINES)
    write_file(folder, "b.csv", [HEADER] + LINES[1:3])
    lines = trip_csv.read_lines(spark, folder)
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert got[("a.csv", 2)] == LINES[1]
    assert got[("b.csv", 3)] == LINES[2]
    assert len([k for k in got if k[0] == "a.csv"]) == len(LINES)
    reasons = {(r.file_name, r.line_no): r.reason for r in trip_csv.malformed(lines).collect()}
    assert reasons == {
        ("a.csv", 1): "header", ("a.csv", 4): "blank", ("a.csv", 5): "header", ("a.csv", 6): "field_count",
        ("a.csv", 7): "quote", ("a.csv", 8): "field_count", ("a.csv", 9): "number", ("a.csv", 10): "blank",
        ("b.csv", 1): "header",
    }


def test_strings_match_python_csv(spark):
    folder = tempfile.mkdtemp(prefix="trip-csv-")
    write_file(folder, "a.csv", LINES)
    got = {r.ride_id: tuple(r) for r in trip_csv.scan_strings(trip_csv.read_lines(spark, folder)).collect()}
    assert set(got) == {"A1", "A2", "A6"}
    for line in LINES[1:3]:
        fields = next(csv.reader(io.StringIO(line.rstrip("\r"))))
        want = tuple(None if f in ("", "NA", "NULL") else f for f in fields)
        assert got[fields[0]] == want
    typed = {r.ride_id: r for r in trip_csv.scan_typed(trip_csv.read_lines(spark, folder)).collect()}
    assert typed["A1"].start_station_id == "4722.10" and typed["A1"].start_lat == 40697237.0
    assert typed["A2"].end_lat is None and typed["A6"].start_lat is None


def test_odd_fields(spark):
    folder = tempfile.mkdtemp(prefix="trip-csv-")
    rest = ",2025-01-01 07:00:00,2025-01-01 07:05:00,%s,3000.01,Mill Rd,3000.02,40.1,-73.2,40.2,-73.3,member"
    long = "x" * 100_000
    names = ['ab"c"d', f'"{long}"', '"' + '""' * 50_000 + '"', "left\rright"]
    write_file(folder, "a.csv", [HEADER, "," + (rest % "Pier")[1:].replace("2025", "t,2025", 1), *(f"B{i},t{rest % n}" for i, n in enumerate(names))])
    lines = trip_csv.read_lines(spark, folder)
    got = {r.ride_id: r.start_station_name for r in trip_csv.scan_strings(lines).collect()}
    assert got == {None: "Pier", "B0": 'ab"c"d', "B1": long, "B2": '"' * 50_000, "B3": "left\rright"}
    assert [r.reason for r in trip_csv.malformed(lines).collect()] == ["header"]


def test_numbers_over_many_blocks(spark):
    folder = tempfile.mkdtemp(prefix="trip-csv-")
    write_file(folder, "a.csv", [f"line {i}" for i in range(1, 3001)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = trip_csv.read_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 1
        assert all(r.line == f"line {r.line_no}" for r in lines.collect()) and lines.count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("appends", [0, 1, 2])
def test_a_run_stopped_between_appends_is_finished_by_the_next(spark, appends, monkeypatch):
    folder = tempfile.mkdtemp(prefix="trip-csv-")
    write_file(folder, "a.csv", LINES)
    write_file(folder, "b.csv", [HEADER] + LINES[1:3])
    tables = ["stg_csv_trips", "stg_csv_quarantine", "stg_csv_files"]
    whole, stopped = Warehouse.scratch(spark), Warehouse.scratch(spark)
    ingest_folder(whole, folder)

    done = []
    append = Warehouse.append

    def failing(self, table, df):
        if len(done) == appends:
            raise InterruptedError
        done.append(table)
        append(self, table, df)

    monkeypatch.setattr(Warehouse, "append", failing)
    with pytest.raises(InterruptedError):
        ingest_folder(stopped, folder)
    monkeypatch.undo()
    ingest_folder(stopped, folder)
    assert ingest_folder(stopped, folder).files == 0
    for t in tables:
        assert sorted(map(str, stopped.read(t).collect())) == sorted(map(str, whole.read(t).collect()))


def test_a_stopped_run_keeps_the_files_it_finished(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="trip-csv-")
    for name in "abcde":
        write_file(folder, f"{name}.csv", LINES)
    # Spark leaves empty files out of its listings.
    write_file(folder, "aa.csv", [])
    wh, read = Warehouse.scratch(spark), []
    index = trip_csv.index_lines

    def stop_at_third(spark, paths, base_path=None):
        if len(read) == 2:
            raise InterruptedError
        read.append(sorted(p.rsplit("/", 1)[1] for p in paths))
        return index(spark, paths, base_path)

    monkeypatch.setattr(trip_csv, "index_lines", stop_at_third)
    with pytest.raises(InterruptedError):
        ingest_folder(wh, folder, files_at_once=2)
    assert read == [["a.csv", "b.csv"], ["c.csv", "d.csv"]]
    monkeypatch.undo()
    assert ingest_folder(wh, folder, files_at_once=2).read == len(LINES)
    staged = wh.read("stg_csv_trips").select("file_name", "line_no")
    assert {r.file_name for r in staged.collect()} == {f"{n}.csv" for n in "abcde"} and staged.count() == staged.distinct().count()
