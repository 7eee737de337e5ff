"""Restartable ingest of a folder of trip CSV files into staging.

Usable lines are appended to the CSV staging table, unusable ones to a
quarantine table with the reason, and each file is recorded last. Only a
recorded file counts as loaded. A run stopped anywhere is finished by running
again: lines that it stored are recognised by file name and line number, so
nothing is lost or loaded twice.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.operators.lookups import value_range, within
from tripmart.plans.loads import BatchLoad
from tripmart.sources import csv
from tripmart.sources.tables import Warehouse

CSV_STAGING = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())] + list(schemas.RAW_TRIP.fields)
)
CSV_QUARANTINE = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("reason", T.StringType())]
)
CSV_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("lines_read", T.LongType()),
        T.StructField("lines_appended", T.LongType()),
        T.StructField("lines_quarantined", T.LongType()),
    ]
)

# Files that one step of an ingest reads together: enough to keep a large cluster busy.
FILES_AT_ONCE = 10_000


@dataclass
class IngestCounts:
    files: int
    read: int
    appended: int
    quarantined: int


def ensure_tables(wh: Warehouse) -> None:
    wh.create("stg_csv_trips", CSV_STAGING)
    wh.create("stg_csv_quarantine", CSV_QUARANTINE)
    wh.create("stg_csv_files", CSV_FILES)


def _append_missing(wh: Warehouse, table: str, rows: DataFrame, files: tuple | None) -> None:
    """Append the lines that a stopped run has not stored; ``files`` bounds the stored rows to compare."""
    stored = wh.read(table, ["file_name", "line_no"]).where(within("file_name", files))
    wh.append(table, rows.join(stored, ["file_name", "line_no"], "left_anti").select(*rows.columns))


def ingest_lines(wh: Warehouse, numbered: csv.NumberedLines) -> IngestCounts:
    """Append usable lines to staging and the rest to quarantine; record each file.

    Lines are read and judged once for either table rather than stored in
    between: only unusable ones, which are few, are kept for the counts.
    """
    ensure_tables(wh)
    classified = csv.classify(numbered.lines)
    bad = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason").checkpoint()
    per_bad = bad.groupBy("file_name").agg(F.count(F.lit(1)).alias("bad"))
    lost = F.coalesce("bad", F.lit(0))
    per_file = numbered.files.join(per_bad, "file_name", "left").select(
        "file_name", "lines_read", (F.col("lines_read") - lost).alias("lines_appended"), lost.alias("lines_quarantined")
    ).checkpoint()
    totals = per_file.agg(F.count(F.lit(1)), F.sum("lines_read"), F.sum("lines_appended"), F.sum("lines_quarantined")).first()
    files = value_range(per_file, ["file_name"])
    _append_missing(wh, "stg_csv_trips", csv.usable_rows(classified).select(*CSV_STAGING.fieldNames()), files)
    _append_missing(wh, "stg_csv_quarantine", bad, files)
    wh.append("stg_csv_files", per_file.select(*CSV_FILES.fieldNames()))
    return IngestCounts(*(int(v or 0) for v in totals))


def ingest_folder(wh: Warehouse, folder: str, files_at_once: int = FILES_AT_ONCE) -> IngestCounts:
    """Load the files under ``folder`` that are not recorded yet, so many at once, in order of their names.

    Each group of files is recorded before the next one starts, so a stopped run
    keeps what it finished. Only one group's paths are on the driver at a time.
    """
    ensure_tables(wh)
    pending = csv.list_files(wh.spark, folder).join(wh.read("stg_csv_files", ["file_name"]), "file_name", "left_anti")
    pending = pending.groupBy("file_name").agg(F.collect_set("path").alias("paths")).checkpoint()
    counts, group = IngestCounts(0, 0, 0, 0), pending.orderBy("file_name").limit(files_at_once).collect()
    while group:
        loaded = ingest_lines(wh, csv.index_lines(wh.spark, [p for r in group for p in r.paths], base_path=folder))
        counts = IngestCounts(*(a + b for a, b in zip(astuple(counts), astuple(loaded))))
        group = pending.where(F.col("file_name") > group[-1].file_name).orderBy("file_name").limit(files_at_once).collect()
    return counts


def load_folder(wh: Warehouse, folder: str) -> DataFrame:
    """Take a folder of trip CSV files all the way into the star; returns the new fact rows.

    The lines of all files that the star has not taken yet are one batch, and
    their names are committed with it: a second run over the same files adds
    nothing, not even rides without an id.
    """
    ingest_folder(wh, folder)
    wh.create_star()
    files = wh.read("stg_csv_files", ["file_name"]).join(wh.read("loaded_files"), "file_name", "left_anti").distinct().checkpoint()
    rows = wh.read("stg_csv_trips").join(files, "file_name", "left_semi")
    raw = rows.select(*schemas.TRIP_COLUMNS, F.col("file_name").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("received_at"))
    _, written = BatchLoad(wh, raw, files=files).run()
    return written["fact_trip"]
