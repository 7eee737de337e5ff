"""Trip CSV files: line-level reading, parsing, quarantine and restartable ingest.

Trip files are header CSVs with 13 fields per line. Real files are dirty:
lines cut short, a 14th field, blank lines, a header repeated mid-file, a
byte-order mark, ``\\r`` line ends, and per-file null tokens. So the files are
read as text lines (splittable, one task per file block), every line is
classified with JVM-side regular expressions, usable lines become typed rows
and the rest go to a quarantine table with the reason.

Line numbers are exact without reading a file in one task: a first scan counts
each file block's lines, running totals of the counts per file give each block's
first line number, and a line's position inside its block comes from the order
of a second scan. Only the index of blocks is stored, never the lines. Both
scans must cut the files alike, so the session's number of splits is held.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import parse_timestamp_lenient
from tripmart.operators.lookups import broadcast_if_small

# The header line of a trip file: the 13 trip columns in file order.
HEADER = ",".join(schemas.TRIP_COLUMNS)
# Field text that stands for a missing value (unquoted only).
NULL_TOKENS = ["", "NA", "NULL"]

# A field: text without quotes or commas, and quoted parts in any order. With a comma put before the line, every
# field starts with one. The quantifiers never give back what they took, so long fields need no deep recursion.
_FIELD = r'(?:[^",]++|"[^"]*+")*+'
WELL_FORMED = f"^(?:,{_FIELD})*+$"
_FIELD_FIND = f",({_FIELD})"
NUMERIC = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

REASONS = ["blank", "header", "quote", "field_count", "number"]


def hold_splits(spark: SparkSession) -> None:
    """Keep Spark from cutting files anew when executors come or go; a setting of the session stays."""
    name = "spark.sql.files.minPartitionNum"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(spark.sparkContext.defaultParallelism))


@dataclass
class NumberedLines:
    """``lines`` has ``file_name``, ``line_no`` and ``line``; ``files`` has ``file_name`` and ``lines_read``."""

    lines: DataFrame
    files: DataFrame


def index_lines(spark: SparkSession, path: str | list[str], base_path: str | None = None) -> NumberedLines:
    """Number the lines of the CSV files under ``path`` from 1 within each file.

    ``file_name`` is the file's name, or the value of a ``file_name=...``
    folder when files are laid out in such partition folders (pass the
    folder above them as ``base_path`` when ``path`` lists single files).
    """
    hold_splits(spark)
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    scan = reader.option("lineSep", "\n").text(path)
    name = F.col("file_name") if "file_name" in scan.columns else F.col("_metadata.file_name")
    raw = scan.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"),
        F.col("value").alias("line"),
    )
    found = raw.groupBy("file_name", "__path", "__block").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    index = found.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).checkpoint()
    blocks = broadcast_if_small(index.select("__path", "__block", "__first", "__before"))
    place = F.col("__mid") - F.col("__first")
    line_no = F.when(place >= 0, F.col("__before") + place + 1).otherwise(F.raise_error(F.lit("the files were cut anew between two scans")))
    numbered = raw.join(blocks, ["__path", "__block"], "left").select("file_name", line_no.cast("long").alias("line_no"), "line")
    return NumberedLines(numbered, index.groupBy("file_name").agg(F.sum("__n").alias("lines_read")))


def read_lines(spark: SparkSession, path: str | list[str], base_path: str | None = None) -> DataFrame:
    """Every line of the CSV files under ``path`` as ``(file_name, line_no, line)``; see :func:`index_lines`."""
    return index_lines(spark, path, base_path).lines


def _clean(line: Column) -> Column:
    """The line without a trailing carriage return and a leading byte-order mark."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.regexp_replace(no_cr, "^\ufeff", "")


def _unquote(field: str) -> str:
    return (
        f"CASE WHEN startswith({field}, '\"') AND endswith({field}, '\"') "
        f"THEN replace(substring({field}, 2, length({field}) - 2), '\"\"', '\"') "
        f"WHEN {field} IN ({', '.join(repr(t) for t in NULL_TOKENS)}) THEN NULL ELSE {field} END"
    )


def classify(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (unquoted text, NULL for null tokens) and ``reason`` (NULL for a usable line)."""
    clean = _clean(F.col("line"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(_FIELD_FIND), 1)
    out = lines.withColumns({"__clean": clean, "__raw_fields": fields})
    out = out.withColumn("fields", F.expr(f"transform(__raw_fields, x -> {_unquote('x')})"))
    coords = [F.col("fields")[schemas.TRIP_COLUMNS.index(c)] for c in schemas.COORDINATE_COLUMNS]
    bad_number = None
    for c in coords:
        cond = c.isNotNull() & ~c.rlike(NUMERIC)
        bad_number = cond if bad_number is None else bad_number | cond
    reason = (
        F.when(F.col("__clean") == "", F.lit("blank"))
        .when((F.col("__clean") == HEADER) | (F.col("line_no") == 1), F.lit("header"))
        .when(~F.concat(F.lit(","), "__clean").rlike(WELL_FORMED), F.lit("quote"))
        .when(F.size("__raw_fields") != len(schemas.TRIP_COLUMNS), F.lit("field_count"))
        .when(bad_number, F.lit("number"))
    )
    return out.withColumn("reason", reason).drop("__clean", "__raw_fields")


def _columns(fields: Column, typed: bool) -> list[Column]:
    out = []
    for i, c in enumerate(schemas.TRIP_COLUMNS):
        v = fields[i]
        if typed and c in schemas.TIME_COLUMNS:
            v = parse_timestamp_lenient(v)
        elif typed and c in schemas.COORDINATE_COLUMNS:
            v = F.when(v.rlike(NUMERIC), v.try_cast("double"))
        out.append(v.alias(c))
    return out


def data_lines(classified: DataFrame) -> DataFrame:
    """Lines with closed quotes and 13 fields that are not blank or a header."""
    return classified.where(F.col("reason").isNull() | (F.col("reason") == "number"))


def scan_strings(lines: DataFrame) -> DataFrame:
    """The 13 columns as written (quotes removed, inner quotes undoubled, null tokens NULL)."""
    return data_lines(classify(lines)).select(*_columns(F.col("fields"), typed=False))


def scan_typed(lines: DataFrame) -> DataFrame:
    """The 13 typed staging columns; bad times and non-numeric coordinates become NULL."""
    return data_lines(classify(lines)).select(*_columns(F.col("fields"), typed=True))


def malformed(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a staging row, with the first reason that applies."""
    return classify(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def usable_rows(classified: DataFrame) -> DataFrame:
    """Usable data lines as staging rows: times as text, coordinates as doubles, plus file and line."""
    rows = classified.where(F.col("reason").isNull())
    cols = []
    for c, v in zip(schemas.TRIP_COLUMNS, _columns(F.col("fields"), typed=False)):
        cols.append(v.try_cast("double").alias(c) if c in schemas.COORDINATE_COLUMNS else v)
    return rows.select("file_name", "line_no", *cols)


def scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Spark's own CSV reader with the header and inferred column types."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def scan_with_schema(spark: SparkSession, path: str) -> DataFrame:
    """Spark's own CSV reader with the fixed 13-column text schema; malformed lines are dropped."""
    return (
        spark.read.option("header", "true")
        .option("mode", "DROPMALFORMED")
        .schema(schemas.TEXT_TRIP)
        .csv(path)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, path)`` of every file under ``folder``, listed without reading contents."""
    listing = spark.read.format("binaryFile").load(folder)
    name = F.col("file_name") if "file_name" in listing.columns else F.regexp_extract("path", r"([^/]+)$", 1)
    return listing.select(name.alias("file_name"), "path")
