"""Streaming staging ingest: arriving rows appended to a typed staging table, repeats dropped.

Each micro-batch keeps, per distinct trip row (the 13 trip columns as staged,
NULL equal to NULL), its earliest arrival, and drops rows already stored. The
stored rows are first narrowed to the batch's ride ids (a semi join whose
build side is the batch), so a batch never shuffles the whole table. The
anti join makes a replayed batch add nothing, so a restart from the
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart import schemas
from tripmart.operators.rows import first_by
from tripmart.plans.staging import typed_staging
from tripmart.sources.tables import Warehouse

RAW_TIME = {c: f"raw_{c}" for c in schemas.TIME_COLUMNS}


def staging_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw staging rows arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schemas.RAW_STAGING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def append_new_rows(wh: Warehouse, table: str, batch: DataFrame) -> None:
    """Append the batch's first arrivals of trip rows not stored yet."""
    trip = schemas.TRIP_COLUMNS
    firsts = first_by(batch, trip, ["received_at", "source_file"], ["received_at", "source_file"])
    if wh.exists(table):
        ids = firsts.select("ride_id").distinct()
        stored = wh.read(table).select(*[RAW_TIME.get(c, c) for c in trip]).join(ids, "ride_id", "left_semi")
        stored = stored.select(*[F.col(RAW_TIME.get(c, c)).alias(f"__s_{c}") for c in trip])
        cond = None
        for c in trip:
            e = F.col(c).eqNullSafe(F.col(f"__s_{c}"))
            cond = e if cond is None else cond & e
        firsts = firsts.join(stored, cond, "left_anti")
    typed = typed_staging(firsts.withColumns({raw: F.col(c) for c, raw in RAW_TIME.items()}))
    wh.append(table, typed.select(*schemas.STAGING.fieldNames(), *RAW_TIME.values()))


def start_staging_ingest(stream: DataFrame, wh: Warehouse, checkpoint: str, table: str = "stg_stream", available_now: bool = True) -> StreamingQuery:
    """Start the ingest; ``available_now`` processes what has arrived and stops."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, _: append_new_rows(wh, table, df))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
