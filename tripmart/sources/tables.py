"""Catalog tables of the warehouse: create, scan, append, replace and drop.

A :class:`Warehouse` is one catalog database whose tables are Parquet folders
under one location. Appends match columns by name and never deduplicate;
loads make themselves repeatable by anti-joining against what is stored. The
star's tables are seen load by load (:mod:`tripmart.sources.versions`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripmart import schemas
from tripmart.operators.aggregates import observed
from tripmart.operators.lookups import ids_of
from tripmart.sources import versions
from tripmart.sources.versions import BY_MONTH, LOAD, MONTH, VERSIONED, Load


# Size of the pieces, before compression, of rows that are read part by part.
PIECE_BYTES = 8 << 20


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    return folder.rstrip("/")


def store(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write rows to the shared folder now, and read them from there from then on.

    For tables that grow with the rides: as Parquet they take a fraction of the
    space that a checkpoint does, and a step that needs few columns reads only those.
    With ``by``, a column of numbers, the rows of one number can be read without the
    others, and by many tasks: they are written in pieces that tasks can share out.
    """
    place = f"{shared_folder(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(by).option("parquet.block.size", PIECE_BYTES) if by else df.write
    writer.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Warehouse:
    """A star schema held as Parquet tables in one catalog database."""

    # Files per load of the list of stored rides; more for more rides, but the same for all loads.
    buckets = 8

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.loads: list[Load] | None = None
        self.current: Load | None = None
        self.database = database
        self.location = location
        if location:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "tripmart") -> Warehouse:
        """A new, empty warehouse in a fresh folder under the shared folder."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{prefix}_{tag}", f"{shared_folder(spark)}/{prefix}-{tag}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def create(self, table: str, schema: T.StructType) -> None:
        """``CREATE TABLE IF NOT EXISTS`` from a schema, as Parquet."""
        columns, layout = schemas.ddl(schema), ""
        if table in VERSIONED:
            columns += f", {MONTH} int, {LOAD} string" if table in BY_MONTH else f", {LOAD} string"
            layout = f" PARTITIONED BY ({', '.join(versions.partition_columns(table))})"
        if table == "loaded_rides":
            layout += f" CLUSTERED BY (ride_id) INTO {self.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet{layout}")

    def create_star(self, extra: Mapping[str, T.StructType] | None = None) -> None:
        """Create the staging table, the four dimensions, the fact, the load side tables and the log of loads."""
        tables = {**VERSIONED, "stg_trips": schemas.STAGING, "load_log": versions.LOG, **(extra or {})}
        for name, schema in tables.items():
            self.create(name, schema)

    def _scan(self, table: str) -> DataFrame:
        # Another session (a streaming micro-batch, for example) may have
        # appended files since this session last listed the table.
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.spark.table(self.name(table))

    def read(self, table: str, cols: Iterable[str] | None = None, version: int | None = None, months: list[int] | None = None) -> DataFrame:
        """Scan a table, or only the listed columns (the scan then reads only those).

        A table of the star has the rows of all committed loads up to ``version``,
        by default the last, and of the load that this warehouse is writing.
        ``months`` limits times and rides to those months and to none.
        """
        df = self._scan(table)
        if table in VERSIONED:
            df = versions.visible(df, table, self.loads_until(version), months).select(*VERSIONED[table].fieldNames())
        return df.select(*cols) if cols else df

    def star(self, version: int | None = None) -> dict[str, DataFrame]:
        """The five tables of the star as one load left them, whatever is committed while they are read."""
        if version is None:
            version = max((load.version for load in self.committed()), default=-1)
        return {table: self.read(table, version=version) for table in schemas.STAR}

    def committed(self) -> list[Load]:
        """All committed loads, oldest first."""
        return [Load(*row) for row in self._scan("load_log").orderBy("version").collect()] if self.exists("load_log") else []

    def loads_until(self, version: int | None) -> list[Load]:
        """The committed loads up to ``version``; without one, those known to the load being written, and that load."""
        if version is not None:
            return [load for load in self.committed() if load.version <= version]
        return [*self.loads, self.current] if self.current else self.committed()

    def begin_load(self, batch: str | None = None) -> Load:
        """Start a load: what is appended from now on stays unseen by others until it is committed."""
        self.loads = self.committed()
        last = self.loads[-1] if self.loads else Load(-1, "")
        self.current = Load(last.version + 1, uuid.uuid4().hex[:12], batch, dict(last.largest_keys))
        return self.current

    def commit_load(self) -> int:
        """Show the load to all readers, by one row in the log; returns its version."""
        done = self.current
        self.spark.createDataFrame([done.row()], versions.LOG).coalesce(1).write.mode("append").format("parquet").saveAsTable(f"{self.database}.load_log")
        self.loads, self.current = None, None
        return done.version

    def read_or_empty(self, table: str, schema: T.StructType) -> DataFrame:
        """Scan a table; a table that does not exist reads as empty with ``schema``.

        Only a missing table counts as empty; any other failure propagates.
        """
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.read(table, schema.fieldNames())

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name; the table is created if absent.

        Rows of the star belong to the load being written, or else to one of their own.
        """
        if table in VERSIONED:
            self._append_to_load(table, df)
        else:
            df.write.mode("append").format("parquet").saveAsTable(f"{self.database}.{table}")

    def _append_to_load(self, table: str, df: DataFrame) -> None:
        self.create(table, VERSIONED[table])
        self.create("load_log", versions.LOG)
        alone = self.current is None
        load = self.begin_load() if alone else self.current
        if table == "dim_time":
            df = df.withColumn(MONTH, versions.month_of("ts"))
        elif table == "fact_trip" and MONTH not in df.columns:
            df = versions.with_times(df, self.read("dim_time", ["time_key", "ts"])).withColumn(MONTH, versions.month_of("started_at"))
        parts = versions.partition_columns(table)
        key = schemas.STAR[table][1] if table in schemas.STAR else None
        # Counted while it is written.
        seen = Observation()
        rows = df.select(*VERSIONED[table].fieldNames(), *parts[:-1]).observe(
            seen, F.count(F.lit(1)).alias("rows"), (F.max(key) if key else F.lit(None).cast("long")).alias("largest")
        )
        rows = rows.withColumn(LOAD, F.lit(load.load_id))
        if table in BY_MONTH:
            # Few files for each month, and several tasks for a large one.
            rows = rows.hint("rebalance", MONTH)
        if table == "loaded_rides":
            writer = rows.repartition(self.buckets, "ride_id").write.bucketBy(self.buckets, "ride_id")
        else:
            writer = rows.write
        writer.mode("append").format("parquet").partitionBy(*parts).saveAsTable(f"{self.database}.{table}")
        load.counts[table] = load.counts.get(table, 0) + observed(seen, "rows")
        if key:
            load.largest_keys[table] = max(observed(seen, "largest"), load.largest_keys.get(table, 0))
        if alone:
            self.commit_load()

    def without_stored_rides(self, rows: DataFrame) -> DataFrame:
        """Rows whose ride is not in the fact yet.

        Stored ride ids lie in buckets, so they are read where they are and only
        the ids of ``rows`` are shuffled to them.
        """
        stored = rows.select("ride_id").join(self.read("loaded_rides"), "ride_id", "left_semi")
        return rows.join(ids_of(stored), "ride_id", "left_anti")

    def append_rides(self, fact: DataFrame) -> None:
        """Append fact rows with ``started_at`` and ``has_time``, their ids to the ledger, and their trips to the totals."""
        self.append_all(
            {
                "fact_trip": fact.withColumn(MONTH, versions.month_of("started_at")),
                "loaded_rides": fact.select("ride_id"),
                "trip_totals": versions.trip_totals(fact),
            }
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables of the load being written, at the same time: small writes mostly wait."""
        with ThreadPoolExecutor(len(tables)) as pool:
            for done in [pool.submit(self.append, table, df) for table, df in tables.items()]:
                done.result()

    def rides_by_batch(self, name: str = "batch") -> DataFrame:
        """The fact rows that named batches added, with the batch as ``name``."""
        loads = [load for load in self.committed() if load.batch is not None]
        batches = self.spark.createDataFrame([(load.load_id, load.batch) for load in loads], f"{LOAD} string, `{name}` string")
        rows = versions.visible(self._scan("fact_trip"), "fact_trip", loads, None)
        # One row per load.
        return rows.join(F.broadcast(batches), LOAD).select("ride_id", name, *schemas.FACT_KEYS)

    def trip_totals(self, version: int | None = None) -> DataFrame:
        """Trips per start hour, start station, rider and bike: the sum of what each load added."""
        keys = versions.TOTALS.fieldNames()[:-1]
        return self.read("trip_totals", version=version).groupBy(*keys).agg(F.sum("trips").alias("trips"))

    def append_if_any(self, table: str, df: DataFrame) -> bool:
        """Append unless ``df`` is empty; returns whether anything was written."""
        if df.isEmpty():
            return False
        self.append(table, df)
        return True

    def replace_columns(self, table: str, exprs: Mapping[str, Column]) -> None:
        """Rewrite columns in every row of a table; their types stay.

        The rewritten rows go to a new folder, and one catalog step then points
        the table to it: readers find the old rows or the new ones, never part
        of either. The old folder stays for those who still read it. Rows of the
        star are never rewritten.
        """
        if table in VERSIONED:
            raise ValueError(f"{table} keeps the rows of every load as they are")
        place = f"{self.table_folder(table)}-{uuid.uuid4().hex[:8]}"
        now = self.read(table)
        now.withColumns({c: e.cast(now.schema[c].dataType) for c, e in exprs.items()}).write.parquet(place)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{place}'")

    def table_folder(self, table: str) -> str:
        """The folder that holds a table's rows now."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'")
        return details.first().data_type.rstrip("/")

    def drop(self, tables: Iterable[str]) -> None:
        """``DROP TABLE IF EXISTS`` for each table, in the given order."""
        for t in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(t)}")

    def drop_star(self) -> None:
        """Drop the fact first, then the dimensions and staging, then the loads' side tables."""
        self.drop([*DROP_ORDER, "fact_rejects", "fact_quarantine", "loaded_rides", "loaded_files", "trip_totals", "load_log"])
        self.loads, self.current = None, None

    def import_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Store existing tables (for example an earlier load's star) in this warehouse, as one load."""
        self.create("load_log", versions.LOG)
        self.begin_load()
        fact, times = tables.get("fact_trip"), tables.get("dim_time")
        self.append_all({name: df for name, df in tables.items() if name != "fact_trip" or times is None})
        if fact is not None and times is not None:
            self.append_rides(versions.with_times(fact, times).checkpoint())
        self.commit_load()

    def version_sizes(self) -> DataFrame:
        """Rows of each table of the star as of each version: ``version``, ``batch``, ``table_name`` and ``row_count``.

        One scan per table counts the rows of each load; a version has those of all loads up to it.
        """
        loads = [(load.version, load.load_id, load.batch) for load in self.committed()]
        log = self.spark.createDataFrame(loads, f"version long, {LOAD} string, batch string")
        counts = [self._scan(t).groupBy(LOAD).agg(F.count(F.lit(1)).alias("added")).withColumn("table_name", F.lit(t)) for t in schemas.STAR]
        added = reduce(DataFrame.unionByName, counts)
        every = log.select("*", F.explode(F.array(*map(F.lit, schemas.STAR))).alias("table_name"))
        so_far = Window.partitionBy("table_name").orderBy("version")
        total = F.sum(F.coalesce("added", F.lit(0))).over(so_far)
        return every.join(added, [LOAD, "table_name"], "left").select("version", "batch", "table_name", total.alias("row_count"))


DROP_ORDER = ["fact_trip", "dim_time", "dim_bike", "dim_rider", "dim_station", "stg_trips"]

PRIOR_STAR = {
    "fact_trip": "prior_trips",
    "dim_time": "prior_times",
    "dim_station": "prior_stations",
    "dim_rider": "prior_riders",
    "dim_bike": "prior_bikes",
}


def prior_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star an earlier load left in ``folder``, keyed by warehouse table name."""
    return {table: read_parquet_table(spark, folder, stored) for table, stored in PRIOR_STAR.items()}


def is_missing_table(err: Exception) -> bool:
    return isinstance(err, AnalysisException) and "TABLE_OR_VIEW_NOT_FOUND" in str(err)
