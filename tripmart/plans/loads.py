"""Warehouse loads: a staged batch onto a stored star, repeatable and restartable.

A load runs in steps that each read the stored tables afresh:

1. every dimension gains the members it lacks (anti join, then append);
2. the keys are read back from the stored dimensions;
3. staged rides already in the fact are skipped, the rest resolve their six
   keys; rides without a station key are rejected with a reason;
4. ride ids left with two different fact rows, and rows whose six keys clash
   with a stored or another new row, are quarantined;
5. the fact rows are appended once, with their ids and totals;
6. one row in the log commits the load.

Readers see nothing of a load before its last step, so a load that stopped
anywhere is simply run again, and a repeated run adds nothing. Counts are taken
while rows are written, not by jobs of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators.aggregates import observed
from tripmart.operators.lookups import ids_of, skip_present, value_range, within
from tripmart.plans.dimensions import DimensionDelta, dimension_delta, extended
from tripmart.plans.facts import Resolution, resolve
from tripmart.plans.staging import prepare
from tripmart.session import at_once, keep_unions_apart
from tripmart.sources.tables import Warehouse, store
from tripmart.sources.versions import months_of

DIMENSIONS = ["dim_time", "dim_rider", "dim_bike", "dim_station"]


@dataclass
class Quarantine:
    clean: DataFrame
    quarantined: DataFrame


def quarantine_conflicts(candidates: DataFrame, stored_fact: DataFrame | None, stored_max_time_key: int | None) -> Quarantine:
    """Hold back ride ids whose fact rows conflict.

    ``candidates`` are distinct rows over ride id, the six keys and business
    values, with ``shares_keys`` telling whether another of their rides has the
    same keys. A ride id with two different rows is quarantined as ``ride_id``.
    Of the rest, a row whose six keys another new ride also has, or a stored
    fact row has, is quarantined as ``primary_key``. Only rows whose two time
    keys both existed before this batch can clash with a stored row, so only
    those are compared with the stored fact (a semi join whose build side is
    usually small enough to broadcast).
    """
    keys = schemas.FACT_KEYS
    per_ride = candidates.groupBy("ride_id").agg(F.count(F.lit(1)).alias("versions"))
    several = ids_of(per_ride.where(F.col("versions") > 1))
    ride_conflicts = several.select("ride_id", F.lit("ride_id").alias("reason"))
    single = candidates.join(several, "ride_id", "left_anti")

    clashes = single.where("shares_keys").select("ride_id")
    if stored_fact is not None and stored_max_time_key is not None:
        old = (F.col("start_time_key") <= stored_max_time_key) & (F.col("end_time_key") <= stored_max_time_key)
        maybe = single.where(old).select(*keys).distinct()
        # Stored rows outside the candidates' start-key range cannot clash; the range prunes the scan.
        span = value_range(maybe, ["start_time_key"])
        hit = stored_fact.where(within("start_time_key", span)).select(*keys).join(maybe, keys, "left_semi").distinct()
        clashes = clashes.unionByName(single.join(hit, keys, "left_semi").select("ride_id"))
    pk_conflicts = clashes.distinct().select("ride_id", F.lit("primary_key").alias("reason"))
    # Rows without a ride id conflict with no other.
    quarantined = ride_conflicts.unionByName(pk_conflicts).where("ride_id IS NOT NULL")
    clean = single.join(pk_conflicts.select("ride_id"), "ride_id", "left_anti")
    return Quarantine(clean=clean, quarantined=quarantined)


def reject_rows(prepared: DataFrame, resolution: Resolution, quarantined: DataFrame) -> DataFrame:
    """Distinct staged rows (over the 13 trip columns) that yield no fact row, with the reason.

    Rows missing a key carry the first missing key's role; rows of a
    quarantined ride that resolved carry ``conflict``.
    """
    trip = schemas.TRIP_COLUMNS
    # Equal rows have equal reasons.
    missing = resolution.rejected.select(*trip, "reason").distinct()
    held = prepared.select(*trip).join(ids_of(quarantined), "ride_id", "left_semi").distinct()
    held = held.join(missing.select(*trip), _null_safe(held, missing, trip), "left_anti")
    conflicts = held.withColumn("reason", F.lit("conflict"))
    out = missing.unionByName(conflicts)
    return out.select(*schemas.FACT_REJECTS.fieldNames())


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


@dataclass
class BatchPlan:
    """Everything a load computes for one batch, before the fact is written."""

    prepared: DataFrame
    delta: DimensionDelta
    dims: dict[str, DataFrame]
    resolution: Resolution
    quarantine: Quarantine
    fresh: DataFrame
    rides_quarantined: Observation
    rides_rejected: Observation = field(default_factory=Observation)

    @cached_property
    def rejects(self) -> DataFrame:
        """The staged rows that yield no fact row, worked out when first asked for.

        While they are written, ``rides_rejected`` counts the rides that lack a station.
        """
        rows = reject_rows(self.fresh, self.resolution, self.quarantine.quarantined)
        lacks = F.col("reason").isin("start_station", "end_station")
        first = F.row_number().over(Window.partitionBy("ride_id").orderBy(lacks.desc())) == 1
        marked = rows.withColumn("_counts", first & lacks).observe(self.rides_rejected, F.count_if("_counts").alias("rides"))
        return marked.drop("_counts").checkpoint(eager=True)

    @property
    def fact(self) -> DataFrame:
        return self.quarantine.clean.select("ride_id", *schemas.FACT_KEYS)

    @property
    def business(self) -> DataFrame:
        return self.quarantine.clean.select("ride_id", *_BUSINESS)


def plan_fact(
    fresh: DataFrame,
    dims: dict[str, DataFrame],
    stored_fact: DataFrame | None,
    delta: DimensionDelta,
    last_time_key: int | None = None,
    near: bool = False,
) -> BatchPlan:
    """Resolve and quarantine the rides that are not stored yet against the given dimensions and stored fact.

    ``last_time_key`` is the largest that the stored fact can hold. ``near`` says
    that the times given hold those of this batch, and little beyond its months.
    """
    keep_unions_apart(fresh.sparkSession)
    resolution = resolve(fresh, dims, near=near)
    # Stored rows, which feed several conflict checks and the append.
    candidates = resolution.loaded.select("ride_id", *schemas.FACT_KEYS, *[F.col(s).alias(d) for d, s in _BUSINESS.items()], "shares_keys")
    if stored_fact is not None and last_time_key is None:
        last_time_key = stored_fact.agg(F.max(F.greatest("start_time_key", "end_time_key"))).first()[0]
    found, seen = quarantine_conflicts(candidates, stored_fact, last_time_key), Observation()
    # What follows depends on the stored fact, which the load is about to
    # extend, so it is materialised now rather than recomputed after the append.
    quarantined = found.quarantined.observe(seen, F.count(F.lit(1)).alias("rides")).checkpoint(eager=True)
    q = Quarantine(clean=candidates.join(ids_of(quarantined), "ride_id", "left_anti"), quarantined=quarantined)
    return BatchPlan(fresh, delta, dims, resolution, q, fresh, seen)


_BUSINESS = {
    "started_at": "start_ts",
    "ended_at": "end_ts",
    "rider_type": "rider_type",
    "bike_type": "bike_type",
    "start_station_code": "start_station_id",
    "end_station_code": "end_station_id",
}


def plan_in_memory(raw: DataFrame, stored: dict[str, DataFrame] | None = None, normalize: bool = True) -> BatchPlan:
    """Plan a load without writing: the stored star (or none) plus this batch's members."""
    stored = stored or {}
    prepared = prepare(raw, normalize)
    stored_dims = {t: stored.get(t) for t in DIMENSIONS}
    delta = dimension_delta(prepared, stored_dims)
    dims, fact = extended(stored_dims, delta.new), stored.get("fact_trip")
    fresh = prepared if fact is None else skip_present(prepared, fact, "ride_id")
    return plan_fact(fresh, dims, fact, delta)


@dataclass
class BatchLoad:
    """A staged batch loaded onto the star stored in a :class:`Warehouse`.

    ``files``, if given, has the names of the files that the batch came from, to be listed as loaded.
    ``parsed`` says that ``raw`` is what :func:`prepare` returns, and stored.
    """

    warehouse: Warehouse
    raw: DataFrame
    normalize: bool = True
    batch: str | None = None
    files: DataFrame | None = None
    parsed: bool = False

    def __post_init__(self):
        self.warehouse.create_star()
        self.load = None
        if self.parsed:
            self.prepared = self.raw
            return
        # Every step reads the batch; keep its parsed form for the load.
        # Lost blocks are recomputed from the scan, so this survives executor loss.
        self.prepared = prepare(self.raw, self.normalize).persist(StorageLevel.MEMORY_AND_DISK)

    def stored_dimensions(self) -> dict[str, DataFrame]:
        """The stored dimensions; of the times, only the months of this batch and the NULL member."""
        return {t: self.warehouse.read(t, months=self.months) for t in DIMENSIONS}

    def append_dimensions(self, only: list[str] | None = None) -> DimensionDelta:
        """Begin the load, and append the members each stored dimension lacks."""
        self.load = self.warehouse.begin_load(self.batch)
        self.last_time_key = self.load.largest_keys.get("dim_time")
        self.months = months_of(self.prepared, ["start_ts", "end_ts"])
        self.delta = dimension_delta(self.prepared, self.stored_dimensions(), self.load.largest_keys)
        self.warehouse.append_all({t: self.delta.new[t] for t in only or DIMENSIONS})
        return self.delta

    def plan(self) -> BatchPlan:
        """Resolve the batch against the stored keys, read back from the tables."""
        fresh = self.warehouse.without_stored_rides(self.prepared)
        stored_fact = None if self.last_time_key is None else self.warehouse.read("fact_trip", months=self.months)
        return plan_fact(fresh, self.stored_dimensions(), stored_fact, self.delta, self.last_time_key, near=True)

    def append_fact(self, plan: BatchPlan) -> dict[str, DataFrame]:
        """Append rejects, quarantined ride ids and fact rows; returns what was written."""
        wh = self.warehouse
        # Read from stored candidates, so these rows stay the same after the append.
        fact = plan.quarantine.clean

        def append_new(table: str, rows: Callable[[], DataFrame]) -> DataFrame:
            new = rows().subtract(wh.read(table)).checkpoint()
            wh.append(table, new)
            return new

        rejects, quarantined, _ = at_once(
            lambda: append_new("fact_rejects", lambda: plan.rejects),
            lambda: append_new("fact_quarantine", lambda: plan.quarantine.quarantined),
            lambda: wh.append_rides(fact.withColumn("has_time", F.lit(True))),
        )
        return {"fact_trip": fact, "fact_rejects": rejects, "fact_quarantine": quarantined}

    def run(self) -> tuple[BatchPlan, dict[str, DataFrame]]:
        """The whole load: dimensions, then the fact, then its row in the log."""
        self.append_dimensions()
        plan = self.plan()
        written = self.append_fact(plan)
        if self.files is not None:
            self.warehouse.append("loaded_files", self.files)
        self.load.counts |= {
            "stations_seen": observed(self.delta.stations_seen, "stations"),
            "rides_rejected": observed(plan.rides_rejected, "rides"),
            "rides_quarantined": observed(plan.rides_quarantined, "rides"),
        }
        self.warehouse.commit_load()
        if not self.parsed:
            self.prepared.unpersist()
        return plan, written


def load_in_order(warehouse: Warehouse, raw: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """Load staging one batch at a time, in ascending ``batch_col`` order, each onto the star the last left.

    Batches already in the log of loads are skipped, so a stopped sequence
    resumes at the next batch. The others are parsed in one go, and stored batch by
    batch: a load then reads its own rows only, and with all tasks, wherever they lay
    in ``raw``. Returns the fact rows each batch added, with the batch name.
    """
    done = {load.batch for load in warehouse.committed()}
    names = sorted(r[0] for r in raw.select(batch_col).distinct().collect() if r[0] not in done)
    if names:
        # One row per batch.
        numbers = warehouse.spark.createDataFrame(list(enumerate(names)), f"_batch int, `{batch_col}` string")
        parsed = store(prepare(raw).join(F.broadcast(numbers), batch_col), by="_batch")
    for number, name in enumerate(names):
        BatchLoad(warehouse, parsed.where(F.col("_batch") == number), batch=name, parsed=True).run()
    return warehouse.rides_by_batch(batch_col)
