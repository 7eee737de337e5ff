"""Dense surrogate keys: the range-partitioned numbering equals a global window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators.keys import dense_keys
from tripmart.operators.rows import first_by


def test_scalable_numbering_equals_global_window(spark):
    rng = random.Random(7)
    values = list({rng.randrange(10**9) for _ in range(3000)}) + [None]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    got = dense_keys(df, "k", ["v"], 100, scalable=True, partitions=7)
    want = df.withColumn("k", F.lit(100) + F.row_number().over(Window.orderBy(F.col("v").asc_nulls_last())))
    assert sorted(got.collect(), key=lambda r: r.k) == sorted(want.collect(), key=lambda r: r.k)
    keys = [r.k for r in got.collect()]
    assert sorted(keys) == list(range(101, 101 + len(values)))
    assert got.where("v IS NULL").first().k == 100 + len(values)


def test_numbering_does_not_depend_on_partitioning(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("v"))
    a = {tuple(r) for r in dense_keys(df.repartition(3), "k", ["v"], scalable=True, partitions=4).collect()}
    b = {tuple(r) for r in dense_keys(df.repartition(11), "k", ["v"], scalable=True, partitions=2).collect()}
    assert a == b


def test_first_by_hot_key_and_null_last(spark):
    # One key holds most rows; NULL order values rank last.
    rows = [("hot", None, "z")] + [("hot", i, f"n{i}") for i in range(200, 0, -1)] + [("cold", None, "c")]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    got = {r.k: r.v for r in first_by(df, ["k"], ["o"], ["v"]).collect()}
    assert got == {"hot": "n1", "cold": "c"}


def test_first_sightings_break_ties_and_use_untimed_rides_last(spark):
    from tripmart.plans.dimensions import first_sightings
    from tripmart.plans.staging import prepare

    def row(ride, time, a, b):
        return ride, "bike", time, time, *a[::-1], *b[::-1], 1.0, 2.0, 3.0, 4.0, "member", "f", None

    early, late = "2025-01-01 10:00:00", "2025-01-02 10:00:00"
    rows = [
        row("R3", late, ("A", "late"), ("B", "end")),
        row("R2", early, ("A", "tie R2"), ("C", "end, timed")),
        row("R1", early, ("A", "tie R1"), ("D", None)),
        row("R4", None, ("B", "start, untimed"), ("A", "end")),
        row("R5", None, ("E", "z"), ("E", "end")),
        row("R5", None, ("E", "y"), (None, "no code")),
    ]
    found = first_sightings(prepare(spark.createDataFrame(rows, schemas.RAW_STAGING))).collect()
    got = {r.station_code: (r.station_name, r.latitude, r.longitude) for r in found}
    assert len(found) == 4 and got == {"A": ("tie R1", 1.0, 2.0), "B": ("start, untimed", 1.0, 2.0), "C": ("end, timed", 3.0, 4.0), "E": ("y", 1.0, 2.0)}
