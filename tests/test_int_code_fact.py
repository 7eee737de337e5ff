"""The integer-code fact as a product of rides and stations stands for exactly the rows of its definition."""

from itertools import product

from tripmart import schemas
from tripmart.plans import variants
from tripmart.plans.staging import prepare

CODES = ["6483.06", "6483.10", "6483", "NB0007", "JC12", None, "12.5", "99"]


def integer(code):
    return int(float(code)) if code and code[0].isdigit() else 0


def test_product_equals_every_pair_of_matching_stations(spark):
    rides = [(f"R{n}", a, b) for n, (a, b) in enumerate(product(CODES, CODES))] + [("R1", "JC12", "99"), ("R1", "JC12", "99")]
    row = lambda ride, a, b: (ride, "bike", "2025-01-01 10:00:00", None, "x", a, "y", b, 1.0, 2.0, 3.0, 4.0, "member", "f", None)
    prepared = prepare(spark.createDataFrame([row(*r) for r in rides], schemas.RAW_STAGING))
    stations = [(k, c, "name", 0.0, 0.0) for k, c in enumerate(["6483.06", "6483.10", "NB0007", "JC12", "12"], 1)]
    dims = {
        "dim_station": spark.createDataFrame(stations, schemas.DIM_STATION),
        "dim_rider": spark.createDataFrame([(7, "member")], schemas.DIM_RIDER),
        "dim_bike": spark.createDataFrame([(8, "bike")], schemas.DIM_BIKE),
        "dim_time": prepared.selectExpr("explode(array(start_ts, end_ts)) AS ts").distinct().selectExpr("IF(ts IS NULL, 2L, 1L) AS time_key", "ts"),
    }
    fact = variants.int_code_fact(prepared, dims)
    want = {(r, 1, 2, 7, s[0], e[0], 8) for r, a, b in rides for s in stations for e in stations if integer(s[1]) == integer(a) and integer(e[1]) == integer(b)}
    got = [tuple(r) for r in fact.rows().collect()]
    assert len(got) == len(want) and set(got) == want
    assert fact.row_count().first()[0] == len(want)
    # The parts hold one row per ride version and per integer, however many rows they stand for.
    assert fact.rides.count() == len(set((r, integer(a), integer(b)) for r, a, b in rides)) and fact.stations.count() == 3
