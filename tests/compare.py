"""Helpers to compare Spark results with reference rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["trip_records", "trip_csv_lines", "prior_trips", "prior_times", "prior_stations", "prior_riders", "prior_bikes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(values) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in values]


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(a) == Counter(b)
