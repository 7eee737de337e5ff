"""Each job with DuckDB SQL beside it (``<JOB>_SQL``) returns the same rows as that SQL."""

import importlib

import pytest

from compare import duck, rows_of, same_multiset

ORDERED = {"peak_hour_station", "peak_hour_rider", "bike_type_usage", "entry_peak_hour_station"}
MODULES = ["warehouse", "staging", "dimensions", "facts", "quality"]


def with_sql():
    out = {}
    for m in MODULES:
        mod = importlib.import_module(f"tripmart.jobs.{m}")
        for attr in dir(mod):
            name = attr[:-4].lower()
            if attr.endswith("_SQL") and callable(getattr(mod, name, None)):
                out[name] = (getattr(mod, name), getattr(mod, attr))
    return out


JOBS = with_sql()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    job, sql = JOBS[name]
    got = job(spark, folder)
    rel = duck(folder).execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = rows_of(rel.fetchall())
    assert got.columns == want_cols
    have = rows_of(got.collect())
    if name in ORDERED:
        assert have == want
    else:
        extra = sorted(set(have) - set(want), key=str)[:5]
        missing = sorted(set(want) - set(have), key=str)[:5]
        assert same_multiset(have, want), (len(have), len(want), extra, missing)
