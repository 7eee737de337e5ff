"""Row-set operators: role stacking, distinct rows and first-row-per-key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_roles(
    df: DataFrame,
    roles: Mapping[str, Mapping[str, str]],
    keep: Sequence[str] = (),
    role_col: str = "role",
    ordinal_col: str | None = None,
) -> DataFrame:
    """UNION ALL of several column groups of each row under common names, in one scan.

    ``roles`` maps a role name to ``{output column: input column}``; every role
    must name the same output columns. Rows come out role by role per input row
    (``inline`` over an array of structs), so no second scan or shuffle is
    needed. ``ordinal_col`` records the role's position in ``roles``.
    """
    names = list(next(iter(roles.values())).keys())
    structs = []
    for i, (role, mapping) in enumerate(roles.items()):
        fields = [F.lit(role).alias(role_col)]
        if ordinal_col:
            fields.append(F.lit(i).alias(ordinal_col))
        fields += [F.col(mapping[n]).alias(n) for n in names]
        structs.append(F.struct(*fields))
    return df.select(*keep, F.inline(F.array(*structs)))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default); NULL equals NULL."""
    return (df if cols is None else df.select(*cols)).distinct()


def _sort_key(c: str, nulls_last: bool) -> list[Column]:
    if nulls_last:
        return [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return [F.col(c).alias(c)]


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    nulls_last: bool = True,
) -> DataFrame:
    """Keep, per key, the values of the first row in ``order`` (ascending, NULL last).

    Implemented as ``min`` over a struct of the order columns and values, a
    hash aggregate with map-side partial aggregation: a key that holds a large
    share of the rows is combined in every task before the shuffle, so no task
    ever sorts a whole group. Ties on every order column are broken by the
    values themselves, so the result is deterministic.
    """
    packed = []
    for c in order:
        packed += _sort_key(c, nulls_last)
    extra = [v for v in values if v not in order]
    packed += [F.col(v).alias(v) for v in extra]
    first = df.groupBy(*keys).agg(F.min(F.struct(*packed)).alias("__first"))
    return first.select(*keys, *[F.col(f"__first.{v}").alias(v) for v in values])
