"""Coordinate repairs for trip files that lost their decimal points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_microdegrees(c: Column | str) -> Column:
    """Divide by one million, whatever the size; NULL stays NULL."""
    return _num(c) / F.lit(1e6)


def repair_coordinate(c: Column | str) -> Column:
    """Restore a lost decimal point so that two integer digits remain.

    A value whose absolute value exceeds 180 cannot be a degree; it is divided
    by 10 ** (floor(log10(|v|)) - 1): 40752149 gives 40.752149 and
    -7399529885 gives -73.99529885. Other values and NULL stay.
    """
    v = _num(c)
    exponent = F.floor(F.log10(F.abs(v))) - F.lit(1)
    return F.when(F.abs(v) > F.lit(180.0), v / F.pow(F.lit(10.0), exponent)).otherwise(v)
