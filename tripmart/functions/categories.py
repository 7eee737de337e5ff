"""Normalisation of categorical text such as rider and bike types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_category(c: Column | str) -> Column:
    """Lower-case letter by letter; white space is kept and NULL stays NULL."""
    return F.lower(F.col(c) if isinstance(c, str) else c)
