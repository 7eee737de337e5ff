"""Scalar column functions: time parsing, categories, station codes and coordinates."""

from tripmart.functions.categories import lower_category
from tripmart.functions.coordinates import repair_coordinate, scale_microdegrees
from tripmart.functions.timestamps import (
    calendar_parts,
    epoch_seconds,
    parse_timestamp_lenient,
    parse_timestamp_strict,
)

__all__ = [
    "calendar_parts",
    "epoch_seconds",
    "lower_category",
    "parse_timestamp_lenient",
    "parse_timestamp_strict",
    "repair_coordinate",
    "scale_microdegrees",
]
