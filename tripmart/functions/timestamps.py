"""Wall-clock timestamp parsing and calendar parts, as JVM-side column expressions.

Trip files write times as ``2025-03-09 02:30:00.123``, ``2025-03-09 02:30:00`` or
day-first ``09.03.2025 02:30``. Times carry no zone, so they parse to
``timestamp_ntz`` and a value inside a daylight-saving gap keeps its hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms: ISO date and time with up to six fraction digits, and
# day-first dotted date with minutes and optional seconds.
ISO_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
DOTTED_FORM = r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}(:\d{2})?$"


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_time_text(c: Column | str) -> Column:
    """The time text in ISO form if it has one of the accepted forms, else NULL."""
    # Nearly all texts are in ISO form as they come, so only the others are trimmed.
    text = _text(c)
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    dotted = F.concat(
        F.substring(s, 7, 4),
        F.lit("-"),
        F.substring(s, 4, 2),
        F.lit("-"),
        F.substring(s, 1, 2),
        F.lit(" "),
        F.substring(s, 12, 8),
    )
    return F.when(text.rlike(ISO_FORM), text).when(s.rlike(ISO_FORM), s).when(s.rlike(DOTTED_FORM), dotted)


def parse_timestamp_lenient(c: Column | str) -> Column:
    """Parse a wall-clock time; text of another form or an impossible date gives NULL."""
    return canonical_time_text(c).try_cast("timestamp_ntz")


def parse_timestamp_strict(c: Column | str) -> Column:
    """Parse a wall-clock time and fail the job on any non-NULL text that does not parse."""
    raw = _text(c)
    parsed = parse_timestamp_lenient(raw)
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not a valid time: '"), raw, F.lit("'"))),
    ).otherwise(parsed)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Day of month, ISO week, month, calendar year, hour, minute and whole second."""
    t = _text(ts)
    return {
        "day": F.dayofmonth(t),
        "iso_week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "second": F.second(t),
    }


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds, with their fraction, from the start of 1970 to a zone-less time, whatever the session's time zone."""
    ts = _text(ts)
    minutes = (F.unix_date(ts.cast("date")).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60 + F.date_part(F.lit("SECOND"), ts)
