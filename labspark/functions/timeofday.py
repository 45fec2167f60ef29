"""Time-of-day text handling.

Times are stored as text.  The canonical form is ``HH:mm:ss``; feeds also
write ``H:mm`` or ``H:mm:ss``.  Everything here is a native column expression,
so it stays inside whole-stage code generation.  Each row is matched against
one regular expression (the shape check); the canonical text is then built by
padding, not by formatting numbers, and single pieces are taken with a plain
split on ``:``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:mm or H:mm:ss with hour 0-23, minutes and seconds 00-59.
_LOOSE_TIME = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def time_is_valid(c: Column) -> Column:
    """True for ``H:mm`` or ``H:mm:ss`` with hour 0-23 and minutes/seconds 0-59; null for null."""
    return c.rlike(_LOOSE_TIME)


def _pieces(c: Column) -> tuple[Column, Column, Column, Column]:
    parts = F.split(c, ":", -1)
    hour = F.element_at(parts, 1)
    minute = F.element_at(parts, 2)
    second = F.when(F.size(parts) == 3, F.element_at(parts, 3)).otherwise(F.lit("00"))
    return time_is_valid(c), hour, minute, second


def time_seconds(c: Column) -> Column:
    """Seconds after midnight, or null when the text is not a valid time."""
    valid, h, m, s = _pieces(c)
    return F.when(valid, h.cast("int") * 3600 + m.cast("int") * 60 + s.cast("int"))


def normalize_time(c: Column) -> Column:
    """``HH:mm:ss`` text for a valid time, else null."""
    hour_padded = F.concat(F.when(c.substr(2, 1) == ":", F.lit("0")).otherwise(F.lit("")), c, F.lit(":00"))
    return F.when(time_is_valid(c), hour_padded.substr(1, 8))


def conform_time(c: Column) -> Column:
    """``HH:mm:ss`` for a valid time; any other text is kept as it was."""
    return F.coalesce(normalize_time(c), c)


def hour_minute(c: Column) -> Column:
    """``HH:mm`` text of a valid time (seconds dropped), else null."""
    valid, h, m, _ = _pieces(c)
    return F.when(valid, F.concat(F.lpad(h, 2, "0"), F.lit(":"), m))


def epoch_seconds(date_col: Column, time_col: Column) -> Column:
    """Seconds since 1970-01-01 for a date and a time-of-day text, as a long."""
    days = F.datediff(date_col, F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + time_seconds(time_col).cast("long")


def moment(date_col: Column, time_col: Column) -> Column:
    """A date and a time-of-day text as one timestamp without zone; null when either is null or unreadable."""
    return F.to_timestamp_ntz(F.concat(F.date_format(date_col, "yyyy-MM-dd"), F.lit(" "), normalize_time(time_col)), F.lit("yyyy-MM-dd HH:mm:ss"))


def time_text_of(ts: Column) -> Column:
    """``HH:mm:ss`` text of a timestamp."""
    return F.date_format(ts, "HH:mm:ss")


def format_date_time(df, date_col: str, time_col: str, seconds: bool = False):
    """The date written ``yyyy-MM-dd`` and the time ``HH:mm`` (or ``HH:mm:ss``), in place."""
    time_text = normalize_time(F.col(time_col)) if seconds else hour_minute(F.col(time_col))
    return df.withColumn(date_col, F.date_format(F.col(date_col), "yyyy-MM-dd")).withColumn(time_col, time_text)
