"""Date and time expressions for text dates (``yyyyMMdd``) and sensor timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with either a space or a 'T' between date and time.
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ymd_text(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """``yyyyMMdd`` text: year as four digits, month and day as two, zero-padded."""
    return F.format_string("%04d%02d%02d", _col(year), _col(month), _col(day))


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date for year, month and day, or NULL when they form no real calendar date."""
    y, m, d = _col(year), _col(month), _col(day)
    in_range = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    made = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(in_range, made.cast("date"))


def parse_date_time(c: Column | str) -> Column:
    """``timestamp_ntz`` from ``yyyy-MM-dd HH:mm:ss`` (space or 'T' separator), else NULL.

    Impossible values such as month 13 or 25 o'clock also give NULL.
    """
    c = _col(c)

    def part(pos: int, length: int) -> Column:
        return c.substr(pos, length).cast("int")

    # Built from the parts, so the result never depends on the session time zone.
    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                    part(12, 2), part(15, 2), part(18, 2))
    return F.when(c.rlike(DATE_TIME_PATTERN) & (part(18, 2) <= 59), made)
