"""Timestamp parsing and labels for zone-less UTC wall times (TIMESTAMP_NTZ)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
# Whole texts only: the end of a bare date looks like an offset.
_PLAIN = rf"^{_DATE}({_TIME})?\z"
_ZONED = rf"^{_DATE}{_TIME}(Z|z|[+-]\d{{2}}(:?\d{{2}})?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 text into a UTC wall time; anything unparseable gives NULL.

    A ``Z`` or offset suffix is converted to UTC, a bare date means midnight and
    fractional seconds are kept. ``try_cast`` keeps a bad value from failing an
    ANSI-mode job. A direct cast to TIMESTAMP_NTZ would silently drop offsets,
    so zoned text goes through an instant and back to UTC wall time, which does
    not depend on the session time zone.
    """
    t = _col(text)
    zoned = F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                               t.try_cast("timestamp").cast("timestamp_ntz"))
    return F.when(F.regexp_like(t, F.lit(_ZONED)), zoned) \
        .when(F.regexp_like(t, F.lit(_PLAIN)), t.try_cast("timestamp_ntz"))


def day_month_year_label(ts: Column | str) -> Column:
    """Label like ``1 Feb 2026``: unpadded day, English month abbreviation, four-digit year."""
    return F.date_format(_col(ts), "d MMM yyyy")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (also for negative spans)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")
