"""Calendar and partition keys of a zone-free timestamp.

All functions take a ``timestamp_ntz`` column (wall-clock time without a zone)
and return integer columns, so the result never depends on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def _epoch_ntz() -> Column:
    return F.lit(EPOCH).cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts) -> Column:
    """Hour of the day, 0-23."""
    return F.hour(_col(ts))


def iso_day_of_week(ts) -> Column:
    """ISO weekday: Monday 1 to Sunday 7 (``dayofweek`` would give Sunday 1)."""
    return F.weekday(_col(ts)) + F.lit(1)


def is_weekend(day_of_week) -> Column:
    """1 for ISO days 6 and 7, else 0; a NULL day gives 0."""
    return F.when(_col(day_of_week).isin(6, 7), F.lit(1)).otherwise(F.lit(0))


def month_key(ts) -> Column:
    """Month as an integer such as 201501, the partition key of fact tables."""
    c = _col(ts)
    return F.year(c) * F.lit(100) + F.month(c)


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to the wall time, read as UTC."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(ts).cast("timestamp_ntz"))


def from_epoch_seconds(seconds) -> Column:
    """Inverse of :func:`epoch_seconds`, as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(seconds), _epoch_ntz())


def ntz_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal; a bare date means midnight."""
    return F.lit(value).cast("timestamp_ntz")


def time_range(ts, start: str | None = None, end: str | None = None,
               end_inclusive: bool = True) -> Column:
    """Open, half-open or closed range on a timestamp column.

    A date literal means midnight, so a closed range ending on a date keeps
    only the first second of that date.
    """
    c = _col(ts)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= ntz_literal(start))
    if end is not None:
        cond = cond & ((c <= ntz_literal(end)) if end_inclusive else (c < ntz_literal(end)))
    return cond


def month_keys_between(start: str, end: str) -> list[int]:
    """Month keys covered by [start, end], for partition pruning of month tables."""
    y0, m0 = int(start[0:4]), int(start[5:7])
    y1, m1 = int(end[0:4]), int(end[5:7])
    keys = []
    y, m = y0, m0
    while (y, m) <= (y1, m1):
        keys.append(y * 100 + m)
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return keys
