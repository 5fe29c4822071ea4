"""Stable 64-bit surrogate keys for rows without an id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed folded into every fingerprint, so these keys differ from plain
# xxhash64 values computed over the same columns elsewhere.
FINGERPRINT_SEED = 20150101


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_fingerprint(*cols) -> Column:
    """xxhash64 over the columns, with a NULL marker before every value.

    ``xxhash64`` skips NULL inputs, so on its own ``(NULL, 1)`` and
    ``(1, NULL)`` would collide.  Hashing each column's NULL flag ahead of its
    value keeps the positions apart, so NULL never equals 0 and the key is
    never NULL.  The key depends only on the values (xxhash64 treats -0.0 and
    0.0 alike), not on partitioning or the cluster.
    """
    parts = [F.lit(FINGERPRINT_SEED)]
    for c in cols:
        col = _col(c)
        parts.append(col.isNull())
        parts.append(col)
    return F.xxhash64(*parts)


def trip_fingerprint(pickup="pickup_datetime", distance="trip_distance",
                     fare="fare_amount") -> Column:
    """The trip key shared by batch scoring and the join back to trips."""
    return row_fingerprint(pickup, distance, fare)
