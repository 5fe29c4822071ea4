"""Global time-ordered windows that run in parallel and survive hot seconds.

A window with an ORDER BY and no PARTITION BY puts the whole table in one
task.  The operators here cut the time line into buckets and run an ordinary
partitioned window per bucket.  Whatever a bucket needs from earlier buckets
is brought in as a few extra rows, so results equal the global window at any
bucket width.

``rolling_time_mean``
    Mean over a trailing frame of seconds ``[t - width, t - offset]``.  The
    value depends only on the second, so it is computed on per-second
    aggregates: each second with data becomes an "enter" and a "leave"
    event, each bucket (an hour by default) starts with a carry event for
    the seconds still inside the frame, and a running sum over (bucket,
    second) gives every frame in linear time.  Spark's own sliding RANGE
    frames re-aggregate the whole frame for every row.  The result is joined
    back to the rows on the second: broadcast when small, otherwise a
    shuffle join whose hot seconds adaptive execution splits.  No bucket
    ever holds more than ``bucket_seconds`` evaluation points, however many
    rows share a second.

``ordered_lag``
    Previous row's value in a global order whose first key is time.  Rows
    are windowed per bucket (ten minutes by default), and each bucket receives
    one carry row with the last value of the previous non-empty bucket, so
    empty stretches of time are bridged.  A bucket with very many rows, such
    as the second to which broken clocks reset, is cut into parts along the
    order, and each part gets a carry row of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.calendar import epoch_seconds, from_epoch_seconds
from cabflow.sources.sinks import stored

DEFAULT_BUCKET_SECONDS = 3600
DEFAULT_LAG_BUCKET_SECONDS = 600
BUSY_BUCKET_ROWS = 1_000_000
PARTS_OF_BUSY_BUCKET = 64


def _bucket(t, bucket_seconds: int):
    return F.floor(t / F.lit(bucket_seconds)).cast("long")


@dataclass
class Rolling:
    """Trailing time-frame mean of ``value_col`` into ``out_col`` (see rolling_time_mean)."""
    value_col: str
    out_col: str
    width_seconds: int = 10800
    exclude_current_second: bool = False
    scale: float | None = None


@dataclass
class Lag:
    """Previous row's ``value_col`` in global order into ``out_col`` (see ordered_lag)."""
    value_col: str
    out_col: str
    order_cols: list = field(default_factory=list)
    default: object = 0


def _per_second_rolling(rows: DataFrame, spec: Rolling, w: int) -> DataFrame:
    """(``_t``, ``out_col``) for every distinct second of ``rows``.

    Each second is aggregated once; seconds with values become enter, leave
    and bucket-carry events.  A running sum over (bucket, second) then gives
    every frame.  Only distinct seconds take part, so a bucket holds at most
    ``w`` evaluation points however many rows share a second.
    """
    offset = 1 if spec.exclude_current_second else 0
    exit_after = spec.width_seconds + 1
    value = F.col(spec.value_col)
    if spec.scale is not None:
        contribution = F.rint(value.cast("double") * F.lit(float(spec.scale))).cast("long")
        zero = F.lit(0).cast("long")
    else:
        contribution = value.cast("double")
        zero = F.lit(0.0)
    per_second = (rows.groupBy("_t")
                  .agg(F.coalesce(F.sum(contribution), zero).alias("_s"),
                       F.count(value).alias("_n")))
    enter_t = F.col("_t") + F.lit(offset)
    leave_t = F.col("_t") + F.lit(exit_after)
    first_carry = _bucket(enter_t, w) + F.lit(1)
    last_carry = _bucket(leave_t, w)

    def event(t, sign, kind):
        return F.struct(t.alias("t"), (F.col("_s") * F.lit(sign)).alias("s"),
                        (F.col("_n") * F.lit(sign)).alias("n"), F.lit(kind).alias("k"))

    carries = F.transform(
        F.when(first_carry <= last_carry, F.sequence(first_carry, last_carry))
         .otherwise(F.array().cast("array<bigint>")),
        lambda b: F.struct((b * F.lit(w)).alias("t"), F.col("_s").alias("s"),
                           F.col("_n").alias("n"), F.lit(0).alias("k")))
    point = F.struct(F.col("_t").alias("t"), zero.alias("s"), F.lit(0).cast("long").alias("n"),
                     F.lit(1).alias("k"))
    events = F.concat(F.array(point), F.when(
        F.col("_n") > 0, F.concat(F.array(event(enter_t, 1, 0), event(leave_t, -1, 0)), carries))
        .otherwise(F.array().cast("array<struct<t:bigint,s:{0},n:bigint,k:int>>".format(
            "bigint" if spec.scale is not None else "double"))))
    flat = (per_second.select(F.explode(events).alias("_e"))
            .select(F.col("_e.t").alias("_t"), F.col("_e.s").alias("_ds"),
                    F.col("_e.n").alias("_dn"), F.col("_e.k").alias("_k"))
            .withColumn("_b", _bucket(F.col("_t"), w)))
    frame = (Window.partitionBy("_b").orderBy("_t")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    total, count = F.sum("_ds").over(frame), F.sum("_dn").over(frame)
    if spec.scale is not None:
        mean = total.cast("double") / (count.cast("double") * F.lit(float(spec.scale)))
    else:
        mean = total / count.cast("double")
    return (flat.withColumn("_cnt", count).withColumn(spec.out_col, F.when(F.col("_cnt") > 0, mean))
            .where(F.col("_k") == 1).select("_t", spec.out_col))


def _split_busy_buckets(rows: DataFrame, time_col: str, second_keys: set[str], w: int) -> DataFrame:
    """Add ``_part``: the row's part of a bucket with very many rows, else 0.

    Parts follow the time and then the second order key, where all lags share
    a numeric one.  Their bounds are stored, so that every pass over the rows
    cuts a bucket at the same places.
    """
    busy = rows.groupBy("_b").count().where(F.col("count") > BUSY_BUCKET_ROWS).select("_b")
    if busy.isEmpty():
        return rows.withColumn("_part", F.lit(0))
    at = F.timestamp_diff("MICROSECOND", from_epoch_seconds(F.col("_b") * w), F.col(time_col).cast("timestamp_ntz"))
    if len(second_keys) == 1 and isinstance(rows.schema[min(second_keys)].dataType, T.NumericType):
        key = F.col(min(second_keys)).cast("double")
        # A never-falling map of all numbers into 0 to 0.9; NULL comes first and NaN last.
        at = at + F.when(key.isNull(), 0.0).when(F.isnan(key), 0.95).otherwise(0.45 + 0.9 * F.atan(key) / 3.1416)
    placed = rows.withColumn("_at", at.cast("double"))
    shares = [i / PARTS_OF_BUSY_BUCKET for i in range(1, PARTS_OF_BUSY_BUCKET)]
    cuts = stored(placed.join(busy, "_b", "left_semi").groupBy("_b")
                  .agg(F.percentile_approx("_at", shares).alias("_cuts")), "bucket_parts")
    part = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(F.filter("_cuts", lambda cut: cut < F.col("_at"))))
    return placed.join(cuts, "_b", "left").withColumn("_part", part).drop("_at", "_cuts")


def _lag_carries(rows: DataFrame, spec: Lag, keys: list[str], tag: str) -> DataFrame:
    """One row per non-empty bucket part carrying the last value of the one before it."""
    last_in_part = (rows.groupBy("_b", "_part")
                    .agg(F.max_by(F.struct(F.col(spec.value_col).alias("v")),
                                  F.struct(*[F.col(k) for k in keys])).alias("_last")))
    # One row per non-empty part: bounded by the time span, not the row count.
    return (last_in_part
            .withColumn(f"_prev{tag}", F.lag("_last").over(Window.orderBy("_b", "_part")))
            .where(F.col(f"_prev{tag}").isNotNull()).drop("_last"))


def time_windows(df: DataFrame, time_col: str, rollings: list[Rolling] | None = None,
                 lags: list[Lag] | None = None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                 lag_bucket_seconds: int = DEFAULT_LAG_BUCKET_SECONDS) -> DataFrame:
    """Add global rolling means and lags to every row of ``df``.

    Rolling means are computed per distinct second and joined back on the
    second: a broadcast when the per-second table is small, otherwise a
    shuffle join whose hot keys adaptive execution splits.  Lags run one
    window per time bucket over the rows plus one carry row per bucket; all
    lags share that one exchange.
    """
    rollings, lags = list(rollings or []), list(lags or [])
    base = df.withColumn("_t", epoch_seconds(time_col))
    means = [_per_second_rolling(base, spec, bucket_seconds) for spec in rollings]
    out = _with_lags(base, time_col, lags, lag_bucket_seconds) if lags else base
    for per_second in means:
        out = out.join(per_second, "_t", "left")
    return out.drop("_t")


def _with_lags(rows: DataFrame, time_col: str, lags: list[Lag], w: int) -> DataFrame:
    lag_keys = [[time_col] + [c for c in spec.order_cols if c != time_col] for spec in lags]
    rows = _split_busy_buckets(rows.withColumn("_b", _bucket(F.col("_t"), w)), time_col,
                               {k for keys in lag_keys for k in keys[1:2]}, w)
    marked = rows.withColumn("_kind", F.lit(1))
    parts = []
    for j, (spec, keys) in enumerate(zip(lags, lag_keys)):
        marked = marked.withColumn(f"_prev{j}", F.struct(F.col(spec.value_col).alias("v")))
        parts.append(_lag_carries(rows, spec, keys, str(j)).withColumn("_kind", F.lit(0 - j)))
    unioned = marked
    for part in parts:
        unioned = unioned.unionByName(part, allowMissingColumns=True)
    out = unioned
    helper = ["_b", "_part", "_kind"]
    for j, spec in enumerate(lags):
        # Carry rows of this lag sort first, then rows; other carry rows sort last.
        rank = (F.when(F.col("_kind") == F.lit(0 - j), 0)
                .when(F.col("_kind") == 1, 1).otherwise(2))
        order = [rank] + [F.col(k).asc_nulls_first() for k in lag_keys[j]]
        prev = F.lag(f"_prev{j}").over(Window.partitionBy("_b", "_part").orderBy(*order))
        out = out.withColumn(f"_p{j}", prev).withColumn(
            spec.out_col, F.when(F.col(f"_p{j}").isNull(), F.lit(spec.default))
            .otherwise(F.col(f"_p{j}.v")))
        helper += [f"_prev{j}", f"_p{j}"]
    return out.where(F.col("_kind") == 1).drop(*helper)


def rolling_time_mean(df: DataFrame, time_col: str, value_col: str, out_col: str,
                      width_seconds: int = 10800, exclude_current_second: bool = False,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      scale: float | None = None) -> DataFrame:
    """Add ``out_col``: mean of non-NULL ``value_col`` over a trailing time frame.

    The frame of a row at second ``t`` holds every row of ``df`` whose second
    lies in ``[t - width_seconds, t]`` (same-second rows and the row itself
    included), or ``[t - width_seconds, t - 1]`` with
    ``exclude_current_second``.  The frame is by time, so the result does not
    depend on row order.  NULL when the frame holds no value.

    ``scale`` switches to exact fixed-point sums: values are rounded to
    multiples of ``1 / scale`` and summed as integers, which suits money that
    is already rounded (cents).  Without it sums are in double.
    """
    spec = Rolling(value_col, out_col, width_seconds, exclude_current_second, scale)
    return time_windows(df, time_col, rollings=[spec], bucket_seconds=bucket_seconds)


def ordered_lag(df: DataFrame, time_col: str, order_cols: list[str], value_col: str,
                out_col: str, default=0,
                bucket_seconds: int = DEFAULT_LAG_BUCKET_SECONDS) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row in global order.

    The order is ``time_col`` then ``order_cols``, all ascending with NULLs
    first.  The first row of the table gets ``default``; a NULL previous value
    stays NULL.  Rows tied on every key are interchangeable, so ties are only
    a concern when ``value_col`` is not among the keys.
    """
    spec = Lag(value_col, out_col, list(order_cols), default)
    return time_windows(df, time_col, lags=[spec], lag_bucket_seconds=bucket_seconds)
