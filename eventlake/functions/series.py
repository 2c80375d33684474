"""Expressions for metric series and aligned time ticks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_key(labels: Column | str = "labels") -> Column:
    """Labels sorted by key, as ``key=value`` joined by ``,`` (empty text for no labels)."""
    col = F.col(labels) if isinstance(labels, str) else labels
    pairs = F.transform(
        F.array_sort(F.map_entries(col)),
        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))),
    )
    return F.coalesce(F.array_join(pairs, ","), F.lit(""))


def micros(delta: timedelta) -> int:
    return int(delta.total_seconds() * 1_000_000)


def floor_micros(us: Column, step_us: int) -> Column:
    return us - F.pmod(us, F.lit(step_us))


def ceil_to_step(ts: Column, step: timedelta) -> Column:
    """Smallest tick at or after ``ts``; ticks are epoch-aligned multiples of ``step``."""
    step_us = micros(step)
    us = F.unix_micros(ts)
    rem = F.pmod(us, F.lit(step_us))
    return F.timestamp_micros(us - rem + F.when(rem != 0, F.lit(step_us)).otherwise(F.lit(0)))


def covered_ticks(ts: Column, span: timedelta, step: timedelta) -> Column:
    """The ticks ``t`` with ``t - span < ts <= t``: exactly ``span / step`` of them."""
    count = int(span / step)
    first = ceil_to_step(ts, step)
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: first + k * F.lit(step))


def is_nan_safe(col: Column) -> Column:
    """``isnan`` that is False for NULL."""
    return F.coalesce(F.isnan(col), F.lit(False))


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  block: timedelta | None = timedelta(hours=1), time_col: str | None = None,
                  distinct_on: list[str] | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the series.

    Rows are first de-duplicated on ``distinct_on`` (combined map-side).
    With ``block``, they are then hash-partitioned once by ``(series, time
    block)``; the window and the per-block tails both reuse that
    partitioning, and no task holds a whole series.  The first row of each block takes the last row of the nearest
    earlier non-empty block from the small per-block summary.
    """
    prev_struct = F.struct(*[F.col(c).alias(c) for c in carry])
    if block is None:
        if distinct_on:
            df = df.dropDuplicates(distinct_on)
        w = Window.partitionBy(*keys).orderBy(*order)
        out = df.withColumn("_prev", F.lag(prev_struct).over(w))
    else:
        time_col = time_col or order[0]
        block_us = micros(block)
        if distinct_on:
            # Exact copies combine map-side before any shuffle.
            df = df.dropDuplicates(distinct_on)
        staged = df.withColumn("_blk", floor_micros(F.unix_micros(F.col(time_col)), block_us)).repartition(
            *keys, "_blk"
        )
        w = Window.partitionBy(*keys, "_blk").orderBy(*order)
        staged = staged.withColumn("_prev", F.lag(prev_struct).over(w))
        tails = staged.groupBy(*keys, "_blk").agg(
            F.max_by(prev_struct, F.struct(*[F.col(c) for c in order])).alias("_tail")
        )
        bw = Window.partitionBy(*keys).orderBy("_blk")
        handover = tails.select(*keys, "_blk", F.lag("_tail").over(bw).alias("_handover"))
        out = staged.join(handover, [*keys, "_blk"], "left").withColumn(
            "_prev", F.coalesce(F.col("_prev"), F.col("_handover"))
        ).drop("_handover", "_blk")
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.col(f"_prev.{c}"))
    return out.drop("_prev")
