"""Range queries over a long table of metric samples ``(metric, labels, ts, value)``.

A series is ``(metric, labels)``.  Ticks are epoch-aligned, one ``step``
apart; lookback and rate ranges are ``(t - span, t]``.  Each sample is
expanded to the ticks whose range covers it, so every query is a grouped
aggregate keyed on ``(series, tick)``; no grid is range-joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.series import covered_ticks, is_nan_safe, micros, series_key, with_previous

MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)


def keyed_samples(samples: DataFrame, metrics: Sequence[str] | str | None = None,
                  carry_labels: Sequence[str] = ()) -> DataFrame:
    """Samples with a ``series`` text key, optionally of some metrics only."""
    if isinstance(metrics, str):
        metrics = [metrics]
    if metrics:
        samples = samples.where(F.col("metric").isin(list(metrics)))
    return samples.select(
        "metric",
        series_key("labels").alias("series"),
        *[F.col("labels")[k].alias(k) for k in carry_labels],
        "ts",
        "value",
    )


def instant_values(samples: DataFrame, metric: Sequence[str] | str | None = None, step: timedelta = MINUTE,
                   lookback: timedelta = FIVE_MINUTES, carry_labels: Sequence[str] = ()) -> DataFrame:
    """Latest sample of each series at each tick within the lookback.

    At equal times the larger value wins (NaN sorts above numbers).  One
    shuffle on ``(metric, series, tick)`` after map-side partial aggregation.
    """
    keyed = keyed_samples(samples, metric, carry_labels)
    expanded = keyed.withColumn("tick", F.explode(covered_ticks(F.col("ts"), lookback, step)))
    return expanded.groupBy("metric", "series", "tick").agg(
        F.max_by("value", F.struct("ts", "value")).alias("value"),
        *[F.any_value(k).alias(k) for k in carry_labels],
    )


def sum_by(values: DataFrame, label: str, name: str = "value") -> DataFrame:
    """Sum instant values per label value and tick; series lacking the label form the NULL group."""
    return values.groupBy(label, "tick").agg(
        F.sum("value").alias(name), F.count(F.lit(1)).alias("series_count")
    )


def avg_series(values: DataFrame, name: str = "value") -> DataFrame:
    """Mean across series (not over time) at each tick."""
    return values.groupBy("tick").agg(F.avg("value").alias(name), F.count(F.lit(1)).alias("series_count"))


def counter_rate(samples: DataFrame, metric: Sequence[str] | str, span: timedelta = FIVE_MINUTES,
                 step: timedelta = MINUTE) -> DataFrame:
    """Per-second increase of counters over ``(t - span, t]``, without extrapolation.

    A drop is a counter reset and contributes the new value.  Only pairs with
    both samples in range count; at least two distinct sample times are needed.
    """
    keyed = keyed_samples(samples, metric)
    paired = with_previous(keyed, ["metric", "series"], ["ts", "value"], ["ts", "value"], time_col="ts",
                           distinct_on=["metric", "series", "ts", "value"])
    delta = F.when(F.col("prev_ts").isNull(), F.lit(None).cast("double")).when(
        F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")
    ).otherwise(F.col("value"))
    expanded = paired.select(
        "metric", "series", "ts", "prev_ts", delta.alias("delta"),
        F.explode(covered_ticks(F.col("ts"), span, step)).alias("tick"),
    )
    start = F.col("tick") - F.lit(span)
    agg = expanded.groupBy("metric", "series", "tick").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(F.when(F.col("prev_ts") > start, F.col("delta"))).alias("increase"),
    )
    seconds = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    return agg.where(F.col("first_ts") < F.col("last_ts")).select(
        "metric", "series", "tick", "increase", (F.col("increase") / seconds).alias("rate")
    )


def sustained(flags: DataFrame, keys: Sequence[str], hold: timedelta, step: timedelta = MINUTE,
              tick: str = "tick", flag: str = "flag") -> DataFrame:
    """Episodes of consecutive true ticks; those lasting ``hold`` fire.

    Gaps and islands: consecutive ticks share ``tick_index - row_number``.
    Only true ticks enter the window, and a series holds at most one of them
    per step of its time span.  Output ``(*keys, active_at, fired_at, last_true_at)``.
    """
    keys = list(keys)
    true = flags.where(F.col(flag))
    index = (F.unix_micros(tick) / F.lit(micros(step))).cast("long")
    w = Window.partitionBy(*keys).orderBy(tick) if keys else Window.orderBy(tick)
    islands = true.withColumn("_island", index - F.row_number().over(w))
    episodes = islands.groupBy(*keys, "_island").agg(
        F.min(tick).alias("active_at"), F.max(tick).alias("last_true_at")
    )
    fired = F.col("active_at") + F.lit(hold)
    return episodes.where(F.col("last_true_at") >= fired).select(
        *keys, "active_at", fired.alias("fired_at"), "last_true_at"
    )


def scrape_gaps(samples: DataFrame, interval_seconds: float = 15.0, factor: float = 1.5) -> DataFrame:
    """Consecutive distinct sample times of a series more than ``factor`` intervals apart."""
    times = keyed_samples(samples).select("metric", "series", "ts")
    paired = with_previous(times, ["metric", "series"], ["ts"], ["ts"], time_col="ts",
                           distinct_on=["metric", "series", "ts"])
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1_000_000.0)
    return paired.where(F.col("prev_ts").isNotNull() & (gap > F.lit(interval_seconds * factor))).select(
        "metric", "series", F.col("prev_ts").alias("last_seen"), F.col("ts").alias("next_seen"),
        gap.alias("gap_seconds"),
    )


def counter_resets(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Samples lower than the previous sample of their series; NaN is never a drop."""
    keyed = keyed_samples(samples, metrics)
    paired = with_previous(keyed, ["metric", "series"], ["ts", "value"], ["value"], time_col="ts",
                           distinct_on=["metric", "series", "ts", "value"])
    drop = (
        F.col("prev_value").isNotNull()
        & ~is_nan_safe(F.col("value"))
        & ~is_nan_safe(F.col("prev_value"))
        & (F.col("value") < F.col("prev_value"))
    )
    return paired.where(drop).select(
        "metric", "series", "ts", F.col("prev_value").alias("value_before"), F.col("value").alias("value_after")
    )


def hourly_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float],
                     names: Sequence[str], count_name: str, time_col: str, accuracy: int = 10_000) -> DataFrame:
    """Per key and UTC hour: exact count and approximate quantiles (rank error ``1/accuracy``)."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    agg = df.groupBy(*keys, F.date_trunc("hour", time_col).alias("hour")).agg(
        F.count(F.lit(1)).alias(count_name), q.alias("_q")
    )
    return agg.select(*keys, "hour", count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
