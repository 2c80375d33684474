"""The platform's alert rules and health snapshot over monitoring samples."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.series import is_nan_safe
from eventlake.operators.timeseries import (
    FIVE_MINUTES,
    MINUTE,
    avg_series,
    counter_rate,
    instant_values,
    sum_by,
    sustained,
)

LAG_METRIC = "kafka_consumergroup_lag"
BATCH_TIME_METRIC = "spark_streaming_batch_processing_time_seconds"
PROCESSING_TIME_METRIC = "spark_streaming_processingTime"
OFFSET_METRIC = "kafka_topic_partition_current_offset"
MESSAGES_IN_METRIC = "kafka_server_brokertopicmetrics_messagesin_total"

ALERT_COLUMNS = ["alert", "series", "severity", "summary", "active_at", "fired_at", "last_true_at"]


@dataclass(frozen=True)
class AlertRule:
    """Name, severity and hold of one rule, with the threshold its condition uses."""

    name: str
    severity: str
    hold: timedelta
    threshold: float
    summary: str


HIGH_LAG = AlertRule("HighKafkaLag", "critical", timedelta(minutes=2), 50_000.0, "High Kafka Lag detected in group ")
SLOW_BATCHES = AlertRule("SparkHighProcessingTime", "warning", timedelta(minutes=5), 30.0, "High Spark processing time")
STALLED = AlertRule("PipelineStalled", "critical", timedelta(minutes=10), 0.0, "Pipeline Stalled")


def lag_by_group(samples: DataFrame) -> DataFrame:
    values = instant_values(samples, LAG_METRIC, carry_labels=("consumergroup",))
    return sum_by(values, "consumergroup", "lag")


def lag_by_partition(samples: DataFrame) -> DataFrame:
    """Instant lag summed over exporter instances per consumer group, topic and partition at each tick."""
    labels = ("consumergroup", "topic", "partition")
    values = instant_values(samples, LAG_METRIC, carry_labels=labels)
    return values.groupBy(*labels, "tick").agg(
        F.sum("value").alias("lag"), F.count(F.lit(1)).alias("series_count")
    )


def mean_batch_time(samples: DataFrame) -> DataFrame:
    return avg_series(instant_values(samples, BATCH_TIME_METRIC), "mean_seconds")


def lag_episodes(lag: DataFrame, rule: AlertRule = HIGH_LAG) -> DataFrame:
    """Fired episodes per consumer group: its summed lag stays above the threshold for the hold."""
    flags = lag.select("consumergroup", "tick",
                       ((F.col("lag") > F.lit(rule.threshold)) & ~is_nan_safe(F.col("lag"))).alias("flag"))
    return sustained(flags, ["consumergroup"], rule.hold)


def lag_recovery(samples: DataFrame, healthy_below: float, rule: AlertRule = HIGH_LAG) -> DataFrame:
    """For every fired lag episode its peak and the group's first healthy tick afterwards.

    Every tick first learns the next healthy one of its group; an episode takes that
    of its last tick.  A missing or NaN lag is no recovery.
    """
    lag = lag_by_group(samples)
    later = Window.partitionBy("consumergroup").orderBy("tick").rowsBetween(1, Window.unboundedFollowing)
    healthy = (F.col("lag") < healthy_below) & ~is_nan_safe(F.col("lag"))
    ticks = lag.select(F.col("consumergroup").alias("of"), "tick", "lag",
                       F.min(F.when(healthy, F.col("tick"))).over(later).alias("next_healthy"))
    episodes = lag_episodes(lag, rule)
    within = episodes.join(ticks, episodes["consumergroup"].eqNullSafe(ticks["of"])
                           & F.col("tick").between(F.col("active_at"), F.col("last_true_at")))
    found = within.groupBy("consumergroup", "active_at", "last_true_at").agg(
        F.max("lag").alias("peak_lag"), F.max(F.struct("tick", "next_healthy"))["next_healthy"].alias("recovered_at"))
    seconds = F.unix_seconds("recovered_at") - F.unix_seconds("active_at")
    return found.withColumn("recovery_seconds", seconds)


def alert_high_lag(samples: DataFrame, rule: AlertRule = HIGH_LAG) -> DataFrame:
    """Summed lag of a consumer group above the threshold for the hold."""
    group = F.coalesce(F.col("consumergroup"), F.lit(""))
    return lag_episodes(lag_by_group(samples), rule).select(
        F.lit(rule.name).alias("alert"),
        F.concat(F.lit("consumergroup="), group).alias("series"),
        F.lit(rule.severity).alias("severity"),
        F.concat(F.lit(rule.summary), group).alias("summary"),
        "active_at", "fired_at", "last_true_at",
    )


def alert_slow_batches(samples: DataFrame, rule: AlertRule = SLOW_BATCHES) -> DataFrame:
    """Mean batch time across series above the threshold for the hold (one series overall)."""
    mean = mean_batch_time(samples)
    flags = mean.select("tick", ((F.col("mean_seconds") > F.lit(rule.threshold))
                                 & ~is_nan_safe(F.col("mean_seconds"))).alias("flag"))
    return sustained(flags, [], rule.hold).select(
        F.lit(rule.name).alias("alert"), F.lit("").alias("series"), F.lit(rule.severity).alias("severity"),
        F.lit(rule.summary).alias("summary"), "active_at", "fired_at", "last_true_at",
    )


def alert_stalled(samples: DataFrame, rule: AlertRule = STALLED, span: timedelta = FIVE_MINUTES) -> DataFrame:
    """Offset counter with a zero rate over ``span`` for the hold, per series."""
    rates = counter_rate(samples, OFFSET_METRIC, span)
    flags = rates.select("series", "tick", (F.col("rate") == F.lit(rule.threshold)).alias("flag"))
    return sustained(flags, ["series"], rule.hold).select(
        F.lit(rule.name).alias("alert"), "series", F.lit(rule.severity).alias("severity"),
        F.lit(rule.summary).alias("summary"), "active_at", "fired_at", "last_true_at",
    )


def evaluate_alert_rules(samples: DataFrame) -> DataFrame:
    """Every fired episode of the three rules; rules never merge episodes."""
    return alert_high_lag(samples).unionByName(alert_slow_batches(samples)).unionByName(alert_stalled(samples))


def tick_grid(spark: SparkSession, start: datetime, end: datetime, step: timedelta = MINUTE) -> DataFrame:
    """Ticks from ``start`` to ``end`` inclusive (a parameter-sized range, not data)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"), F.lit(step))).alias("tick")
    )


def health_snapshot(spark: SparkSession, samples: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per tick: total lag, message throughput (1-minute rates) and mean latency.

    A metric with no contributing series reads 0.0 and sets ``metrics_missing``.
    """
    lag = instant_values(samples, LAG_METRIC).groupBy("tick").agg(F.sum("value").alias("_lag"))
    rate = counter_rate(samples, MESSAGES_IN_METRIC, MINUTE).groupBy("tick").agg(F.sum("rate").alias("_thr"))
    latency = instant_values(samples, PROCESSING_TIME_METRIC).groupBy("tick").agg(F.avg("value").alias("_lat"))
    joined = tick_grid(spark, start, end).join(lag, "tick", "left").join(rate, "tick", "left").join(
        latency, "tick", "left"
    )
    missing = F.col("_lag").isNull() | F.col("_thr").isNull() | F.col("_lat").isNull()
    return joined.select(
        "tick",
        F.coalesce("_lag", F.lit(0.0)).alias("kafka_lag"),
        F.coalesce("_thr", F.lit(0.0)).alias("throughput"),
        F.coalesce("_lat", F.lit(0.0)).alias("latency"),
        missing.alias("metrics_missing"),
    )
