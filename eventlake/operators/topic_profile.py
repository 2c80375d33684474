"""Profiles of the raw topic: lateness, redelivery and what reached silver."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.parse import parse_payloads
from eventlake.operators.timeseries import hourly_quantiles


def parse_topic(records: DataFrame, keep_value: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parse payloads, keeping partition, offset and the broker time as ``broker_timestamp``.

    ``extra`` names further record columns to carry through unchanged.
    """
    keep = ("partition", "offset", "broker_timestamp") + (("value",) if keep_value else ()) + tuple(extra)
    return parse_payloads(records.withColumnRenamed("timestamp", "broker_timestamp"), keep=keep)


def late_arrivals(parsed: DataFrame, late_after: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Per broker hour: records, with event time, later than ``late_after``, and ahead of the broker."""
    broker = F.col("broker_timestamp")
    return parsed.groupBy(F.date_trunc("hour", broker).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("event_time").alias("with_event_time"),
        F.count_if(F.col("event_time") < broker - F.lit(late_after)).alias("late_10m"),
        F.count_if(F.col("event_time") > broker).alias("ahead"),
    )


def delivery_delay_quantiles(parsed: DataFrame) -> DataFrame:
    """Per broker hour: approximate p50/p90/p99 of broker time minus event time, in seconds."""
    delay = (F.unix_micros("broker_timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    rows = parsed.where(F.col("event_time").isNotNull()).select("broker_timestamp", delay.alias("delay"))
    return hourly_quantiles(rows, [], "delay", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "rows", "broker_timestamp")


def redeliveries(parsed: DataFrame) -> DataFrame:
    """Per topic partition: records, NULL ids, distinct ids, repeats and ids also seen elsewhere.

    Each id first collapses to the set of partitions it was seen on (bounded
    by the topic's partition count, merged map-side), so a much-repeated id
    never gathers its copies in one task.
    """
    totals = parsed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("event_id").isNull()).alias("null_ids")
    )
    per_id = parsed.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.collect_set("partition").alias("_parts")
    )
    spread = per_id.select(F.explode("_parts").alias("partition"), (F.size("_parts") > 1).alias("_shared"))
    ids = spread.groupBy("partition").agg(
        F.count(F.lit(1)).alias("distinct_ids"), F.count_if("_shared").alias("shared_ids")
    )
    joined = totals.join(ids, "partition", "left").fillna(0, ["distinct_ids", "shared_ids"])
    return joined.select(
        "partition", "records", "null_ids", "distinct_ids",
        (F.col("records") - F.col("null_ids") - F.col("distinct_ids")).alias("repeats"), "shared_ids",
    )


def completeness_by_hour(parsed: DataFrame, silver: DataFrame, silver_end: datetime) -> DataFrame:
    """Per hour of first delivery: topic ids, those landed in silver, and those missing."""
    first = parsed.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min("broker_timestamp").alias("_first")
    )
    placed = first.select("event_id", F.date_trunc("hour", "_first").alias("hour")).where(
        F.col("hour") < F.lit(silver_end).cast("timestamp")
    )
    landed = silver.select("event_id").where(F.col("event_id").isNotNull()).distinct().withColumn(
        "_landed", F.lit(True)
    )
    agg = placed.join(landed, "event_id", "left").groupBy("hour").agg(
        F.count(F.lit(1)).alias("topic_ids"), F.count_if(F.coalesce("_landed", F.lit(False))).alias("landed")
    )
    return agg.select("hour", "topic_ids", "landed", (F.col("topic_ids") - F.col("landed")).alias("missing"))


def window_reconciliation(parsed: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per window and type: deliveries, distinct event ids and the overcount.

    The distinct count is two-level (group by id first), which combines map-side.
    """
    timed = parsed.where(F.col("event_time").isNotNull()).select(
        F.window("event_time", size).start.alias("window_start"), "event_type", "event_id"
    )
    per_id = timed.groupBy("window_start", "event_type", "event_id").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_id.groupBy("window_start", "event_type").agg(
        F.sum("_n").alias("deliveries"), F.count("event_id").alias("events")
    )
    return agg.select("window_start", "event_type", "deliveries", "events",
                      (F.col("deliveries") - F.col("events")).alias("overcount"))
