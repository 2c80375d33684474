"""Activity counts over trailing windows, as of any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
_WINDOWS = {"1h": HOUR, "1d": 24 * HOUR, "7d": 7 * 24 * HOUR}


def activity_counts(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Each request with its user's events in the last hour, day and week, and the week's purchases.

    A window's count is the difference of two running counts, at its end and just before its start.
    Running counts are built per user and hour, then carried over a user's hours: no task holds all
    events of a user, and no request meets the events that it counts.
    """
    pairs = requests.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "user_id", "event_timestamp").distinct()
    end = F.unix_micros("event_timestamp")
    bounds = F.array(F.struct(F.lit("end").alias("bound"), end.alias("at")),
                     *[F.struct(F.lit(name).alias("bound"), (end - F.lit(span + 1)).alias("at")) for name, span in _WINDOWS.items()])
    asked = pairs.select("user_id", "event_timestamp", F.inline(bounds))
    moments = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", F.unix_micros("event_time").alias("at"), F.lit(1).alias("n"),
        F.coalesce((F.col("event_type") == "purchase").cast("int"), F.lit(0)).alias("bought"), F.lit(False).alias("asked"))
    moments = moments.unionByName(asked.select("user_id", "at", F.lit(0).alias("n"), F.lit(0).alias("bought"), F.lit(True).alias("asked")))
    moments = moments.groupBy("user_id", "at").agg(
        F.sum("n").alias("n"), F.sum("bought").alias("bought"), F.max("asked").alias("asked")).withColumn(
        "hour", F.floor(F.col("at") / F.lit(HOUR)))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("user_id", "hour").agg(F.sum("n").alias("n"), F.sum("bought").alias("bought")).select(
        "user_id", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("bought").over(earlier), F.lit(0)).alias("bought_before"))
    within = Window.partitionBy("user_id", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("n", F.sum("n").over(within)).withColumn("bought", F.sum("bought").over(within)).where("asked")
    totals = running.join(hours, ["user_id", "hour"]).select(
        "user_id", "at", (F.col("n") + F.col("n_before")).alias("n"), (F.col("bought") + F.col("bought_before")).alias("bought"))

    def total(bound: str, column: str = "n"):
        return F.max(F.when(F.col("bound") == bound, F.col(column)))

    counts = {f"events_{name}": total("end") - total(name) for name in _WINDOWS}
    counts["purchases_7d"] = total("end", "bought") - total("7d", "bought")
    found = asked.join(totals, ["user_id", "at"]).groupBy("user_id", "event_timestamp").agg(
        *[value.alias(name) for name, value in counts.items()])
    return requests.join(found, ["user_id", "event_timestamp"], "left").select(
        *requests.columns, *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts])
