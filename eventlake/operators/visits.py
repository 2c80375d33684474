"""How users come and go: sessions between pauses, and weekly cohorts with their return rates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str, gap: timedelta) -> DataFrame:
    """Number the stretches of rows per key that no pause longer than ``gap`` interrupts."""
    order = Window.partitionBy(*keys).orderBy(start)
    pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order))
    fresh = F.when(pause <= F.lit(gap // timedelta(microseconds=1)), 0).otherwise(1)
    # The running sum takes rows of equal time together, so their order does not matter.
    return rows.withColumn("_fresh", fresh).withColumn("_n", F.sum("_fresh").over(order))


def user_sessions(events: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """One row per visit: a user's events with at most ``gap`` between neighbours.

    Events are first joined into stretches within each hour, then the few stretches
    of a user across hours; no task sorts all events of a busy user.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", "event_time", F.date_trunc("hour", "event_time").alias("_hour"),
        F.col("event_type").eqNullSafe("purchase").alias("_bought"))
    stretches = _numbered(rows, ["user_id", "_hour"], "event_time", "event_time", gap).groupBy(
        "user_id", "_hour", "_n").agg(
        F.min("event_time").alias("_start"), F.max("event_time").alias("_end"), F.count(F.lit(1)).alias("_events"),
        F.count_if("_bought").alias("_purchases"), F.min(F.when(F.col("_bought"), F.col("event_time"))).alias("_first"))
    return _numbered(stretches.drop("_n"), ["user_id"], "_start", "_end", gap).groupBy("user_id", "_n").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"), F.sum("_events").alias("events"),
        F.sum("_purchases").alias("purchases"), F.min("_first").alias("first_purchase")).drop("_n")


def weekly_retention(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per cohort (the Monday of a user's first week) and later week: active users and their share of the cohort.

    Only events of ``[start, end)`` count, so clock errors form no cohorts.
    """
    week = F.to_date(F.date_trunc("week", "event_time"))
    covered = (F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))
    active = events.where(F.col("user_id").isNotNull() & covered).groupBy("user_id").agg(
        F.collect_set(week).alias("_weeks"))  # at most one entry per week of the range
    counts = active.select(F.array_min("_weeks").alias("cohort_week"), F.explode("_weeks").alias("_week")).groupBy(
        "cohort_week", F.floor(F.date_diff("_week", "cohort_week") / 7).cast("int").alias("week_number")).agg(
        F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("week_number") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("users") / size)


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per day: users who viewed, who then clicked, and who then bought, all within 24 hours of the day's first view.

    Each event meets at most two entries of its user, today's and yesterday's, and only aggregates remain of it.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", "event_type", "event_time", F.to_date("event_time").alias("day"))
    entries = known.where(F.col("event_type") == "view").groupBy("user_id", "day").agg(F.min("event_time").alias("viewed"))

    def first_after(steps: DataFrame, event_type: str, after: str, name: str) -> DataFrame:
        later = known.where(F.col("event_type") == event_type).select(
            "user_id", "event_time", F.explode(F.array("day", F.date_sub("day", 1))).alias("day"))
        found = later.join(steps, ["user_id", "day"]).where(
            (F.col("event_time") > F.col(after)) & (F.col("event_time") <= F.col("viewed") + F.expr("INTERVAL 24 HOURS")))
        return steps.join(found.groupBy("user_id", "day").agg(F.min("event_time").alias(name)), ["user_id", "day"], "left")

    steps = first_after(first_after(entries, "click", "viewed", "clicked"), "purchase", "clicked", "bought")
    micros = F.sum(F.unix_micros("bought") - F.unix_micros("viewed"))
    return steps.groupBy("day").agg(
        F.count("viewed").alias("viewers"), F.count("clicked").alias("clickers"), F.count("bought").alias("buyers"),
        (micros / F.count("bought") / F.lit(1_000_000.0)).alias("mean_seconds"))
