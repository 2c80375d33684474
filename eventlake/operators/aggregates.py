"""Aggregations over the silver table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row: every row of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def user_metrics(silver: DataFrame) -> DataFrame:
    """Per user: events with an id, purchases, last activity; NULL users form one group.

    Partial aggregation runs before the shuffle on ``user_id``, so a hot user
    contributes one row per map task.
    """
    return silver.groupBy("user_id").agg(
        F.count("event_id").alias("total_events"),
        F.count_if(F.col("event_type") == F.lit("purchase")).alias("total_purchases"),
        F.max("event_time").alias("last_active"),
    )


def window_counts(df: DataFrame, size: str = "1 minute", by: Sequence[str] = ("event_type",),
                  time_col: str = "event_time") -> DataFrame:
    """Rows per epoch-aligned ``[start, end)`` window and grouping columns; NULL times vanish."""
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.window(time_col, size).alias("window"), *by)
        .count()
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *by,
            "count",
        )
    )


def top_users(silver: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with most events (ties by id); a distributed top-k, then ranks."""
    counts = silver.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("event_id").alias("total_events")
    )
    top = counts.orderBy(F.col("total_events").desc(), F.col("user_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_events").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "total_events")


def daily_active_users(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact events and a HyperLogLog++ estimate of distinct users."""
    return (
        silver.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users"),
        )
    )
