"""Does silver hold every delivered event exactly once and unchanged?"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _content() -> Column:
    """Everything an event says beside its id; entries of ``metadata`` in one order, NULL apart from empty."""
    return F.struct("user_id", "event_type", "timestamp", F.array_sort(F.map_entries("metadata")).alias("metadata"))


def broken_deliveries(parsed: DataFrame, silver: DataFrame, until: datetime) -> DataFrame:
    """Ids first delivered before ``until`` that silver lacks, repeats or holds with other content.

    Equal deliveries are counted map-side first, so an id that is delivered very often takes one row per content.
    """
    sent = parsed.where(F.col("event_id").isNotNull()).groupBy("event_id", _content().alias("sent")).agg(
        F.count(F.lit(1)).alias("n"), F.min("broker_timestamp").alias("first"))
    held = silver.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("held_rows"), F.min(_content()).alias("held"))
    audited = sent.join(held, "event_id", "left").groupBy("event_id").agg(
        F.sum("n").alias("deliveries"), F.min("first").alias("first"), F.coalesce(F.max("held_rows"), F.lit(0)).alias("silver_rows"),
        F.bool_or(F.col("sent").eqNullSafe(F.col("held"))).alias("unchanged"))
    problem = F.when(F.col("silver_rows") == 0, "missing").when(F.col("silver_rows") > 1, "repeated").when(~F.col("unchanged"), "altered")
    return audited.where(F.col("first") < F.lit(until)).select(
        "event_id", problem.alias("problem"), "deliveries", "silver_rows").where(F.col("problem").isNotNull())
