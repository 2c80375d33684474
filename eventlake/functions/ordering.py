"""Positions in a global order without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.config import checkpoint_root

_PART_BITS = 33


def with_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                   cut_lineage: bool = True) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``.

    The sort is range-partitioned; each row's id encodes its partition and its
    place inside it.  Per-partition counts (one row per partition, a proven
    bound) turn into offsets that are broadcast back.  The sorted rows are
    checkpointed first so both uses see the same partitioning even if an
    executor is lost and a stage recomputes.
    """
    tagged = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    if cut_lineage:
        checkpoint_root(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_id", _PART_BITS)).withColumn(
        "_rn", (F.col("_id") - F.shiftleft(F.col("_part"), _PART_BITS)) + 1
    )
    sizes = tagged.groupBy("_part").agg(F.max("_rn").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    return tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + F.col("_rn")).cast("long")
    ).drop("_id", "_part", "_rn", "_off")
