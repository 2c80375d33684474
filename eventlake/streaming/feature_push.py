"""Online features kept current by a stream, between the hourly materializations.

Each micro-batch writes its newest event per user to a folder of its own, named by
query and batch, so a trigger costs what its records cost, whatever the number of
users, and a replayed batch replaces its own folder.  Readers take the newest row of
all folders; neither arrival order nor the cut into batches can change which that is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.tables import has_data_files, scan_parquet
from eventlake.streaming.silver import batch_folder

ORDER = ("event_time", "event_id", "event_type", "timestamp")
COLUMNS = ("user_id", "event_type", "timestamp", "event_time", "event_id")


def newest_events(rows: DataFrame) -> DataFrame:
    """Each user's greatest row by event time, then id, type and milliseconds, NULL lowest."""
    newest = rows.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).groupBy("user_id").agg(
        F.max(F.struct(*ORDER)).alias("newest"))
    return newest.select("user_id", "newest.*").select(*COLUMNS)


@dataclass
class OnlineTable:
    """Online features as materialized snapshots plus the rows pushed since."""

    pushes: str
    base_paths: tuple[str, ...] = field(default_factory=tuple)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per user.  Write it as the next snapshot to start over with empty ``pushes``."""
        rows = spark.createDataFrame(
            [], "user_id string, event_type string, timestamp long, event_time timestamp, event_id string")
        for path in (*self.base_paths, self.pushes):
            if has_data_files(spark, path):
                rows = rows.unionByName(scan_parquet(spark, path).select(*COLUMNS))
        return newest_events(rows)


class FeaturePushSink:
    """``foreachBatch`` writer of parsed events to the pushes of an online table.

    Where triggers are capped, ``tasks`` names how many handle one: with a single task
    nothing is shuffled and a trigger leaves one file.
    """

    def __init__(self, table: OnlineTable, tasks: int | None = None):
        self.table = table
        self.tasks = tasks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.coalesce(self.tasks) if self.tasks else batch
        newest_events(rows).write.mode("overwrite").parquet(batch_folder(batch.sparkSession, self.table.pushes, batch_id))
