"""Daily maintenance: cluster silver by user and compact the raw records,
each into a new folder that readers switch to once the rewrite completes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.config import new_work_dir, prepare_session
from eventlake.operators.layout import cluster_by, compact
from eventlake.plans.common import SILVER, TOPIC
from eventlake.sources.tables import read_table, table_path


MAINTENANCE_COUNTS_SQL = """
SELECT 'silver_events' AS table_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after
FROM silver_events
UNION ALL
SELECT 'topic_records', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT) FROM topic_records
"""


def compact_topic_records(spark: SparkSession, base_dir: str, dst: str,
                          target_bytes: int = 128 * 1024 * 1024) -> str:
    """Compact the raw record table into ``dst``."""
    return compact(spark, table_path(base_dir, TOPIC), dst, target_bytes)


def cluster_silver(spark: SparkSession, base_dir: str, dst: str, target_bytes: int = 128 * 1024 * 1024) -> str:
    """Cluster silver by user into ``dst``."""
    return cluster_by(spark, table_path(base_dir, SILVER), dst, "user_id", target_bytes)


def compact_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite raw records as fewer large files in a new folder and read them back."""
    prepare_session(spark)
    dst = compact_topic_records(spark, base_dir, f"{new_work_dir(spark, 'compact')}/topic_records")
    return read_table(spark, dst)


def cluster_silver_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite silver into disjoint, sorted user ranges per file and read it back."""
    prepare_session(spark)
    dst = cluster_silver(spark, base_dir, f"{new_work_dir(spark, 'cluster')}/silver_events")
    return read_table(spark, dst)


def run_daily_maintenance(spark: SparkSession, base_dir: str, work_dir: str) -> list[tuple[str, int, int]]:
    """Cluster silver, then compact raw records; a failure of the first skips the second.

    Old folders are left for storage retention; each new folder is complete
    before its row count is read back and reported.
    """
    prepare_session(spark)
    results = []
    steps = [
        (SILVER, lambda dst: cluster_silver(spark, base_dir, dst)),
        (TOPIC, lambda dst: compact_topic_records(spark, base_dir, dst)),
    ]
    for name, rewrite in steps:
        before = read_table(spark, table_path(base_dir, name)).count()
        dst = rewrite(f"{work_dir}/{name}")
        after = read_table(spark, dst).count()
        if after != before:
            raise RuntimeError(f"rewrite of {name} changed the row count: {before} -> {after}")
        results.append((name, before, after))
    return results


def daily_table_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily maintenance run; rows before and after for each rewritten table."""
    rows = run_daily_maintenance(spark, base_dir, new_work_dir(spark, "daily_maintenance"))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
