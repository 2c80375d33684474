"""The hourly batch: quality gate, then user metrics and online features, all
from one pinned read of silver; a blocked gate writes nothing."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from eventlake.config import new_work_dir, prepare_session
from eventlake.operators import aggregates, features, quality
from eventlake.plans.common import ONLINE_FEATURES, SILVER
from eventlake.plans.feature_jobs import write_snapshot
from eventlake.sources.tables import READ_ERRORS, has_data_files, materialize_table, read_table, table_path


# Step statuses of the hourly batch: the gate blocks on any NULL user; when it
# passes, the new tables hold one row per user.
HOURLY_REFRESH_SQL = """
WITH g AS (SELECT count_if(user_id IS NULL) = 0 AS ok FROM silver_events),
m AS (SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n FROM silver_events),
f AS (SELECT CAST(count(*) AS BIGINT) AS n FROM (
        SELECT user_id FROM online_features
        UNION
        SELECT user_id FROM silver_events
        WHERE user_id IS NOT NULL AND event_time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
          AND event_time < TIMESTAMPTZ '2024-03-06 00:00:00+00'))
SELECT 'quality_gate' AS step, CASE WHEN ok THEN 'passed' ELSE 'blocked' END AS status,
       CAST(0 AS BIGINT) AS rows_written FROM g
UNION ALL
SELECT 'user_metrics', CASE WHEN ok THEN 'done' ELSE 'skipped' END, CASE WHEN ok THEN m.n ELSE 0 END FROM g, m
UNION ALL
SELECT 'online_features', CASE WHEN ok THEN 'done' ELSE 'skipped' END, CASE WHEN ok THEN f.n ELSE 0 END FROM g, f
"""


@dataclass(frozen=True)
class HourlyTargets:
    """Where the hourly batch writes: a new user-metrics table and a new feature snapshot."""

    user_metrics: str
    online_features: str


def run_hourly_refresh(spark: SparkSession, silver_path: str, snapshot_path: str, targets: HourlyTargets,
                       since: datetime, end: datetime, cache: bool = False) -> list[tuple[str, str, int]]:
    """Gate, then rebuild user metrics and fold features, all from one pinned read of silver.

    The read is pinned by its file listing: one DataFrame is built once and
    every step uses it, so files landed meanwhile are seen by none of them.
    Each step still prunes columns and time ranges at the scan; ``cache``
    additionally keeps the rows, which trades executor storage for scans.
    """
    prepare_session(spark)
    try:
        silver = read_table(spark, silver_path)
    except READ_ERRORS:
        return [("quality_gate", "blocked", 0), ("user_metrics", "skipped", 0), ("online_features", "skipped", 0)]
    pinned = silver.persist(StorageLevel.MEMORY_AND_DISK) if cache else silver
    try:
        report = quality.quality_gate(spark, lambda: pinned)
        if not quality.gate_passed(report):
            return [("quality_gate", "blocked", 0), ("user_metrics", "skipped", 0),
                    ("online_features", "skipped", 0)]
        metrics_path = materialize_table(aggregates.user_metrics(pinned), targets.user_metrics)
        metrics_rows = read_table(spark, metrics_path).count()
        rows = features.feature_view_rows(pinned)
        # A first run has no snapshot to build on.
        snapshot = read_table(spark, snapshot_path) if has_data_files(spark, snapshot_path) else rows.limit(0)
        folded = features.materialize_incremental(rows, snapshot, since, end)
        feature_rows = write_snapshot(spark, folded, targets.online_features, end).count()
        return [("quality_gate", "passed", 0), ("user_metrics", "done", metrics_rows),
                ("online_features", "done", feature_rows)]
    finally:
        if cache:
            pinned.unpersist()


def hourly_batch_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly batch over the platform tables; one status row per step."""
    work = new_work_dir(spark, "hourly_refresh")
    steps = run_hourly_refresh(
        spark,
        table_path(base_dir, SILVER),
        table_path(base_dir, ONLINE_FEATURES),
        HourlyTargets(f"{work}/user_metrics", f"{work}/online_features"),
        since=datetime(2024, 3, 4, tzinfo=timezone.utc),
        end=datetime(2024, 3, 6, tzinfo=timezone.utc),
    )
    return spark.createDataFrame(steps, "step string, status string, rows_written bigint")
