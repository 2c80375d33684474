"""Batch jobs over the silver table: user metrics, inspections, checks and counts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.config import new_work_dir, prepare_session
from eventlake.operators import aggregates, quality
from eventlake.plans.common import SILVER, load
from eventlake.sources.tables import materialize_table, table_path, read_table

SILVER_END = datetime(2024, 3, 6, tzinfo=timezone.utc)

NULL_USER_ROWS_SQL = """
SELECT event_id, user_id, event_type, "timestamp", ingestion_timestamp, event_time
FROM silver_events WHERE user_id IS NULL
"""

OUT_OF_DOMAIN_ROWS_SQL = """
SELECT event_id, user_id, event_type, "timestamp", ingestion_timestamp, event_time
FROM silver_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('click', 'view', 'purchase')
"""

NOT_NULL_USER_CHECK_SQL = """
SELECT 'not_null_user_id' AS "check", 'block' AS severity,
       CAST(count_if(user_id IS NULL) AS BIGINT) AS observed,
       count_if(user_id IS NULL) = 0 AS passed
FROM silver_events
"""

ACCEPTED_TYPES_CHECK_SQL = """
SELECT 'accepted_event_type' AS "check", 'warn' AS severity,
       CAST(count_if(event_type IS NOT NULL AND event_type NOT IN ('click', 'view', 'purchase')) AS BIGINT) AS observed,
       count_if(event_type IS NOT NULL AND event_type NOT IN ('click', 'view', 'purchase')) = 0 AS passed
FROM silver_events
"""

MIN_ROW_COUNT_CHECK_SQL = """
SELECT 'min_row_count' AS "check", 'warn' AS severity, CAST(count(*) AS BIGINT) AS observed,
       count(*) > 100 AS passed
FROM silver_events
"""

FRESHNESS_CHECK_SQL = """
WITH n AS (SELECT max(event_time) AS newest FROM silver_events)
SELECT 'freshness' AS "check", 'warn' AS severity,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-03-06 00:00:00+00') - epoch_us(newest)) / 1000000.0) AS BIGINT) AS observed,
       coalesce(newest >= TIMESTAMPTZ '2024-03-06 00:00:00+00' - INTERVAL 1 HOUR, false) AS passed
FROM n
"""

QUALITY_GATE_SQL = """
WITH c AS (
  SELECT count_if(user_id IS NULL) AS nulls,
         count_if(event_type IS NOT NULL AND event_type NOT IN ('click', 'view', 'purchase')) AS bad
  FROM silver_events)
SELECT 'not_null_user_id' AS "check", 'block' AS severity, CAST(nulls AS BIGINT) AS observed, nulls = 0 AS passed FROM c
UNION ALL
SELECT 'accepted_event_type', 'warn', CAST(bad AS BIGINT), bad = 0 FROM c
UNION ALL
SELECT 'gate', 'block', CAST(CASE WHEN nulls = 0 THEN 0 ELSE 1 END AS BIGINT), nulls = 0 FROM c
"""

TEST_SUITE_SQL = """
WITH c AS (
  SELECT count_if(user_id IS NULL) AS nulls,
         count_if(event_type IS NOT NULL AND event_type NOT IN ('click', 'view', 'purchase')) AS bad
  FROM silver_events)
SELECT 'not_null_user_id' AS "check", 'fail' AS severity, CAST(nulls AS BIGINT) AS observed, nulls = 0 AS passed FROM c
UNION ALL
SELECT 'accepted_event_type', 'fail', CAST(bad AS BIGINT), bad = 0 FROM c
"""

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM silver_events"

WINDOW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 MINUTE AS window_end,
       event_type, CAST(count(*) AS BIGINT) AS count
FROM silver_events WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_events DESC, user_id) AS INTEGER) AS rank, user_id, total_events
FROM (SELECT user_id, CAST(count(event_id) AS BIGINT) AS total_events
      FROM silver_events WHERE user_id IS NOT NULL GROUP BY user_id)
QUALIFY rank <= 100
"""


def _silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, SILVER)


def gold_user_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the gold user-metrics table from silver and return it as stored."""
    metrics = aggregates.user_metrics(_silver(spark, base_dir))
    path = materialize_table(metrics, f"{new_work_dir(spark, 'gold_user_metrics')}/user_metrics")
    return read_table(spark, path)


def user_metrics_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user-metrics aggregate itself, without writing it."""
    return aggregates.user_metrics(_silver(spark, base_dir))


def null_user_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows without a user id, for inspection."""
    return quality.null_rows(_silver(spark, base_dir), "user_id").drop("metadata")


def out_of_domain_event_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows whose event type is present but not click, view or purchase."""
    return quality.out_of_domain_rows(_silver(spark, base_dir)).drop("metadata")


def check_not_null_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocking check: silver rows without a user id."""
    return quality.run_checks(_silver(spark, base_dir), [quality.not_null_check("user_id", quality.BLOCK)])


def check_accepted_event_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warning check: silver rows with an event type outside the accepted list."""
    return quality.run_checks(_silver(spark, base_dir), [quality.accepted_values_check(severity=quality.WARN)])


def check_min_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume check: silver holds more than 100 rows."""
    return quality.run_checks(_silver(spark, base_dir), [quality.row_count_check(100)])


def check_silver_freshness(spark: SparkSession, base_dir: str, as_of: datetime = SILVER_END,
                           max_age: timedelta = timedelta(hours=1)) -> DataFrame:
    """Freshness check: the newest event is within ``max_age`` of ``as_of``."""
    return quality.run_checks(_silver(spark, base_dir), [quality.freshness_check(as_of, max_age)])


def hourly_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly gate on silver: NULL users block, unknown types warn; unreadable blocks."""
    prepare_session(spark)
    return quality.quality_gate(spark, lambda: read_table(spark, table_path(base_dir, SILVER)))


def data_quality_test_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-suite form of the silver checks, where both failures fail."""
    prepare_session(spark)
    return quality.test_suite(spark, lambda: read_table(spark, table_path(base_dir, SILVER)))


def silver_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every silver row, counted."""
    return aggregates.row_count(_silver(spark, base_dir))


def batch_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver events per one-minute window and event type."""
    return aggregates.window_counts(_silver(spark, base_dir))


def top_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 users with most events, ranked."""
    return aggregates.top_users(_silver(spark, base_dir), 100)


def daily_active_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and an estimate of distinct users per UTC day."""
    return aggregates.daily_active_users(_silver(spark, base_dir))
