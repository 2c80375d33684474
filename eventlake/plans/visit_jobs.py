"""User behaviour reports over silver."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import visits
from eventlake.plans.common import SILVER, load

COVERED_FROM = datetime(2024, 2, 5, tzinfo=timezone.utc)
COVERED_UNTIL = datetime(2024, 3, 6, tzinfo=timezone.utc)

USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, event_time, event_type,
             CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                       <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
           FROM silver_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY event_time) AS n FROM e)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       min(event_time) FILTER (event_type = 'purchase') AS first_purchase
FROM s GROUP BY user_id, n
"""

WEEKLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM silver_events
           WHERE user_id IS NOT NULL AND event_time >= TIMESTAMPTZ '2024-02-05 00:00:00+00'
             AND event_time < TIMESTAMPTZ '2024-03-06 00:00:00+00'),
c AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM a),
n AS (SELECT cohort_week, (week - cohort_week) // 7 AS week_number, count(*) AS users FROM c GROUP BY 1, 2)
SELECT cohort_week, week_number, users,
       users / max(users) FILTER (week_number = 0) OVER (PARTITION BY cohort_week) AS retention
FROM n
"""

CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT user_id, event_type, event_time AS t FROM silver_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT user_id, CAST(t AS DATE) AS day, min(t) AS v FROM e WHERE event_type = 'view' GROUP BY 1, 2),
c AS (SELECT v.user_id, day, v, min(t) AS c FROM v LEFT JOIN e ON e.user_id = v.user_id AND event_type = 'click'
        AND t > v AND t <= v + INTERVAL 24 HOUR GROUP BY 1, 2, 3),
p AS (SELECT c.user_id, day, v, c, min(t) AS p FROM c LEFT JOIN e ON e.user_id = c.user_id AND event_type = 'purchase'
        AND t > c AND t <= v + INTERVAL 24 HOUR GROUP BY 1, 2, 3, 4)
SELECT day, count(*) AS viewers, count(c) AS clickers, count(p) AS buyers, sum(epoch_us(p) - epoch_us(v)) / count(p) / 1e6 AS mean_seconds
FROM p GROUP BY day
"""


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of every user, separated by half an hour without events, with the purchases made in each."""
    return visits.user_sessions(load(spark, base_dir, SILVER))


def weekly_user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each weekly cohort that is still active in later weeks."""
    return visits.weekly_retention(load(spark, base_dir, SILVER), COVERED_FROM, COVERED_UNTIL)


def conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each day's viewing users click and then buy within a day, and how fast they buy."""
    return visits.conversion_funnel(load(spark, base_dir, SILVER))
