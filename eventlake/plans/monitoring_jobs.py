"""Monitoring jobs over scraped samples: instant values, rates, episodes,
alert rules, the health snapshot, scrape gaps, resets and quantiles."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.config import DEFAULTS
from eventlake.functions.series import is_nan_safe
from eventlake.operators import alerts, timeseries
from eventlake.plans.common import METRIC_SAMPLES, load

HEALTH_START = datetime(2024, 3, 4, 0, 1, tzinfo=timezone.utc)
HEALTH_END = datetime(2024, 3, 4, 3, 0, tzinfo=timezone.utc)
LATENCY_SLA_SECONDS = 2.0
LATENCY_HOLD = timedelta(minutes=5)

# Samples keyed by series text: labels sorted by key as key=value joined by ','.
KEYED_SAMPLES_SQL = """
SELECT metric, labels,
       coalesce(array_to_string(list_transform(list_sort(map_entries(labels)),
                lambda e: e.key || '=' || coalesce(e.value, '')), ','), '') AS series,
       ts, value
FROM metric_samples
"""


def _grid_sql(metric_filter: str, span_minutes: int, distinct: bool = False) -> str:
    """Each series' samples joined to every whole minute whose (t - span, t] range holds them."""
    sel = "DISTINCT metric, series, ts, value" if distinct else "metric, series, labels, ts, value"
    return f"""
    s AS (SELECT {sel} FROM ({KEYED_SAMPLES_SQL}) WHERE {metric_filter}),
    grid AS (SELECT metric, series, unnest(generate_series(date_trunc('minute', min(ts)),
                 date_trunc('minute', max(ts)) + INTERVAL {span_minutes} MINUTE, INTERVAL 1 MINUTE)) AS tick
             FROM s GROUP BY metric, series),
    inr AS (SELECT g.tick, s.* FROM grid g JOIN s ON s.metric = g.metric AND s.series = g.series
            AND s.ts > g.tick - INTERVAL {span_minutes} MINUTE AND s.ts <= g.tick)"""


INSTANT_VALUES_SQL = f"""
WITH {_grid_sql("true", 5)}
SELECT metric, series, tick, arg_max(value, (ts, value)) AS value FROM inr GROUP BY metric, series, tick
"""

LAG_SUM_SQL = f"""
WITH {_grid_sql("metric = 'kafka_consumergroup_lag'", 5)},
iv AS (SELECT metric, series, tick, any_value(labels['consumergroup']) AS consumergroup,
              arg_max(value, (ts, value)) AS value FROM inr GROUP BY metric, series, tick)
SELECT consumergroup, tick, sum(value) AS lag, CAST(count(*) AS BIGINT) AS series_count FROM iv GROUP BY 1, 2
"""

LAG_BY_PARTITION_SQL = f"""
WITH {_grid_sql("metric = 'kafka_consumergroup_lag'", 5)},
iv AS (SELECT metric, series, tick, any_value(labels['consumergroup']) AS consumergroup,
              any_value(labels['topic']) AS topic, any_value(labels['partition']) AS partition,
              arg_max(value, (ts, value)) AS value FROM inr GROUP BY metric, series, tick)
SELECT consumergroup, topic, partition, tick, sum(value) AS lag, CAST(count(*) AS BIGINT) AS series_count
FROM iv GROUP BY 1, 2, 3, 4
"""

MEAN_BATCH_TIME_SQL = f"""
WITH {_grid_sql("metric = 'spark_streaming_batch_processing_time_seconds'", 5)},
iv AS (SELECT metric, series, tick, arg_max(value, (ts, value)) AS value FROM inr GROUP BY metric, series, tick)
SELECT tick, avg(value) AS mean_seconds, CAST(count(*) AS BIGINT) AS series_count FROM iv GROUP BY tick
"""


def _rate_sql(metric_filter: str, span_minutes: int) -> str:
    return f"""
    WITH {_grid_sql(metric_filter, span_minutes, distinct=True)},
    pairs AS (SELECT *, lag(value) OVER (PARTITION BY metric, series, tick ORDER BY ts, value) AS pv FROM inr)
    SELECT metric, series, tick,
           sum(CASE WHEN pv IS NULL THEN NULL WHEN value >= pv THEN value - pv ELSE value END) AS increase,
           sum(CASE WHEN pv IS NULL THEN NULL WHEN value >= pv THEN value - pv ELSE value END)
             / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0) AS rate
    FROM pairs GROUP BY metric, series, tick HAVING min(ts) < max(ts)"""


COUNTER_RATE_SQL = f"""
SELECT series, tick, increase, rate FROM ({_rate_sql("metric = 'kafka_topic_partition_current_offset'", 5)})
"""

SCRAPE_GAPS_SQL = f"""
SELECT metric, series, prev AS last_seen, ts AS next_seen, (epoch_us(ts) - epoch_us(prev)) / 1000000.0 AS gap_seconds
FROM (SELECT metric, series, ts, lag(ts) OVER (PARTITION BY metric, series ORDER BY ts) AS prev
      FROM (SELECT DISTINCT metric, series, ts FROM ({KEYED_SAMPLES_SQL})))
WHERE prev IS NOT NULL AND (epoch_us(ts) - epoch_us(prev)) > 22500000
"""

COUNTER_RESETS_SQL = f"""
SELECT metric, series, ts, pv AS value_before, value AS value_after
FROM (SELECT *, lag(value) OVER (PARTITION BY metric, series ORDER BY ts, value) AS pv
      FROM (SELECT DISTINCT metric, series, ts, value FROM ({KEYED_SAMPLES_SQL})
            WHERE metric IN ('kafka_topic_partition_current_offset', 'kafka_server_brokertopicmetrics_messagesin_total')))
WHERE pv IS NOT NULL AND NOT isnan(value) AND NOT isnan(pv) AND value < pv
"""


def _episodes_sql(flags_sql: str, keys: str, hold_minutes: int) -> str:
    """Gaps and islands over true ticks; an episode fires after the hold."""
    part = f"PARTITION BY {keys}" if keys else ""
    group = f"{keys}, " if keys else ""
    return f"""
    SELECT {group}min(tick) AS active_at, min(tick) + INTERVAL {hold_minutes} MINUTE AS fired_at,
           max(tick) AS last_true_at
    FROM (SELECT *, epoch(tick) // 60 - row_number() OVER ({part} ORDER BY tick) AS island
          FROM ({flags_sql}) WHERE flag)
    GROUP BY {group}island
    HAVING max(tick) >= min(tick) + INTERVAL {hold_minutes} MINUTE"""


SUSTAINED_LATENCY_SQL = f"""
WITH {_grid_sql("metric = 'spark_streaming_processingTime'", 5)},
iv AS (SELECT metric, series, tick, arg_max(value, (ts, value)) AS value FROM inr GROUP BY metric, series, tick)
{_episodes_sql("SELECT series, tick, value >= 2.0 AND NOT isnan(value) AS flag FROM iv", "series", 5)}
"""

HIGH_LAG_ALERT_SQL = f"""
SELECT 'HighKafkaLag' AS alert, 'consumergroup=' || coalesce(consumergroup, '') AS series, 'critical' AS severity,
       'High Kafka Lag detected in group ' || coalesce(consumergroup, '') AS summary, active_at, fired_at, last_true_at
FROM ({_episodes_sql(f"SELECT consumergroup, tick, lag > 50000 AND NOT isnan(lag) AS flag FROM ({LAG_SUM_SQL})",
                     "consumergroup", 2)})
"""

LAG_RECOVERY_SQL = f"""
WITH lag AS ({LAG_SUM_SQL}),
e AS ({_episodes_sql("SELECT consumergroup, tick, lag > 50000 AND NOT isnan(lag) AS flag FROM lag", "consumergroup", 2)}),
r AS (SELECT consumergroup, active_at, last_true_at,
        (SELECT max(lag) FROM lag l WHERE l.consumergroup IS NOT DISTINCT FROM e.consumergroup
           AND l.tick BETWEEN e.active_at AND e.last_true_at) AS peak_lag,
        (SELECT min(tick) FROM lag l WHERE l.consumergroup IS NOT DISTINCT FROM e.consumergroup
           AND l.tick > e.last_true_at AND l.lag < 1000) AS recovered_at FROM e)
SELECT *, CAST(epoch(recovered_at) - epoch(active_at) AS BIGINT) AS recovery_seconds FROM r
"""

SLOW_BATCH_ALERT_SQL = f"""
SELECT 'SparkHighProcessingTime' AS alert, '' AS series, 'warning' AS severity,
       'High Spark processing time' AS summary, active_at, fired_at, last_true_at
FROM ({_episodes_sql(f"SELECT tick, mean_seconds > 30 AND NOT isnan(mean_seconds) AS flag FROM ({MEAN_BATCH_TIME_SQL})",
                     "", 5)})
"""

STALLED_ALERT_SQL = f"""
SELECT 'PipelineStalled' AS alert, series, 'critical' AS severity, 'Pipeline Stalled' AS summary,
       active_at, fired_at, last_true_at
FROM ({_episodes_sql(f"SELECT series, tick, rate = 0 AS flag FROM ({COUNTER_RATE_SQL})", "series", 10)})
"""

ALERT_RULES_SQL = f"""
{HIGH_LAG_ALERT_SQL} UNION ALL {SLOW_BATCH_ALERT_SQL} UNION ALL {STALLED_ALERT_SQL}
"""

HEALTH_SNAPSHOT_SQL = f"""
WITH ticks AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-04 00:01:00+00', TIMESTAMPTZ '2024-03-04 03:00:00+00',
                                             INTERVAL 1 MINUTE)) AS tick),
lag AS (SELECT tick, sum(value) AS v FROM ({INSTANT_VALUES_SQL}) WHERE metric = 'kafka_consumergroup_lag' GROUP BY tick),
thr AS (SELECT tick, sum(rate) AS v FROM ({_rate_sql("metric = 'kafka_server_brokertopicmetrics_messagesin_total'", 1)})
        GROUP BY tick),
lat AS (SELECT tick, avg(value) AS v FROM ({INSTANT_VALUES_SQL}) WHERE metric = 'spark_streaming_processingTime'
        GROUP BY tick)
SELECT t.tick, coalesce(lag.v, 0.0) AS kafka_lag, coalesce(thr.v, 0.0) AS throughput, coalesce(lat.v, 0.0) AS latency,
       lag.v IS NULL OR thr.v IS NULL OR lat.v IS NULL AS metrics_missing
FROM ticks t LEFT JOIN lag USING (tick) LEFT JOIN thr USING (tick) LEFT JOIN lat USING (tick)
"""


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, METRIC_SAMPLES)


def instant_series_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest sample of every series at each minute within a five-minute lookback."""
    return timeseries.instant_values(_samples(spark, base_dir)).select("metric", "series", "tick", "value")


def lag_sum_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consumer lag summed per consumer group at each minute."""
    return alerts.lag_by_group(_samples(spark, base_dir)).select("consumergroup", "tick", "lag", "series_count")


def consumer_lag_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag per consumer group, topic and partition at each tick: where a group's lag comes from."""
    return alerts.lag_by_partition(_samples(spark, base_dir)).select(
        "consumergroup", "topic", "partition", "tick", "lag", "series_count"
    )


def mean_batch_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Micro-batch processing time averaged across reporting series at each minute."""
    return alerts.mean_batch_time(_samples(spark, base_dir))


def counter_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute per-second rate of each offset counter, drops treated as resets."""
    return timeseries.counter_rate(_samples(spark, base_dir), alerts.OFFSET_METRIC).select(
        "series", "tick", "increase", "rate"
    )


def health_snapshot(spark: SparkSession, base_dir: str, start: datetime = HEALTH_START,
                    end: datetime = HEALTH_END) -> DataFrame:
    """One platform health row per minute: total lag, throughput, mean latency, missing flag."""
    return alerts.health_snapshot(spark, _samples(spark, base_dir), start, end)


def scrape_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missed scrapes: consecutive samples of a series more than 22.5 seconds apart."""
    return timeseries.scrape_gaps(_samples(spark, base_dir))


def counter_resets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples of offset and message counters lower than the sample before."""
    return timeseries.counter_resets(_samples(spark, base_dir), [alerts.OFFSET_METRIC, alerts.MESSAGES_IN_METRIC])


def batch_time_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate hourly p50/p95/p99 of batch processing time per series."""
    keyed = timeseries.keyed_samples(_samples(spark, base_dir), alerts.BATCH_TIME_METRIC)
    valid = keyed.where(~is_nan_safe(F.col("value")))
    return timeseries.hourly_quantiles(valid, ["series"], "value", [0.5, 0.95, 0.99], ["p50", "p95", "p99"],
                                       "samples", "ts")


def sustained_condition_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instance: processing latency at or above the SLA for at least five minutes."""
    values = timeseries.instant_values(_samples(spark, base_dir), alerts.PROCESSING_TIME_METRIC)
    flags = values.select("series", "tick", ((F.col("value") >= F.lit(LATENCY_SLA_SECONDS))
                                             & ~is_nan_safe(F.col("value"))).alias("flag"))
    return timeseries.sustained(flags, ["series"], LATENCY_HOLD)


def high_lag_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fired episodes of summed group lag above 50,000 for two minutes."""
    return alerts.alert_high_lag(_samples(spark, base_dir))


def lag_recovery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How high the backlog of every fired lag alert rose and how long until the group's lag met its SLA again."""
    return alerts.lag_recovery(_samples(spark, base_dir), healthy_below=DEFAULTS.max_kafka_lag)


def slow_batch_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fired episodes of mean batch time above 30 seconds for five minutes."""
    return alerts.alert_slow_batches(_samples(spark, base_dir))


def stalled_offsets_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fired episodes of a zero five-minute offset rate for ten minutes."""
    return alerts.alert_stalled(_samples(spark, base_dir))


def alert_rules_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fired episode of the three platform alert rules."""
    return alerts.evaluate_alert_rules(_samples(spark, base_dir))
