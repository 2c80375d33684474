"""Platform validation jobs: SLA verdicts, check outcomes over retries,
the run history table and its trend, streak and retry reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.config import new_work_dir
from eventlake.operators import runs as run_ops
from eventlake.plans.common import CHECK_RESULTS, RUN_HISTORY, VALIDATION_RUNS, load
from eventlake.sources.tables import AppendOnlyTable, table_path

SLA_SQL = """
SELECT run_id,
       CASE WHEN coalesce(latency, 0.0) < 2.0 THEN 'PASSED' ELSE 'FAILED' END AS latency_sla,
       CASE WHEN coalesce(kafka_lag, 0.0) < 1000 THEN 'PASSED' ELSE 'FAILED' END AS kafka_lag_sla,
       CASE WHEN coalesce(throughput, 0.0) > 0 THEN 'PASSED' ELSE 'WARNING (No Traffic)' END AS throughput_sla,
       coalesce(latency, 0.0) < 2.0 AND coalesce(kafka_lag, 0.0) < 1000 AS sla_passed,
       latency IS NULL OR kafka_lag IS NULL OR throughput IS NULL AS metrics_missing
FROM validation_runs
"""

# Per (run, attempt): how many of the four checks have a PASSED row.
ATTEMPTS_SQL = """
SELECT run_id, attempt,
       count(DISTINCT CASE WHEN status = 'PASSED' AND "check" IN ('load_test', 'e2e_test', 'dq_test', 'chaos_test')
                      THEN "check" END) AS passed
FROM (SELECT DISTINCT * FROM check_results) c
WHERE run_id IN (SELECT run_id FROM validation_runs)
GROUP BY run_id, attempt
"""

RUN_VERDICTS_SQL = f"""
WITH a AS ({ATTEMPTS_SQL}),
r AS (SELECT run_id, bool_or(passed = 4) AS checks_passed, max(attempt) AS attempts FROM a GROUP BY run_id),
s AS ({SLA_SQL})
SELECT v.run_id, coalesce(r.checks_passed, false) AS checks_passed, CAST(coalesce(r.attempts, 0) AS INTEGER) AS attempts,
       s.sla_passed,
       CASE WHEN coalesce(r.checks_passed, false) AND s.sla_passed THEN 'SUCCESS' ELSE 'FAILED' END AS history_status,
       CASE WHEN coalesce(r.checks_passed, false) AND s.sla_passed THEN 'PASSED' ELSE 'FAILED' END AS report_status
FROM validation_runs v LEFT JOIN r USING (run_id) JOIN s USING (run_id)
"""

APPEND_HISTORY_SQL = f"""
SELECT "timestamp", throughput, latency, kafka_lag, status FROM run_history
UNION ALL
SELECT CASE WHEN epoch_us(started_at) % 1000000 = 0 THEN strftime(started_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(started_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END,
       coalesce(throughput, 0.0), coalesce(latency, 0.0), coalesce(kafka_lag, 0.0), v.history_status
FROM validation_runs JOIN ({RUN_VERDICTS_SQL}) v USING (run_id)
"""

HISTORY_TREND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp", throughput, latency, kafka_lag, status) AS BIGINT) AS position,
       "timestamp", substr("timestamp", 12, 8) AS time_label, throughput, latency
FROM run_history
"""

FAILED_STREAKS_SQL = """
SELECT min_by("timestamp", pos) AS first_timestamp, max_by("timestamp", pos) AS last_timestamp,
       CAST(count(*) AS BIGINT) AS runs
FROM (SELECT *, pos - row_number() OVER (ORDER BY pos) AS island
      FROM (SELECT *, row_number() OVER (ORDER BY "timestamp", throughput, latency, kafka_lag, status) AS pos
            FROM run_history)
      WHERE status = 'FAILED')
GROUP BY island
"""

RETRY_SUMMARY_SQL = f"""
WITH a AS ({ATTEMPTS_SQL}),
f AS (SELECT run_id, min(CASE WHEN passed = 4 THEN attempt END) AS first_pass FROM a GROUP BY run_id),
x AS (SELECT a.run_id, sum(4 - a.passed) AS failed FROM a JOIN f USING (run_id)
      WHERE f.first_pass IS NULL OR a.attempt < f.first_pass GROUP BY a.run_id)
SELECT CAST(f.first_pass AS INTEGER) AS first_pass, CAST(count(*) AS BIGINT) AS runs,
       CAST(coalesce(sum(x.failed), 0) AS BIGINT) AS failed_checks
FROM validation_runs v LEFT JOIN f USING (run_id) LEFT JOIN x USING (run_id)
GROUP BY f.first_pass
"""

PLATFORM_REPORT_SQL = f"""
SELECT run_id, strftime(started_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS report_id, v.report_status AS overall_status,
       coalesce(throughput, 0.0) AS throughput, coalesce(latency, 0.0) AS latency, coalesce(kafka_lag, 0.0) AS kafka_lag,
       s.latency_sla, s.kafka_lag_sla, s.throughput_sla, v.attempts
FROM validation_runs JOIN ({RUN_VERDICTS_SQL}) v USING (run_id) JOIN ({SLA_SQL}) s USING (run_id)
"""


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, base_dir, VALIDATION_RUNS), load(spark, base_dir, CHECK_RESULTS)


def sla_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each validation run judged against the latency, lag and throughput SLAs."""
    return run_ops.evaluate_slas(load(spark, base_dir, VALIDATION_RUNS))


def run_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's checks over its attempts combined with its SLA result."""
    runs, checks = _inputs(spark, base_dir)
    return run_ops.run_verdicts(runs, checks, run_ops.evaluate_slas(runs))


def history_table(spark: SparkSession, base_dir: str, append_path: str) -> AppendOnlyTable:
    """The run history: the stored table read-only, new runs appended in ``append_path``."""
    return AppendOnlyTable.over(append_path, [table_path(base_dir, RUN_HISTORY)])


def append_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append one history row per run and return the whole history table."""
    runs, _ = _inputs(spark, base_dir)
    verdicts = run_verdicts(spark, base_dir)
    table = history_table(spark, base_dir, f"{new_work_dir(spark, 'run_history')}/appended")
    return run_ops.append_history(table, run_ops.history_rows(runs, verdicts))


def history_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past runs in time order with a clock-time label."""
    return run_ops.history_trend(load(spark, base_dir, RUN_HISTORY))


def failed_run_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaks of consecutive failed runs in history order."""
    return run_ops.failed_streaks(load(spark, base_dir, RUN_HISTORY))


def run_retry_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs grouped by the attempt on which all checks first passed."""
    runs, checks = _inputs(spark, base_dir)
    return run_ops.retry_summary(runs, checks)


def platform_reports(runs: DataFrame, verdicts: DataFrame, slas: DataFrame) -> DataFrame:
    """One report row per run."""
    return runs.join(verdicts, "run_id").join(slas, "run_id").select(
        "run_id",
        F.date_format("started_at", "yyyyMMddHHmmss").alias("report_id"),
        F.col("report_status").alias("overall_status"),
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in run_ops.METRICS],
        "latency_sla", "kafka_lag_sla", "throughput_sla", "attempts",
    )


def run_platform_validation(spark: SparkSession, base_dir: str, work_dir: str) -> tuple[DataFrame, bool]:
    """Judge every run, append its history row and write one report record per run.

    Returns the reports as written and whether any run failed, which fails the job.
    """
    runs, checks = _inputs(spark, base_dir)
    slas = run_ops.evaluate_slas(runs)
    verdicts = run_ops.run_verdicts(runs, checks, slas)
    table = history_table(spark, base_dir, f"{work_dir}/run_history")
    run_ops.append_history(table, run_ops.history_rows(runs, verdicts))
    reports = platform_reports(runs, verdicts, slas)
    reports.write.mode("errorifexists").json(f"{work_dir}/reports")
    written = spark.read.schema(reports.schema).json(f"{work_dir}/reports")
    failed = written.where(F.col("overall_status") != F.lit("PASSED")).limit(1).count() > 0
    return written, failed


class ValidationFailed(RuntimeError):
    """At least one validated run failed its checks or SLAs."""


def validate_platform(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame:
    """The scheduled job: as ``run_platform_validation``, but a failed run raises, once everything is written."""
    reports, failed = run_platform_validation(spark, base_dir, work_dir)
    if failed:
        raise ValidationFailed(f"failed runs are listed in {work_dir}/reports")
    return reports


def platform_validation_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validation run: verdicts, history rows and one report per run."""
    reports, _ = run_platform_validation(spark, base_dir, new_work_dir(spark, "platform_validation"))
    return reports
