"""Validation runs: SLA verdicts, check outcomes over retries, run history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.ordering import with_positions
from eventlake.functions.series import is_nan_safe
from eventlake.sources.tables import AppendOnlyTable

# The four checks every validation attempt runs.
VALIDATION_CHECKS: tuple[str, ...] = ("load_test", "e2e_test", "dq_test", "chaos_test")
NO_TRAFFIC = "WARNING (No Traffic)"
METRICS = ("throughput", "latency", "kafka_lag")
HISTORY_ORDER = ("timestamp", "throughput", "latency", "kafka_lag", "status")


def evaluate_slas(runs: DataFrame, max_latency: float = 2.0, max_lag: float = 1000.0) -> DataFrame:
    """Latency and lag must be strictly below their limits; no traffic only warns.

    A missing metric counts as 0.0, so a run with nothing collected passes;
    ``metrics_missing`` records that it happened.
    """
    lat = F.coalesce(F.col("latency"), F.lit(0.0))
    lag = F.coalesce(F.col("kafka_lag"), F.lit(0.0))
    thr = F.coalesce(F.col("throughput"), F.lit(0.0))
    latency_ok = (lat < F.lit(max_latency)) & ~is_nan_safe(lat)
    lag_ok = (lag < F.lit(max_lag)) & ~is_nan_safe(lag)
    traffic = (thr > F.lit(0.0)) & ~is_nan_safe(thr)
    return runs.select(
        "run_id",
        F.when(latency_ok, "PASSED").otherwise("FAILED").alias("latency_sla"),
        F.when(lag_ok, "PASSED").otherwise("FAILED").alias("kafka_lag_sla"),
        F.when(traffic, "PASSED").otherwise(NO_TRAFFIC).alias("throughput_sla"),
        (latency_ok & lag_ok).alias("sla_passed"),
        (F.col("latency").isNull() | F.col("kafka_lag").isNull() | F.col("throughput").isNull()).alias(
            "metrics_missing"
        ),
    )


def attempt_outcomes(runs: DataFrame, check_results: DataFrame) -> DataFrame:
    """Per ``(run_id, attempt)``: how many of the four checks have a PASSED row.

    Exact repeated check rows count once; rows of unknown runs are ignored.
    """
    known = check_results.distinct().join(runs.select("run_id"), "run_id", "left_semi")
    per_check = known.groupBy("run_id", "attempt", "check").agg(
        F.max((F.col("status") == F.lit("PASSED")) & F.col("check").isin(list(VALIDATION_CHECKS))).alias("ok")
    )
    return per_check.groupBy("run_id", "attempt").agg(F.count_if(F.coalesce("ok", F.lit(False))).alias("passed"))


def run_verdicts(runs: DataFrame, check_results: DataFrame, slas: DataFrame) -> DataFrame:
    """A run succeeds only when some attempt passes all four checks and both SLAs pass."""
    outcomes = attempt_outcomes(runs, check_results)
    per_run = outcomes.groupBy("run_id").agg(
        F.max(F.col("passed") == F.lit(len(VALIDATION_CHECKS))).alias("_checks"),
        F.max("attempt").alias("_attempts"),
    )
    joined = runs.select("run_id").join(per_run, "run_id", "left").join(
        slas.select("run_id", "sla_passed"), "run_id", "left"
    )
    checks_passed = F.coalesce("_checks", F.lit(False))
    ok = checks_passed & F.coalesce("sla_passed", F.lit(False))
    return joined.select(
        "run_id",
        checks_passed.alias("checks_passed"),
        F.coalesce("_attempts", F.lit(0)).cast("int").alias("attempts"),
        F.coalesce("sla_passed", F.lit(False)).alias("sla_passed"),
        F.when(ok, "SUCCESS").otherwise("FAILED").alias("history_status"),
        F.when(ok, "PASSED").otherwise("FAILED").alias("report_status"),
    )


def iso_text(ts: F.Column) -> F.Column:
    """UTC ISO-8601 text ``YYYY-MM-DDTHH:MM:SS[.ffffff]``, the fraction omitted when zero."""
    frac = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(frac == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))


def history_rows(runs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One history row per run; missing metrics become 0.0."""
    return runs.join(verdicts.select("run_id", "history_status"), "run_id", "left").select(
        iso_text(F.col("started_at")).alias("timestamp"),
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in METRICS],
        F.col("history_status").alias("status"),
    )


def append_history(history: AppendOnlyTable, rows: DataFrame) -> DataFrame:
    """Append run rows (creating the table on first write) and return the whole table."""
    history.append(rows.select("timestamp", *METRICS, "status"))
    return history.read(rows.sparkSession)


def history_trend(history: DataFrame) -> DataFrame:
    """Time-ordered runs with their 1-based position and an ``HH:mm:ss`` label."""
    ranked = with_positions(history, [F.col(c).asc() for c in HISTORY_ORDER])
    return ranked.select(
        "position", "timestamp", F.substring("timestamp", 12, 8).alias("time_label"), "throughput", "latency"
    )


def failed_streaks(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive FAILED rows in history order."""
    order = [F.col(c).asc() for c in HISTORY_ORDER]
    ranked = with_positions(history, order)
    failed = ranked.where(F.col("status") == F.lit("FAILED"))
    failed = with_positions(failed, [F.col("position").asc()], name="_failed_pos")
    islands = failed.withColumn("_island", F.col("position") - F.col("_failed_pos"))
    return islands.groupBy("_island").agg(
        F.min_by("timestamp", "position").alias("first_timestamp"),
        F.max_by("timestamp", "position").alias("last_timestamp"),
        F.count(F.lit(1)).alias("runs"),
    ).drop("_island")


def retry_summary(runs: DataFrame, check_results: DataFrame) -> DataFrame:
    """Runs grouped by the first attempt on which all four checks passed."""
    outcomes = attempt_outcomes(runs, check_results)
    n = len(VALIDATION_CHECKS)
    first = outcomes.groupBy("run_id").agg(
        F.min(F.when(F.col("passed") == F.lit(n), F.col("attempt"))).alias("first_pass")
    )
    failed = outcomes.join(first, "run_id").where(
        F.col("first_pass").isNull() | (F.col("attempt") < F.col("first_pass"))
    ).groupBy("run_id").agg(F.sum(F.lit(n) - F.col("passed")).alias("_failed"))
    per_run = runs.select("run_id").join(first, "run_id", "left").join(failed, "run_id", "left")
    return per_run.groupBy("first_pass").agg(
        F.count(F.lit(1)).alias("runs"), F.coalesce(F.sum("_failed"), F.lit(0)).cast("long").alias("failed_checks")
    ).select(F.col("first_pass").cast("int"), "runs", "failed_checks")
