"""Data-quality predicates, checks and the gate that blocks a refresh.

Every check yields one row ``(check, severity, observed, passed)``.  A gate
evaluates all of its checks in a single aggregate over one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.contract import ACCEPTED_EVENT_TYPES
from eventlake.sources.tables import READ_ERRORS, is_damaged_file

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

BLOCK = "block"
WARN = "warn"
FAIL = "fail"


def null_rows(df: DataFrame, column: str = "user_id") -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def outside_domain(column: str, allowed: Sequence[str]) -> Column:
    """Present and not exactly one of ``allowed``; NULL is not selected."""
    return F.col(column).isNotNull() & ~F.col(column).isin(list(allowed))


def out_of_domain_rows(df: DataFrame, column: str = "event_type",
                       allowed: Sequence[str] = ACCEPTED_EVENT_TYPES) -> DataFrame:
    return df.where(outside_domain(column, allowed))


@dataclass(frozen=True)
class Check:
    """A named aggregate and the rule that turns its value into pass/fail."""

    name: str
    severity: str
    observed: Column
    passes: Callable[[Column], Column] = lambda observed: observed == 0
    passed_aggregate: Column | None = None


def not_null_check(column: str = "user_id", severity: str = BLOCK) -> Check:
    return Check(f"not_null_{column}", severity, F.count_if(F.col(column).isNull()))


def accepted_values_check(column: str = "event_type", allowed: Sequence[str] = ACCEPTED_EVENT_TYPES,
                          severity: str = WARN, name: str = "accepted_event_type") -> Check:
    return Check(name, severity, F.count_if(outside_domain(column, allowed)))


def row_count_check(more_than: int = 100, severity: str = WARN) -> Check:
    return Check("min_row_count", severity, F.count(F.lit(1)), lambda observed: observed > F.lit(more_than))


def freshness_check(as_of: datetime, max_age: timedelta, column: str = "event_time", severity: str = WARN) -> Check:
    """Seconds from the newest ``column`` value to ``as_of``, floored; passes when recent enough."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    newest = F.max(column)
    observed = F.floor((F.unix_micros(as_of_ts) - F.unix_micros(newest)) / F.lit(1_000_000))
    recent = F.coalesce(newest >= as_of_ts - F.lit(max_age), F.lit(False))
    return Check("freshness", severity, observed, passed_aggregate=recent)


def run_checks(df: DataFrame, checks: Sequence[Check], gate: str | None = None) -> DataFrame:
    """Evaluate ``checks`` in one aggregate; optionally add a gate row counting failed block checks."""
    aggregates = []
    for i, c in enumerate(checks):
        aggregates.append(c.observed.cast("long").alias(f"_obs{i}"))
        if c.passed_aggregate is not None:
            aggregates.append(c.passed_aggregate.alias(f"_pass{i}"))
    values = df.agg(*aggregates)
    rows = []
    failing_blocks = []
    for i, c in enumerate(checks):
        observed = F.col(f"_obs{i}")
        verdict = F.col(f"_pass{i}") if c.passed_aggregate is not None else c.passes(observed)
        passed = F.coalesce(verdict, F.lit(False))
        rows.append(F.struct(F.lit(c.name).alias("check"), F.lit(c.severity).alias("severity"),
                             observed.alias("observed"), passed.alias("passed")))
        if c.severity == BLOCK:
            failing_blocks.append(F.when(passed, 0).otherwise(1))
    if gate is not None:
        failed = sum(failing_blocks[1:], failing_blocks[0]) if failing_blocks else F.lit(0)
        failed = failed.cast("long")
        rows.append(F.struct(F.lit(gate).alias("check"), F.lit(BLOCK).alias("severity"),
                             failed.alias("observed"), (failed == 0).alias("passed")))
    return values.select(F.inline(F.array(*rows)))


def unreadable_result(spark: SparkSession, check: str, severity: str) -> DataFrame:
    """The single row reported when the checked table cannot be read."""
    return spark.createDataFrame([(check, severity, None, False)], CHECK_SCHEMA)


def evaluated(spark: SparkSession, report: DataFrame, check: str, severity: str) -> DataFrame:
    """The report with its few rows computed now: a damaged data file shows only while it is scanned."""
    try:
        return spark.createDataFrame(report.collect(), CHECK_SCHEMA)
    except Py4JJavaError as error:
        if not is_damaged_file(error):
            raise
        return unreadable_result(spark, check, severity)


def hourly_gate_checks() -> list[Check]:
    """The hourly gate: NULL users block, unknown event types only warn."""
    return [not_null_check("user_id", BLOCK), accepted_values_check(severity=WARN)]


def quality_gate(spark: SparkSession, load: Callable[[], DataFrame], checks: Sequence[Check] | None = None,
                 gate: str = "gate") -> DataFrame:
    """Run the gate over the table ``load`` returns; a table that cannot be read blocks."""
    try:
        df = load()
    except READ_ERRORS:
        return unreadable_result(spark, gate, BLOCK)
    report = run_checks(df, checks if checks is not None else hourly_gate_checks(), gate=gate)
    return evaluated(spark, report, gate, BLOCK)


def gate_passed(report: DataFrame, gate: str = "gate") -> bool:
    """Read the gate row of a report (one small row to the driver)."""
    row = report.where(F.col("check") == gate).select("passed").first()
    return bool(row and row["passed"])


def test_suite(spark: SparkSession, load: Callable[[], DataFrame]) -> DataFrame:
    """Test-suite form: both a NULL user and an unknown event type fail."""
    try:
        df = load()
    except READ_ERRORS:
        return unreadable_result(spark, "read_silver", FAIL)
    report = run_checks(df, [not_null_check("user_id", FAIL), accepted_values_check(severity=FAIL)])
    return evaluated(spark, report, "read_silver", FAIL)
