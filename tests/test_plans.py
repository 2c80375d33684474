"""Plan shape: pruned scans, pushed filters, one scan per gate, no Python or nested-loop joins in hot paths."""

import contextlib
import io

from eventlake.operators import quality
from eventlake.plans import feature_jobs, monitoring_jobs, silver_jobs
from eventlake.plans.common import SILVER, load
from frames import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_user_metrics_reads_only_needed_columns(spark):
    text = plan(silver_jobs.user_metrics_view(spark, data_dir("sf0.001")))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "metadata" not in read_schema and "ingestion_timestamp" not in read_schema
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_null_user_filter_reaches_the_scan(spark):
    text = plan(silver_jobs.null_user_rows(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(user_id)]" in text


def test_gate_scans_silver_once(spark):
    silver = load(spark, data_dir("sf0.001"), SILVER)
    text = plan(quality.run_checks(silver, quality.hourly_gate_checks(), gate="gate"))
    assert text.count("FileScan parquet") == 1


def test_point_in_time_join_has_no_nested_loops_or_python(spark):
    text = plan(feature_jobs.point_in_time_features(spark, data_dir("sf0.001")))
    assert "NestedLoopJoin" not in text and "Cartesian" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_point_in_time_join_never_broadcasts_the_hours_that_requests_reach(spark):
    lines = plan(feature_jobs.point_in_time_features(spark, data_dir("sf0.001"))).splitlines()
    reached = next(i for i, line in enumerate(lines) if "Generate explode(sequence(" in line)
    above = next(line for line in lines[reached::-1] if "Exchange" in line)  # what takes the exploded rows
    assert "Exchange hashpartitioning" in above and "Broadcast" not in above


def test_alert_rules_stay_in_the_jvm(spark):
    text = plan(monitoring_jobs.alert_rules_evaluation(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "NestedLoopJoin" not in text and "Cartesian" not in text


def test_backfill_steps_prune_to_their_hour(spark, tmp_path):
    from datetime import datetime, timedelta, timezone

    from pyspark.sql import functions as F

    from eventlake.plans.feature_jobs import _rows, stage_by_hour

    start = datetime(2024, 3, 4, tzinfo=timezone.utc)
    staged = stage_by_hour(_rows(spark, data_dir("sf0.001")), start, start + timedelta(hours=48),
                           str(tmp_path / "by_hour"))
    step = spark.read.parquet(staged).where(F.col("event_hour") == F.lit("2024030405"))
    text = plan(step)
    assert "PartitionFilters: [isnotnull(event_hour" in text and "2024030405" in text
