"""The first run on an empty platform: from retained topic records to silver, metrics and features."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from eventlake.config import new_work_dir
from eventlake.contract import USER_ACTIVITY_VIEW
from eventlake.operators.topic_profile import parse_topic
from eventlake.plans.common import TOPIC, load
from eventlake.plans.hourly import HourlyTargets, run_hourly_refresh
from eventlake.sources.tables import read_table
from eventlake.streaming.quarantine import QuarantineSink
from eventlake.streaming.silver import SilverTable

TOPIC_END = datetime(2024, 3, 8, tzinfo=timezone.utc)


def first_platform_run(spark: SparkSession, base_dir: str, end: datetime = TOPIC_END) -> DataFrame:
    """Create every table from the topic alone; returns each user's metrics with the newest features.

    Valid records create silver and the others go to quarantine with their reasons.
    The hourly batch then gates silver, writes metrics and features of the last
    TTL before ``end``, and records ``end`` for the next run.
    """
    work = new_work_dir(spark, "first_run")
    silver, targets = f"{work}/silver", HourlyTargets(f"{work}/user_metrics", f"{work}/online_features")
    ingest = QuarantineSink(SilverTable(landing=silver), f"{work}/quarantine")
    ingest(parse_topic(load(spark, base_dir, TOPIC), keep_value=True), 0)
    steps = run_hourly_refresh(spark, silver, f"{work}/no_snapshot", targets, end - USER_ACTIVITY_VIEW.ttl, end)
    if steps[0][1] != "passed":
        raise RuntimeError(f"the quality gate blocked the silver table at {silver}")
    features = read_table(spark, f"{targets.online_features}/snapshot").select("user_id", "event_type", "event_time")
    return read_table(spark, targets.user_metrics).join(features, "user_id", "left")
