"""Shared table access for the job entry points.

Every job takes the folder that holds the platform's tables and reads them
by name; jobs that write take a fresh folder under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.config import prepare_session
from eventlake.sources.tables import read_table, table_path

SILVER = "silver_events"
TOPIC = "topic_records"
FEATURE_REQUESTS = "feature_requests"
ONLINE_FEATURES = "online_features"
METRIC_SAMPLES = "metric_samples"
VALIDATION_RUNS = "validation_runs"
CHECK_RESULTS = "check_results"
RUN_HISTORY = "run_history"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` in a UTC session."""
    prepare_session(spark)
    return read_table(spark, table_path(base_dir, name))
