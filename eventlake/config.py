"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so that hour and day boundaries are the data's own."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# Spark's RocksDB state store keeps streaming state off the JVM heap and
# checkpoints it incrementally, so window and dedupe state can outgrow memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LEAST_PARTITIONS = 8
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Choose the RocksDB state store unless the session already names a provider of its own.

    The provider must stay the same for the life of a checkpoint, so every
    streaming job makes this call before starting its queries.
    """
    current = spark.conf.get(_STATE_STORE_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE_KEY, ROCKSDB_STATE_STORE)


TEXT_BATCH = "4m"
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_text_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python in batches of about ``TEXT_BATCH``, unless the session already sets a size.

    Spark otherwise counts rows only, and ten thousand texts at once take hundreds of megabytes
    of an executor: the task, its Python worker and their buffers each hold the batch.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, TEXT_BATCH)


@contextmanager
def partitions_per_core(spark: SparkSession) -> Iterator[None]:
    """Start streaming queries in this block with one shuffle partition per core, if the session has more.

    Every trigger commits each partition of the state, however few records it takes, and a session's
    partitions are meant for whole tables.  A query keeps the number that its checkpoint began with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), max(LEAST_PARTITIONS, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a private folder, registered
    so that later calls agree on it.  A cluster's executors would not share one,
    so there the missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="eventlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/eventlake/{name}-{uuid.uuid4().hex[:12]}"


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=timezone.utc)


@dataclass(frozen=True)
class PlatformConfig:
    """Thresholds and schedule constants of the platform, with their defaults."""

    watermark_delay: str = "10 minutes"
    window_size: str = "1 minute"
    silver_trigger: str = "10 seconds"
    max_records_per_trigger: int = 10_000
    min_row_count: int = 100
    max_latency_seconds: float = 2.0
    max_kafka_lag: float = 1000.0
    lag_alert_threshold: float = 50_000.0
    lag_alert_hold: timedelta = timedelta(minutes=2)
    batch_time_alert_threshold: float = 30.0
    batch_time_alert_hold: timedelta = timedelta(minutes=5)
    stall_alert_hold: timedelta = timedelta(minutes=10)
    stall_rate_span: timedelta = timedelta(minutes=5)
    lookback: timedelta = timedelta(minutes=5)
    step: timedelta = timedelta(minutes=1)
    scrape_interval_seconds: float = 15.0
    compaction_target_bytes: int = 128 * 1024 * 1024


DEFAULTS = PlatformConfig()
