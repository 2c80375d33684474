"""Feature-store jobs over silver: the feature view, point-in-time retrieval,
online lookup and (incremental) materialization of the online snapshot."""

from __future__ import annotations

import json
import posixpath
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.config import new_work_dir
from eventlake.contract import USER_ACTIVITY_VIEW
from eventlake.operators.activity import activity_counts
from eventlake.operators import features
from eventlake.plans.common import FEATURE_REQUESTS, ONLINE_FEATURES, SILVER, load
from eventlake.sources.tables import materialize_table, read_small_texts, read_table, write_small_text

SNAPSHOT_END = datetime(2024, 3, 4, tzinfo=timezone.utc)
INCREMENT_END = datetime(2024, 3, 6, tzinfo=timezone.utc)
END_MARKER = "_materialized_until.json"
RANGE_END = datetime(2024, 3, 5, tzinfo=timezone.utc)

_VIEW_COLS = "user_id, event_type, \"timestamp\", event_time, ingestion_timestamp, event_id"

FEATURE_VIEW_ROWS_SQL = f"""
SELECT {_VIEW_COLS} FROM silver_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""

# Newest feature row per user in [2024-03-04, 2024-03-05), NULLs lowest.
LATEST_IN_RANGE_SQL = f"""
SELECT {_VIEW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST,
         ingestion_timestamp DESC NULLS LAST, event_id DESC NULLS LAST, event_type DESC NULLS LAST,
         "timestamp" DESC NULLS LAST) AS rn
  FROM ({FEATURE_VIEW_ROWS_SQL})
  WHERE event_time >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-05 00:00:00+00')
WHERE rn = 1
"""

MATERIALIZE_INCREMENTAL_SQL = f"""
SELECT {_VIEW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST,
         ingestion_timestamp DESC NULLS LAST, event_id DESC NULLS LAST, event_type DESC NULLS LAST,
         "timestamp" DESC NULLS LAST) AS rn
  FROM (SELECT {_VIEW_COLS} FROM online_features
        UNION ALL
        SELECT {_VIEW_COLS} FROM ({FEATURE_VIEW_ROWS_SQL})
        WHERE event_time >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-06 00:00:00+00'))
WHERE rn = 1
"""

LATE_BACKFILL_SQL = f"""
SELECT {_VIEW_COLS}, coalesce(ingestion_timestamp >= date_trunc('hour', event_time) + INTERVAL 1 HOUR, false) AS late FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST,
         ingestion_timestamp DESC NULLS LAST, event_id DESC NULLS LAST, event_type DESC NULLS LAST,
         "timestamp" DESC NULLS LAST) AS rn
  FROM (SELECT {_VIEW_COLS} FROM online_features
        UNION ALL
        SELECT {_VIEW_COLS} FROM ({FEATURE_VIEW_ROWS_SQL}) r WHERE EXISTS (
          SELECT 1 FROM generate_series(1, 48) run(k)
          WHERE r.ingestion_timestamp < TIMESTAMPTZ '2024-03-04 00:00:00+00' + to_hours(k)
            AND r.event_time < TIMESTAMPTZ '2024-03-04 00:00:00+00' + to_hours(k)
            AND r.event_time >= TIMESTAMPTZ '2024-03-03 00:00:00+00' + to_hours(k - 1))))
WHERE rn = 1
"""

POINT_IN_TIME_SQL = f"""
SELECT request_id, user_id, event_timestamp, event_type, "timestamp", feature_event_time FROM (
  SELECT r.request_id, r.user_id, r.event_timestamp, f.event_type, f."timestamp", f.event_time AS feature_event_time,
         row_number() OVER (PARTITION BY r.request_id ORDER BY f.event_time DESC NULLS LAST,
           f.ingestion_timestamp DESC NULLS LAST, f.event_id DESC NULLS LAST, f.event_type DESC NULLS LAST,
           f."timestamp" DESC NULLS LAST) AS rn
  FROM feature_requests r
  LEFT JOIN ({FEATURE_VIEW_ROWS_SQL}) f
    ON f.user_id = r.user_id AND f.event_time <= r.event_timestamp
   AND f.event_time >= r.event_timestamp - INTERVAL 1 DAY)
WHERE rn = 1
"""

ONLINE_LOOKUP_SQL = """
SELECT r.request_id, r.user_id, o.event_type, o."timestamp", o.event_time
FROM feature_requests r
LEFT JOIN online_features o
  ON o.user_id = r.user_id AND o.event_time >= TIMESTAMPTZ '2024-03-04 00:00:00+00' - INTERVAL 1 DAY
"""


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_view_rows(load(spark, base_dir, SILVER))


def feature_view_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user activity feature view over silver: rows with a user and an event time."""
    return _rows(spark, base_dir)


def point_in_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feature request with the newest features known at its time, within the one-day TTL."""
    requests = load(spark, base_dir, FEATURE_REQUESTS)
    joined = features.point_in_time_join(requests, _rows(spark, base_dir))
    return joined.select("request_id", "user_id", "event_timestamp", "event_type", "timestamp",
                         F.col("event_time").alias("feature_event_time"))


def online_feature_lookup(spark: SparkSession, base_dir: str, as_of: datetime = SNAPSHOT_END) -> DataFrame:
    """Current online features per request; unknown, NULL and expired users get NULL."""
    requests = load(spark, base_dir, FEATURE_REQUESTS).select("request_id", "user_id")
    snapshot = load(spark, base_dir, ONLINE_FEATURES).select("user_id", "event_type", "timestamp", "event_time")
    return features.lookup_features(requests, snapshot, as_of=as_of).select(
        "request_id", "user_id", "event_type", "timestamp", "event_time"
    )


def latest_features_in_range(spark: SparkSession, base_dir: str, end: datetime = RANGE_END) -> DataFrame:
    """Newest feature row per user over the day before ``end``, as a first materialization."""
    start = end - USER_ACTIVITY_VIEW.ttl
    return features.latest_features(_rows(spark, base_dir), start=start, end=end)


def write_snapshot(spark: SparkSession, snapshot: DataFrame, folder: str, end: datetime) -> DataFrame:
    """Write a snapshot to a new folder, record its end beside it, and return it as stored."""
    path = materialize_table(snapshot, f"{folder}/snapshot")
    write_small_text(spark, f"{folder}/{END_MARKER}", json.dumps({"end": end.isoformat()}))
    return read_table(spark, path)


def materialize_step(spark: SparkSession, rows: DataFrame, snapshot: DataFrame, since: datetime, end: datetime,
                     folder: str) -> DataFrame:
    """Fold one range into the snapshot and write the new snapshot with its end marker."""
    folded = features.materialize_incremental(rows, snapshot, since, end)
    return write_snapshot(spark, folded, folder, end)


def feature_materialize_incremental(spark: SparkSession, base_dir: str, since: datetime = SNAPSHOT_END,
                                    end: datetime = INCREMENT_END) -> DataFrame:
    """Fold ``[since, end)`` of silver into the online snapshot, writing a new snapshot."""
    snapshot = load(spark, base_dir, ONLINE_FEATURES)
    folder = new_work_dir(spark, "online_features")
    return materialize_step(spark, _rows(spark, base_dir), snapshot, since, end, folder)


def stage_by_hour(rows: DataFrame, start: datetime, end: datetime, path: str) -> str:
    """Write the feature rows of ``[start, end)`` once, partitioned by UTC event hour.

    Spark splits a large hour over several tasks.  One scan of silver serves every hourly step; each step then reads only
    its own hour's folder, whatever silver's file layout.
    """
    view = USER_ACTIVITY_VIEW
    hour = F.date_format(F.date_trunc("hour", view.event_time), "yyyyMMddHH")
    in_range = rows.where(features.in_range(view, start, end)).withColumn("event_hour", hour)
    in_range.hint("rebalance", "event_hour").write.partitionBy("event_hour").mode("errorifexists").parquet(path)
    return path


def feature_backfill_hourly(spark: SparkSession, base_dir: str, since: datetime = SNAPSHOT_END,
                            steps: int = 48, step: timedelta = timedelta(hours=1)) -> DataFrame:
    """Catch the snapshot up one hour at a time; each hourly run reads only its own hour."""
    snapshot = load(spark, base_dir, ONLINE_FEATURES)
    root = new_work_dir(spark, "online_features_backfill")
    rows = _rows(spark, base_dir)
    staged = stage_by_hour(rows, since, since + steps * step, f"{root}/by_hour")
    # Read the hour label back as text, not as an inferred number.
    schema = T.StructType(list(rows.schema.fields) + [T.StructField("event_hour", T.StringType())])
    hourly = spark.read.schema(schema).parquet(staged)
    for k in range(steps):
        start = since + k * step
        label = (start.astimezone(timezone.utc)).strftime("%Y%m%d%H")
        rows = hourly.where(F.col("event_hour") == F.lit(label)).drop("event_hour")
        snapshot = materialize_step(spark, rows, snapshot, start, start + step, f"{root}/step={k:04d}")
    return snapshot


def last_materialization(spark: SparkSession, root: str) -> tuple[datetime, DataFrame]:
    """The end that the latest finished run under ``root`` recorded, and the snapshot it wrote."""
    ends = {datetime.fromisoformat(json.loads(text)["end"]): posixpath.dirname(path)
            for path, text in read_small_texts(spark, f"{root}/*/{END_MARKER}").items()}
    if not ends:
        raise FileNotFoundError(f"no run has finished under {root}")
    end = max(ends)
    return end, read_table(spark, f"{ends[end]}/snapshot")


def stage_by_run(rows: DataFrame, since: datetime, step: timedelta, path: str) -> str:
    """Write feature rows once, partitioned by ``run``: the number of the first run after ``since`` that can read them.

    That is the first to end after both their event and their landing.  Later runs would
    read them again only to keep what they have, so each run needs no folder but its own.
    """
    view = USER_ACTIVITY_VIEW
    known = F.greatest(F.unix_micros(view.event_time), F.unix_micros(view.created), F.lit(int(since.timestamp()) * 1_000_000))
    run = F.floor((known - F.lit(int(since.timestamp()) * 1_000_000)) / F.lit(int(step.total_seconds()) * 1_000_000)).cast("int")
    staged = rows.where(F.col(view.created).isNotNull() & (F.col(view.event_time) >= F.lit(since - view.ttl))).withColumn("run", run)
    staged.hint("rebalance", "run").write.partitionBy("run").mode("errorifexists").parquet(path)
    return path


def continue_materialization(spark: SparkSession, by_run: DataFrame, root: str, origin: datetime, step: timedelta) -> DataFrame:
    """Fold what became known since the recorded end of the last run into its snapshot, and record the new end.

    Events up to one TTL older than the last end still count, so those that landed after their hour was done are not lost.
    """
    since, snapshot = last_materialization(spark, root)
    fresh = by_run.where(F.col("run") == (since - origin) // step)
    folded = features.materialize_incremental(fresh, snapshot, since, since + step, overlap=USER_ACTIVITY_VIEW.ttl)
    return write_snapshot(spark, folded, f"{root}/{(since + step).strftime('%Y%m%dT%H%M%S')}", since + step)


def late_event_backfill(spark: SparkSession, base_dir: str, since: datetime = SNAPSHOT_END, runs: int = 48,
                        step: timedelta = timedelta(hours=1)) -> DataFrame:
    """Hourly online features that also take in late events; ``late`` marks rows landed after their hour had ended."""
    root = new_work_dir(spark, "online_features_late")
    write_snapshot(spark, load(spark, base_dir, ONLINE_FEATURES), f"{root}/first", since)
    rows = _rows(spark, base_dir)
    by_run = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("run", T.IntegerType())])).parquet(
        stage_by_run(rows, since, step, f"{root}/by_run/rows"))
    for _ in range(runs):
        snapshot = continue_materialization(spark, by_run, root, since, step)
    hour_end = F.date_trunc("hour", "event_time") + F.expr("INTERVAL 1 HOUR")
    return snapshot.withColumn("late", F.coalesce(F.col("ingestion_timestamp") >= hour_end, F.lit(False)))


ACTIVITY_SQL = """
SELECT request_id, r.user_id, event_timestamp,
       count(*) FILTER (event_time >= event_timestamp - INTERVAL 1 HOUR) AS events_1h,
       count(*) FILTER (event_time >= event_timestamp - INTERVAL 24 HOUR) AS events_1d, count(event_time) AS events_7d,
       count(*) FILTER (event_type = 'purchase') AS purchases_7d
FROM (SELECT *, row_number() OVER () AS n FROM feature_requests) r LEFT JOIN silver_events s
  ON s.user_id = r.user_id AND event_time BETWEEN event_timestamp - INTERVAL 168 HOUR AND event_timestamp
GROUP BY n, request_id, r.user_id, event_timestamp
"""


def activity_window_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training set of activity counts: every request with its user's events of the last hour, day and week."""
    requests = load(spark, base_dir, FEATURE_REQUESTS).select("request_id", "user_id", "event_timestamp")
    return activity_counts(requests, load(spark, base_dir, SILVER))
