"""Approximate queries hold their accuracy promises against exact answers; refused appends write nothing."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlake.plans import monitoring_jobs, silver_jobs, topic_jobs
from eventlake.sources.tables import SchemaConflict, append_evolving, scan_parquet
from frames import data_dir


def _rank_ok(values, q, got, tolerance=0.01):
    """``got`` is one of the values and its rank lies within ``tolerance * n`` of ``q * n``."""
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got)
    if lo == hi:
        return False
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lateness_quantiles_are_close_in_rank(spark, sf):
    base = data_dir(sf)
    parsed = topic_jobs.parsed_topic(spark, base).where(F.col("event_time").isNotNull())
    delays = defaultdict(list)
    for r in parsed.select(F.date_trunc("hour", "broker_timestamp").alias("h"),
                           ((F.unix_micros("broker_timestamp") - F.unix_micros("event_time")) / 1e6).alias("d")
                           ).collect():
        delays[r["h"]].append(r["d"])
    got = topic_jobs.lateness_quantiles_approx(spark, base).collect()
    assert len(got) == len(delays)
    for r in got:
        vals = delays[r["hour"]]
        assert r["rows"] == len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, q, r[name]), (r["hour"], name)


def test_batch_time_quantiles_are_close_in_rank(spark):
    base = data_dir("sf0.1")
    got = monitoring_jobs.batch_time_quantiles_approx(spark, base).collect()
    samples = spark.read.parquet(f"{base}/metric_samples.parquet").where(
        (F.col("metric") == "spark_streaming_batch_processing_time_seconds") & ~F.isnan("value"))
    from eventlake.functions.series import series_key
    values = defaultdict(list)
    for r in samples.select(series_key("labels").alias("s"), F.date_trunc("hour", "ts").alias("h"), "value").collect():
        values[(r["s"], r["h"])].append(r["value"])
    assert len(got) == len(values)
    for r in got:
        vals = values[(r["series"], r["hour"])]
        assert r["samples"] == len(vals)
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            assert _rank_ok(vals, q, r[name])


def test_daily_active_users_within_five_percent(spark):
    base = data_dir("sf0.1")
    got = {r["day"]: r for r in silver_jobs.daily_active_users_approx(spark, base).collect()}
    silver = spark.read.parquet(f"{base}/silver_events.parquet").where(F.col("event_time").isNotNull())
    exact = silver.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["day"]]
        assert g["events"] == r["events"]
        assert abs(g["active_users"] - r["users"]) <= 0.05 * max(1, r["users"])


def test_type_changing_append_is_refused(spark, tmp_path):
    path = str(tmp_path / "table")
    append_evolving(spark, spark.createDataFrame([("a", 1)], "event_id string, n long"), path)
    with pytest.raises(SchemaConflict):
        append_evolving(spark, spark.createDataFrame([("b", "x")], "event_id string, n string"), path)
    append_evolving(spark, spark.createDataFrame([("c", 2, "web")], "event_id string, n long, source string"), path)
    rows = sorted((r["event_id"], r["n"], r["source"]) for r in scan_parquet(spark, path, merge_schema=True).collect())
    assert rows == [("a", 1, None), ("c", 2, "web")]
