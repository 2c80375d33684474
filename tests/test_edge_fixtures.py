"""Hand-worked edge cases: duplicates and NULLs, payload parsing, as-of bounds, rates, SLA limits."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventlake.contract import SILVER_SCHEMA
from eventlake.functions.parse import parse_payloads
from eventlake.operators import aggregates, features, quality, runs
from eventlake.operators.alerts import alert_high_lag
from eventlake.operators.timeseries import counter_rate

T0 = datetime(1970, 1, 1, tzinfo=timezone.utc)


def naive(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def _silver_rows(spark):
    rows = [
        ("e1", "user_1", "click", 0), ("e1", "user_1", "click", 0), ("e2", "user_1", "purchase", 59999),
        ("e3", "user_2", "view", 60000), ("e4", None, "click", 61000), ("e5", "user_2", "signup", 62000),
        ("e6", "user_2", None, 63000), (None, "user_3", "purchase", 64000),
    ]
    df = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, timestamp long")
    return df.select(
        "*", F.lit(None).cast("map<string,string>").alias("metadata"),
        F.timestamp_millis("timestamp").alias("ingestion_timestamp"), F.timestamp_millis("timestamp").alias("event_time"),
    ).select(*SILVER_SCHEMA.fieldNames())


def test_window_counts_on_all_rows(spark):
    counts = aggregates.window_counts(_silver_rows(spark)).collect()
    got = sorted((int(r["window_start"].timestamp()), r["event_type"] or "", r["count"]) for r in counts)
    assert got == [(0, "click", 2), (0, "purchase", 1), (60, "", 1), (60, "click", 1), (60, "purchase", 1),
                   (60, "signup", 1), (60, "view", 1)]


def test_payload_parsing(spark):
    # Made-up payloads for the test, including deliberately broken ones.
    payloads = [
        b"\x00\x00\x00\x00\x01\x02ab",
        b'{"event_id":"a"',
        b'[{"event_id":"a"}]',
        b'{"event_id":7,"timestamp":"x","user_id":"u","metadata":{"k":1},"z":2}',
        b"{}",
        b"",
        None,
        b'{"event_id":"\\u00e9","user_id":"\xc3\xa9","timestamp":5,"metadata":null}',
        b'{"event_id": "x", "user_id": "u", "event_type": "view", "timestamp": 1, "metadata": {"env": ',
    ]
    raw = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "offset long, value binary")
    got = {r["offset"]: r for r in parse_payloads(raw, keep=("offset",)).collect()}
    for i in (0, 1, 2):
        assert got[i]["event_id"] is None and got[i]["malformed"]
    assert (got[3]["event_id"], got[3]["user_id"], got[3]["timestamp"], got[3]["metadata"]) == ("7", "u", None, {"k": "1"})
    assert got[3]["malformed"]
    for i in (4, 5, 6):
        assert got[i]["event_id"] is None and not got[i]["malformed"]
    assert got[7]["event_id"] == got[7]["user_id"] == "\u00e9" and not got[7]["malformed"]
    assert got[7]["event_time"] == datetime(1970, 1, 1, 0, 0, 0, 5000)
    for text in (b"{}\t\r\n", b"\t{}\n"):
        one = parse_payloads(spark.createDataFrame([(0, text)], "offset long, value binary"), keep=("offset",)).first()
        assert not one["malformed"], text
    for text in (b"null", b"[]", b"\n", b"{}garbage", b"{}\x0c"):
        one = parse_payloads(spark.createDataFrame([(0, text)], "offset long, value binary"), keep=("offset",)).first()
        assert one["malformed"] and one["event_id"] is None, text
    # Truncated after every field was read: still not one JSON object.
    assert [got[8][c] for c in ("event_id", "user_id", "event_type", "timestamp", "metadata")] == [None] * 5
    assert got[8]["malformed"]


def test_point_in_time_bounds(spark):
    h = timedelta(hours=1)
    feats = spark.createDataFrame(
        [("u", "click", 1, T0 + 10 * h, T0 + 10 * h, "a"), ("u", "view", 2, T0 + 10 * h, T0 + 11 * h, "b"),
         ("u", "purchase", 3, T0 + 20 * h, T0 + 20 * h, "c")],
        "user_id string, event_type string, timestamp long, event_time timestamp, ingestion_timestamp timestamp, "
        "event_id string",
    )
    reqs = spark.createDataFrame(
        [(1, "u", T0 + 9 * h), (2, "u", T0 + 10 * h), (3, "u", T0 + 44 * h),
         (4, "u", T0 + 44 * h + timedelta(milliseconds=1)), (5, None, T0 + 10 * h)],
        "request_id long, user_id string, event_timestamp timestamp",
    )
    got = {r["request_id"]: r["event_type"] for r in features.point_in_time_join(reqs, feats).collect()}
    assert got == {1: None, 2: "view", 3: "purchase", 4: None, 5: None}


def _samples(spark, metric, labels, points):
    return spark.createDataFrame(
        [(metric, labels, T0 + timedelta(seconds=s), float(v)) for s, v in points],
        "metric string, labels map<string,string>, ts timestamp, value double",
    )


def test_counter_rate_with_reset(spark):
    samples = _samples(spark, "c", {"topic": "t"}, [(0, 100), (60, 160), (120, 10), (180, 70)])
    rows = {int(r["tick"].timestamp()): r for r in counter_rate(samples, "c").collect()}
    assert rows[180]["increase"] == 130.0
    assert abs(rows[180]["rate"] - 130.0 / 180.0) < 1e-12
    single = _samples(spark, "c", {}, [(30, 5)])
    assert counter_rate(single, "c").count() == 0


def test_high_lag_episode(spark):
    lags = [60000, 60000, 50000, 60000, 60000, 60000, 60000]
    samples = _samples(spark, "kafka_consumergroup_lag", {"consumergroup": "g"},
                       [(60 * m, v) for m, v in enumerate(lags)])
    rows = alert_high_lag(samples).collect()
    assert len(rows) == 1
    r = rows[0]
    # The 5-minute lookback keeps the minute-6 sample as the group's value
    # through tick 10, so the episode lasts until then.
    assert (r["active_at"], r["fired_at"], r["last_true_at"]) == (
        naive(T0 + timedelta(minutes=3)), naive(T0 + timedelta(minutes=5)), naive(T0 + timedelta(minutes=10)))
    assert r["series"] == "consumergroup=g" and r["summary"] == "High Kafka Lag detected in group g"


def test_sla_boundaries(spark):
    data = spark.createDataFrame(
        [("a", 1.0, 1.99, 999.0), ("b", 1.0, 2.0, 999.0), ("c", 1.0, 1.99, 1000.0), ("d", None, None, None)],
        "run_id string, throughput double, latency double, kafka_lag double",
    )
    got = {r["run_id"]: (r["latency_sla"], r["kafka_lag_sla"], r["throughput_sla"], r["sla_passed"])
           for r in runs.evaluate_slas(data).collect()}
    assert got == {
        "a": ("PASSED", "PASSED", "PASSED", True),
        "b": ("FAILED", "PASSED", "PASSED", False),
        "c": ("PASSED", "FAILED", "PASSED", False),
        "d": ("PASSED", "PASSED", "WARNING (No Traffic)", True),
    }


def test_unreadable_silver_blocks_the_gate_and_fails_the_suite(spark, tmp_path):
    from eventlake.sources.tables import read_table

    missing = str(tmp_path / "no_such_table")
    gate = [tuple(r) for r in quality.quality_gate(spark, lambda: read_table(spark, missing)).collect()]
    assert gate == [("gate", "block", None, False)]
    suite = [tuple(r) for r in quality.test_suite(spark, lambda: read_table(spark, missing)).collect()]
    assert suite == [("read_silver", "fail", None, False)]
