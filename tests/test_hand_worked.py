"""Operators on small tables whose results are worked out by hand."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventlake.contract import EVENT_SCHEMA, SILVER_SCHEMA
from eventlake.functions.parse import parse_payloads, with_ingestion_time
from eventlake.operators import aggregates, alerts, features, quality, runs, timeseries, visits
from eventlake.plans import first_run, validation_jobs
from eventlake.sources.avro import read_avro_events, write_avro_events
from eventlake.sources.tables import AppendOnlyTable, materialize_table, read_table

T0 = datetime(1970, 1, 1, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def minute(value: datetime) -> float:
    return (value - datetime(1970, 1, 1)).total_seconds() / 60


def silver(spark, *rows):
    """Rows ``(event_id, user_id, event_type, minute)``."""
    full = [(e, u, t, None if m is None else int(m * 60000), None, at(0), None if m is None else at(m))
            for e, u, t, m in rows]
    return spark.createDataFrame(full, SILVER_SCHEMA)


def samples(spark, *series):
    """Series ``(metric, labels, {minute: value})``."""
    return spark.createDataFrame([(m, labels, at(t), float(v)) for m, labels, points in series for t, v in points.items()],
                                 "metric string, labels map<string,string>, ts timestamp, value double")


def test_avro_files_hold_only_rows_that_meet_the_contract(spark, tmp_path):
    rows = [("a", "u", "click", 1, None), ("b", None, "click", 2, {}), ("c", "u", "signup", 3, {}), ("d", "v", "view", 4, {"k": "1"})]
    path = write_avro_events(spark.createDataFrame(rows, EVENT_SCHEMA), str(tmp_path / "events"))
    got = read_avro_events(spark, path).orderBy("event_id").select("event_id", "event_type", "metadata").collect()
    assert [tuple(r) for r in got] == [("a", "click", {}), ("d", "view", {"k": "1"})]


def test_materialized_table_is_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "t")
    materialize_table(spark.range(5), path)
    materialize_table(spark.range(7, 9).withColumn("x", F.lit(1)), path)
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == [(7, 1), (8, 1)]


def test_ingestion_time_uses_the_given_clock(spark):
    row = with_ingestion_time(spark.range(1), F.lit(at(3))).first()
    assert minute(row["ingestion_timestamp"]) == 3


def test_row_inspections_and_counts(spark):
    df = silver(spark, ("a", None, "click", 1), ("b", "u", "Click", 2), ("c", "u", None, 3), ("d", "u", "view", None))

    def ids(rows):
        return sorted(r["event_id"] for r in rows.collect())

    assert ids(quality.null_rows(df)) == ["a"]
    assert ids(quality.out_of_domain_rows(df)) == ["b"]
    assert ids(features.feature_view_rows(df)) == ["b", "c"]
    assert aggregates.row_count(df).first()["row_count"] == 4
    assert aggregates.row_count(df.limit(0)).first()["row_count"] == 0


def test_row_count_and_freshness_limits(spark):
    df = silver(spark, ("a", "u", "click", 1), ("b", "u", "click", 10))
    hour = timedelta(hours=1)
    checks = [quality.row_count_check(2), quality.row_count_check(1),
              quality.freshness_check(at(70), hour), quality.freshness_check(at(70.01), hour)]
    assert [(r["observed"], r["passed"]) for r in quality.run_checks(df, checks).collect()] == [
        (2, False), (2, True), (3600, True), (3600, False)]
    assert not quality.run_checks(df.limit(0), checks[2:3]).first()["passed"]


def test_lookup_hides_expired_unknown_and_null_users(spark):
    snapshot = features.feature_view_rows(silver(spark, ("a", "old", "click", 0), ("b", "new", "view", 60)))
    keys = spark.createDataFrame([(1, "old"), (2, "new"), (3, "other"), (4, None), (5, "new")], "request_id int, user_id string")
    got = features.lookup_features(keys, snapshot, as_of=at(24 * 60 + 1)).orderBy("request_id").collect()
    assert [(r["request_id"], r["event_type"]) for r in got] == [(1, None), (2, "view"), (3, None), (4, None), (5, "view")]


def test_sum_and_mean_over_series(spark):
    values = timeseries.instant_values(samples(
        spark, ("m", {"g": "a", "p": "0"}, {0: 1}), ("m", {"g": "a", "p": "1"}, {0: 2}), ("m", {"p": "2"}, {0: 6})),
        "m", carry_labels=("g",)).where(F.col("tick") == F.lit(at(0)))
    sums = {r["g"]: (r["value"], r["series_count"]) for r in timeseries.sum_by(values, "g").collect()}
    assert sums == {"a": (3.0, 2), None: (6.0, 1)}
    mean = timeseries.avg_series(values).first()
    assert (mean["value"], mean["series_count"]) == (3.0, 3)


def test_slow_batches_fire_after_five_minutes(spark):
    slow = {m: 40 for m in range(7)}  # the last value holds for the five-minute lookback, up to minute 10
    rows = alerts.alert_slow_batches(samples(
        spark, (alerts.BATCH_TIME_METRIC, {"q": "a"}, slow), (alerts.BATCH_TIME_METRIC, {"q": "b"}, {m: 21 for m in slow})))
    assert [tuple(map(minute, r[4:])) for r in rows.collect()] == [(0, 5, 10)]
    at_limit = samples(spark, (alerts.BATCH_TIME_METRIC, {}, {m: 30 for m in range(12)}))
    assert alerts.alert_slow_batches(at_limit).count() == 0


def test_only_the_offset_that_stands_still_is_stalled(spark):
    rows = alerts.alert_stalled(samples(
        spark, (alerts.OFFSET_METRIC, {"partition": "0"}, {m: 5 for m in range(21)}),
        (alerts.OFFSET_METRIC, {"partition": "1"}, {m: m for m in range(21)}))).collect()
    # A rate needs two samples in its five minutes: from minute 1 to minute 23.
    assert [(r["series"], *map(minute, r[4:])) for r in rows] == [("partition=0", 1, 11, 23)]


def test_health_snapshot_marks_missing_metrics(spark):
    df = samples(spark, (alerts.LAG_METRIC, {"p": "0"}, {0: 5}), (alerts.LAG_METRIC, {"p": "1"}, {0: 7}),
                 (alerts.MESSAGES_IN_METRIC, {}, {0.5: 0, 1: 60}), (alerts.PROCESSING_TIME_METRIC, {}, {1: 1.5}))
    got = [tuple(r)[1:] for r in alerts.health_snapshot(spark, df, at(0), at(1)).orderBy("tick").collect()]
    assert got == [(12.0, 0.0, 0.0, True), (12.0, 2.0, 1.5, False)]


def test_a_run_needs_one_attempt_with_all_checks_and_both_slas(spark):
    data = spark.createDataFrame([(r, 1.0, 3.0 if r == "slow" else 1.0, 0.0) for r in ("retried", "split", "none", "slow")],
                                 "run_id string, throughput double, latency double, kafka_lag double")
    every = runs.VALIDATION_CHECKS
    results = [("retried", c, 1, "FAILED") for c in every] + [("retried", c, 2, "PASSED") for c in every]
    results += [("split", c, 1 + i % 2, "PASSED") for i, c in enumerate(every)] + [("slow", c, 1, "PASSED") for c in every]
    checks = spark.createDataFrame(results + results[:3], "run_id string, check string, attempt int, status string")
    got = {r["run_id"]: (r["checks_passed"], r["attempts"], r["history_status"])
           for r in runs.run_verdicts(data, checks, runs.evaluate_slas(data)).collect()}
    assert got == {"retried": (True, 2, "SUCCESS"), "split": (False, 2, "FAILED"), "none": (False, 0, "FAILED"),
                   "slow": (True, 1, "FAILED")}


def test_history_is_created_by_its_first_append_and_read_in_time_order(spark, tmp_path):
    history = AppendOnlyTable.over(str(tmp_path / "new"), [str(tmp_path / "absent")])
    rows = spark.createDataFrame([("2024-01-02T10:00:00", 2.0, 1.0, 0.0, "FAILED"), ("2024-01-01T09:30:00.5", 1.0, 1.0, 0.0, "SUCCESS")],
                                 "timestamp string, throughput double, latency double, kafka_lag double, status string")
    stored = runs.append_history(history, rows)
    assert sorted((r["position"], r["time_label"]) for r in runs.history_trend(stored).collect()) == [(1, "09:30:00"), (2, "10:00:00")]


def test_exactly_one_json_object_and_literal_numbers(spark):
    # Made-up payloads, broken on purpose.
    broken = ['{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"} junk}', "{'event_id':'a'}", '{"event_id":"a"},{}',
              '{"event_id":"a"}],[{}', '{"event_id":"a"}}']
    good = '{"event_id":1.50,"user_id":1e3,"timestamp":3,"metadata":{"a" : -2.0,"b":"x: 1.5, y","c":7}}'
    raw = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate([good, *broken])], "offset long, value binary")
    got = [r for r in parse_payloads(raw, keep=("offset",)).orderBy("offset").collect()]
    assert (got[0]["event_id"], got[0]["user_id"], got[0]["metadata"]) == ("1.50", "1e3", {"a": "-2.0", "b": "x: 1.5, y", "c": "7"})
    assert not got[0]["malformed"]
    assert all(r["malformed"] and r["event_id"] is None for r in got[1:])


def test_damaged_data_file_blocks_the_gate_and_fails_the_suite(spark, tmp_path):
    path = tmp_path / "silver"
    silver(spark, *[(str(i), "u", "click", i) for i in range(500)]).coalesce(1).write.parquet(str(path))
    table = read_table(spark, str(path))
    for file in path.glob("*.parquet"):  # cut after the table was opened, as when a file is lost half way
        file.write_bytes(file.read_bytes()[:200])
    for crc in path.glob(".*.crc"):
        crc.unlink()
    assert [tuple(r) for r in quality.quality_gate(spark, lambda: table).collect()] == [("gate", "block", None, False)]
    assert [tuple(r) for r in quality.test_suite(spark, lambda: table).collect()] == [("read_silver", "fail", None, False)]


def test_sessions_end_after_a_pause_and_cross_hours(spark):
    df = silver(spark, ("a", "u", "view", 50), ("b", "u", "purchase", 80), ("b", "u", "purchase", 80), ("c", "u", "click", 110),
                ("d", "u", "click", 140.001), ("e", "v", "purchase", 50), ("f", None, "click", 1), ("g", "u", "click", None))
    got = visits.user_sessions(df).orderBy("user_id", "session_start").collect()
    assert [(r["user_id"], minute(r["session_start"]), minute(r["session_end"]), r["events"], r["purchases"]) for r in got] == [
        ("u", 50, 110, 4, 2), ("u", 140.001, 140.001, 1, 0), ("v", 50, 50, 1, 1)]
    assert minute(got[0]["first_purchase"]) == 80 and got[1]["first_purchase"] is None


def test_weekly_retention(spark):
    day = 24 * 60  # 1970-01-05 is a Monday
    df = silver(spark, ("a", "u", None, 4 * day), ("b", "u", "view", 18 * day), ("c", "v", "view", 10 * day), ("c", "v", "view", 10 * day),
                ("d", "w", "view", 11 * day), ("e", "w", "view", 18 * day), ("f", "x", "view", 99 * day))
    got = sorted(tuple(r) for r in visits.weekly_retention(df, at(0), at(30 * day)).collect())
    # Day 4 is in the week of 5 January, days 10 (v) and 11 (w) in the weeks of 5 and 12 January, day 18 a week after w's first.
    assert got == [(date(1970, 1, 5), 0, 2, 1.0), (date(1970, 1, 5), 2, 1, 0.5), (date(1970, 1, 12), 0, 1, 1.0),
                   (date(1970, 1, 12), 1, 1, 1.0)]


def test_first_run_creates_silver_metrics_and_features(spark, tmp_path):
    end = datetime(2024, 3, 8, tzinfo=timezone.utc)
    ms = int(end.timestamp() * 1000)
    # Made-up events: one delivered twice, one older than a day, one that breaks the contract.
    texts = [f'{{"event_id":"{e}","user_id":{u},"event_type":"{t}","timestamp":{ms - back}}}' for e, u, t, back in
             [("a", '"u"', "click", 5000), ("a", '"u"', "click", 5000), ("b", '"u"', "purchase", 90_000_000),
              ("c", '"v"', "view", 90_000_000), ("d", "null", "view", 1000)]]
    spark.createDataFrame([(None, bytearray(t.encode()), "user_events", 0, i, end, 0) for i, t in enumerate(texts)],
                          "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
                          ).write.parquet(str(tmp_path / "topic_records.parquet"))
    got = first_run.first_platform_run(spark, str(tmp_path)).orderBy("user_id").collect()
    assert [(r["user_id"], r["total_events"], r["total_purchases"], r["event_type"]) for r in got] == [("u", 2, 1, "click"), ("v", 1, 0, None)]


def test_a_failed_run_fails_the_validation_job(spark, sf0001, tmp_path):
    with pytest.raises(validation_jobs.ValidationFailed):
        validation_jobs.validate_platform(spark, sf0001, str(tmp_path / "out"))
    assert read_table(spark, str(tmp_path / "out" / "reports"), "json").count() > 0
