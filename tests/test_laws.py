"""Round trips, idempotence and preservation laws of the operators and jobs."""

from pyspark.sql import functions as F

from eventlake.functions.avro_codec import encode_framed_event
from eventlake.functions.parse import parse_payloads
from eventlake.operators import validation
from eventlake.operators.layout import file_ranges
from eventlake.plans import maintenance, topic_jobs
from eventlake.plans.common import SILVER, TOPIC, load
from eventlake.sources.publish import decode_payloads, publish_events
from frames import data_dir, normalize_rows

FIELDS = ["event_id", "user_id", "event_type", "timestamp", "metadata"]


def test_publish_then_parse_returns_the_fields(spark):
    silver = load(spark, data_dir("sf0.01"), SILVER)
    records = publish_events(silver).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
    parsed = parse_payloads(records, keep=("partition", "offset"))
    assert parsed.where(F.col("malformed")).count() == 0
    want = normalize_rows(silver.where(F.col("event_id").isNotNull()).select(*FIELDS).collect(), FIELDS)
    assert normalize_rows(parsed.select(*FIELDS).collect(), FIELDS) == want


def test_avro_frame_decodes_as_its_json(spark):
    # Invented events, one with non-ASCII and long values.
    events = [("e1", "u1", "click", 1709252099335, {"source": "web_app", "campaign": "ñandú"}),
              ("e2", "u2", "purchase", 5, {}), ("e3", "u3", "view", -7, {"ua": "x" * 3000})]
    rows = [(i, encode_framed_event(*e)) for i, e in enumerate(events)]
    rows.append((9, encode_framed_event(*events[0])[:-2]))  # truncated frame
    raw = spark.createDataFrame(rows, "offset long, value binary").withColumn("partition", F.lit(0))
    decoded = {r["offset"]: r for r in decode_payloads(raw).collect()}
    for i, e in enumerate(events):
        got = decoded[i]
        assert got["format"] == "avro"
        assert (got["event_id"], got["user_id"], got["event_type"], got["timestamp"], dict(got["metadata"])) == e
    assert decoded[9]["format"] == "unreadable" and decoded[9]["event_id"] is None


def test_contract_split_partitions_the_input(spark):
    parsed = topic_jobs.parsed_topic(spark, data_dir("odd"))
    valid, rejected = validation.enforce_contract(parsed)
    assert valid.count() + rejected.count() == parsed.count()
    assert rejected.where(F.size("reasons") == 0).count() == 0
    assert valid.where(F.col("metadata").isNull()).count() == 0


def test_compaction_and_clustering_keep_rows(spark):
    base = data_dir("sf0.01")
    topic = load(spark, base, TOPIC)
    compacted = maintenance.compact_files(spark, base)
    cols = topic.columns
    assert normalize_rows(compacted.collect(), cols) == normalize_rows(topic.collect(), cols)
    silver = load(spark, base, SILVER)
    clustered = maintenance.cluster_silver_by_user(spark, base)
    scols = [c for c in silver.columns]
    assert normalize_rows(clustered.collect(), scols) == normalize_rows(silver.collect(), scols)


def test_clustered_files_hold_disjoint_sorted_ranges(spark):
    base = data_dir("sf0.01")
    src = load(spark, base, SILVER)
    from eventlake.config import new_work_dir
    from eventlake.operators.layout import cluster_by
    from eventlake.sources.tables import table_path
    dst = cluster_by(spark, table_path(base, SILVER), f"{new_work_dir(spark, 'cluster-test')}/silver",
                     target_bytes=64 * 1024)
    clustered = spark.read.parquet(dst)
    ranges = sorted(file_ranges(clustered, "user_id").collect(), key=lambda r: (r["lo"] is not None, r["lo"] or ""))
    assert len(ranges) > 1
    assert sum(r["rows"] for r in ranges) == src.count()
    assert sum(1 for r in ranges if r["nulls"] > 0) <= 1
    for a, b in zip(ranges, ranges[1:]):
        assert a["hi"] is None or b["lo"] is None or a["hi"] < b["lo"]
    for path in [r["file"] for r in ranges]:
        ids = [r["user_id"] for r in spark.read.parquet(path).select("user_id").collect()]
        nulls = [i for i in ids if i is None]
        assert ids[: len(nulls)] == nulls
        rest = ids[len(nulls):]
        assert rest == sorted(rest, key=lambda s: s.encode("utf-8"))


def test_point_in_time_never_looks_ahead(spark):
    from eventlake.plans import feature_jobs
    joined = feature_jobs.point_in_time_features(spark, data_dir("odd"))
    bad = joined.where(
        F.col("feature_event_time").isNotNull()
        & ((F.col("feature_event_time") > F.col("event_timestamp"))
           | (F.col("feature_event_time") < F.col("event_timestamp") - F.expr("INTERVAL 1 DAY")))
    )
    assert bad.count() == 0
    requests = load(spark, data_dir("odd"), "feature_requests")
    assert joined.count() == requests.count()


def test_compaction_turns_many_small_files_into_few(spark, tmp_path):
    from eventlake.operators.layout import compact, file_count_for, total_bytes

    topic = load(spark, data_dir("sf0.01"), TOPIC)
    src = str(tmp_path / "small")
    topic.repartition(40).write.parquet(src)
    size = total_bytes(spark, src)
    target = size // 3 + 1
    dst = compact(spark, src, str(tmp_path / "compacted"), target_bytes=target)
    files = {r[0] for r in spark.read.parquet(dst).select(F.input_file_name()).distinct().collect()}
    assert 1 <= len(files) <= file_count_for(size, target) <= 3
    cols = topic.columns
    assert normalize_rows(spark.read.parquet(dst).collect(), cols) == normalize_rows(topic.collect(), cols)


def test_overlap_folds_late_events_and_never_regresses(spark):
    from datetime import datetime, timedelta, timezone

    from eventlake.operators.features import materialize_incremental

    t = datetime(2024, 3, 4, tzinfo=timezone.utc)
    cols = "user_id string, event_type string, timestamp long, event_time timestamp, " \
           "ingestion_timestamp timestamp, event_id string"
    snapshot = spark.createDataFrame([("u", "view", 1, t - timedelta(hours=3), t - timedelta(hours=3), "a")], cols)
    rows = spark.createDataFrame(
        [("u", "click", 2, t - timedelta(minutes=30), t + timedelta(minutes=5), "late"),
         ("v", "view", 3, t + timedelta(minutes=10), t + timedelta(minutes=10), "b")], cols)
    exact = {r["user_id"]: r["event_id"] for r in materialize_incremental(rows, snapshot, t, t + timedelta(hours=1)).collect()}
    assert exact == {"u": "a", "v": "b"}
    wider = materialize_incremental(rows, snapshot, t, t + timedelta(hours=1), overlap=timedelta(hours=1))
    assert {r["user_id"]: r["event_id"] for r in wider.collect()} == {"u": "late", "v": "b"}


def test_rebuild_from_bronze_is_stable_and_covers_ingested_and_landed_ids(spark):
    base = data_dir("odd")
    first = topic_jobs.silver_rebuild_from_bronze(spark, base)
    second = topic_jobs.silver_rebuild_from_bronze(spark, base)
    cols = ["event_id", "user_id", "event_type", "timestamp", "metadata", "event_time"]
    assert normalize_rows(first.select(*cols).collect(), cols) == normalize_rows(second.select(*cols).collect(), cols)
    rebuilt = {r[0] for r in first.select("event_id").collect()}
    assert len(rebuilt) == first.count()
    new_ids = {r[0] for r in topic_jobs.new_silver_rows(spark, base).select("event_id").collect()}
    parsed = topic_jobs.parsed_topic(spark, base).where(F.col("event_id").isNotNull())
    silver_ids = load(spark, base, SILVER).select("event_id").where(F.col("event_id").isNotNull())
    already = {r[0] for r in parsed.join(silver_ids, "event_id", "left_semi").select("event_id").distinct().collect()}
    assert rebuilt == new_ids | already


def test_hourly_refresh_writes_only_when_the_gate_passes(spark, tmp_path):
    from datetime import datetime, timezone

    from eventlake.plans.hourly import HourlyTargets, run_hourly_refresh
    from eventlake.sources.tables import has_data_files, table_path

    base = data_dir("sf0.01")
    clean = str(tmp_path / "clean_silver")
    load(spark, base, SILVER).where(F.col("user_id").isNotNull()).write.parquet(clean)
    since, end = datetime(2024, 3, 4, tzinfo=timezone.utc), datetime(2024, 3, 6, tzinfo=timezone.utc)
    snapshot = table_path(base, "online_features")

    passed = HourlyTargets(str(tmp_path / "m1"), str(tmp_path / "f1"))
    steps = {s: (status, n) for s, status, n in run_hourly_refresh(spark, clean, snapshot, passed, since, end)}
    users = spark.read.parquet(clean).select("user_id").distinct().count()
    assert steps["quality_gate"] == ("passed", 0)
    assert steps["user_metrics"] == ("done", users)
    assert steps["online_features"][0] == "done" and steps["online_features"][1] > 0

    blocked = HourlyTargets(str(tmp_path / "m2"), str(tmp_path / "f2"))
    steps = {s: status for s, status, _ in run_hourly_refresh(spark, table_path(base, SILVER), snapshot, blocked,
                                                              since, end)}
    assert steps == {"quality_gate": "blocked", "user_metrics": "skipped", "online_features": "skipped"}
    assert not has_data_files(spark, blocked.user_metrics) and not has_data_files(spark, blocked.online_features)
    missing = {s: status for s, status, _ in run_hourly_refresh(spark, str(tmp_path / "absent"), snapshot, blocked,
                                                                since, end)}
    assert missing["quality_gate"] == "blocked"


def test_a_table_read_stays_pinned_to_its_files(spark, tmp_path):
    from eventlake.sources.tables import read_table

    path = str(tmp_path / "t")
    spark.range(10).write.parquet(path)
    pinned = read_table(spark, path)
    spark.range(5).write.mode("append").parquet(path)
    assert pinned.count() == 10
    assert read_table(spark, path).count() == 15
