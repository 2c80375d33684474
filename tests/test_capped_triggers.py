"""What a capped trigger costs: full files, few state partitions, one file per push."""

import glob
from eventlake.streaming.feature_push import FeaturePushSink, OnlineTable


def test_a_capped_push_leaves_one_file(spark, tmp_path):
    rows = spark.range(40).repartition(4).selectExpr(
        "concat('u', id % 20) AS user_id", "'view' AS event_type", "id AS timestamp",
        "timestamp_millis(id) AS event_time", "concat('e', id) AS event_id")
    table = OnlineTable(str(tmp_path / "pushes"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a running stream
    try:
        FeaturePushSink(table, tasks=1)(rows, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(glob.glob(f"{table.pushes}/*/*/*.parquet")) == 1
    assert {r["event_id"] for r in table.read(spark).collect()} == {f"e{i}" for i in range(20, 40)}
