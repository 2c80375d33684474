"""Batch jobs over raw topic records: parsing, decoding, contract checks,
deduplication, the insert-only merge, profiles and rebuilds."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.config import new_work_dir
from eventlake.contract import SILVER_COLUMNS
from eventlake.functions.parse import with_ingestion_time
from eventlake.operators import delivery_audit, payload_profile, topic_profile, validation
from eventlake.operators.dedupe import DELIVERY_ORDER, dedupe, insert_missing
from eventlake.plans.common import SILVER, TOPIC, load
from eventlake.sources import avro as avro_files
from eventlake.sources.publish import decode_payloads, publish_events as publish
from eventlake.sources.tables import append_evolving, materialize_table, read_table, scan_parquet

SILVER_END = datetime(2024, 3, 6, tzinfo=timezone.utc)

# Topic payloads parsed as JSON objects: text fields as text, the timestamp
# only from a JSON integer, metadata only from an object.
PARSED_TOPIC_SQL = """
SELECT partition, "offset", "timestamp" AS broker_timestamp, value,
       j ->> 'event_id' AS event_id, j ->> 'user_id' AS user_id, j ->> 'event_type' AS event_type,
       CASE WHEN json_type(j -> 'timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> 'timestamp' AS BIGINT) END AS ts,
       coalesce(octet_length(value) > 0, false) AND (j IS NULL
         OR coalesce(json_type(j -> 'timestamp') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
         OR coalesce(TRY_CAST(j ->> 'timestamp' AS BIGINT) IS NULL AND json_type(j -> 'timestamp') IN ('BIGINT', 'UBIGINT'), false)
         OR coalesce(json_type(j -> 'metadata') NOT IN ('OBJECT', 'NULL'), false)) AS malformed
FROM (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM (SELECT *, TRY(decode(value)) AS txt FROM topic_records)
)
"""

# The full parse: five fields, event time from epoch milliseconds, and the malformed flag.
PARSE_PAYLOADS_SQL = f"""
SELECT partition, "offset", event_id, user_id, event_type, ts AS "timestamp",
       CASE WHEN json_type(j -> 'metadata') = 'OBJECT' THEN map_from_entries(list_transform(
         json_keys(j -> 'metadata'), lambda k: {{'key': k, 'value': (j -> 'metadata') ->> k}})) END AS metadata,
       CASE WHEN abs(ts) <= 9223372036854775 THEN make_timestamp(ts * 1000) END AS event_time, malformed
FROM ({PARSED_TOPIC_SQL.replace("SELECT partition,", "SELECT j, partition,", 1)})
"""

DEDUPED_TOPIC_SQL = f"""
SELECT event_id, partition, "offset", user_id, event_type, ts AS "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_timestamp, partition, "offset") AS rn
  FROM ({PARSED_TOPIC_SQL})) WHERE rn = 1
"""

CONTRACT_VERDICTS_SQL = f"""
SELECT partition, "offset", len(reasons) = 0 AS valid, reasons FROM (
  SELECT partition, "offset", list_sort(list_filter([
    CASE WHEN event_id IS NULL THEN 'missing_event_id' END,
    CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
    CASE WHEN event_type IS NULL THEN 'missing_event_type' END,
    CASE WHEN ts IS NULL THEN 'missing_timestamp' END,
    CASE WHEN event_type IS NOT NULL AND event_type NOT IN ('click', 'view', 'purchase') THEN 'bad_event_type' END,
    CASE WHEN malformed THEN 'malformed' END], lambda x: x IS NOT NULL)) AS reasons
  FROM ({PARSED_TOPIC_SQL}))
"""

INSERT_MISSING_SQL = f"""
SELECT * FROM ({DEDUPED_TOPIC_SQL}) d
WHERE d.event_id IS NULL OR d.event_id NOT IN (SELECT event_id FROM silver_events WHERE event_id IS NOT NULL)
"""

LATE_ARRIVALS_SQL = f"""
SELECT date_trunc('hour', broker_timestamp) AS hour, CAST(count(*) AS BIGINT) AS records,
       CAST(count(ts) AS BIGINT) AS with_event_time,
       CAST(count_if(make_timestamp(ts * 1000) < broker_timestamp - INTERVAL 10 MINUTE) AS BIGINT) AS late_10m,
       CAST(count_if(make_timestamp(ts * 1000) > broker_timestamp) AS BIGINT) AS ahead
FROM ({PARSED_TOPIC_SQL}) GROUP BY 1
"""

REDELIVERY_SQL = f"""
WITH p AS ({PARSED_TOPIC_SQL}),
ids AS (SELECT DISTINCT partition, event_id FROM p WHERE event_id IS NOT NULL),
spread AS (SELECT event_id, count(*) AS parts FROM ids GROUP BY event_id)
SELECT t.partition, t.records, t.null_ids, coalesce(d.distinct_ids, 0) AS distinct_ids,
       t.records - t.null_ids - coalesce(d.distinct_ids, 0) AS repeats, coalesce(d.shared_ids, 0) AS shared_ids
FROM (SELECT partition, CAST(count(*) AS BIGINT) AS records, CAST(count_if(event_id IS NULL) AS BIGINT) AS null_ids
      FROM p GROUP BY partition) t
LEFT JOIN (SELECT ids.partition, CAST(count(*) AS BIGINT) AS distinct_ids,
                  CAST(count_if(parts > 1) AS BIGINT) AS shared_ids
           FROM ids JOIN spread USING (event_id) GROUP BY ids.partition) d USING (partition)
"""

COMPLETENESS_SQL = f"""
WITH firsts AS (SELECT event_id, date_trunc('hour', min(broker_timestamp)) AS hour
                FROM ({PARSED_TOPIC_SQL}) WHERE event_id IS NOT NULL GROUP BY event_id),
landed AS (SELECT DISTINCT event_id FROM silver_events WHERE event_id IS NOT NULL)
SELECT hour, CAST(count(*) AS BIGINT) AS topic_ids, CAST(count(l.event_id) AS BIGINT) AS landed,
       CAST(count(*) - count(l.event_id) AS BIGINT) AS missing
FROM firsts f LEFT JOIN landed l USING (event_id)
WHERE hour < TIMESTAMPTZ '2024-03-06 00:00:00+00'
GROUP BY hour
"""

WINDOW_RECONCILIATION_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, make_timestamp(ts * 1000)) AS window_start, event_type,
       CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT event_id) AS BIGINT) AS events,
       CAST(count(*) - count(DISTINCT event_id) AS BIGINT) AS overcount
FROM ({PARSED_TOPIC_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2
"""


# Silver rows that meet the event contract, NULL metadata as an empty map.
AVRO_ROUNDTRIP_SQL = """
SELECT event_id, user_id, event_type, "timestamp", coalesce(metadata, MAP {}) AS metadata
FROM silver_events
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND event_type IN ('click', 'view', 'purchase')
"""

# Every rejected record with its raw bytes and reasons.
QUARANTINE_SQL = f"""
SELECT v.partition, v."offset", t.value, v.reasons
FROM ({CONTRACT_VERDICTS_SQL}) v JOIN topic_records t ON t.partition = v.partition AND t."offset" = v."offset"
WHERE NOT v.valid
"""

# Silver without metadata, then the new ids' rows with their metadata source.
EVOLVING_APPEND_SQL = f"""
SELECT event_id, user_id, event_type, "timestamp", event_time, CAST(NULL AS VARCHAR) AS source FROM silver_events
UNION ALL
SELECT event_id, user_id, event_type, "timestamp", event_time, element_at(metadata, 'source')[1] AS source FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.event_id ORDER BY t."timestamp", p.partition, p."offset") AS rn
  FROM ({PARSE_PAYLOADS_SQL}) p JOIN topic_records t ON t.partition = p.partition AND t."offset" = p."offset"
  WHERE p.event_id IS NOT NULL)
WHERE rn = 1 AND event_id NOT IN (SELECT event_id FROM silver_events WHERE event_id IS NOT NULL)
"""


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, TOPIC)


def parsed_topic(spark: SparkSession, base_dir: str, keep_value: bool = False) -> DataFrame:
    """Raw topic records parsed into event fields, keeping delivery coordinates."""
    return topic_profile.parse_topic(_topic(spark, base_dir), keep_value=keep_value)


def deduped_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """One parsed row per event id (NULL ids form one group), earliest delivery kept."""
    parsed = parsed_topic(spark, base_dir)
    return dedupe(parsed, ["event_id"], DELIVERY_ORDER)


def parse_event_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic record's payload as event fields, event time and a malformed flag."""
    return parsed_topic(spark, base_dir).drop("broker_timestamp")


def decode_mixed_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic record decoded as framed Avro or JSON, with the format found."""
    return decode_payloads(_topic(spark, base_dir))


def enforce_event_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic record's contract verdict and sorted reason codes."""
    judged = validation.judge(parsed_topic(spark, base_dir))
    return judged.select("partition", "offset", "valid", "reasons")


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One parsed topic row per event id, the earliest delivery kept."""
    return deduped_topic(spark, base_dir).select("event_id", "partition", "offset", "user_id", "event_type",
                                                 "timestamp")


def insert_missing_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated topic rows whose event id silver does not hold yet."""
    source = dedupe_events(spark, base_dir)
    return insert_missing(source, load(spark, base_dir, SILVER), ["event_id"])


def late_arrival_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker hour: records, with event time, more than ten minutes late, and ahead."""
    return topic_profile.late_arrivals(parsed_topic(spark, base_dir))


def redelivery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, NULL ids, distinct ids, repeats and ids shared with others."""
    return topic_profile.redeliveries(parsed_topic(spark, base_dir))


def lateness_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate hourly quantiles of delivery delay in seconds."""
    return topic_profile.delivery_delay_quantiles(parsed_topic(spark, base_dir))


def silver_completeness_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of first delivery: topic ids, those landed in silver, and those missing."""
    return topic_profile.completeness_by_hour(parsed_topic(spark, base_dir), load(spark, base_dir, SILVER),
                                              SILVER_END)


def window_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window and type: deliveries, distinct events and the overcount."""
    return topic_profile.window_reconciliation(parsed_topic(spark, base_dir))


def publish_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver events serialised as unkeyed JSON topic records."""
    return publish(load(spark, base_dir, SILVER))


def avro_event_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write contract rows of silver as Avro under the contract schema and read them back."""
    path = f"{new_work_dir(spark, 'avro_events')}/events"
    avro_files.write_avro_events(load(spark, base_dir, SILVER), path)
    return avro_files.read_avro_events(spark, path)


def new_silver_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed topic rows an insert-only ingest would add to silver (one per new id)."""
    deduped = deduped_topic(spark, base_dir).where(F.col("event_id").isNotNull())
    return insert_missing(deduped, load(spark, base_dir, SILVER), ["event_id"])


def evolving_schema_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land silver without metadata, then append new rows carrying a ``source`` column."""
    path = f"{new_work_dir(spark, 'evolving_append')}/events"
    first = load(spark, base_dir, SILVER).drop("metadata")
    append_evolving(spark, first, path)
    added = new_silver_rows(spark, base_dir).select(
        "event_id", "user_id", "event_type", "timestamp", "event_time",
        F.col("metadata")["source"].alias("source"),
    )
    append_evolving(spark, added, path)
    return scan_parquet(spark, path, merge_schema=True).select(
        "event_id", "user_id", "event_type", "timestamp", "event_time", "source"
    )


def rebuild_silver(parsed: DataFrame) -> DataFrame:
    """Silver rows rebuilt from parsed raw records: one per non-NULL id, earliest delivery."""
    kept = dedupe(parsed.where(F.col("event_id").isNotNull()), ["event_id"], DELIVERY_ORDER)
    return with_ingestion_time(kept).select(*SILVER_COLUMNS)


def silver_rebuild_from_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay all landed raw records into a new silver folder, never over live silver."""
    path = f"{new_work_dir(spark, 'silver_rebuild')}/silver"
    materialize_table(rebuild_silver(parsed_topic(spark, base_dir)), path)
    return read_table(spark, path)


DELIVERY_AUDIT_SQL = f"""
WITH d AS (SELECT p.*, t."timestamp" AS broker_timestamp FROM ({PARSE_PAYLOADS_SQL}) p
             JOIN topic_records t USING (partition, "offset") WHERE event_id IS NOT NULL),
s AS (SELECT event_id, count(*) AS silver_rows, any_value(row(user_id, event_type, "timestamp", list_sort(map_entries(metadata)))::VARCHAR) AS held
      FROM silver_events WHERE event_id IS NOT NULL GROUP BY 1),
a AS (SELECT d.event_id, count(*) AS deliveries, coalesce(max(silver_rows), 0) AS silver_rows, min(broker_timestamp) AS first,
             bool_or(row(user_id, event_type, d."timestamp", list_sort(map_entries(metadata)))::VARCHAR = held) AS unchanged
      FROM d LEFT JOIN s ON s.event_id = d.event_id GROUP BY 1)
SELECT * FROM (SELECT event_id, CASE WHEN silver_rows = 0 THEN 'missing' WHEN silver_rows > 1 THEN 'repeated' WHEN NOT unchanged THEN 'altered' END AS problem,
       deliveries, silver_rows FROM a WHERE first < TIMESTAMPTZ '2024-03-06 00:00:00+00') WHERE problem IS NOT NULL
"""

SCHEMA_DRIFT_SQL = f"""
WITH own AS (SELECT broker_timestamp AS seen, false AS in_metadata, e.key AS field, e.type AS t
             FROM ({PARSED_TOPIC_SQL.replace("SELECT partition,", "SELECT j, partition,", 1)}) p, json_each(p.j) e),
inner_ AS (SELECT broker_timestamp AS seen, true AS in_metadata, e.key AS field, e.type AS t
           FROM ({PARSED_TOPIC_SQL.replace("SELECT partition,", "SELECT j, partition,", 1)}) p, json_each(p.j -> 'metadata') e
           WHERE json_type(p.j -> 'metadata') = 'OBJECT'),
f AS (SELECT seen, in_metadata, field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(t) END AS json_type FROM (FROM own UNION ALL FROM inner_))
SELECT in_metadata, field, json_type, count(*) AS records, min(seen) AS first_seen, max(seen) AS last_seen,
       CASE WHEN in_metadata THEN json_type = 'string' ELSE (field, json_type) IN (('event_id', 'string'), ('user_id', 'string'),
         ('event_type', 'string'), ('timestamp', 'integer'), ('metadata', 'object')) END AS expected
FROM f GROUP BY ALL
"""


def exactly_once_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered events that silver lacks, holds more than once or holds with other content."""
    parsed = topic_profile.parse_topic(load(spark, base_dir, TOPIC))
    return delivery_audit.broken_deliveries(parsed, load(spark, base_dir, SILVER), SILVER_END)


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field names and value types that producers really send, against the event contract."""
    return payload_profile.payload_fields(load(spark, base_dir, TOPIC))
