"""Serialise events into topic records and decode mixed-format payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.contract import EVENT_FIELDS, EVENT_TOPIC
from eventlake.functions.avro_codec import decode_framed
from eventlake.functions.parse import event_time_from_millis, parse_payloads


def event_json(df: DataFrame) -> F.Column:
    """UTF-8 JSON of the five event fields; NULL fields are written as JSON null."""
    body = F.struct(*[F.col(c) for c in EVENT_FIELDS])
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")


def publish_events(events: DataFrame, topic: str = EVENT_TOPIC) -> DataFrame:
    """Unkeyed topic records, one per event with an id, in the JSON format consumers parse."""
    return events.where(F.col("event_id").isNotNull()).select(
        "event_id",
        F.lit(None).cast("binary").alias("key"),
        event_json(events).alias("value"),
        F.lit(topic).alias("topic"),
    )


def decode_payloads(records: DataFrame) -> DataFrame:
    """Decode each record as framed Avro when it is one, else as a JSON object, else 'unreadable'."""
    parsed = parse_payloads(records, keep=("partition", "offset", "value"), object_flag="_json")
    staged = parsed.withColumn("_avro", decode_framed(F.col("value")))
    is_avro = F.coalesce(F.col("_avro.ok"), F.lit(False))
    is_json = ~is_avro & F.col("_json")
    fmt = F.when(is_avro, "avro").when(is_json, "json").otherwise("unreadable")
    avro_meta = F.map_from_arrays(F.col("_avro.meta_keys"), F.col("_avro.meta_values"))

    def pick(name: str, avro_value: F.Column) -> F.Column:
        return F.when(is_avro, avro_value).when(is_json, F.col(name)).alias(name)

    decoded = staged.select(
        "partition",
        "offset",
        fmt.alias("format"),
        pick("event_id", F.col("_avro.event_id")),
        pick("user_id", F.col("_avro.user_id")),
        pick("event_type", F.col("_avro.event_type")),
        pick("timestamp", F.col("_avro.timestamp")),
        pick("metadata", avro_meta),
    )
    return decoded.withColumn("event_time", event_time_from_millis("timestamp"))


def write_topic_records(records: DataFrame, target: str, fmt: str = "parquet", topic: str = EVENT_TOPIC) -> None:
    """Append topic records to a record folder, or produce them to ``topic`` on the brokers in ``target``."""
    columns = records.select("key", "value")
    if fmt == "kafka":
        columns.write.format("kafka").option("kafka.bootstrap.servers", target).option("topic", topic).save()
    else:
        records.write.mode("append").format(fmt).save(target)
