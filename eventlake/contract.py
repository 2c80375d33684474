"""The event contract and the fixed record layouts used across the jobs."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import types as T

# Event types the contract accepts, compared exactly (case and spaces count).
ACCEPTED_EVENT_TYPES: tuple[str, ...] = ("click", "view", "purchase")

# Fields of one event, in contract order.
EVENT_FIELDS: tuple[str, ...] = ("event_id", "user_id", "event_type", "timestamp", "metadata")

# Fields the contract requires to be present.
REQUIRED_FIELDS: tuple[str, ...] = ("event_id", "user_id", "event_type", "timestamp")

# Topic the producers write to.
EVENT_TOPIC = "user_events"

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    ]
)

# Layout of one raw topic record, as a broker delivers it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SILVER_COLUMNS: tuple[str, ...] = EVENT_FIELDS + ("ingestion_timestamp", "event_time")

SILVER_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

# The event contract's Avro schema as producers register it. Enum symbols in
# index order click=0, view=1, purchase=2; metadata defaults to an empty map.
AVRO_EVENT_SCHEMA: dict = {
    "type": "record",
    "name": "UserEvent",
    "namespace": "com.platform.events",
    "fields": [
        {"name": "event_id", "type": "string"},
        {"name": "user_id", "type": "string"},
        {
            "name": "event_type",
            "type": {"type": "enum", "name": "EventType", "symbols": list(ACCEPTED_EVENT_TYPES)},
        },
        {"name": "timestamp", "type": "long"},
        {"name": "metadata", "type": {"type": "map", "values": "string"}, "default": {}},
    ],
}

AVRO_EVENT_SCHEMA_JSON = json.dumps(AVRO_EVENT_SCHEMA)


@dataclass(frozen=True)
class FeatureView:
    """A feature view over silver: entity key, feature columns, two clocks and a TTL.

    ``tie_breaker`` makes "newest row" total: rows are ordered by
    ``(event_time, created, tie_breaker)`` with NULL lowest.
    """

    name: str = "user_activity"
    entity: str = "user_id"
    features: tuple[str, ...] = ("event_type", "timestamp")
    event_time: str = "event_time"
    created: str = "ingestion_timestamp"
    tie_breaker: str = "event_id"
    ttl: timedelta = field(default=timedelta(days=1))

    @property
    def columns(self) -> list[str]:
        return [self.entity, *self.features, self.event_time, self.created, self.tie_breaker]

    @property
    def order_columns(self) -> list[str]:
        return [self.event_time, self.created, self.tie_breaker]


USER_ACTIVITY_VIEW = FeatureView()
