"""Avro files under the event contract's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.contract import ACCEPTED_EVENT_TYPES, AVRO_EVENT_SCHEMA_JSON, EVENT_FIELDS

# Spark's bundled Avro file format, addressed by class so that no short-name
# registration is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def meets_contract(df: DataFrame) -> F.Column:
    return (
        F.col("event_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("event_type").isin(list(ACCEPTED_EVENT_TYPES))
    )


def contract_rows(df: DataFrame) -> DataFrame:
    """Rows that meet the contract, with NULL metadata as an empty map; others never reach a writer."""
    empty = F.create_map().cast("map<string,string>")
    return df.where(meets_contract(df)).select(
        *[F.coalesce(F.col(c), empty).alias(c) if c == "metadata" else F.col(c) for c in EVENT_FIELDS]
    )


def write_avro_events(df: DataFrame, path: str) -> str:
    contract_rows(df).write.format(AVRO_FORMAT).option("avroSchema", AVRO_EVENT_SCHEMA_JSON).mode(
        "errorifexists"
    ).save(path)
    return path


def read_avro_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", AVRO_EVENT_SCHEMA_JSON).load(path)
