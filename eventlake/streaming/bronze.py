"""Bronze: raw topic records appended unparsed, for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlake.contract import TOPIC_RECORD_SCHEMA


def land_bronze(raw: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every record with all its columns; the file sink's log makes restarts exactly-once."""
    writer = (
        raw.select(*TOPIC_RECORD_SCHEMA.fieldNames())
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)
