"""Ingest with contract enforcement: valid rows land in silver, rejects in quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.validation import judge, with_metadata_default
from eventlake.streaming.silver import SilverSink, SilverTable, batch_folder


class QuarantineSink:
    """``foreachBatch`` writer: judge each record, land valid rows, keep rejects with raw bytes.

    Rejects of a micro-batch overwrite that batch's own folder, so a
    replayed batch never quarantines a record twice.
    """

    def __init__(self, silver: SilverTable, quarantine: str, bounded_rows: int | None = 10_000):
        self.silver = SilverSink(silver, bounded_rows)
        self.quarantine = quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        judged = judge(batch).cache()
        try:
            valid = with_metadata_default(judged.where(F.col("valid")))
            self.silver(valid.drop("reasons", "valid"), batch_id)
            rejected = judged.where(~F.col("valid")).select("partition", "offset", "value", "reasons")
            rejected.write.mode("overwrite").parquet(batch_folder(batch.sparkSession, self.quarantine, batch_id))
        finally:
            judged.unpersist()
