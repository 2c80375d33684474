"""Contract enforcement: split parsed records into valid events and rejects with reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.contract import ACCEPTED_EVENT_TYPES, REQUIRED_FIELDS


def rejection_reasons(malformed: str | None = "malformed") -> Column:
    """Sorted reason codes for one parsed record; empty when it meets the contract."""
    codes = [F.when(F.col(name).isNull(), F.lit(f"missing_{name}")) for name in REQUIRED_FIELDS]
    codes.append(
        F.when(F.col("event_type").isNotNull() & ~F.col("event_type").isin(list(ACCEPTED_EVENT_TYPES)),
               F.lit("bad_event_type"))
    )
    if malformed:
        codes.append(F.when(F.col(malformed), F.lit("malformed")))
    return F.array_sort(F.array_compact(F.array(*codes)))


def judge(parsed: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``valid``; the verdict depends only on the record itself."""
    return parsed.withColumn("reasons", rejection_reasons()).withColumn("valid", F.size("reasons") == 0)


def with_metadata_default(df: DataFrame) -> DataFrame:
    """NULL metadata becomes the contract's default, an empty map."""
    empty = F.create_map().cast("map<string,string>")
    return df.withColumn("metadata", F.coalesce(F.col("metadata"), empty))


def enforce_contract(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: valid rows carry the metadata default, rejects their reasons."""
    judged = judge(parsed)
    valid = with_metadata_default(judged.where(F.col("valid"))).drop("reasons", "valid")
    rejected = judged.where(~F.col("valid")).drop("valid")
    return valid, rejected
