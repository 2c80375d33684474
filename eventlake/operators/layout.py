"""Table layout rewrites: compaction and range clustering into new folders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under ``path`` from file-system metadata (no data is scanned)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def file_count_for(size: int, target_bytes: int) -> int:
    return max(1, math.ceil(size / max(1, target_bytes)))


def _refuse_same(src: str, dst: str) -> None:
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("a rewrite must target a new folder, never its source")


def compact(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite ``src`` as about ``size / target`` files in ``dst``; rows unchanged.

    The file scan already packs small files into splits of at most
    ``spark.sql.files.maxPartitionBytes``; ``coalesce`` then merges adjacent
    splits into ``n`` output files without a shuffle, and a lost task simply
    re-reads the same splits.
    """
    _refuse_same(src, dst)
    n = file_count_for(total_bytes(spark, src), target_bytes)
    spark.read.parquet(src).coalesce(n).write.mode("errorifexists").parquet(dst)
    return dst


def cluster_by(spark: SparkSession, src: str, dst: str, column: str = "user_id",
               target_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite ``src`` so that each file of ``dst`` holds a disjoint, sorted range of ``column``.

    A key lives in exactly one file, so one very frequent key makes one large file.
    """
    _refuse_same(src, dst)
    n = file_count_for(total_bytes(spark, src), target_bytes)
    key = F.col(column).asc_nulls_first()
    (
        spark.read.parquet(src)
        .repartitionByRange(n, key)
        .sortWithinPartitions(key)
        .write.mode("errorifexists")
        .parquet(dst)
    )
    return dst


def file_ranges(df: DataFrame, column: str) -> DataFrame:
    """Per data file: min, max and NULL count of ``column`` (to verify a clustered layout)."""
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(column).alias("lo"), F.max(column).alias("hi"), F.count_if(F.col(column).isNull()).alias("nulls"),
        F.count(F.lit(1)).alias("rows"),
    )
