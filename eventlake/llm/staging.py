"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.config import new_work_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared scratch root and read it back.

    Cuts the lineage, so a lost executor never makes later steps start over.  With
    ``keep`` the table outlives the innermost block of ``temporary_tables``.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    if len(_scopes.open) > keep:
        _scopes.open[-1 - keep].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Scopes(threading.local):
    """The tables made in each open block of this thread, innermost last."""

    def __init__(self) -> None:
        self.open: list[list[str]] = []


_scopes = _Scopes()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``staged`` writes inside this block when it ends.

    Only folders made in the block go; what outlives it is staged with ``keep``.
    """
    made: list[str] = []
    _scopes.open.append(made)
    try:
        yield
    finally:
        _scopes.open.pop()
        for path in made:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


HOT_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, count: str) -> DataFrame:
    """Join ``rows`` to their group's row in ``groups`` by ``key``, without gathering any large group in one task.

    ``count`` says how many of the rows each group has; groups without a row in
    ``groups`` fall away.  At most ``HOT_GROUPS`` groups can each hold more than that
    share of all rows, so these are broadcast and only the others move.
    """
    total, most = groups.agg(F.sum(count), F.max(count)).first()
    limit = (total or 0) // HOT_GROUPS + HOT_GROUPS
    if (most or 0) <= limit:
        return rows.join(groups, key)
    few = F.broadcast(groups.where(F.col(count) > limit))
    return rows.join(few, key).unionByName(
        rows.join(few, key, "left_anti").join(groups.where(F.col(count) <= limit), key))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def id_fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
