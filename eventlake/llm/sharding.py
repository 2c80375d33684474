"""Uniform shuffling into shards of exact sizes by a hypergeometric communication matrix.

How many rows each input partition sends to each cell of the output is drawn
first, with both margins exact.  Partitions then deal their rows out in a random
local order, rows move once, and every cell is put in random order again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.staging import free_name

_POSITION_BITS = 33
_EXACT_LIMIT = 500_000_000


def hypergeometric(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Good items among ``draws`` from ``good + bad``, elementwise, for any sizes.

    NumPy draws up to its own limit; larger ones invert the distribution within
    twelve standard deviations of the mean, which holds all of it at double precision.
    """
    small = good + bad < _EXACT_LIMIT
    out = rng.hypergeometric(np.where(small, good, 0), np.where(small, bad, 0), np.where(small, draws, 0))
    for i in np.flatnonzero(~small):
        g, b, n = int(good[i]), int(bad[i]), int(draws[i])
        share = g / (g + b)
        spread = 12 * (n * share * (1 - share) * (g + b - n) / (g + b)) ** 0.5 + 12
        low, high = max(0, n - b, int(n * share - spread)), min(n, g, int(n * share + spread) + 1)
        k = np.arange(low, high, dtype=float)
        steps = np.log((g - k) * (n - k)) - np.log((k + 1) * (b - n + k + 1))
        log_p = np.concatenate(([0.0], np.cumsum(steps)))
        p = np.exp(log_p - log_p.max())
        out[i] = low + min(np.searchsorted(np.cumsum(p) / p.sum(), rng.random()), len(p) - 1)
    return out


def draw_without_replacement(rng: np.random.Generator, sizes: np.ndarray, draws: int) -> np.ndarray:
    """How many of ``draws`` uniform draws come from each of ``sizes``, by halving the cells again and again."""
    width = 1 << max(0, len(sizes) - 1).bit_length()
    levels = [np.pad(sizes, (0, width - len(sizes)))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(1))
    counts = np.array([draws])
    for level in reversed(levels[:-1]):
        left = hypergeometric(rng, level[::2], level[1::2], counts)
        counts = np.column_stack([left, counts - left]).ravel()
    return counts[:len(sizes)]


class CommunicationMatrix:
    """Rows each partition sends to each cell.

    A row of the matrix is found by halving the partitions, with a generator
    seeded by the place in that tree, so every task derives its own row and a
    repeated task derives the same one.
    """

    def __init__(self, partition_sizes: np.ndarray, cell_sizes: np.ndarray, seed: int):
        self.partition_sizes, self.cell_sizes, self.seed = partition_sizes, cell_sizes, seed
        self._latest: tuple[int, np.ndarray] = (-1, cell_sizes)

    def row(self, partition: int) -> np.ndarray:
        low, high, left = 0, len(self.partition_sizes), self.cell_sizes
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            first = draw_without_replacement(rng, left, int(self.partition_sizes[low:middle].sum()))
            low, high, left = (low, middle, first) if partition < middle else (middle, high, left - first)
        return left

    def cells(self, partition: int) -> np.ndarray:
        """The cell of every row of the partition, in random order; the latest partition's is kept for its next batch."""
        if self._latest[0] != partition:
            dealt = np.repeat(np.arange(len(self.cell_sizes), dtype=np.int32), self.row(partition))
            self._latest = partition, np.random.default_rng([self.seed, partition, 0, 0]).permutation(dealt)
        return self._latest[1]


def shard_rows(df: DataFrame, shards: int, seed: int = 0, rows_per_cell: int = 50_000) -> DataFrame:
    """Put every row into one of ``shards`` shards, uniformly at random, with sizes at most one apart.

    Adds ``shard`` and ``slot``, the row's place in its shard, gapless from 0;
    columns of those names are replaced.  Shards consist of cells of about
    ``rows_per_cell`` rows, and no task handles more than a cell at once.  Nulls
    and repeated rows are rows like any other.  ``df`` must read its rows in the
    same partitions each time, as a scan of stored files does; a partition that
    changes between counting and dealing raises an error.
    """
    df = df.drop("shard", "slot")
    place, cell, lot = (free_name(df, n) for n in ("_place", "_cell", "_lot"))
    sizes = {r[0]: r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()}
    partition_sizes = np.array([sizes.get(p, 0) for p in range(max(sizes, default=0) + 1)], dtype=np.int64)
    total = int(partition_sizes.sum())
    per_shard = max(1, -(-total // (shards * rows_per_cell)))
    in_shard = [total // shards + (s < total % shards) for s in range(shards)]
    cell_sizes = np.array([n // per_shard + (c < n % per_shard) for n in in_shard for c in range(per_shard)], np.int64)
    starts = np.concatenate([np.concatenate(([0], np.cumsum(c)[:-1])) for c in cell_sizes.reshape(shards, per_shard)])
    matrix = df.sparkSession.sparkContext.broadcast(CommunicationMatrix(partition_sizes, cell_sizes, seed))
    cell_starts = df.sparkSession.sparkContext.broadcast(starts)

    @F.pandas_udf("int")
    def dealt(places: pd.Series) -> pd.Series:
        places = places.to_numpy()
        partitions, positions = places >> _POSITION_BITS, places & ((1 << _POSITION_BITS) - 1)
        out = np.zeros(len(places), np.int32)
        for partition in np.unique(partitions):
            cells, rows = matrix.value.cells(int(partition)), partitions == partition
            if positions[rows].max() >= len(cells):
                raise RuntimeError("the input's partitions changed between two reads; store it first")
            out[rows] = cells[positions[rows]]
        return pd.Series(out)

    @F.pandas_udf("long")
    def start_of(cells: pd.Series) -> pd.Series:
        return pd.Series(cell_starts.value[cells.to_numpy()])

    moved = df.withColumn(place, F.monotonically_increasing_id()).withColumn(cell, dealt(place))
    order = Window.partitionBy(cell).orderBy(F.xxhash64(F.lit(seed), place), place)
    return (
        moved.withColumn(lot, F.row_number().over(order) - 1)
        .withColumn("shard", F.floor(F.col(cell) / per_shard).cast("int"))
        .withColumn("slot", F.col(lot) + start_of(cell))
        .drop(place, cell, lot)
    )
