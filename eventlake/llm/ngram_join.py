"""Exact Jaccard join on word shingles with a count-vector R-tree.

Each document's shingles are hashed into groups; the counts per group are a
point.  Two sets can share at most the sum of the smaller counts, so boxes of
points in an R-tree rule out most pairs, and only surviving pairs are verified
on their whole sets.

Spark brings together only documents that can be similar: sets that reach the
threshold share a shingle among the first few of any common order.  With frequent
shingles last, passages that many documents share do not bring them together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.components import connected_components
from eventlake.llm.staging import free_name, join_groups, staged, temporary_tables

GROUPS, MOST_GROUPS = 64, 1 << 13
FANOUT = 16
ORDER_BUCKETS = 1 << 20
BLOCK_POINTS = 8192
BLOCK_SHINGLES = 4_000_000
FILTER_WORDS = 1 << 20
_STEP, _FINISH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; fewer words are one run, no words an empty set.

    Words are separated by space and tab to carriage return, with A-Z lower-cased.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * _STEP + hashed[i:len(hashed) - size + 1 + i]
    runs = (runs ^ (runs >> np.uint64(33))) * _FINISH
    return np.unique(runs ^ (runs >> np.uint64(29)))


def group_counts(tokens: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    return np.bincount((tokens % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.int32)


def groups_for(length: int) -> int:
    """How many groups tell sets of this size apart: about sixteen shingles each, and a power of two."""
    groups = GROUPS
    while groups < min(MOST_GROUPS, length // 16):
        groups *= 2
    return groups


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """Counts in fewer groups: a token's group among ``groups`` follows from its group among any multiple of them."""
    return counts.reshape(-1, groups).sum(0)


class CountTree:
    """R-tree over count vectors, packed bottom-up from points in order of size."""

    def __init__(self, counts: np.ndarray, percent: int):
        self.percent, self.step = percent, max(1, 128 * GROUPS // counts.shape[1])  # bounds what is compared at once
        sizes = counts.sum(1)
        self.order = np.lexsort((counts[:, 1], counts[:, 0], sizes))
        # Per level: the largest count of each group, and the smallest and largest size below.
        self.levels = [(counts[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > 1 and len(counts) > 2 * FANOUT:
            most, least_size, most_size = self.levels[-1]
            starts = np.arange(0, len(most), FANOUT)
            self.levels.append((np.maximum.reduceat(most, starts), np.minimum.reduceat(least_size, starts),
                                np.maximum.reduceat(most_size, starts)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any points below ``a`` and ``b`` can reach the threshold p: overlap >= p / (1 + p) * (size + size)."""
        most, low, high = self.levels[level]
        p = self.percent
        fits = (100 * high[a] >= p * low[b]) & (100 * high[b] >= p * low[a])
        shared = np.minimum(most[a], most[b]).sum(1)
        return fits & ((100 + p) * shared >= p * (low[a] + low[b]))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Arrays of pairs of points that the bound does not rule out."""
        if len(self.order) <= 2 * FANOUT:  # a leaf or two: test all pairs at once
            a, b = np.triu_indices(len(self.order), 1)
            keep = self._possible(0, a, b)
            yield self.order[a[keep]], self.order[b[keep]]
            return
        top, fan = len(self.levels) - 1, np.arange(FANOUT)
        pending = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while pending:
            level, a, b = pending.pop()
            if level == 0:
                yield self.order[a], self.order[b]
                continue
            for at in range(0, len(a), self.step):
                x = (a[at:at + self.step, None] * FANOUT + fan)[:, :, None] + 0 * fan
                y = (b[at:at + self.step, None] * FANOUT + fan)[:, None, :] + 0 * fan[:, None]
                count = len(self.levels[level - 1][0])
                below = (x < count) & (y < count) & ((x < y) if level == 1 else (x <= y))
                x, y = x[below], y[below]
                keep = self._possible(level - 1, x, y)
                if keep.any():
                    pending.append((level - 1, x[keep], y[keep]))


class Union:
    """Which members are already linked, directly or through others."""

    def __init__(self, members: int = 0):
        self.parent = list(range(members))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


def linked(sets: list[np.ndarray], percent: int, fresh: list[bool] | None = None) -> Union:
    """Link all sets whose Jaccard similarity reaches ``percent``; pairs already connected are not compared again.

    With ``fresh`` only pairs with a fresh set count.  The more shingles the sets
    have, the more groups they are counted in: about ten a group still tell sets apart.
    """
    union = Union(len(sets))
    groups = groups_for(min(map(len, sets)))
    fresh_sets = np.ones(len(sets), bool) if fresh is None else np.array(fresh)
    for a, b in CountTree(np.array([group_counts(s, groups) for s in sets]), percent).pairs():
        counts = fresh_sets[a] | fresh_sets[b]
        for i, j in zip(a[counts].tolist(), b[counts].tolist()):
            if union.root(i) != union.root(j):
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    union.join(i, j)
    return union


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Cut batches that are sorted by ``keys`` into the columns of one key after another, across batch borders."""
    open_: dict[str, np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        columns = {name: batch[name].to_numpy() for name in batch.columns}
        if open_:
            columns = {name: np.concatenate([open_[name], values]) for name, values in columns.items()}
        changes = np.zeros(len(columns[keys[0]]) - 1, bool)
        for key in keys:
            changes |= columns[key][1:] != columns[key][:-1]
        starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, stop in zip(starts, starts[1:]):
            yield {name: values[start:stop] for name, values in columns.items()}
        open_ = {name: values[starts[-1]:] for name, values in columns.items()}
    if open_:
        yield open_


def _in_blocks(rows: DataFrame, key: str, total: Column, capacity: int) -> DataFrame:
    """Bring rows of one ``key`` together, in blocks when their ``total`` exceeds ``capacity``.

    A larger key is dealt into chunks, and every two chunks meet in one block, so
    no task holds more than two chunks and no pair is missed.
    """
    chunks = F.ceil(total / capacity).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(1)), chunks).cast("int")
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    placed = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    return placed.drop("own", "other").repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def _shingle_order(documents: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all documents fall into each of ``ORDER_BUCKETS`` hash buckets."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(ORDER_BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, (shingles(text, size) % np.uint64(ORDER_BUCKETS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used.astype(np.int32), "n": counts[used]})

    sums = documents.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    order = np.zeros(ORDER_BUCKETS, np.uint32)
    order[sums["bucket"].to_numpy()] = np.minimum(sums["n"].to_numpy(), np.iinfo(np.uint32).max)
    return order


def _sketches(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: its row key, its set's size, identity and count vector, and the shingles it is found by.

    Those in much fuller buckets than the mean are kept apart as ``common``.
    """
    frequencies = _shingle_order(documents, size)
    often = frequencies.sum(dtype=np.int64) // ORDER_BUCKETS * 10 + 1000
    order = documents.sparkSession.sparkContext.broadcast(frequencies)

    @F.pandas_udf("n_shingles long, node binary, counts binary, fine binary, prefix array<long>, common array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            tokens = shingles(text, size)
            n = len(tokens)
            frequency = order.value[(tokens % np.uint64(ORDER_BUCKETS)).astype(np.int64)]
            first = np.lexsort((tokens, frequency))[:n + (-percent * n // 100) + 1] if n else np.empty(0, np.int64)
            common = frequency[first] > often
            rows.append((n, xxhash.xxh3_128_digest(tokens.tobytes()) if n else None, group_counts(tokens).tobytes(),
                         group_counts(tokens, groups_for(n)).astype(np.uint16).tobytes(), tokens[first[~common]].view(np.int64), tokens[first[common]].view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "node", "counts", "fine", "prefix", "common"])

    return staged(documents.select("doc_id", _row_key(), sketch("text").alias("s")).select(
        "doc_id", "row_key", "s.*"), "sketches")


def _row_key() -> Column:
    """A key of 128 bits for a row's id and text."""
    return F.struct(F.xxhash64("doc_id", "text").alias("x"), F.xxhash64(F.lit(1), "doc_id", "text").alias("y")).alias("row_key")


def _without_most_others(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Leave out most ``rows`` whose ``row_key`` is not among ``keys``, so that a join does not move them.

    Each key sets one bit in a table of fixed size, and a row stays when its key's bit is set.
    """
    word, bit = F.pmod("row_key.x", F.lit(FILTER_WORDS)), F.pmod("row_key.y", F.lit(64))
    found = keys.select(word.alias("word"), bit.alias("bit")).distinct().groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit AS int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_WORDS, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(table)
    held = F.pandas_udf(lambda words, bits: pd.Series((shared.value[words.to_numpy()] >> bits.to_numpy()) & 1 == 1), "boolean")
    return rows.where(held(word, bit))


def _shared_postings(sets: DataFrame) -> DataFrame:
    """``token``, ``id`` and ``members`` for leading shingles that several sets share.

    Shingles of one passage mostly lead to the same sets; one of them stands for
    all with equal members.
    """
    rare = sets.select("id", F.explode("prefix").alias("token")).withColumn(
        "members", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("members > 1")
    common = sets.select("id", F.explode("common").alias("token"))
    held = staged(common.groupBy("token").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "common")
    shared = staged(rare.unionByName(join_groups(common, held, "token", "members")), "postings")
    members = shared.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    return shared.join(members.groupBy("n", "x", "y").agg(F.min("token").alias("token")).select("token"), "token")


def _candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets which share a leading shingle and which the count bound allows."""
    met = _shared_postings(sets).join(sets.select("id", "counts"), "id")

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers: dict[int, int] = {}
        known = Union()
        for block in _runs(batches, ["token", "low", "high"]):
            names = block["id"].tolist()
            for name in names:
                if name not in numbers:
                    numbers[name] = len(known.parent)
                    known.parent.append(len(known.parent))
            ids = [numbers[name] for name in names]
            if len({known.root(i) for i in ids}) < 2:
                continue
            counts = np.frombuffer(b"".join(block["counts"]), np.int32).reshape(-1, GROUPS)
            links = []
            for a, b in CountTree(counts, percent).pairs():
                for i, j in zip(a.tolist(), b.tolist()):
                    if known.root(ids[i]) != known.root(ids[j]):
                        known.join(ids[i], ids[j])
                        links.append((names[i], names[j]))
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    blocks = _in_blocks(met, "token", F.col("members"), BLOCK_POINTS)
    return blocks.select("token", "low", "high", "id", "counts").mapInPandas(connect, "a long, b long")


def _banded(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The places where linked sets meet: ``id``, ``place``, ``total`` shingles there, and whether it is their ``own``.

    Similar sets have similar sizes.  A set belongs to the band of its size within
    its component, and meets the next larger band in that one's place.
    """
    grouped = connected_components(links).withColumnRenamed("node", "id").join(sets.select("id", "n_shingles"), "id")
    band = F.floor(F.log("n_shingles") / (1.001 * np.log(100 / min(percent, 99))))
    dealt = staged(grouped.select("id", "component", "n_shingles", F.explode(F.array(
        F.struct(band.alias("band"), F.lit(True).alias("fresh")), F.struct((band + 1).alias("band"), F.lit(False).alias("fresh"))
    )).alias("in")).select("id", "n_shingles", F.concat_ws(":", "component", "in.band").alias("place"), "in.fresh"), "dealt")
    totals = dealt.groupBy("place").agg(F.sum("n_shingles").alias("total"), F.count(F.lit(1)).alias("members"),
                                        F.max("fresh").alias("meets")).where("meets AND members > 1").drop("meets")
    return staged(join_groups(dealt, staged(totals, "totals"), "place", "members").drop("n_shingles", "members"), "banded")


def _links_in_blocks(placed: DataFrame, column: str, link: Callable[[list, list[bool]], Union],
                     read: Callable[[pa.Scalar], np.ndarray]) -> DataFrame:
    """Links ``a``, ``b`` that ``link`` finds among the sets that ``read`` makes of ``column`` in each block.

    Every value is read at once, so a task holds the sets of one block and no text but its batch's.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, names, members, fresh, links = None, [], [], [], ([], [])

        def close() -> None:
            union = link(members, fresh) if len(members) > 1 else Union(len(members))
            for i, name in enumerate(names):
                if union.root(i) != i:
                    links[0].append(name)
                    links[1].append(names[union.root(i)])

        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("place", "low", "high", "id", "fresh"))
            for *key, name, own, value in zip(*columns, batch[column]):
                if key != place:
                    close()
                    place, names, members, fresh = key, [], [], []
                names.append(name)
                fresh.append(own)
                members.append(read(value))
            yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in links], ["a", "b"])
            links = ([], [])
        close()
        yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in links], ["a", "b"])

    blocks = _in_blocks(placed, "place", F.col("total"), BLOCK_SHINGLES)
    return blocks.select("place", "low", "high", "id", "fresh", column).mapInArrow(run, "a long, b long")


def possibly_linked(counts: list[np.ndarray], percent: int, fresh: list[bool]) -> Union:
    """Connect all sets whose finest common counts allow the similarity."""
    union, groups, own = Union(len(counts)), min(map(len, counts)), np.array(fresh)
    for a, b in CountTree(np.array([folded(c, groups) for c in counts]), percent).pairs():
        for i, j in zip(a[own[a] | own[b]].tolist(), b[own[a] | own[b]].tolist()):
            union.join(i, j)
    return union


def _verified_links(documents: DataFrame, sets: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect exactly the candidate sets whose similarity reaches the threshold, through others or not.

    Fine count vectors, a fiftieth of the texts, rule out most candidates before any text moves.
    """
    possible = staged(_links_in_blocks(
        _banded(candidates, sets, percent).join(sets.select("id", "fine"), "id"), "fine",
        lambda counts, fresh: possibly_linked(counts, percent, fresh),
        lambda counts: np.frombuffer(counts.as_py(), np.uint16).astype(np.int32)), "possible_links")
    wanted = staged(_banded(possible, sets, percent).join(sets.select("id", "row_key"), "id"), "wanted")
    texts = _without_most_others(documents.select(_row_key(), "text"), wanted).join(wanted, "row_key").dropDuplicates(["row_key", "place"])
    return _links_in_blocks(texts, "text", lambda members, fresh: linked(members, percent, fresh),
                            lambda text: shingles(text.as_py(), size))


def _placed(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles`` and ``component``, null without words, of every row, staged."""
    with temporary_tables(documents.sparkSession):
        sketches = _sketches(documents, size, percent)
        sets = staged(sketches.where("n_shingles > 0").groupBy("node").agg(
            F.min(F.struct("row_key", "n_shingles", "counts", "fine", "prefix", "common")).alias("s"), F.count(F.lit(1)).alias("rows")).select(
                F.monotonically_increasing_id().alias("id"), "node", "rows", "s.*"), "sets")
        links = staged(_verified_links(documents, sets, _candidate_links(sets, percent), size, percent), "near_links")
        found = sets.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").select(
            "node", "rows", F.coalesce("component", "id").alias("component"))
        rows = sketches.select("doc_id", "row_key", "n_shingles", "node")
        return staged(join_groups(rows.where("node IS NOT NULL"), staged(found, "found"), "node", "rows").drop("node", "rows").unionByName(
            rows.where("node IS NULL").drop("node").withColumn("component", F.lit(None).cast("long"))), "placed", keep=True)


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Documents are linked when 100 * shared >= ``percent`` * united shingles of
    ``size`` words, over whole texts; ``component_id`` is the smallest id
    reachable by links.  Documents without words are linked with nothing.  Equal
    sets are compared once, whatever the number of copies.
    """
    placed = _placed(documents, size, percent)
    worded = placed.where("component IS NOT NULL")
    least = worded.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("rows"))
    return join_groups(worded, staged(least, "least"), "component", "rows").select(
        "doc_id", "n_shingles", "component_id").unionByName(
            placed.where("component IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near duplicates: that with the smallest id, before those without an id.

    Different texts under one id are different documents, and a repeated row is a
    copy.  Documents without words are no copies of each other; all stay.
    """
    placed = _placed(documents, size, percent)
    keys = placed.groupBy("component", "doc_id", "row_key").agg(F.count(F.lit(1)).alias("copies"))
    first = keys.where("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "copies")).alias("first"))
    kept = staged(first.select("first.row_key", "first.copies").unionByName(
        keys.where("component IS NULL").select("row_key", F.lit(1).cast("long").alias("copies"))), "kept")
    key, copies = free_name(documents, "_row_key"), free_name(documents, "_copies")
    keyed = documents.withColumn(key, _row_key()).join(kept.toDF(key, copies), key)
    once, repeated = keyed.where(F.col(copies) == 1), keyed.where(F.col(copies) > 1).dropDuplicates([key])
    return once.unionByName(repeated).select(*documents.columns)
