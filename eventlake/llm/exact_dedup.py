"""Exact deduplication of incoming documents against immutable snapshots.

A snapshot keeps one row per distinct text and, per bucket of digests, a static
binary-fuse filter.  Incoming digests are first grouped among themselves, then
screened; only those that pass a filter are looked up in the exact buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.staging import ascii_lower, staged

KEYS_PER_FILTER = 8192
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))  # 64-bit finaliser multipliers


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed)
    for factor in _MIX:
        h = (h ^ (h >> np.uint64(33))) * factor
    return h ^ (h >> np.uint64(33))


class BinaryFuseFilter:
    """A static filter of nine to ten bits a key; no key it was built on is ever missed."""

    def __init__(self, seed: int, segment: int, prints: np.ndarray):
        self.seed, self.segment, self.prints = seed, segment, prints

    @classmethod
    def build(cls, keys: np.ndarray) -> BinaryFuseFilter:
        """Peel slots that hold a single key, then fill them in reverse; a new seed whenever peeling gets stuck."""
        keys = np.unique(keys.astype(np.uint64))
        n = max(2, len(keys))
        segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
        room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        size = (max(1, int(np.ceil(room / segment)) - 2) + 2) * segment
        for seed in range(1, 1000):
            filter_ = cls(seed, segment, np.zeros(size, np.uint8))
            rounds = filter_._peel(keys)
            if rounds is not None:
                slots, prints = filter_._places(keys)
                for members, own in reversed(rounds):
                    others = np.bitwise_xor.reduce(filter_.prints[slots[members]], axis=1)
                    filter_.prints[own] = others ^ prints[members]
                return filter_
        raise RuntimeError(f"no seed lets {len(keys)} keys be peeled")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three slots in neighbouring segments, and the fingerprint."""
        h = _mixed(keys, self.seed)
        starts = np.uint64(len(self.prints) // self.segment - 2)
        first = ((h >> np.uint64(32)) * starts >> np.uint64(32)) * np.uint64(self.segment)
        mask = np.uint64(self.segment - 1)
        within = [(h >> np.uint64(shift)) & mask for shift in (0, 16, 40)]
        slots = np.stack([first + np.uint64(i * self.segment) + w for i, w in enumerate(within)], 1)
        return slots.astype(np.int64), (_mixed(h, 7) & np.uint64(255)).astype(np.uint8)

    def _peel(self, keys: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]] | None:
        slots, _ = self._places(keys)
        count = np.bincount(slots.ravel(), minlength=len(self.prints))
        holder = np.zeros(len(self.prints), np.int64)
        np.bitwise_xor.at(holder, slots.ravel(), np.repeat(np.arange(len(keys)), 3))
        rounds, left, single = [], len(keys), np.flatnonzero(count == 1)
        while len(single):
            members, at = np.unique(holder[single], return_index=True)
            rounds.append((members, single[at]))
            left -= len(members)
            touched = slots[members].ravel()
            np.subtract.at(count, touched, 1)
            np.bitwise_xor.at(holder, touched, np.repeat(members, 3))
            touched = np.unique(touched)
            single = touched[count[touched] == 1]
        return rounds if left == 0 else None

    def __contains__(self, key: int) -> bool:
        return bool(self.may_hold(np.array([key], np.uint64))[0])

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every key the filter was built on, and for about one in 256 others."""
        slots, prints = self._places(keys.astype(np.uint64))
        return np.bitwise_xor.reduce(self.prints[slots], axis=1) == prints


def digests(documents: DataFrame) -> DataFrame:
    """One stored row per document: ``doc_id``, a row number, and the digest and byte length of its text.

    Texts count as equal when they are the same after lower-casing A-Z; null counts as empty.
    """
    text = ascii_lower(F.coalesce(F.col("text"), F.lit(""))).cast("binary")
    return staged(documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("bytes")), "digests")


def text_groups(rows: DataFrame) -> DataFrame:
    """One row per distinct text: how many rows have it, and the row with the largest id (of equal ids, the last)."""
    return rows.groupBy("digest", "bytes").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.struct("doc_id", "row")).alias("keep"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
    return groups.withColumn("key", key).withColumn("bucket", (F.xxhash64("key") % buckets + buckets) % buckets)


def screen(incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add ``stored`` to groups of incoming texts: false when a snapshot's filter rules the text out.

    Both sides hold one row per distinct text, so buckets of digests are even
    whatever the number of copies, and each filter covers a bounded bucket.
    """
    buckets = snapshot.count() // KEYS_PER_FILTER + 1

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        f = BinaryFuseFilter.build(pdf["key"].to_numpy(np.uint64))
        return pd.DataFrame([(pdf["bucket"].iloc[0], f.seed, f.segment, f.prints.tobytes())],
                            columns=["bucket", "seed", "segment", "prints"])

    filters = staged(_bucketed(snapshot, buckets).select("bucket", "key").groupBy("bucket").applyInPandas(
        build, "bucket long, seed int, segment int, prints binary"), "filters")

    def test(batch: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        passed = np.zeros(len(batch), bool)
        for row in stored.itertuples():
            f = BinaryFuseFilter(row.seed, row.segment, np.frombuffer(row.prints, np.uint8))
            passed |= f.may_hold(batch["key"].to_numpy(np.uint64))
        return batch[["digest"]].assign(stored=passed)

    judged = _bucketed(incoming, buckets).select("bucket", "key", "digest").groupBy("bucket").cogroup(
        filters.groupBy("bucket")).applyInPandas(test, "digest binary, stored boolean")
    return incoming.join(judged, "digest")


def merge_groups(incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Groups over the snapshot and the incoming texts together, one row per distinct text.

    Digest and byte length must both agree with the exact bucket's for a screened
    text to join a stored one.
    """
    screened = staged(screen(incoming, snapshot), "screened")
    known = screened.where("stored").select(
        "digest", "bytes", F.col("copies").alias("new_copies"), F.col("keep").alias("new_keep"))
    old = snapshot.join(known, ["digest", "bytes"], "full_outer").select(
        "digest", "bytes",
        (F.coalesce("copies", F.lit(0)) + F.coalesce("new_copies", F.lit(0))).alias("copies"),
        F.greatest("keep", "new_keep").alias("keep"))
    return old.unionByName(screened.where(~F.col("stored")).select("digest", "bytes", "copies", "keep"))


def dedupe_exact(documents: DataFrame) -> DataFrame:
    """For every document, the id of the equal text that stays, the group's size, and whether it is that one.

    Documents up to the middle of the id range are the stored snapshot, later
    ones and those without an id the incoming batch.  Exactly one row of each
    group has ``kept``.
    """
    rows = digests(documents)
    middle = rows.agg(((F.min("doc_id") + F.max("doc_id")) / 2).alias("middle")).first()["middle"]
    is_stored = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    snapshot = staged(text_groups(rows.where(is_stored)), "snapshot")
    groups = merge_groups(text_groups(rows.where(~is_stored)), snapshot)
    return rows.join(groups, ["digest", "bytes"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
