"""Draw the documents that look most like a target collection, by importance resampling.

Runs of words are hashed into buckets.  A bucket that is fuller in the target
texts than in the documents has a positive gain; a document weighs the mean gain
of its runs.  Random noise on the weights (the Gumbel trick) turns taking the
highest scores into a weighted draw without replacement.

Texts are cut, numbered and summed by Arrow kernels, one batch at a time.  Of the
whole corpus only the bucket counts reach the driver: ``buckets`` numbers,
whatever its size.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.ordering import with_positions
from eventlake.llm.staging import staged

# ASCII characters that are no letters or digits separate words.
SEPARATOR = r"[\x00-/:-@\[-`{-\x7f]+"
BATCH_BYTES = 8 << 20


def word_runs(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of 1 to ``longest`` words: the CRC-32 of each and the row it is from, in order of rows; words per row.

    A-Z are lower-cased; the words of a run are joined by one space.  Null texts have no words.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATOR)
    rows, words = pc.list_parent_indices(lists), pc.list_flatten(lists)
    filled = pc.not_equal(words, "")
    rows, coded = rows.filter(filled).to_numpy(), words.filter(filled).dictionary_encode()
    index = coded.indices.to_numpy().astype(np.int64)
    vocabulary = [word.encode() for word in coded.dictionary.to_pylist()]
    sums = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
    found, places, runs = [sums[index]], [rows], index
    for length in range(2, longest + 1):
        whole = rows[length - 1:] == rows[:max(0, len(rows) - length + 1)]
        pairs = runs[:len(whole)] * len(vocabulary) + index[length - 1:]
        distinct = pa.array(pairs).dictionary_encode()
        runs = distinct.indices.to_numpy().astype(np.int64)
        sums = np.fromiter((zlib.crc32(b" " + vocabulary[pair % len(vocabulary)], int(sums[pair // len(vocabulary)]))
                            for pair in distinct.dictionary.to_pylist()), np.int64, len(distinct.dictionary))
        found.append(sums[runs][whole])
        places.append(rows[length - 1:][whole])
    order = np.argsort(np.concatenate(places), kind="stable") if longest > 1 else slice(None)
    return np.concatenate(found)[order], np.concatenate(places)[order], np.bincount(rows, minlength=len(texts))


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about ``BATCH_BYTES``; a longer text is alone in its slice."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BATCH_BYTES, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many word runs of the whole column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                counts += np.bincount(word_runs(part, longest)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    sums = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def weigh_documents(documents: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000,
                    seed: int = 0) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` to every document.

    ``target`` holds the column ``text``.  Documents without words weigh 0; rows
    with equal id and text score alike; a null id counts as empty text.  Columns
    that have these names already are replaced.
    """
    gains = bucket_gains(bucket_counts(documents, buckets, longest), bucket_counts(target, buckets, longest))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[], [], []]
        for part in _slices(texts):
            hashes, rows, words = word_runs(part, longest)
            features = np.bincount(rows, minlength=len(part))
            filled = np.flatnonzero(features)
            weights = np.zeros(len(part), np.int64)
            if len(filled):
                starts = np.concatenate([[0], np.cumsum(features[filled])[:-1]])
                weights[filled] = np.add.reduceat(gains.take(hashes % buckets), starts) // features[filled]
            for column, values in zip(columns, (words, features, weights)):
                column.append(values)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(c) if c else np.empty(0), pa.int64()) for c in columns],
            ["n_words", "n_features", "weight"])

    weighed = documents.withColumn("weight", weigh(F.col("text").cast("string")))
    return weighed.withColumns({
        "n_words": F.col("weight.n_words"), "n_features": F.col("weight.n_features"), "weight": F.col("weight.weight"),
        "score": F.col("weight.weight") + _noise(F.col("doc_id"), seed)})


def draw(weighed: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """Add ``rank``: 1, 2, ... by falling score for the drawn ``percent`` of documents with enough words, else null.

    Ties go to the smaller id, null ids last.  Sorts all given columns, so select the narrow ones first.
    """
    weighed = staged(weighed.drop("rank"), "weighed")
    able = weighed.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ranked = with_positions(able, [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        weighed.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 0) -> DataFrame:
    """The drawn documents with their own columns only.

    Texts are not sorted or moved: every document is held against the last
    drawn score and id.  Repeated rows of that last document all stay.
    """
    whole = documents.select("doc_id", "text", F.struct("*").alias("document"))
    weighed = weigh_documents(whole, target, longest, buckets, seed)
    ranks = draw(weighed.select("doc_id", "n_words", "score"), percent, least_words)
    last = ranks.where("rank IS NOT NULL").orderBy(F.desc("rank")).select("score", "doc_id").first()
    if last is None:
        return documents.limit(0)
    place = F.struct(-F.col("score"), F.col("doc_id").isNull(), F.col("doc_id"))
    end = F.struct(F.lit(-last["score"]).cast("long"), F.lit(last["doc_id"] is None),
                   F.lit(last["doc_id"]).cast(documents.schema["doc_id"].dataType))
    return weighed.where((F.col("n_words") >= least_words) & (place <= end)).select("document.*")
