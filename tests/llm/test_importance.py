"""Importance resampling against a plain re-computation, on odd rows too."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm import importance


def runs(text, longest):
    words = re.findall(r"[^\x00-/:-`{-\x7f]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_ranks_and_drawn_rows_equal_a_plain_computation(spark, documents, longest):
    rng = random.Random(longest)
    texts = [" ".join(rng.choice(["a", "B,", "Éa", "c-d", "x9", "ß"]) for _ in range(rng.randrange(30))) for _ in range(120)]
    texts += [None, "", "...", "a " * 20_000, texts[0], texts[0]]
    target = ["a x9 a c", None, "ß B a"]
    rows = [(i, text) for i, text in enumerate(texts)]
    hashed = [[zlib.crc32(r.encode()) % 50 for r in runs(t, longest)] for t in texts]
    corpus, wanted = Counter(sum(hashed, [])), Counter(zlib.crc32(r.encode()) % 50 for t in target for r in runs(t, longest))
    all_corpus, all_wanted = sum(corpus.values()) + 50, sum(wanted.values()) + 50
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in range(50)]
    expected = {}
    for i, buckets in enumerate(hashed):
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
    able = sorted((i for i in expected if len(runs(texts[i], 1)) >= 5), key=lambda i: (-expected[i][2], i))
    drawn = able[:len(able) * 20 // 100]
    for rank, i in enumerate(drawn, 1):
        expected[i][3] = rank

    df = documents(rows).withColumnRenamed("lang", "score")  # a column with a clashing name
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    weighed = importance.weigh_documents(df, goal, longest, 50, seed=7).drop("text")
    got = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in importance.draw(weighed, 20, 5).collect()}
    assert got == expected
    kept = importance.resample(df, goal, 20, 5, longest, 50, seed=7)
    assert kept.columns == df.columns and {r["doc_id"] for r in kept.collect()} == set(drawn)
    assert {r["score"] for r in kept.collect()} == {"en"}


def test_empty_tables_and_null_ids(spark, documents):
    goal = spark.createDataFrame([("a b",)], "text string")
    assert importance.resample(documents([]), goal).count() == 0
    kept = importance.resample(documents([(None, "a " * 30), (None, "a " * 30)]), goal.limit(0), percent=100)
    assert kept.count() == 2


def test_long_texts_are_cut_apart_but_never_cut(monkeypatch):
    monkeypatch.setattr(importance, "BATCH_BYTES", 10)
    texts = pa.array(["a b", "c " * 50, None, "d"])
    parts = [part.to_pylist() for part in importance._slices(texts)]
    assert sum(parts, []) == texts.to_pylist() and ["c " * 50] in [[t for t in p if t and len(t) > 10] for p in parts]
    hashes, rows, words = importance.word_runs(texts, 2)
    assert np.bincount(rows).tolist() == [3, 99, 0, 1] and words.tolist() == [2, 50, 0, 1] and len(hashes) == 103
