"""The whole pipeline over a small stored corpus."""

import re

import corpus_pipeline


def _words(text):
    return [(m.start(), m.group().encode().lower()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _without_passages(docs, items):
    """Each document's text without ten-word passages of the items; those covered by more than a tenth are left out."""
    windows = set()
    for item in items:
        words = [w for _, w in _words(item["text"])]
        windows |= {tuple(words[i:i + 10]) for i in range(max(1, len(words) - 9)) if words}
    sizes = {len(w) for w in windows}
    for doc in docs:
        starts, words = zip(*_words(doc["text"])) if _words(doc["text"]) else ((), ())
        hit = {i + k for n in sizes for i in range(len(words) - n + 1) if words[i:i + n] in windows for k in range(n)}
        if 10 * len(hit) <= len(words):
            ends = [*starts, len(doc["text"] or "")]
            kept = "".join(doc["text"][a:b] for i, (a, b) in enumerate(zip(starts, ends[1:])) if i not in hit)
            yield doc["doc_id"], doc["text"] and doc["text"][:ends[0]] + kept


def test_pipeline_keeps_columns_and_shards_everything(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == [*docs.columns, "shard", "slot"]
    sizes = [r["count"] for r in result.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()
    expected = spark.createDataFrame([*_without_passages(docs.collect(), items)], "doc_id long, text string")
    assert result.join(expected, ["doc_id", "text"], "left_anti").count() == 0
