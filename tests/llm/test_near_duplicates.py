"""Groups of near duplicates: which row stays, whatever the size of blocks and groups."""

import random

import pytest

from eventlake.llm import ngram_join, staging


def test_different_texts_under_one_id_and_null_ids(documents):
    words = " ".join(f"w{i}" for i in range(40))
    rows = [(1, "one text of its own here"), (1, "and quite another text there"), (2, words), (None, words + " more"),
            (None, "alone without id in here"), (3, None), (4, ""), (4, ""), (5, words), (2, words)]
    got = sorted(((r["doc_id"] or 0, r["text"] or "") for r in ngram_join.keep_one_of_each(documents(rows)).collect()))
    assert got == sorted([(1, rows[0][1]), (1, rows[1][1]), (2, words), (0, rows[4][1]), (3, ""), (4, ""), (4, "")])


@pytest.mark.parametrize("block,hot", [(300, 2), (4_000_000, 1000)])
def test_one_large_group_gives_the_same_result_in_small_and_large_blocks(documents, monkeypatch, block, hot):
    monkeypatch.setattr(ngram_join, "BLOCK_POINTS", block)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(staging, "HOT_GROUPS", hot)
    rng = random.Random(1)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(w if rng.random() > 0.01 else f"x{rng.random()}" for w in base)) for i in range(150)]
    rows += [(1000 + i, rows[3][1]) for i in range(100)] + [(2000, "nothing like the others at all"), (2001, None)]
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(documents(rows), 2, 80).collect()}
    assert got == {i: i if i >= 2000 else 0 for i, _ in rows}
    assert {r["doc_id"] for r in ngram_join.keep_one_of_each(documents(rows), 2, 80).collect()} == {0, 2000, 2001}


def test_empty_table_and_clashing_columns(documents):
    df = documents([(1, "a b c d e f"), (2, "a b c d e f")]).withColumnRenamed("lang", "component").withColumnRenamed("source", "_copies")
    kept = ngram_join.keep_one_of_each(df)
    assert kept.columns == df.columns and [r["doc_id"] for r in kept.collect()] == [1]
    assert ngram_join.keep_one_of_each(df.limit(0)).count() == 0
    assert ngram_join.near_duplicates(df.limit(0)).count() == 0


def test_few_rows_without_a_wanted_key_reach_a_join(documents):
    rows = documents([(i, f"text {i}") for i in range(3000)]).select("doc_id", ngram_join._row_key())
    wanted = rows.where("doc_id % 10 = 0").select("row_key")
    left = {r["doc_id"] for r in ngram_join._without_most_others(rows, wanted).collect()}
    assert left >= set(range(0, 3000, 10)) and len(left) < 310
    assert ngram_join._without_most_others(rows, wanted.limit(0)).count() == 0
