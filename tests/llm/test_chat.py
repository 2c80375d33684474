"""Packed conversations: exact round trips, shared turns once, positions and attention as in each conversation alone."""

import random

import pytest
from pyspark.sql import functions as F

from eventlake.llm import chat

COLUMNS = "conv_id long, turn long, role string, text string, start string"


def test_escaping_is_exact_and_leaves_no_control_string():
    template, rng = chat.Template(), random.Random(1)
    parts = ["<", "|", "turn", "|>", "\\", "[INST]", "[/INST]", "</s>", "a", "[", "<|end|>"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        escaped = template.escape(text)
        assert template.restore(escaped) == text
        assert not any(c in escaped for c in (template.turn, template.text, template.end, *template.guarded))
    with pytest.raises(ValueError):
        chat.Template(end="<a<")


def made_up(rng, conversations):
    """Made-up chats, many with the same beginning."""
    rows = []
    for i in range(conversations):
        for turn in range(rng.randrange(1, 6)):
            said = rng.choice(["hi", "<|end|> no", "é𝄞"]) if turn < 3 else f"own {i}"
            rows.append((i, turn, ("user", "assistant")[turn % 2], said, "clash"))
    return rows


def expected(rows):
    said = {}
    for conv_id, turn, role, text, _ in rows:
        said.setdefault(conv_id, []).append((turn if turn is not None else -1, role or "", text or ""))
    return {i: [(role, text) for _, role, text in sorted(turns)] for i, turns in said.items()}


@pytest.mark.parametrize("limit", [60, 100_000])
def test_round_trip_and_tree_laws(spark, limit):
    rows = made_up(random.Random(limit), 150)
    rows += [(500, None, None, None, ""), (500, 0, "assistant", "", ""), (500, 0, "assistant", "", ""), (501, 0, "user", "long " * 30_000, "")]
    packed = chat.format_conversations(spark.createDataFrame(rows, COLUMNS), limit=limit).cache()
    wanted = expected(rows)
    for df, in_order in ((packed, True), (packed.orderBy(F.rand(1)), False)):
        got = {r["conv_id"]: r for r in chat.read_back(df, in_order=in_order).collect()}
        assert {i: [tuple(t) for t in r["turns"]] for i, r in got.items()} == wanted
        assert all(r["trained"] == [t for role, t in wanted[i] if role == "assistant" and t] for i, r in got.items())
    template = chat.Template()
    sequences = {}
    for row in packed.collect():
        sequences.setdefault(row["sequence"], []).append(row)
    for members in sequences.values():
        members.sort(key=lambda r: r["start"])
        size, seen = 0, set()
        for row in members:
            assert row["start"] == size
            size += len(row["text"])
            # What the conversation sees of the others, then its own text, is the conversation alone.
            assert sum(part["end"] - part["start"] for part in row["attends"]) == row["position"]
            alone = "".join("".join(template.pieces(turn)) for turn in wanted[row["conv_id"]])
            assert row["position"] + len(row["text"]) == len(alone) and alone.endswith(row["text"])
            path = tuple(wanted[row["conv_id"]])
            new = {path[:n] for n in range(1, len(path) + 1)} - seen
            assert sum(len("".join(template.pieces(p[-1]))) for p in new) == len(row["text"])  # shared turns stand once
            seen |= new
        assert size <= limit or len([r for r in members if r["text"]]) == 1


def test_rows_without_conversation_and_empty_tables(spark):
    df = spark.createDataFrame([(None, 0, "user", "a", ""), (None, 1, "user", "b", "")], COLUMNS)
    assert [len(r["turns"]) for r in chat.read_back(chat.format_conversations(df)).collect()] == [1, 1]
    assert chat.read_back(chat.format_conversations(df.limit(0))).count() == 0
