"""Format conversations for training, packed as prefix trees.

Conversations that share initial turns are merged: in a packed sequence the
tokens of shared turns stand once, followed depth-first by what each
conversation adds.  Every row carries the position ids its tokens have within
their own conversation and the intervals of earlier tokens they may attend to,
so training on the tree equals training on each conversation alone.

A sequence holds up to ``limit`` tokens, as a training step does.  However many
conversations start alike, no task ever holds more than one sequence; the shared
turns are repeated only where a sequence is full.  A conversation is never cut:
a longer one has a sequence to itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
_INTERVALS = "array<struct<start:int,end:int>>"
PACKED = {"sequence": "long", "conv_id": "string", "turns": "array<struct<role:string,start:int,end:int>>", "start": "int",
          "position": "int", "text": "string", "tokens": "array<int>", "attends": _INTERVALS, "loss": _INTERVALS}


@dataclass(frozen=True)
class Template:
    """Control strings around turns, and how the same strings inside texts are told apart.

    A turn is ``turn`` role ``text`` text ``end``.  Inside roles and texts every control string, also those
    ``guarded`` for other templates, gets a backslash after its first character; one that already has backslashes
    there gets one more, so taking one away restores the text.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    guarded: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    _plain: re.Pattern = field(init=False, repr=False, compare=False)
    _escaped: re.Pattern = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        control = sorted({self.turn, self.text, self.end, *self.guarded})
        first = {c[0] for c in control}
        if any(len(c) < 2 or "\\" in c or first & set(c[1:]) for c in control):
            raise ValueError("control strings need two characters, no backslash, and may not hold another one's first character")
        rest = {c: "|".join(re.escape(other[1:]) for other in control if other[0] == c) for c in sorted(first)}
        for name, form in (("_plain", r"{}(?=\\*(?:{}))"), ("_escaped", r"{}\\(?=\\*(?:{}))")):
            object.__setattr__(self, name, re.compile("|".join(form.format(re.escape(c), rest[c]) for c in rest)))

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda found: found[0] + "\\", text)

    def restore(self, text: str) -> str:
        return self._escaped.sub(lambda found: found[0][0], text)

    def pieces(self, turn: Turn) -> tuple[str, str, str]:
        """What stands before the text, the text, and what ends the turn."""
        role, text = turn
        return f"{self.turn}{self.escape(role)}{self.text}", self.escape(text), self.end

    def read(self, formatted: str) -> Turn:
        """The role and text of one formatted turn."""
        role, _, text = formatted.removeprefix(self.turn).removesuffix(self.end).partition(self.text)
        return self.restore(role), self.restore(text)


@dataclass
class Node:
    """A turn on the path of the current conversation: where its tokens are, and the position after them."""

    turn: Turn
    start: int
    end: int
    position: int


def intervals(path: list[Node]) -> list[tuple[int, int]]:
    """The tokens of a path as few intervals; turns that follow each other directly are one."""
    merged: list[tuple[int, int]] = []
    for node in path:
        if merged and merged[-1][1] == node.start:
            merged[-1] = (merged[-1][0], node.end)
        else:
            merged.append((node.start, node.end))
    return merged


class Packer:
    """Builds one packed sequence after another from conversations in order of their turns."""

    def __init__(self, template: Template, limit: int, encode: Callable[[str], list[int]] | None):
        self.template, self.limit, self.encode = template, limit, encode
        self.path: list[Node] = []
        self.length, self.sequence = 0, (TaskContext.get().partitionId() << 33) - 1

    def _shared(self, turns: list[Turn]) -> int:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared].turn == turns[shared]:
            shared += 1
        return shared

    def _cut(self, piece: str) -> tuple[int, list[int]]:
        if self.encode is None:
            return len(piece), []
        tokens = self.encode(piece)
        return len(tokens), tokens

    def add(self, conv_id: str | None, turns: list[Turn]) -> tuple:
        """The row of the next conversation: the tokens that no earlier one in the sequence has, and how to read them."""
        shared = self._shared(turns)
        cut = [[(piece, *self._cut(piece)) for piece in self.template.pieces(turn)] for turn in turns[shared:]]
        if self.length and self.length + sum(n for parts in cut for _, n, _ in parts) > self.limit:
            self.path, self.length = [], 0
            return self.add(conv_id, turns)
        if not self.length:
            self.sequence += 1
        self.path = self.path[:shared]
        attends, start = intervals(self.path), self.length
        position, loss = self.path[-1].position if self.path else 0, []
        for turn, parts in zip(turns[shared:], cut):
            (_, head, _), (_, body, _), (_, tail, _) = parts
            if turn[0] in self.template.trained_roles and body:
                loss.append((self.length + head, self.length + head + body))
            size = head + body + tail
            self.path.append(Node(turn, self.length, self.length + size, (self.path[-1].position if self.path else 0) + size))
            self.length += size
        return (self.sequence, conv_id, [(node.turn[0], node.start, node.end) for node in self.path], start, position,
                "".join(piece for parts in cut for piece, _, _ in parts),
                [token for parts in cut for _, _, tokens in parts for token in tokens] if self.encode else None, attends, loss)


def format_conversations(conversations: DataFrame, template: Template = Template(), limit: int = 32_768,
                         tokenizer: str | None = None) -> DataFrame:
    """One row per conversation, those of a ``sequence`` together and in order of ``start``.

    ``text`` (and ``tokens``) is what the conversation adds to its sequence, from
    token ``start`` on; it is empty when another one says it all.  ``position`` is
    the position id of the first added token, the others follow.  Added tokens
    attend to the intervals ``attends`` and to earlier added ones; ``loss`` marks
    those to train on.  ``turns`` places every turn of the conversation.

    ``tokenizer`` is the text of a tokenizer's JSON file; without one, every code
    point is a token.

    Turns are ordered by ``turn`` (nulls first), then role and text; repeated rows
    are turns of their own.  Null roles and texts are empty.  Rows without
    ``conv_id`` belong to no known dialogue, so each is a conversation by itself.
    A conversation is one training example and has to fit a task's memory; a group
    of alike ones has not.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.select("conv_id", "turn", "role", "text")
    known = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    whole = known.unionByName(rows.where("conv_id IS NULL").select("conv_id", F.array(said).alias("turns")))
    # Hashes of the turns sort conversations with equal beginnings next to each other; the id splits groups of equal ones.
    path = F.array_join(F.transform("turns", lambda t: F.lpad(F.hex(F.xxhash64(t["role"], t["text"])), 16, "0")), "")
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = None
        if tokenizer is not None:
            from tokenizers import Tokenizer

            model = Tokenizer.from_str(tokenizer)
            encode = lambda piece: model.encode(piece, add_special_tokens=False).ids
        packer = Packer(template, limit, encode)
        for batch in batches:
            packed = [packer.add(conv_id, [(turn["role"], turn["text"]) for turn in turns])
                      for conv_id, turns in zip(batch["conv_id"], batch["turns"])]
            yield pd.DataFrame(packed, columns=list(PACKED))

    packed = ordered.select(F.col("conv_id").cast("string"), "turns").mapInPandas(
        pack, ", ".join(f"{name} {kind}" for name, kind in PACKED.items()))
    return packed.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))


def read_back(packed: DataFrame, template: Template = Template(), in_order: bool = False) -> DataFrame:
    """Every conversation as its packed sequence says it: for tokens that are code points.

    Returns ``conv_id``, ``turns`` (role and text), ``trained`` (the texts under
    the loss mask, in order) and ``formatted_chars``.  ``in_order`` says that the rows come
    straight from ``format_conversations``; stored ones are sorted first.
    """
    if not in_order:
        packed = packed.repartition("sequence").sortWithinPartitions("sequence", "start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, text, loss = None, "", []
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.sequence != sequence:
                    sequence, text, loss = row.sequence, "", []
                text += row.text
                loss += [(part["start"], part["end"]) for part in row.loss]
                turns, trained = [], []
                for turn in row.turns:
                    turns.append(template.read(text[turn["start"]:turn["end"]]))
                    for start, end in loss[bisect_left(loss, (turn["start"],)):bisect_left(loss, (turn["end"],))]:
                        trained.append(template.restore(text[start:end]))
                found.append((row.conv_id, turns, trained, sum(turn["end"] - turn["start"] for turn in row.turns)))
            yield pd.DataFrame(found, columns=["conv_id", "turns", "trained", "formatted_chars"])

    kind = packed.schema["conv_id"].dataType
    return packed.select("sequence", F.col("conv_id").cast("string"), "turns", "text", "loss").mapInPandas(
        read, "conv_id string, turns array<struct<role:string,text:string>>, trained array<string>, formatted_chars long"
    ).withColumn("conv_id", F.col("conv_id").cast(kind))
