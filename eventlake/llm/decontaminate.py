"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of all test items form one automaton.  Training documents
stream through it word by word; the longest matching length at each word tells
which runs of words also stand in an item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.staging import free_name

WINDOW = 10
MAX_ITEM_WORDS = 5_000_000
# Word characters are 0-9, a-z (after lower-casing A-Z) and everything beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPACED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text; null has none."""
    return text.encode("utf-8", "surrogatepass").lower().translate(_SPACED).split() if text else []


class ItemAutomaton:
    """Suffix automaton of all items' word sequences, with the items behind each window.

    A window is ``window`` consecutive words of one item, or a whole shorter item.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = []
        for name, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            if ids:
                sequences.append((name, ids))
                last = 0
                for word in ids:
                    last = self._extend(last, word)
        self.shortest = min((min(len(ids), window) for _, ids in sequences), default=window)
        self.items_at: dict[int, dict[int, set[str]]] = {}
        for name, ids in sequences:
            size = min(window, len(ids))
            for end, state, matched in self.stream(ids):
                if matched >= size and end + 1 >= size:
                    self.items_at.setdefault(self._holder(state, size), {}).setdefault(size, set()).add(name)
        # The nearest state on the way to the root, itself included, at which windows end.
        self.ends = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.ends[state] = state if state in self.items_at else self.ends[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._clone(last, word, known)
        state = self._state({}, 0, self.length[last] + 1)
        place = last
        while place != -1 and word not in self.next[place]:
            self.next[place][word] = state
            place = self.link[place]
        if place != -1:
            known = self.next[place][word]
            self.link[state] = known if self.length[known] == self.length[place] + 1 else self._clone(place, word, known)
        return state

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _clone(self, place: int, word: int, known: int) -> int:
        """Split off the part of ``known`` that is reached from ``place`` by ``word``."""
        copy = self._state(dict(self.next[known]), self.link[known], self.length[place] + 1)
        self.link[known] = copy
        while place != -1 and self.next[place].get(word) == known:
            self.next[place][word] = copy
            place = self.link[place]
        return copy

    def _holder(self, state: int, size: int) -> int:
        """The state that stands for the last ``size`` matched words."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def stream(self, ids: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word its position, the state and the longest matching length that ends there."""
        state = matched = 0
        for at, word in enumerate(ids):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            yield at, state, matched

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside an occurrence of a window, and the items whose windows occur."""
        hit, found = np.zeros(len(words) + 1, np.int32), set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, len(words))
        # Only runs of item words as long as the shortest window can hold one.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        for start, stop in edges.reshape(-1, 2):
            if stop - start < self.shortest:
                continue
            for at, state, matched in self.stream(ids[start:stop].tolist()):
                place, longest = self.ends[state], 0
                while place > 0:
                    for size, names in self.items_at[place].items():
                        if size <= matched:
                            found |= names
                            longest = max(longest, size)
                    place = self.ends[self.link[place]]
                if longest:
                    hit[start + at + 1 - longest] += 1
                    hit[start + at + 1] -= 1
        return np.cumsum(hit[:-1]) > 0, found


def item_automaton(items: DataFrame, item_id: str = "item_id", text: str = "text",
                   window: int = WINDOW) -> ItemAutomaton:
    """Build the automaton of a test suite, after checking that it is small enough to broadcast.

    Items without words are ignored; a null id counts as ``null``; rows that
    share an id are one item.
    """
    size = items.agg(F.sum(F.length(text))).first()[0] or 0
    if size > 8 * MAX_ITEM_WORDS:
        raise ValueError(f"{size} characters of test items; pass a larger suite in parts of {8 * MAX_ITEM_WORDS}")
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")), text).collect()
    return ItemAutomaton([(name, words_of(body)) for name, body in sorted(rows, key=lambda r: (r[0], r[1] or ""))], window)


def contamination(documents: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add what each whole text shares with the items, in columns that replace any of the same name.

    ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``hit_items``
    (ids, sorted as strings) and ``clean_text`` (the text without the hit words'
    spans; null when nothing was hit).  Null and empty texts have no words.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(item_automaton(items, window=window))

    @F.pandas_udf("n_words long, n_hit long, hit_items array<string>, clean_text string")
    def judged(texts):
        import pandas as pd

        rows = []
        for body in texts:
            words = words_of(body)
            hit, found = shared.value.hits(words)
            n_hit = int(hit.sum())
            rows.append((len(words), n_hit, sorted(found), _without(body, hit) if n_hit else None))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "hit_items", "clean_text"])

    found = free_name(documents, "_found")
    names = ("n_words", "n_hit", "hit_items", "clean_text")
    return documents.withColumn(found, judged(F.col(text))).withColumns(
        {name: F.col(f"{found}.{name}") for name in names}).drop(found)


def _without(text: str, hit: np.ndarray) -> str:
    """The text with each run of hit words, from its first to its last character, cut out."""
    kept, at, open_from = [], 0, None
    for word, inside in zip(_WORD.finditer(text), hit):
        if inside and open_from is None:
            open_from = word.start()
            kept.append(text[at:open_from])
        elif not inside and open_from is not None:
            open_from, at = None, word.start()
    if open_from is None:
        kept.append(text[at:])
    return "".join(kept)


def remove_contamination(documents: DataFrame, items: DataFrame, max_coverage: float = 0.0,
                         text: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut matching spans out of the texts and drop documents with a larger hit share than ``max_coverage``.

    With the default of 0 every document that holds a window is dropped.  Other
    documents, those with null texts too, come back unchanged.
    """
    columns = documents.columns
    judged = contamination(documents.select(text, F.struct(*documents.columns).alias("_row")), items, text, window)
    keep = judged.where(F.col("n_hit") <= F.lit(max_coverage) * F.col("n_words"))
    return keep.select(*[
        F.coalesce("clean_text", F.col(f"_row.{c}")).alias(c) if c == text else F.col("_row")[c].alias(c) for c in columns])
