"""Toxicity scores: Levenshtein automata intersected with a trie of learned abusive terms.

Whole words match within one edit (a letter put in, left out, changed, or two
neighbours swapped); stems of compounding languages match as exact prefixes.
The window of words around a match tells abuse from quotation.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.labelled import labelled_sample

_WORD = re.compile(r"[^\W_]+")
_END = "$"
SHORTEST_FUZZY = 5
SHORTEST_STEM, LONGEST_STEM = 3, 12
CONTEXT_WORDS = 6
# The score from which a text counts as toxic, and how much worse a clean text above it is than a toxic one below.
DECISION, CLEAN_COST = 0.3, 4
QUOTED_WEIGHT, FUZZY_WEIGHT = 0.25, 0.8
_QUOTES = "\"“”„«»"
_QUOTED = re.compile(f"[{_QUOTES}][^{_QUOTES}\n]{{1,200}}[{_QUOTES}]")
# Words that report what somebody else said.
REPORTING = frozenset("said says say wrote writes called calls quote quoted quotes quoting word term insult "
                      "slur shouted reported comment".split())


class LexiconTrie:
    """Terms with their weights; whole words end in ``$``, anything else is a stem.

    ``innocent`` words are neither misspellings nor forms of a stem, however near to a term.
    """

    def __init__(self, terms: dict[str, float], innocent: frozenset[str] = frozenset()):
        self.innocent = innocent
        self.words = {t[:-1]: w for t, w in terms.items() if t.endswith(_END)}
        self.stems = {t: w for t, w in terms.items() if not t.endswith(_END)}
        self.stem_starts = tuple(self.stems)
        fuzzy = [w for w in self.words if len(w) >= SHORTEST_FUZZY]
        # One edit leaves the start or the end of a word as it was.
        self.starts = tuple({w[:len(w) // 2] for w in fuzzy})
        self.ends = tuple({w[len(w) // 2 + 1:] for w in fuzzy})
        self.longest = max(map(len, fuzzy), default=0) + 1
        self.root: dict = {}
        for word in fuzzy:
            node = self.root
            for letter in word:
                node = node.setdefault(letter, {})
            node[_END] = word

    def weight(self, word: str) -> float:
        """How surely this word is abusive: 0 for words near no term."""
        if word in self.words:
            return self.words[word]
        if word in self.innocent:
            return 0.0
        if self.stem_starts and word.startswith(self.stem_starts):
            return max(w for stem, w in self.stems.items() if word.startswith(stem))
        if SHORTEST_FUZZY - 1 <= len(word) <= self.longest and (word.startswith(self.starts) or word.endswith(self.ends)):
            return FUZZY_WEIGHT * max((self.words[t] for t in self.within_one_edit(word)), default=0.0)
        return 0.0

    def within_one_edit(self, word: str) -> list[str]:
        """Run the word's Levenshtein automaton down the trie.

        Its states are sets of places in ``word``, kept as bits: reached without
        an edit, with one edit, and half way through a swap.
        """
        at: dict[str, int] = {}
        for place, letter in enumerate(word):
            at[letter] = at.get(letter, 0) | 1 << place
        accept, found = 1 << len(word), []
        inside = (accept << 1) - 1
        pending = [(self.root, 1, 2, 0)]
        while pending:
            node, exact, edited, swapping = pending.pop()
            for letter, child in node.items():
                if letter == _END:
                    if (exact | edited) & accept:
                        found.append(child)
                    continue
                here = at.get(letter, 0)
                on = (exact & here) << 1
                one = ((edited & here) << 1 | exact << 1 | exact | on << 1 | (swapping & here) << 2) & inside
                if on | one:
                    pending.append((child, on & inside, one, exact & here >> 1))
        return found


# The share of toxic texts among those that hold a term, were both kinds equally many, from which it counts as abusive.
PURITY = 0.8
# With this share of its uses in toxic texts, a term counts in full although clean texts use it too.
DECISIVE = 0.97


@dataclass(frozen=True)
class ToxicityModel:
    trie: LexiconTrie

    def score(self, text: str | None, known: dict[str, float]) -> tuple[float, list[str]]:
        """The chance that any match is abuse, and the matching words."""
        if not text:
            return 0.0, []
        lowered = text.lower()
        words = _WORD.findall(lowered)
        hits = set()
        for word in set(words):
            weight = known.get(word)
            if weight is None:
                if len(known) > 200_000:
                    known.clear()
                weight = known[word] = self.trie.weight(word)
            if weight:
                hits.add(word)
        if not hits:
            return 0.0, []
        clean = 1.0
        found = list(_WORD.finditer(lowered))
        for place, match in enumerate(found):
            if match[0] in hits:
                clean *= 1 - self.trie.weight(match[0]) * _context_weight(lowered, found, place)
                if clean < 1e-6:
                    break
        return 1 - clean, sorted(hits)


def _context_weight(text: str, words: list[re.Match], place: int) -> float:
    """Below 1 where the words around a match quote it: quotation marks on both sides and a reporting word."""
    first, last = max(0, place - CONTEXT_WORDS), min(len(words) - 1, place + CONTEXT_WORDS)
    before = text[words[first].start():words[place].start()]
    after = text[words[place].end():words[last].end() + 1]
    marked = any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES)
    reported = any(words[i][0] in REPORTING for i in range(first, last + 1))
    return QUOTED_WEIGHT if marked and reported else 1.0


def _terms(word: str) -> list[str]:
    """A word with an end mark, and its stems."""
    marked = word + _END
    return [*(marked[:n] for n in range(SHORTEST_STEM, min(len(marked) - 1, LONGEST_STEM) + 1)), marked]


def _holders(texts: list[str], wanted: set[str] | None = None) -> Counter:
    """In how many texts each term occurs; only ``wanted`` ones if given."""
    counts: Counter = Counter()
    known: dict[str, list[str]] = {}
    for text in texts:
        found: set[str] = set()
        for word in set(_WORD.findall(text.lower())):
            terms = known.get(word)
            if terms is None:
                terms = known[word] = [t for t in _terms(word) if wanted is None or t in wanted]
            found.update(terms)
        counts.update(found)
    return counts


def learn_lexicon(examples: list[tuple[str, int]], purity: float = PURITY) -> dict[str, float]:
    """Pick the terms that together explain the toxic examples and hardly occur in the others.

    A term needs enough toxic texts that none of all the terms tried would reach
    them by chance.  A stem gives way to a longer one that covers nearly the same
    texts.  Terms are taken in order of the toxic texts that no earlier term
    explains, until the next would explain too few.  Terms that
    clean texts use too, other than in quotation, get a weight that only repetition
    makes count; a single clean use among many toxic ones changes nothing.
    """
    toxic = [text for text, label in examples if label == 1]
    clean = [text for text, label in examples if label == 0]
    if not toxic or not clean:
        return {}
    seen = {t: n for t, n in _holders(toxic).items() if n > 1}
    least = int(np.ceil((np.log(len(seen) + 1) + 3) / np.log((len(toxic) + len(clean)) / len(toxic))))
    seen = {t: n for t, n in seen.items() if n >= least}
    others = _holders([_QUOTED.sub(" ", text) for text in clean], seen.keys())
    share = {t: n / (n + others[t] * len(toxic) / len(clean)) for t, n in seen.items()}
    pure = {t for t in seen if share[t] >= purity}
    longer: Counter = Counter()
    for term in pure:
        for n in range(SHORTEST_STEM, len(term)):
            longer[term[:n]] = max(longer[term[:n]], seen[term])
    closed = {t for t in pure if longer[t] < 0.8 * seen[t]}
    rows: dict[str, list[int]] = {}
    for i, text in enumerate(toxic):
        for term in {t for word in set(_WORD.findall(text.lower())) for t in _terms(word) if t in closed}:
            rows.setdefault(term, []).append(i)
    chosen: set[str] = set()
    unexplained = np.ones(len(toxic), bool)
    while rows:
        gain = {t: int(unexplained[held].sum()) for t, held in rows.items()}
        term = max(gain, key=lambda t: (gain[t], seen[t], t))
        if gain[term] < min(least, 5):
            break
        chosen.add(term)
        unexplained[rows.pop(term)] = False
    # Terms as frequent that stand beside the chosen ones and never in clean texts are abusive as well.
    chosen |= {t for t in closed if seen[t] >= 0.05 * len(toxic) and not others[t]}
    times = [[_occurrences(text, chosen) for text in texts] for texts in (toxic, clean)]
    return {t: _repeated_weight([n[t] for n in times[0]], [n[t] for n in times[1]])
            if share[t] < DECISIVE else seen[t] / (seen[t] + 1) for t in chosen}


def _occurrences(text: str, terms: set[str]) -> Counter:
    return Counter(t for word in _WORD.findall(text.lower()) for t in _terms(word) if t in terms)


def _repeated_weight(toxic: list[int], clean: list[int]) -> float:
    """The weight with which as many occurrences as best part toxic from clean texts reach ``DECISION``."""
    toxic, clean = np.array(toxic), np.array(clean)
    times = np.arange(1, 21)
    gain = [(toxic >= n).mean() - CLEAN_COST * (clean >= n).mean() for n in times]
    return float(1 - (1 - DECISION) ** (1 / times[int(np.argmax(gain))])) + 1e-6


def learn_trie(examples: list[tuple[str, int]]) -> LexiconTrie:
    """The learned terms; words near them that occur in clean examples are innocent.

    So are common words that merely begin like an abusive stem: what the examples say
    about the whole word counts more than what they say about its beginning.
    """
    terms = learn_lexicon(examples)
    trie = LexiconTrie(terms)
    toxic, clean = (Counter(word for text, label in examples if label == kind for word in set(_WORD.findall(text.lower())))
                    for kind in (1, 0))
    ratio = sum(label == 1 for _, label in examples) / max(1, sum(label == 0 for _, label in examples))

    def is_innocent(word: str) -> bool:
        if word in trie.words:
            return False
        known = word.startswith(trie.stem_starts or ("\0",)) or trie.weight(word) > 0
        return known and toxic[word] < PURITY * (toxic[word] + clean[word] * ratio)

    return LexiconTrie(terms, frozenset(filter(is_innocent, clean)))


def train_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", seed: int = 1,
                   max_examples: int = 3_000) -> ToxicityModel:
    """Learn the lexicon from at most ``max_examples`` toxic and as many clean labelled documents."""
    examples = []
    for value in (0, 1):
        part = labelled_sample(documents, labels.where(F.col(label) == value), label, max_examples, seed)
        examples += [(row["text"], value) for row in part.collect()]
    return ToxicityModel(learn_trie(sorted(examples)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``matched`` (the matching words) for each whole text; null and empty score 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, matched array<string>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        known: dict[str, float] = {}
        return pd.DataFrame([shared.value.score(t, known) for t in texts], columns=["score", "matched"])

    return documents.withColumn("score", scored("text")).withColumns(
        {"matched": F.col("score.matched"), "score": F.col("score.score")})
