"""Quality scores from compression: good and bad text each train a Zstandard dictionary.

A text that the good dictionary shrinks more than the bad one reads like good
text.  The difference of the compressed sizes, divided by their sum, is
calibrated to a probability on labelled documents outside the dictionaries'.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.labelled import Logistic, labelled_sample

PASSAGE = 2000
FRAME_BYTES = 10


@dataclass(frozen=True)
class TrainingBounds:
    """Most labelled documents per step, passages per dictionary, and bytes per dictionary."""

    documents: int = 12_000
    passages: int = 6_000
    dictionary_bytes: int = 110_000


def passages(text: str) -> list[bytes]:
    """The whole text as UTF-8 pieces of ``PASSAGE`` bytes; an empty text is one empty piece."""
    data = text.encode("utf-8", "surrogatepass")
    return [data[i:i + PASSAGE] for i in range(0, max(len(data), 1), PASSAGE)]


class CompressionScorer:
    """Compressed sizes under both dictionaries, and the calibrated probability of good text."""

    def __init__(self, bad: bytes, good: bytes, calibration: Logistic | None = None):
        self.dictionaries, self.calibration, self._compressors = (bad, good), calibration, None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def features(self, texts: pd.Series) -> np.ndarray:
        """Per text: the normalised size difference, and the compressed share of its bytes."""
        if self._compressors is None:
            self._compressors = [
                zstandard.ZstdCompressor(
                    dict_data=zstandard.ZstdCompressionDict(d) if d else None, write_content_size=False)
                for d in self.dictionaries]
        out = np.zeros((len(texts), 2))
        for row, text in enumerate(texts):
            pieces = passages(text or "")
            bad, good = (sum(len(c.compress(p)) - FRAME_BYTES for p in pieces) for c in self._compressors)
            total = max(bad + good, 1)
            out[row] = (bad - good) / total, np.log1p(total / (2 * sum(map(len, pieces)) + 20))
        return out

    def __call__(self, texts: pd.Series) -> np.ndarray:
        return self.calibration(self.features(texts))


def _dictionary(examples: DataFrame, bounds: TrainingBounds) -> bytes:
    """Train on at most ``bounds.passages`` passages; too few to train on are used as they are."""
    split = F.pandas_udf(lambda texts: texts.map(passages), "array<binary>")
    pieces = examples.select(F.explode(split("text")).alias("piece"))
    rows = pieces.orderBy(F.xxhash64("piece")).limit(bounds.passages).toPandas()["piece"]
    samples = [bytes(p) for p in rows]
    try:
        return zstandard.train_dictionary(bounds.dictionary_bytes, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:bounds.dictionary_bytes]


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", seed: int = 5,
                  bounds: TrainingBounds = TrainingBounds()) -> CompressionScorer:
    """Fit dictionaries and calibration on bounded samples of ``labels`` (1 good, 0 bad).

    One class missing, or no labels at all, gives a scorer that returns the
    labels' (smoothed) share for every text.
    """
    examples = labelled_sample(documents, labels, label, bounds.documents, seed, half=0)
    bad, good = (_dictionary(examples.where(F.col("label") == value), bounds) for value in (0, 1))
    scorer = CompressionScorer(bad, good)
    measured = F.pandas_udf(lambda texts: pd.Series(list(scorer.features(texts))), "array<double>")
    held = labelled_sample(documents, labels, label, bounds.documents, seed, half=1)
    fit = held.select(measured("text").alias("x"), "label").toPandas()
    if fit["label"].nunique() < 2:  # few labels: the dictionaries' own examples must do
        fit = examples.select(measured("text").alias("x"), "label").toPandas()
    x = np.array(fit["x"].tolist(), float).reshape(-1, 2)
    scorer.calibration = Logistic(x, fit["label"].to_numpy(float))
    return scorer


def score_quality(documents: DataFrame, scorer: CompressionScorer, name: str = "score") -> DataFrame:
    """Add the probability that each whole text is good; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(scorer)
    scored = F.pandas_udf(lambda texts: pd.Series(shared.value(texts), dtype=float), "double")
    return documents.withColumn(name, scored("text"))
