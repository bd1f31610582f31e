"""A factorisation machine that scores how good a text is.

Features are the text's hashed distinct words, statistics of its structure
and its length. Besides a weight, each feature has a short vector; the dot
products of all pairs of vectors model how features act together, and are
summed in linear time as half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import slices

WORD_BUCKETS = 1 << 15
FACTORS = 8
SLICE_CHARS = 1_000_000
CACHED_WORDS = 150_000
# Bound on what a model is fitted to: about so many labelled texts.
TRAINING_TEXTS = 6_000
SYMBOLS = re.compile(r"[#*$%&|<>]")
CAPITALS = re.compile(r"[A-Z]")
MARKS = re.compile(r"[!?]")
DIGITS = re.compile(r"[0-9]")
STATISTICS = ["bias", "symbols per word", "capital share", "marks per word", "digit share", "distinct words",
              "repeated lines", "doubled words", "word length", "words", "characters per line"]
FEATURES = WORD_BUCKETS + len(STATISTICS)


def statistics(text: str, words: list[str], distinct: int) -> list[float]:
    """Structure statistics of a text, each about 0 to 1, in the order of STATISTICS."""
    n, chars = max(1, len(words)), max(1, len(text))
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    return [1.0, min(1.0, len(SYMBOLS.findall(text)) / n), min(1.0, 2 * len(CAPITALS.findall(text)) / chars),
            min(1.0, len(MARKS.findall(text)) / n), min(1.0, 5 * len(DIGITS.findall(text)) / chars), distinct / n,
            1 - len(set(lines)) / max(1, len(lines)), sum(map(str.__eq__, words, words[1:])) / n, min(1.0, chars / n / 20), min(1.0, np.log1p(len(words)) / 12),
            min(1.0, np.log1p(chars / max(1, len(lines))) / 12)]


class Featuriser:
    """Turns texts into rows of feature ids and values, laid end to end."""

    def __init__(self) -> None:
        self.buckets: dict[str, int] = {}

    def rows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """ids, values and each row's start. Word values have length 1 together."""
        if len(self.buckets) > CACHED_WORDS:
            self.buckets.clear()
        known, ids, values, sizes = self.buckets, [], [], []
        for text in texts:
            words = text.lower().split()
            own = set(words)
            for word in own.difference(known):
                known[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) % WORD_BUCKETS
            ids.append(np.fromiter((known[word] for word in own), np.int64, len(own)))
            ids.append(np.arange(WORD_BUCKETS, FEATURES))
            values.append(np.full(len(own), 1 / np.sqrt(max(1, len(own)))))
            values.append(np.array(statistics(text, words, len(own))))
            sizes.append(len(own) + len(STATISTICS))
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        return np.concatenate(ids), np.concatenate(values), starts


@dataclass
class Machine:
    weights: np.ndarray
    vectors: np.ndarray

    def parts(self, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score before the sigmoid, and the weighted sum of vectors, of each row."""
        scaled = self.vectors[ids] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled * scaled).sum(1), starts)
        return np.add.reduceat(self.weights[ids] * values, starts) + ((sums * sums).sum(1) - squares) / 2, sums

    def scores(self, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(ids, values, starts)[0], -30, 30)))


def train(texts: list[str], good: np.ndarray, passes: int = 12, batch: int = 200, rate: float = 0.1,
          decay: float = 1e-5) -> Machine:
    """Fits a machine by AdaGrad on the logistic loss, in a fixed order."""
    random = np.random.default_rng(5)
    machine = Machine(np.zeros(FEATURES), random.normal(0, 0.01, (FEATURES, FACTORS)))
    squares_w, squares_v = np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6)
    featuriser = Featuriser()
    batches = [(featuriser.rows(texts[i:i + batch]), good[i:i + batch]) for i in range(0, len(texts), batch)]
    for _ in range(passes):
        for at in random.permutation(len(batches)):
            (ids, values, starts), wanted = batches[at]
            row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
            raw, sums = machine.parts(ids, values, starts)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - wanted)[row] / len(starts)
            used, index = np.unique(ids, return_inverse=True)
            step_w = np.bincount(index, error * values) + decay * machine.weights[used]
            by_value = (error * values)[:, None] * (sums[row] - machine.vectors[ids] * values[:, None])
            step_v = np.stack([np.bincount(index, by_value[:, f]) for f in range(FACTORS)], 1)
            step_v += decay * machine.vectors[used]
            squares_w[used] += step_w ** 2
            squares_v[used] += step_v ** 2
            machine.weights[used] -= rate * step_w / np.sqrt(squares_w[used])
            machine.vectors[used] -= rate * step_v / np.sqrt(squares_v[used])
    return machine


def fit(docs: DataFrame, labels: DataFrame, most_texts: int = TRAINING_TEXTS) -> Machine:
    """Learns from the texts of docs (doc_id, text) and labels (doc_id, quality: 1 good, 0 poor).

    Learns from about most_texts labelled texts, chosen by a hash of doc_id,
    or from all if there are fewer; the driver holds these while it fits.
    Null labels are left out, null texts count as empty. Without labels, every
    text scores 0.5.
    """
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, most_texts / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < share * 1_000_000)
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id")
            .select("doc_id", "text", "quality").toPandas().sort_values(["doc_id", "quality"], kind="stable"))
    if rows.empty:
        return Machine(np.zeros(FEATURES), np.zeros((FEATURES, FACTORS)))
    order = np.random.default_rng(3).permutation(len(rows))
    texts = rows["text"].fillna("").to_numpy(object)[order]
    return train(list(texts), rows["quality"].to_numpy(np.float64)[order])


def score(text: Column, machine: Machine) -> Column:
    """The probability, from 0 to 1, that a whole text is good; a null text counts as empty."""
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        featuriser = Featuriser()
        for batch in batches:
            scores = [machine.scores(*featuriser.rows(run)) for _, run in slices(batch.to_pylist(), SLICE_CHARS)]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return F.arrow_udf(score_batches, "double")(text)
