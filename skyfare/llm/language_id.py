"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds those
of its letters, each permuted by its place; a text's vector bundles (sums) its
trigrams. A language's prototype is the sum of its texts' unit vectors, and a
text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import slices

UNKNOWN = "und"
DIMENSIONS = 1024
SEED = 7
SLICE_CHARS = 300_000
# Bound on what a model is fitted to: about so many texts of each language.
TRAINING_TEXTS = 1_500
# Unit vectors are summed as whole numbers, so the sum does not depend on the order of rows.
UNIT = 1 << 20


class Letters:
    """Gives characters small ids (0: not a letter) and each letter a random vector."""

    def __init__(self) -> None:
        self.ids = np.full(0x110000, -1, np.int32)
        self.vectors = np.ones((1, DIMENSIONS), np.float32)
        self.count = 1

    def of(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        ids = self.ids[points]
        if (ids < 0).any():
            for point in np.unique(points[ids < 0]).tolist():
                self.ids[point] = self._add(point) if chr(point).isalpha() else 0
            ids = self.ids[points]
        return ids

    def _add(self, point: int) -> int:
        if self.count == len(self.vectors):
            self.vectors = np.concatenate([self.vectors, np.ones((self.count, DIMENSIONS), np.float32)])
        # The vector depends on the character alone, so all tasks agree on it.
        random = np.random.default_rng([SEED, point])
        self.vectors[self.count] = random.integers(0, 2, DIMENSIONS) * 2 - 1
        self.count += 1
        return self.count - 1


def bundle(texts: list[str], letters: Letters) -> np.ndarray:
    """One row per text: the sum of its trigram vectors; zeros for a text without letters."""
    pieces, owners = [], []
    for i, text in enumerate(texts):
        for start in range(0, len(text), SLICE_CHARS):
            # Pieces of a long text share a letter on either side of each cut.
            pieces.append(text[max(0, start - 1):start + SLICE_CHARS + 1])
            owners.append(i)
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first, run in slices(pieces, SLICE_CHARS):
        np.add.at(total, owners[first:first + len(run)], _bundle_run(run, letters))
    return total


def _bundle_run(texts: list[str], letters: Letters) -> np.ndarray:
    texts = [text.lower() for text in texts]
    ids = letters.of("\n" + "\n".join(texts) + "\n")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(text) + 1 for text in texts])
    # A trigram is a letter and its neighbours; a gap between words counts as one character.
    middle = np.flatnonzero(ids[1:-1]) + 1
    if not len(middle):
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    used = np.unique(ids)
    place = np.zeros(used[-1] + 1, np.int64)
    place[used] = np.arange(len(used))
    base = len(used)
    ids = place[ids]
    keys = (ids[middle - 1] * base + ids[middle]) * base + ids[middle + 1]
    if base ** 3 <= 1 << 21:
        grams = np.flatnonzero(np.bincount(keys, minlength=base ** 3))
        index = np.zeros(base ** 3, np.int32)
        index[grams] = np.arange(len(grams))
        keys = index[keys]
    else:
        grams, keys = np.unique(keys, return_inverse=True)
    own = letters.vectors[used]
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    counts = np.bincount(owner[middle - 1].astype(np.int64) * len(grams) + keys, minlength=len(texts) * len(grams))
    counts = counts.reshape(len(texts), len(grams)).astype(np.float32)
    for start in range(0, len(grams), 8192):
        gram = grams[start:start + 8192]
        bound = (np.roll(own, 2, 1)[gram // base ** 2] * np.roll(own, 1, 1)[gram // base % base] * own[gram % base])
        total += counts[:, start:start + 8192] @ bound
    return total


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Profiles:
    languages: list[str]
    prototypes: np.ndarray


def fit(docs: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> Profiles:
    """Learns a prototype for each non-null lang of docs (doc_id, text, lang).

    Learns from about texts_per_language texts of each language, chosen by a
    hash of doc_id, or from all where there are fewer. Texts without a letter
    add nothing. The driver receives one vector per language.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").count()
    shares = {row["lang"]: min(1.0, texts_per_language / row["count"]) for row in counts.collect()}
    if not shares:
        return Profiles([], np.zeros((0, DIMENSIONS), np.float32))
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1_000_000)) < share * 1_000_000)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = Letters(), {}
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), dtype=object)
            for first, run in slices(batch["text"].to_pylist(), SLICE_CHARS):
                units = np.rint(unit_rows(bundle(run, letters)) * UNIT).astype(np.int64)
                own = languages[first:first + len(run)]
                for language in set(own):
                    sums[language] = sums.get(language, 0) + units[own == language].sum(0)
        for language, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [language] * DIMENSIONS, "at": np.arange(DIMENSIONS),
                                              "value": vector})

    sums = (chosen.select("text", "lang").mapInArrow(add_up, "lang string, at long, value long")
            .groupBy("lang", "at").agg(F.sum("value").alias("value")))
    table = sums.toPandas().pivot(index="lang", columns="at", values="value").sort_index()
    table = table[(table != 0).any(axis=1)]
    return Profiles(list(table.index), unit_rows(table.to_numpy(np.float64)).astype(np.float32))


def identify(text: Column, profiles: Profiles) -> Column:
    """A struct of `lang`, the closest language, and `score`, its cosine from 0 to 1, for a text column.

    The whole text counts. Null texts and texts without a letter get "und"
    and 0, and so does every text if no language was learnt. Equal cosines
    go to the language that comes first in the alphabet.
    """
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = Letters()
        for batch in batches:
            languages, scores = [], []
            for _, run in slices(batch.to_pylist(), SLICE_CHARS):
                vectors = unit_rows(bundle(run, letters))
                known = vectors.any(axis=1) & bool(profiles.languages)
                cosines = vectors @ profiles.prototypes.T if profiles.languages else np.zeros((len(run), 1))
                best = cosines.argmax(1)
                languages += [profiles.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores += np.where(known, np.clip(cosines.max(1), 0, 1), 0.0).tolist()
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    # Else a filter on the result would make Spark compute it twice.
    return F.arrow_udf(score, "lang string, score double").asNondeterministic()(text)
