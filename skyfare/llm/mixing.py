"""Samples a corpus to target shares of sources, languages and topics.

Iterative proportional fitting gives every source, language and topic a
factor, so that tokens weighted by the product of their factors have the
target shares in all three marginals at once. Documents are then kept with a
probability in proportion to that product, or for certain where it reaches 1.

Sources may be many, so their factors stay in a table that Spark computes;
languages and topics are named in the targets, and only sums per language and
topic reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import stored

OTHER = "other"
# Where the shares are not met after so many passes, fewer tokens are kept.
PASSES_BEFORE_LESS = 15
# Strings that mark a text's topic; the first topic with one of its strings in the text counts.
TOPIC_MARKS = {
    "licences": ["License", "Copyright", "copyright"],
    "contacts": ["@", "phone", "Phone"],
    "web": ["http://", "https://", "www."],
}


@dataclass(frozen=True)
class Targets:
    """Wanted shares of tokens.

    Shares need not sum to 1; what has no tokens is left out. Sources aim at
    their present share to the power of source_power: 1 leaves them as they
    are, 0 makes them equal. kept_tokens is the share of all tokens to keep.
    """

    languages: dict[str, float] = field(default_factory=lambda: {"en": 0.5, "de": 0.16, "fr": 0.16, "es": 0.16, OTHER: 0.02})
    topics: dict[str, float] = field(default_factory=lambda: {OTHER: 0.85, "licences": 0.05, "contacts": 0.05, "web": 0.05})
    source_power: float = 0.7
    kept_tokens: float = 0.5


def topic(text: Column) -> Column:
    """A text's topic by TOPIC_MARKS; "other" for null and for texts without a mark."""
    def marked(marks: list[str]) -> Column:
        return reduce(or_, (F.contains(text, F.lit(mark)) for mark in marks))

    return F.coalesce(*(F.when(marked(marks), name) for name, marks in TOPIC_MARKS.items()), F.lit(OTHER))


def _cells(docs: DataFrame, targets: Targets) -> list[Column]:
    """The source, language and topic whose shares a document counts towards."""
    def named(column: Column, names: dict[str, float]) -> Column:
        return F.when(column.isin(*names), column).otherwise(OTHER)

    return [F.coalesce("source", F.lit("")).alias("_source"), named(F.col("lang"), targets.languages).alias("_language"),
            named(topic(F.col("text")), targets.topics).alias("_topic")]


def _shares(wanted: dict[str, float], names: list[str], present: np.ndarray) -> np.ndarray:
    shares = np.array([wanted.get(name, 0.0) for name in names]) * present
    return shares / shares.sum() if shares.sum() else present / max(1, present.sum())


def _kept(tokens: np.ndarray, aims: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Probabilities min(1, a * factors) for each source (row), with a such that it keeps its aim of tokens, or all."""
    used = np.where(factors > 0, tokens, 0.0)
    wanted = np.minimum(aims, used.sum(1))
    # Cells reach 1 in the order of their factors; between two of these points the kept tokens grow linearly in a.
    order = np.argsort(-factors, kind="stable")
    f, t = factors[order], used[:, order]
    full = np.cumsum(t, 1) - t
    free = np.cumsum((t * f)[:, ::-1], 1)[:, ::-1]
    # a if the cells before this one are kept whole; the right one is the first that leaves this cell at 1 or less.
    a = np.maximum(wanted[:, None] - full, 0) / np.maximum(free, 1e-300)
    fits = (a * f <= 1 + 1e-12) & (free > 0)
    first = np.where(fits.any(1), fits.argmax(1), 0)
    chosen = np.where(fits.any(1), a[np.arange(len(a)), first], np.inf)
    with np.errstate(invalid="ignore"):
        return np.where(factors > 0, np.minimum(1.0, chosen[:, None] * factors), 0.0)


def fit_probabilities(docs: DataFrame, targets: Targets = Targets(), most_passes: int = 60,
                      tolerance: float = 1e-3) -> DataFrame:
    """The probability of keeping a document, for each source, language and topic that docs hold.

    docs has text, lang and source. Stops when every language and topic is
    within tolerance of its target share after the sources were fitted. Where
    documents are kept for certain, the others of their source, language and
    topic make up for them. Fewer tokens than wanted are kept where a language
    or topic has too few for its share; a source with too few is kept whole.
    """
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1
    cells = docs.select(*_cells(docs, targets), tokens.alias("tokens")).groupBy("_source", "_language", "_topic").agg(
        F.sum("tokens").cast("double").alias("tokens"))
    cells = stored(cells, "mixing-cells")
    languages, topics = sorted({*targets.languages, OTHER}), sorted({*targets.topics, OTHER})
    pairs = [(language, name) for language in languages for name in topics]
    shape = len(languages), len(topics)
    # One row per source, with its tokens in each pair of language and topic.
    sources = stored(cells.groupBy("_source").agg(F.array(*(
        F.sum(F.when((F.col("_language") == language) & (F.col("_topic") == name), F.col("tokens")).otherwise(0.0))
        for language, name in pairs)).alias("tokens"), F.pow(F.sum("tokens"), F.lit(targets.source_power)).alias("aim")),
        "mixing-sources")

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch["tokens"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(pairs))

    totals = sources.agg(F.sum("aim").alias("aim"), *(F.sum(F.col("tokens")[i]) for i in range(len(pairs)))).first()
    present = np.array([x or 0.0 for x in totals[1:]]).reshape(shape)
    for_language = _shares(targets.languages, languages, present.sum(1) > 0)
    for_topic = _shares(targets.topics, topics, present.sum(0) > 0)
    shares = np.concatenate([for_language, for_topic])
    held = np.concatenate([present.sum(1), present.sum(0)])
    kept = min([targets.kept_tokens * present.sum(), *(held[shares > 0] / shares[shares > 0])])
    scale = kept / (totals["aim"] or 1.0)
    by_language, by_topic = (for_language > 0).astype(float), (for_topic > 0).astype(float)

    def keep(batch: pa.RecordBatch, scale: float, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        held = matrix(batch)
        return held, _kept(held, scale * batch["aim"].to_numpy(), factors)

    def kept_tokens(scale: float, factors: np.ndarray) -> np.ndarray:
        """Tokens kept in each language and topic."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(pairs))
            for batch in batches:
                held, probability = keep(batch, scale, factors)
                total += (held * probability).sum(0)
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(pairs)), pa.int32()), "kept": pa.array(total)})

        found = np.zeros(len(pairs))
        for row in sources.mapInArrow(add, "i int, kept double").groupBy("i").agg(F.sum("kept").alias("kept")).collect():
            found[row["i"]] = row["kept"]
        return found.reshape(shape)

    for done in range(1, most_passes + 1 if kept else 1):
        sums = kept_tokens(scale, np.outer(by_language, by_topic).ravel())
        total = sums.sum()
        sums /= total
        if max(abs(sums.sum(1) - for_language).max(), abs(sums.sum(0) - for_topic).max(), abs(total / kept - 1)) < tolerance:
            break
        if done % PASSES_BEFORE_LESS == 0:
            kept *= 0.9
        scale *= kept / total
        for _ in range(10):
            ratio = for_language / np.maximum(sums.sum(1), 1e-300)
            by_language, sums = by_language * ratio, sums * ratio[:, None]
            ratio = for_topic / np.maximum(sums.sum(0), 1e-300)
            by_topic, sums = by_topic * ratio, sums * ratio
        by_language, by_topic = by_language / by_language.max(), by_topic / by_topic.max()
    factors = np.outer(by_language, by_topic).ravel()

    def probabilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, probability = keep(batch, scale, factors)
            row, pair = np.nonzero(held)
            yield pa.RecordBatch.from_pydict({
                "_source": batch["_source"].take(pa.array(row)), "_language": pa.array([pairs[i][0] for i in pair], pa.string()),
                "_topic": pa.array([pairs[i][1] for i in pair], pa.string()), "probability": pa.array(probability[row, pair])})

    return stored(sources.mapInArrow(probabilities, "_source string, _language string, _topic string, probability double"),
                  "mixing-probabilities")


def sample(docs: DataFrame, probabilities: DataFrame, targets: Targets = Targets(), seed: int = 29) -> DataFrame:
    """docs with topic, probability and sampled; columns of these names are replaced.

    A hash of doc_id, or of the text where that is null, decides, so the same
    documents are sampled again each time and rows that share an id go together.
    """
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    keys = _cells(docs, targets)
    marked = docs.drop("topic", "probability", "sampled").withColumns({"_source": keys[0], "_language": keys[1], "_topic": keys[2]})
    return (marked.join(probabilities, ["_source", "_language", "_topic"])
            .withColumn("topic", F.col("_topic")).withColumn("sampled", draw < F.col("probability"))
            .drop("_source", "_language", "_topic"))
