"""Text quality rules whose cutoffs are chosen with a guarantee on false rejections.

Base rules reject texts that are too short or repeat themselves. Further
rules compare a measure of the text with a cutoff. Labelled documents decide
the cutoff per stratum (language): a cutoff may be used only if an exact
binomial test shows that it rejects at most a small share of good documents.
Each rule's cutoffs are tested from the highest down to the first that fails,
which needs no correction for their number; Bonferroni's correction covers
strata and rules. Strata with too few labels for any such proof use cutoffs
proven on all strata together. All of it is DataFrame work; nothing leaves the
JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import BLANKS, UPPER, let, stored, word_array

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
# A rule rejects a text whose measure is at least the cutoff.
CUTOFFS = [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8, 1.0, 1.5, 2.0]
RULES = ["symbols_per_word", "capital_share", "repeated_share"]


@dataclass(frozen=True)
class Risk:
    """At most false_rejection of a stratum's good documents are rejected by the learned
    rules together, with probability 1 - error over all strata at once. For strata with
    too few labels this holds for the good documents of all strata together."""

    false_rejection: float = 0.01
    error: float = 0.05


def _removed(text: Column, characters: str) -> Column:
    """How many characters of a text are among the given ones."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that a text holds twice or more, first occurrence included."""
    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                              lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(F.transform(s, lambda x, j: F.struct(
                x["i"].alias("i"),
                (F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))).alias("twice"))), lambda x: x["twice"]),
            lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))))

    return let(words, lambda w: F.when(F.size(w) < 3, F.lit(0)).otherwise(count(w)))


def measure_texts(docs: DataFrame) -> DataFrame:
    """docs with the columns of MEASURES; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    return (docs.withColumn("_words", word_array(F.col("text")))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
                "n_symbols": _removed(text, SYMBOLS),
                "n_dup_lines": let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("_words")).cast("long"),
                "n_capitals": _removed(text, UPPER)})
            .drop("_words"))


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _rule_values() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
            "repeated_share": F.col("n_repeat_words") / words}


def _log_gamma(x: Column) -> Column:
    """ln(gamma(x)) for x >= 1: Stirling's series at x + 10, taken back by the recurrence."""
    y = x + 10
    steps = sum((F.log(x + i) for i in range(1, 10)), F.log(x))
    return ((y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y)
            + 1 / (1260 * y * y * y * y * y) - steps)


def log_binomial_cdf(k: Column, n: Column, p: Column) -> Column:
    """ln P(X <= k) for X ~ Binomial(n, p) where k < n * p; 0, the largest value, elsewhere.

    Starts at the largest term, k, and sums downwards. Terms over 40 standard
    deviations away are below double precision.
    """
    term = (_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * F.log(p) + (n - k) * F.log(1 - p))
    terms = F.least(k, F.ceil(40 * F.sqrt(n * p) + 40)).cast("int")
    ratios = F.aggregate(
        F.sequence(F.lit(0), terms), F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct((a["term"] * (k - i) / (n - k + i + 1) * (1 - p) / p).alias("term"),
                              (a["sum"] + a["term"]).alias("sum")),
        lambda a: a["sum"])
    return F.when(k < n * p, term + F.log(ratios)).otherwise(0.0)


def most_false_rejections(k: Column, n: Column, limit: float | Column) -> Column:
    """The largest share of good documents that may be rejected if k of n were, with ln(error) = limit; by bisection."""
    def halved(ends: Column, _: Column) -> Column:
        return let((ends["low"] + ends["high"]) / 2, lambda p: F.when(
            log_binomial_cdf(k, n, p) <= limit, F.struct(ends["low"].alias("low"), p.alias("high")))
            .otherwise(F.struct(p.alias("low"), ends["high"].alias("high"))))

    ends = F.struct((k / n).alias("low"), F.lit(1.0).alias("high"))
    return F.when(k < n, F.aggregate(F.sequence(F.lit(1), F.lit(40)), ends, halved, lambda e: e["high"])).otherwise(1.0)


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """Chooses cutoffs from labelled documents: one row per stratum with `cutoffs`, a map from rule to cutoff.

    measured has doc_id, the stratum and MEASURES; labels has doc_id and
    quality (1 good, 0 poor; nulls are ignored). Of the cutoffs that hold the
    guarantee, each rule takes the one with the largest surplus of poor over
    good documents rejected, the highest of equals. A rule without such a
    cutoff is missing from the map and rejects nothing.

    The row with a null stratum is fitted to all labels and holds for strata
    without labels. A stratum whose labels are too few to prove anything takes
    its cutoffs from there, except those that visibly reject its good documents.

    `guarantees` tells for each cutoff in the map whether the stratum's own labels
    prove it (own), and the largest share of the stratum's good documents that it
    may reject by these labels (false_rejection). All hold at once, up to risk.error.
    """
    values = F.map_from_arrays(F.array(*map(F.lit, RULES)), F.array(*(_rule_values()[r] for r in RULES)))
    grid = F.array(*map(F.lit, CUTOFFS))
    counts = (measured.select("doc_id", F.coalesce(stratum, F.lit("")).alias("stratum"), values.alias("values"),
                              base_failed().alias("failed"))
              .join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
              .select("stratum", "quality", "failed", F.explode("values").alias("rule", "value"))
              # Step s: the value reaches the first s cutoffs.
              .withColumn("step", F.size(F.filter(grid, lambda c: F.col("value") >= c)))
              .groupBy("stratum", "rule", "step")
              .agg(F.sum((F.col("quality") == 1).cast("long")).alias("good"),
                   F.sum(((F.col("quality") == 0) & ~F.col("failed")).cast("long")).alias("poor")))
    counts = stored(counts, "quality-counts")
    strata = counts.agg(F.count_distinct("stratum")).first()[0]
    if not strata:
        return counts.sparkSession.createDataFrame(
            [], "stratum string, cutoffs map<string, double>, guarantees map<string, struct<own: boolean, false_rejection: double>>")

    # From here on there are at most strata x rules x cutoffs rows.
    together = counts.groupBy(F.lit(None).cast("string").alias("stratum"), "rule", "step").agg(
        F.sum("good").alias("good"), F.sum("poor").alias("poor"))
    steps = (counts.unionByName(together).groupBy("stratum", "rule")
             .agg(F.collect_list(F.struct("step", "good", "poor")).alias("steps"))
             .select("stratum", "rule", "steps", F.posexplode(grid).alias("i", "cutoff")))

    def rejected(field: str) -> Column:
        return F.aggregate(F.filter("steps", lambda s: s["step"] > F.col("i")), F.lit(0).cast("long"),
                           lambda total, s: total + s[field])

    everything = F.aggregate("steps", F.lit(0).cast("long"), lambda total, s: total + s["good"])
    share = F.lit(risk.false_rejection / len(RULES))
    limit = F.log(F.lit(risk.error / ((strata + 1) * len(RULES))))
    # A lower cutoff rejects no fewer good documents, so those that pass are those before the first that fails.
    passed = (log_binomial_cdf(F.col("k"), F.col("n"), share) <= limit) & (F.col("poor") > F.col("k"))
    tested = stored(steps.select("stratum", "rule", "cutoff", everything.cast("double").alias("n"),
                                 rejected("good").cast("double").alias("k"), rejected("poor").alias("poor"))
                    .withColumn("surplus", F.when(passed, F.col("poor") - F.col("k")))
                    # Whether the labels would do for a cutoff that rejects no good document.
                    .withColumn("enough", F.col("n") * F.log(1 - share) <= limit), "quality-tests")
    common = tested.where("stratum is null").select("rule", "cutoff", F.col("surplus").alias("common"))
    borrowed = F.when(F.col("k") <= F.ceil(share * F.col("n")), F.col("common"))
    # Which cutoff is taken depends on the labels, so the bound has to hold for every cutoff.
    bound = most_false_rejections(F.col("best.k"), F.col("best.n"), limit - F.log(F.lit(len(CUTOFFS))))
    guarantee = F.struct(F.col("best.enough").alias("own"),
                         F.when(F.col("best.enough"), F.least(bound, share)).otherwise(bound).alias("false_rejection"))

    def by_rule(value: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.col("best").isNotNull(), F.struct("rule", value.alias("value")))))

    return (tested.join(common, ["rule", "cutoff"])
            .withColumn("surplus", F.when(F.col("enough"), F.col("surplus")).otherwise(borrowed))
            .groupBy("stratum", "rule").agg(F.max(F.when(
                F.col("surplus").isNotNull(), F.struct("surplus", "cutoff", "k", "n", "enough"))).alias("best"))
            .groupBy("stratum").agg(by_rule(F.col("best.cutoff")).alias("cutoffs"), by_rule(guarantee).alias("guarantees")))


def judge_texts(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Adds base_failed and kept to measured texts: kept is false if a base rule or a learned cutoff rejects."""
    over = [F.coalesce(value >= F.col("_cutoffs")[rule], F.lit(False)) for rule, value in _rule_values().items()]
    limits = cutoffs.where("stratum is not null").select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    # One row, also without any cutoffs.
    common = cutoffs.where("stratum is null").agg(F.first("cutoffs").alias("_common"))
    rejected = over[0]
    for column in over[1:]:
        rejected = rejected | column
    return (measured.withColumn("base_failed", base_failed())
            .join(limits, F.coalesce(F.col(stratum), F.lit("")) == F.col("_stratum"), "left")
            .crossJoin(F.broadcast(common)).withColumn("_cutoffs", F.coalesce("_cutoffs", "_common"))
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("_stratum", "_cutoffs", "_common"))
