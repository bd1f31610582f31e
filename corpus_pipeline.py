"""Prepares documents for training: filters, deduplicates, mixes and tokenises them.

STAGES lists the steps in order. Each takes (spark, docs, data_dir) and
returns what it keeps, with the columns of docs; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm import bpe, language_id, mixing, near_duplicates, quality_rules
from skyfare.llm.common import read, stored
from skyfare.llm.jobs import tokenizer_path
from skyfare.session import prepare

# Texts of known languages have a cosine of 0.3 or more from 50 words on.
LEAST_LANGUAGE_SCORE = 0.15


def with_own_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns that a stage works on, and `_row` with all of a document's own, which thus never clash with it."""
    return docs.select(*columns, F.struct(*docs.columns).alias("_row"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, with cutoffs fitted to the labelled documents."""
    prepare(spark)
    # Measuring costs more than writing the texts once more, and both the fit and the verdict need it.
    measured = stored(quality_rules.measure_texts(with_own_row(docs, "doc_id", "text", "lang")).drop("text"), "text-measures")
    cutoffs = stored(quality_rules.fit_cutoffs(measured, read(spark, data_dir, "labels")), "quality-cutoffs")
    return quality_rules.judge_texts(measured, cutoffs).where("kept").select("_row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets lang to the language of the text and drops documents in none of the languages learnt.

    Where no document names its language, none can be learnt: every text with a letter stays as it is.
    """
    prepare(spark)
    profiles = language_id.fit(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (docs.withColumn("_found", language_id.identify(F.col("text"), profiles))
            .where((F.col("_found.lang") != language_id.UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE))
            .withColumn("lang", F.col("_found.lang")).select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates.

    Rows that share a doc_id, or have none, are told apart by their text, so
    none is lost but for a row that is nearly the same.
    """
    prepare(spark)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
                      .select(F.col("doc_id").alias("_repeated"), F.lit(True).alias("_again")), "repeated-ids")
    # Such rows get a negative number of their own; others keep their id.
    by_text = -F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) - 1
    keyed = (docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("_repeated")), "left").drop("_repeated")
             .withColumn("_key", F.when(F.col("_again"), by_text).otherwise(F.col("doc_id"))))
    groups = near_duplicates.group_documents(keyed.select(F.col("_key").alias("doc_id"), "text"))
    copies = stored(groups.where("not kept").select(F.col("doc_id").alias("_key")).distinct(), "duplicates")
    kept = keyed.join(copies, "_key", "left_anti")
    return (kept.where("_again is null").unionByName(kept.where("_again").dropDuplicates(["_key"]))
            .select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples documents towards the target shares of sources, languages and topics."""
    prepare(spark)
    rows = with_own_row(docs, "doc_id", "text", "lang", "source")
    return mixing.sample(rows, mixing.fit_probabilities(docs)).where("sampled").select("_row.*")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of each document, packed for training, with a digest of the text they decode to."""
    prepare(spark)
    definition = bpe.read_tokenizer(tokenizer_path())
    return (bpe.encode(docs.select("doc_id", "text", "lang", "source"), definition, decoded=True).drop("text")
            .withColumn("decoded_sha256", F.sha2(F.col("decoded").cast("binary"), 256)).drop("decoded"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents, each written to the shared folder before the next reads it."""
    docs = read(prepare(spark), data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
