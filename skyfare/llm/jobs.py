"""Corpus jobs: each takes (spark, data_dir) and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm import bpe, byte_bpe, html_text, language_id, mixing, quality_model, quality_rules, url_rules, vector_search
from skyfare.llm import near_duplicates as near_duplicate_groups
from skyfare.llm.common import read, stored
from skyfare.session import prepare

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block, and by which rule."""
    rules = prepare(spark).createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(read(spark, data_dir, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's text and whether the quality rules keep it."""
    docs = read(prepare(spark), data_dir, "documents").select("doc_id", "text", "lang")
    measured = stored(quality_rules.measure_texts(docs).drop("text"), "text-measures")
    cutoffs = stored(quality_rules.fit_cutoffs(measured, read(spark, data_dir, "labels")), "quality-cutoffs")
    return quality_rules.judge_texts(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_capitals")


def _fold(folds: int) -> Column:
    """Deals documents into folds by a checksum of their id, for held-out tests; 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document's text, learnt from two thirds of the documents."""
    docs = (read(prepare(spark), data_dir, "documents").select("doc_id", "text", "lang")
            .withColumn("held_out", _fold(3) == 1))
    profiles = language_id.fit(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", language_id.identify(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document, and digests of its tokens and of the text decoded from them."""
    definition = bpe.read_tokenizer(tokenizer or tokenizer_path())
    docs = read(prepare(spark), data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, definition, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def byte_token_digests(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Byte-level token counts of every document, and digests of its tokens and of the bytes decoded from them."""
    definition = byte_bpe.read_ranks(ranks or tokenizer_path("byte_bpe_50k.tiktoken"))
    docs = read(prepare(spark), data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, definition, decoded=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good, learnt from four fifths of the labelled documents."""
    docs = read(prepare(spark), data_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold(5) == 0)
    machine = quality_model.fit(docs.where("not held_out"), read(spark, data_dir, "labels"))
    return (docs.select("doc_id", "held_out", quality_model.score(F.col("text"), machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours, by exact inner product, of every 50th embedding."""
    rows = read(prepare(spark), data_dir, "embeddings")
    vectors = rows.select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, is_query=F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(prepare(spark), data_dir, "pages").select("page_id", "url", "html")
    costs = html_text.learn_costs(pages)
    return (pages.select("page_id", "url", html_text.extract(F.col("html"), costs).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one document that stays."""
    return near_duplicate_groups.group_documents(read(prepare(spark), data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mix with the default target shares samples, and how likely each was."""
    docs = read(prepare(spark), data_dir, "documents").select("doc_id", "text", "lang", "source")
    return mixing.sample(docs, mixing.fit_probabilities(docs)).drop("text")
