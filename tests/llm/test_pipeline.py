"""The corpus pipeline keeps documents' own columns and tells rows that share an id apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyfare.session import new_workspace

# Names that stages use for what they compute.
CLASHING = ["n_words", "kept", "base_failed", "probability", "topic", "sampled", "component_id", "tokens"]


@pytest.fixture(scope="module")
def folder(spark, small_dir) -> str:
    """The small tables, with clashing columns and every twentieth document under the id of another."""
    path = new_workspace(spark, "test-corpus")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({c: F.lit("own") for c in CLASHING})
    again = docs.where("doc_id % 20 = 1").withColumn("doc_id", F.col("doc_id") - 1)
    without = docs.where("doc_id % 20 = 2").withColumn("doc_id", F.lit(None).cast("long"))
    docs.where("doc_id % 20 not in (1, 2)").unionByName(again).unionByName(without).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_return_rows_as_they_were(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder).checkpoint()
    assert found.columns == docs.columns
    other = "lang"  # the language stage sets it
    assert found.drop(other).exceptAll(docs.drop(other)).isEmpty() and not found.isEmpty()
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_only_copies_are_dropped_as_near_duplicates(spark, folder):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("a", "b", "c", "d")]
    # Made up: ids 1 and null stand for several texts, some of which are copies of others.
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[0]), (None, texts[2]), (None, texts[3]), (None, texts[2]), (3, None),
            (4, texts[3] + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r.text for r in corpus_pipeline.keep_one_of_each_group(spark, docs, folder).collect()]
    assert sorted((t or "")[:2] for t in found) == ["", "a0", "b0", "c0", "d0"]


def test_pipeline_runs_from_documents_to_tokens(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "token_ids", "n_tokens", "decoded_sha256"} <= set(found.columns)
    assert found.where("n_tokens is null or n_tokens * 4 <> octet_length(token_ids)").isEmpty() and not found.isEmpty()
