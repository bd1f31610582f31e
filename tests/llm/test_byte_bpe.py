"""Byte-level BPE gives the tokens of the tiktoken library, and its tokens give back the text."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from skyfare.llm import byte_bpe, jobs


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def definition(request) -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def library(definition: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


# Made up: blanks of all kinds, marks of special tokens, scripts without spaces, new letters, long runs.
ODD_TEXTS = [None, "", " ", "  a", "a  b \n\n\n c\t", "I'm we'LL 'd", "<|endoftext|>", "x\x1c\x85 　y", "漢字かな" * 90,
             "é‍👩‍👩‍👧", "\U00031350 \U00031350x", "՘11", "a" * 5000, "=" * 999 + "-", "\0￿"]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, definition):
    rng = random.Random(3)
    alphabets = ["ab", "etaoin shrdlu", "=- \n", "aé漢՘ ", "0123456789abcdef"]
    texts = ODD_TEXTS + ["".join(rng.choices(rng.choice(alphabets), k=rng.choice([1, 9, 60, 400, 2000])))
                         for _ in range(300)]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    encoding = library(definition)
    for row in byte_bpe.encode(rows.unionAll(rows), definition, decoded=True).collect():
        assert row.token_ids == encoding.encode_ordinary(texts[row.doc_id] or ""), texts[row.doc_id]
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
    again = byte_bpe.decode(byte_bpe.encode(rows.drop("decoded"), definition), definition).collect()
    assert all(bytes(row.decoded).decode() == (row.text or "") for row in again)


def test_long_rows_join_pairs_in_the_same_order_as_short_ones(definition):
    encoder = byte_bpe.encoder_for(definition, byte_bpe.SPLIT_PATTERN, "")
    rng = random.Random(5)
    for _ in range(300):
        raw = bytes(rng.choices(rng.choice([b"ab", b"aeinrst", bytes(range(256))]), k=rng.randint(2, 40)))
        row = encoder.of_byte[np.frombuffer(raw, np.uint8)]
        short = dict(encoder.merge_rows(row[None].copy(), np.array([len(row)])))
        assert encoder.merge_long(row.copy()) == short[0]


def test_digests_are_over_decimal_ids_and_decoded_bytes(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = library(byte_bpe.read_ranks(path))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = jobs.byte_token_digests(spark, small_dir, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = encoding.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
