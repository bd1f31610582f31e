"""Byte-level BPE encoding in numpy matrices, and decoding.

A text is split by a pattern, and each distinct piece is a row of byte tokens.
Rows of similar length share a matrix. In every round each row joins the
leftmost of its best-ranked pairs, which shortens it by one, so the matrix is
packed to one column less; rows without a pair to join leave it. Ranks of
pairs come from a hash table in two arrays, looked up for all rows at once.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import slices

# How the published vocabularies of this kind split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
# Rows up to this length share matrices; longer ones are merged one by one.
LONGEST_ROW = 256
ROWS_AT_ONCE = 20_000
SLICE_CHARS = 2_000_000
# Bound on the pieces that a Python worker remembers.
KNOWN_PIECES = 300_000


class PairRanks:
    """Rank of the token that two neighbouring tokens make, in an open-addressing hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        left, right, joined = np.array(pairs or [(0, 0, 0)], np.int64).T[:, :len(pairs)]
        self.bits = max(4, len(pairs).bit_length() + 2)
        self.keys, self.ranks = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NO_RANK, np.int32)
        keys, slots = self._key(left, right), self._slot(left, right)
        while len(keys):
            # Each free slot takes the first key that asks for it; the others try the next slot.
            wanted, first = np.unique(slots, return_index=True)
            first = first[self.keys[wanted] == -1]
            self.keys[slots[first]], self.ranks[slots[first]] = keys[first], joined[first]
            keys, slots, joined = (np.delete(x, first) for x in (keys, slots, joined))
            slots = (slots + 1) & (len(self.keys) - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _slot(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = self._key(left, right).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank for each pair; NO_RANK for pairs that make no token."""
        keys, slots = self._key(left, right), self._slot(left, right)
        there = self.keys[slots]
        found = np.where(there == keys, self.ranks[slots], NO_RANK)
        open_ = np.nonzero((there != keys) & (there != -1))
        while len(open_[0]):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            found[tuple(x[hit] for x in open_)] = self.ranks[slots[open_]][hit]
            open_ = tuple(x[~hit & (there != -1)] for x in open_)
        return found


class ByteEncoder:
    """Token ids of texts, and bytes of token ids, for a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, unknown: str):
        self.ranks, self.pattern, self.pairs = ranks, regex.compile(pattern), PairRanks(ranks)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.padding = max(self.bytes_of) + 1
        self.unknown = re.compile(f"[{unknown}]") if unknown else None
        self.known: dict[str, bytes] = {}

    def split_unassigned(self, text: str) -> list[str]:
        """Splits a text with characters that the tokenizer's Unicode version lacks, so that they are no letters."""
        return [text[slice(*m.span())] for m in self.pattern.finditer(self.unknown.sub("\uffff", text))]

    def merge_rows(self, tokens: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yields each row's number and its packed ids once nothing in it can be joined."""
        rows, ranks = np.arange(len(tokens)), self.pairs.of(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            done = best == NO_RANK
            if done.any():
                packed, width = tokens[done].astype("<i4").tobytes(), 4 * tokens.shape[1]
                for i, (row, size) in enumerate(zip(rows[done].tolist(), sizes[done].tolist())):
                    yield row, packed[i * width:i * width + 4 * size]
                rows, tokens, sizes, ranks, at, best = (x[~done] for x in (rows, tokens, sizes, ranks, at, best))
                if not len(rows):
                    return
            every, width = np.arange(len(rows)), tokens.shape[1]
            tokens[every, at] = best
            tokens = tokens[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            sizes = sizes - 1
            # Only the joined token's pairs are new.
            for change, start in ((at > 0, at - 1), (at < width - 2, at)):
                row, start = every[change], start[change]
                ranks[row, start] = self.pairs.of(tokens[row, start], tokens[row, start + 1])

    def merge_long(self, tokens: np.ndarray) -> bytes:
        """Packed ids of one long row. A round joins all repeats of the best pair that joining in turn would join."""
        ranks = self.pairs.of(tokens[:-1], tokens[1:])
        while len(ranks) and (best := ranks.min()) != NO_RANK:
            at = np.flatnonzero(ranks == best)
            # Of pairs that overlap, as in a run of one letter, every second one is joined.
            run = np.cumsum(np.diff(at, prepend=at[0]) != 1)
            at = at[(at - at[np.searchsorted(run, run)]) % 2 == 0]
            joined, after = np.full(len(at), best, np.int32), tokens[np.minimum(at + 2, len(tokens) - 1)]
            near = self.pairs.of(np.concatenate([joined, tokens[at - 1], joined[:1]]),
                                 np.concatenate([after, joined, joined[:1]]))
            if near.min() < best:
                at = at[:1]  # a new pair comes before the other repeats
            tokens[at] = best
            tokens, ranks = np.delete(tokens, at + 1), np.delete(ranks, at)
            at = at - np.arange(len(at))
            for start in (at[at > 0] - 1, at[at < len(ranks)]):
                ranks[start] = self.pairs.of(tokens[start], tokens[start + 1])
        return tokens.astype("<i4").tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Adds the packed ids of distinct pieces to what is known."""
        by_size: dict[int, list[tuple[str, bytes]]] = defaultdict(list)
        for piece in pieces:
            raw = piece.encode()
            rank = self.ranks.get(raw)
            if rank is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(raw) > LONGEST_ROW:
                self.known[piece] = self.merge_long(self.of_byte[np.frombuffer(raw, np.uint8)])
            else:
                # Lengths up to 16 have a matrix of their own, longer ones one per multiple of 16.
                by_size[len(raw) if len(raw) <= 16 else -(-len(raw) // 16) * 16].append((piece, raw))
        for width, rows in by_size.items():
            for start in range(0, len(rows), ROWS_AT_ONCE):
                part = rows[start:start + ROWS_AT_ONCE]
                flat = np.frombuffer(b"".join([raw.ljust(width, b"\0") for _, raw in part]), np.uint8)
                sizes = np.array([len(raw) for _, raw in part])
                tokens = np.where(np.arange(width) < sizes[:, None], self.of_byte[flat.reshape(-1, width)], self.padding)
                for row, ids in self.merge_rows(tokens.astype(np.int32), sizes):
                    self.known[part[row][0]] = ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian 32-bit integers."""
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        split = [self.pattern.findall(text) for text in texts]
        new = set().union(*split).difference(self.known)
        unassigned = self.unknown and self.unknown.search("".join(new))
        if unassigned:
            split = [self.split_unassigned(text) for text in texts]
            new = set().union(*split).difference(self.known)
        self.learn(new)
        known = self.known
        if unassigned:
            self.known = {}  # so that the next text with such characters is noticed too
        return [b"".join([known[piece] for piece in pieces]) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=1)
def encoder_for(definition: bytes, pattern: str, unknown: str) -> ByteEncoder:
    """One encoder per Python worker, so that tasks share what it has learnt."""
    lines = (line.split() for line in definition.splitlines() if line)
    return ByteEncoder({base64.b64decode(token): int(rank) for token, rank in lines}, pattern, unknown)


@lru_cache(maxsize=1)
def unknown_characters() -> str:
    """Letters and digits that the regex module knows and the tokenizer library's older Unicode version does not.

    They are given as the ranges of a character class.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    found = set()
    for kind in (r"\p{L}", r"\p{N}"):
        cut = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks=single, special_tokens={})
        found |= set(regex.findall(kind, every)).difference(cut.decode(cut.encode_ordinary(every)))
    codes = np.array(sorted(map(ord, found)) or [0], np.int64)[:len(found)]
    runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1) if found else []
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


def read_ranks(path: str) -> bytes:
    """A file of ranked byte strings, read once by the driver and sent with the tasks (about 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


def _lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), "<i4"))


def encode(docs: DataFrame, definition: bytes, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """docs with `token_ids`, an array of ints, without special tokens.

    With decoded, `decoded` holds the bytes that these ids decode to, found in
    the same pass over the texts. Null and empty texts have no tokens. Columns
    of these names are replaced; all others, and repeated rows, stay.
    """
    unknown = unknown_characters()

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(definition, pattern, unknown)
        for batch in batches:
            packed: list[bytes] = []
            for _, run in slices(batch.to_pylist(), SLICE_CHARS):
                packed += encoder.encode(run)
            ids = _lists(packed)
            if not decoded:
                yield ids
                continue
            texts = pa.array([encoder.decode(np.frombuffer(p, "<i4").tolist()) for p in packed], pa.binary())
            yield pa.StructArray.from_arrays([ids, texts], ["token_ids", "decoded"])

    if not decoded:
        return docs.withColumn("token_ids", F.arrow_udf(encode_batches, "array<int>")(F.col("text")))
    both = F.arrow_udf(encode_batches, "token_ids array<int>, decoded binary")
    return (docs.withColumn("_coded", both(F.col("text"))).withColumn("token_ids", F.col("_coded.token_ids"))
            .withColumn("decoded", F.col("_coded.decoded")).drop("_coded"))


def decode(encoded: DataFrame, definition: bytes) -> DataFrame:
    """encoded with `decoded`, the bytes that token_ids stand for; none for null."""
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(definition, SPLIT_PATTERN, "")
        for batch in batches:
            yield pa.array([encoder.decode(ids or []) for ids in batch.to_pylist()], pa.binary())

    return encoded.withColumn("decoded", F.arrow_udf(decode_batches, "binary")(F.col("token_ids")))
