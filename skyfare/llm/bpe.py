"""BPE encoding of whole corpora through a trie of distinct words, and decoding.

A word's BPE encoding has one last token for each of its prefixes, and the
last token of a prefix follows from those of shorter prefixes: it is the
suffix token that can stand next to the last token of what precedes it. So
the distinct words of a batch, visited as a trie in depth-first order, need
one small step at most per trie node, and words that share a prefix share its
steps. Prefixes at which no candidate token begins need none.
Splitting into words and normalising follow the tokenizer file.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfare.llm.common import slices

# What \s matches in the tokenizer's normaliser; str.split() also splits at OTHER_BREAKS.
SPACE = r"\t-\r \x85\xa0  -     　"
OTHER_BREAKS = re.compile(r"[\x1c-\x1f]")
# Bounds on what an encoder remembers.
CACHED_CHUNKS = 250_000
CACHED_FITS = 400_000
SLICE_CHARS = 1_000_000
# Tokens are told apart by so many last characters when the longest that can end somewhere is looked up.
ENDING = 3
LONG_WORD = 100


class TrieEncoder:
    """Token ids of texts for a BPE tokenizer file with an end-of-word suffix."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.longest = self.longest_by_ending()
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        marks = "|".join(map(re.escape, self.special))
        self.special_pattern = re.compile(f"({marks})") if marks else None
        self.chunks = re.compile(f"[^{SPACE}]+")
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def longest_by_ending(self) -> dict[str, int]:
        """How long the tokens with each ending can be: three characters, and the end-of-word suffix where it stands."""
        longest: dict[str, int] = {}
        for token in self.vocab:
            # A token that ends in the suffix may end a word or, if the text is like that, stand inside one.
            for suffix in {"", self.suffix if token.endswith(self.suffix) else ""}:
                body = token[:len(token) - len(suffix)]
                ending = body[-ENDING:] + suffix
                longest[ending] = max(len(body), longest.get(ending, 0))
        return longest

    def merge(self, symbols: list[str]) -> list[str]:
        """Plain BPE: joins the best-ranked neighbours until none can be joined."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        if self.suffix and token.endswith(self.suffix):
            body = token[:-len(self.suffix)]
            return [*body[:-1], body[-1] + self.suffix]
        return list(token)

    def fit(self, left: str, right: str) -> bool:
        """Finds and remembers whether two tokens stay apart when their joined text is encoded; left may be empty."""
        if len(self.fits) > CACHED_FITS:
            self.fits.clear()
        apart = [left, right] if left else [right]
        self.fits[left, right] = found = self.merge([s for token in apart for s in self.symbols(token)]) == apart
        return found

    def last_token(self, word: str, end: int, path: list[str | None], suffix: str) -> str:
        """The last token of word[:end]. Those of shorter prefixes are in path, or are added when needed."""
        vocab, fits, head = self.vocab, self.fits, word[:end] + suffix
        longest = self.longest.get(word[max(0, end - ENDING):end] + suffix, ENDING)
        for start in range(max(0, end - longest), end):
            token = head[start:]
            if token in vocab:
                left = path[start]
                if left is None:
                    left = path[start] = self.last_token(word, start, path, "")
                known = fits.get((left, token))
                if known or known is None and self.fit(left, token):
                    return token
        raise ValueError(f"the vocabulary has no token for {word[end - 1]!r}")

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Packed ids of distinct words, given in the tokenizer's byte alphabet.

        Sorted words visit their trie depth first; path holds the last token of every
        prefix from the root to the current node, or None while nothing has asked for it.
        """
        found: dict[str, bytes] = {}
        path: list[str | None] = [""]
        before, vocab, suffix, last = "", self.vocab, self.suffix, self.last_token
        for word in sorted(words):
            size, shared = len(word), 0
            most = min(len(path) - 1, size - 1)
            if before[:most] == word[:most]:
                shared = most
            else:
                while before[shared] == word[shared]:
                    shared += 1
            del path[shared + 1:]
            path += [None] * (size - 1 - shared)
            if size > LONG_WORD:  # asking back from its end could go too deep
                for end in range(1, size):
                    path[end] = path[end] or last(word, end, path, "")
            token = last(word, size, path, suffix)
            ids, end = [vocab[token]], size - len(token) + len(suffix)
            while end:
                token = path[end]
                ids.append(vocab[token])
                end -= len(token)
            ids.reverse()
            found[word] = pack(ids)
            before = word
        return found

    def pieces(self, chunks: list[str]) -> list[list[str]]:
        """The words, in the byte alphabet, of each text; the texts hold no white space or special token."""
        normal = self.tokenizer.normalizer.normalize_str(" ".join(chunks))
        found: list[list[str]] = []
        words = iter(self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        word, (start, _) = next(words, ("", (len(normal), 0)))
        end = -1
        for chunk in normal.split(" "):
            end += len(chunk) + 1
            own = []
            while start < end:
                own.append(word)
                word, (start, _) = next(words, ("", (len(normal), 0)))
            found.append(own)
        return found

    def learn(self, chunks: set[str]) -> None:
        """Adds the packed ids of distinct texts without white space to what is known."""
        known = self.known
        # Plain letters are one word each; only the rest needs the tokenizer's own rules.
        simple = {c: c.lower() for c in chunks if c.isascii() and c.isalpha()}
        rest = chunks.difference(simple)
        special = [c for c in rest if self.special_pattern and self.special_pattern.search(c)]
        parts = {c: [p for p in self.special_pattern.split(c) if p] for c in special}
        plain = list(rest.difference(special).union(p for found in parts.values() for p in found)
                     .difference(self.special))
        cut = self.pieces(plain) if plain else []
        words = set(simple.values()).union(*cut)
        # A known text of plain lower-case letters is a word under the same name.
        ids = {w: known[w] for w in known.keys() & words if w.isascii() and w.isalpha()}
        ids |= self.encode_words(words.difference(ids))
        for chunk, word in simple.items():
            known[chunk] = known[word] = ids[word]
        for chunk, found in zip(plain, cut, strict=True):
            known[chunk] = ids[found[0]] if len(found) == 1 else b"".join([ids[w] for w in found])
        known.update((mark, pack([i])) for mark, i in self.special.items())
        for chunk, found in parts.items():
            known[chunk] = b"".join([known[p] for p in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text, without added special tokens."""
        split = [self.chunks.findall(text) if OTHER_BREAKS.search(text) else text.split() for text in texts]
        if len(self.known) > CACHED_CHUNKS:
            # What comes up again moves back from the older generation; the rest is forgotten next time.
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = set().union(*split).difference(known)
        again = older.keys() & new  # goes through the new chunks, not through all older ones
        known.update((chunk, older[chunk]) for chunk in again)
        self.learn(new.difference(again))
        return [b"".join([known[chunk] for chunk in chunks]) for chunks in split]


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TrieEncoder:
    """One encoder per Python worker, so that tasks share what it has learnt."""
    return TrieEncoder(definition)


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, read once by the driver and sent with the tasks (about 2 MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def texts_of(tokenizer: Tokenizer, packed: list[bytes | None]) -> list[str]:
    """The text that the tokenizer gives for each row of packed ids, special tokens included."""
    rows = [struct.unpack(f"<{len(p or b'') // 4}I", p or b"") for p in packed]
    if tokenizer.decoder is None:
        token = cache(tokenizer.id_to_token)  # each token is asked for once, not at every place where it stands
        return [" ".join(map(token, ids)) for ids in rows]
    return [tokenizer.decode(ids, skip_special_tokens=False) for ids in rows]


def encode(docs: DataFrame, definition: str, decoded: bool = False) -> DataFrame:
    """docs with `token_ids`, packed as little-endian unsigned 32-bit integers, and `n_tokens`.

    Packed ids are what training shards store. With decoded, `decoded` holds the
    text that these ids decode to, found in the same pass over the texts. Null and
    empty texts have no tokens. Columns of these names are replaced; the others stay.
    """
    def encode_batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(definition)
        for batch in texts:
            packed = []
            for _, run in slices(batch.to_pylist(), SLICE_CHARS):
                packed += encoder.encode(run)
            ids = pa.array(packed, pa.binary())
            yield ids if not decoded else pa.StructArray.from_arrays(
                [ids, pa.array(texts_of(encoder.tokenizer, packed), pa.string())], ["token_ids", "decoded"])

    if decoded:
        both = F.arrow_udf(encode_batches, "token_ids binary, decoded string")
        docs = (docs.withColumn("_coded", both(F.col("text"))).withColumn("token_ids", F.col("_coded.token_ids"))
                .withColumn("decoded", F.col("_coded.decoded")).drop("_coded"))
    else:
        docs = docs.withColumn("token_ids", F.arrow_udf(encode_batches, "binary")(F.col("text")))
    return docs.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """encoded with `decoded`, the text that the tokenizer gives for token_ids, special tokens included."""
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(definition)
        for batch in batches:
            yield pa.array(texts_of(tokenizer, batch.to_pylist()), pa.string())

    return encoded.withColumn("decoded", F.arrow_udf(decode_batches, "string")(F.col("token_ids")))
