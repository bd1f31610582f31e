"""Near-duplicate documents by b-bit MinHash.

A text is the set of its 5-word shingles. 256 minima of that set under
different hash functions make 42 bands of 6, and the low 2 bits of each
minimum are packed into a 64-byte signature. Texts that share a band are
candidates. Bit counts of two signatures estimate their similarity,
corrected for bits that agree by chance, and drop clearly different pairs;
the rest is confirmed on the full shingle sets.

Large groups never become all of their pairs. Equal sets are one node. In each
bucket of a band, every node is first compared with one hub, the node with the
most neighbours, and where that finds no link with a few nodes that have one.
Two nodes connected to the same hub need no comparison, so only nodes without
such a connection meet the others of their bucket.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import LOWER, UPPER, stored

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SHINGLE = 5
MINIMA, BAND_ROWS, BITS = 256, 6, 2
BANDS = MINIMA // BAND_ROWS
SIGNATURE = [f"s{i}" for i in range(MINIMA * BITS // 64)]
LOW_BITS = 0x5555555555555555
SIMILARITY_PERCENT = 75
# Nodes of each bucket that stand in for its hub where the hub itself is not similar enough.
HELPERS = 16
# A pair at the threshold falls below this estimate once in 30,000 times (4 standard errors).
LEAST_ESTIMATE = 0.62
CACHED_WORDS = 150_000
SHINGLES_AT_ONCE = 4096

_LOWER = str.maketrans(UPPER, LOWER)
_random = np.random.default_rng(17)
_FACTORS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self) -> None:
        self.words: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = WORDS.findall((text or "").translate(_LOWER))
        known = self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        hashes = np.fromiter((known[word] for word in words), np.uint64, len(words))
        size = min(SHINGLE, len(words))
        if not size:
            return hashes
        mixed = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ hashes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    folded = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(folded), SHINGLES_AT_ONCE):
        part = folded[start:start + SHINGLES_AT_ONCE, None] * _FACTORS + _OFFSETS
        # The high half of a product is well mixed, the low half is not.
        part ^= part >> np.uint32(15)
        np.minimum(least, part.min(0), out=least)
    return least


def sketch(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes, and the packed low bits, of an array of minima."""
    rows = least[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    bands = ((rows + np.uint64(1)) * _BAND_FACTORS).sum(1, dtype=np.uint64)
    bands ^= bands >> np.uint64(29)
    low = (least & np.uint32(3)).astype(np.uint64).reshape(len(SIGNATURE), -1)
    packed = (low << np.arange(0, 64, BITS, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return bands.view(np.int64), packed.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set (null if empty), band hashes and signature of each row."""
    schema = ("doc_id long, n_shingles long, digest binary, bands array<long>, "
              + ", ".join(f"{name} long" for name in SIGNATURE))

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sizes, digests, bands, signatures = [], [], [], []
            for text in batch["text"].to_pylist():
                shingles = shingler(text)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                band, signature = sketch(minima(shingles)) if len(shingles) else (None, np.zeros(len(SIGNATURE), np.int64))
                bands.append(band)
                signatures.append(signature)
            columns = np.array(signatures, np.int64).reshape(-1, len(SIGNATURE)).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), *map(pa.array, columns)],
                ["doc_id", "n_shingles", "digest", "bands", *SIGNATURE])

    return docs.select("doc_id", "text").mapInArrow(sketch_batches, schema)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the hashes of all of its distinct shingles."""
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler(text).view(np.int64) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def estimate(left: str, right: str) -> Column:
    """Estimated similarity of the signatures of two aliased nodes, corrected for agreement by chance."""
    differing = F.lit(0)
    for name in SIGNATURE:
        bits = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        differing += F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(LOW_BITS)))
    chance = 1 / (1 << BITS)
    return (1 - differing / MINIMA - chance) / (1 - chance)


def similar_sets(left: Column, right: Column) -> Column:
    """Whether two sets of distinct shingles are similar enough, exactly."""
    both = F.size(F.array_intersect(left, right))
    return 100 * both >= SIMILARITY_PERCENT * (F.size(left) + F.size(right) - both)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
            .where(similar_sets(F.col("left"), F.col("right"))).select("a", "b"))


def links(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that connect all similar texts.

    nodes has one row per distinct shingle set: node (a doc_id), bands and
    signature. Each pair is similar; a pair may be missing only where both of
    its nodes are connected to the same hub.
    """
    rows = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(rows.join(sizes, "bucket"), "shared-buckets")

    neighbours = shared.groupBy("node").agg(F.sum("size").alias("neighbours"))
    hubs = (shared.join(neighbours, "node").groupBy("bucket")
            .agg(F.max(F.struct("neighbours", "node")).alias("hub")).select("bucket", F.col("hub.node").alias("hub")))
    involved = neighbours.select(F.col("node").alias("doc_id"))
    signatures = stored(nodes.join(neighbours.select("node"), "node", "left_semi").select("node", *SIGNATURE),
                        "signatures")
    members = stored(shared.select("bucket", "node").join(hubs, "bucket"), "bucket-members")

    sets = stored(shingle_sets(docs.join(involved, "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "shingle-sets")

    def similar(pairs: DataFrame) -> DataFrame:
        """The similar ones of pairs (a, b): by signature first, then by the full sets."""
        near = (pairs.distinct().join(signatures.withColumnRenamed("node", "a").alias("x"), "a")
                .join(signatures.withColumnRenamed("node", "b").alias("y"), "b")
                .where(estimate("x", "y") >= LEAST_ESTIMATE).select("a", "b"))
        return confirmed(near, sets)

    # Each node against the hubs of its buckets.
    to_hubs = stored(similar(members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))),
                     "hub-links")
    covered = to_hubs.toDF("hub", "node").withColumn("covered", F.lit(True))
    placed = stored(members.join(covered, ["hub", "node"], "left")
                    .withColumn("open", (F.col("node") != F.col("hub")) & F.col("covered").isNull()).drop("covered"),
                    "placed-members")

    # Nodes that a hub does not cover, against a few nodes that it does: one link also connects them to the hub.
    helpers = (placed.where("not open and node <> hub")
               .groupBy("bucket", F.pmod(F.xxhash64("node"), F.lit(HELPERS)).alias("slot"))
               .agg(F.min("node").alias("helper")))
    tried = stored(placed.where("open").join(helpers, "bucket").select("node", "hub", "helper").distinct(), "helpers")
    to_helpers = stored(similar(tried.select(F.col("helper").alias("a"), F.col("node").alias("b"))), "helper-links")
    through = (tried.join(to_helpers.toDF("helper", "node"), ["helper", "node"])
               .select("hub", "node", F.lit(True).alias("through")).distinct())
    placed = stored(placed.join(through, ["hub", "node"], "left")
                    .withColumn("open", F.col("open") & F.col("through").isNull()).drop("through"), "placed-members")

    # What is still open, against the rest of its bucket. Rows bring their full sets along, as most pairs
    # in a group of loose copies are just not similar enough, and only links shall leave the join.
    unsettled = (placed.join(placed.where("open").select("bucket").distinct(), "bucket", "left_semi")
                 .where("node <> hub").join(signatures, "node")
                 .join(sets.withColumnRenamed("doc_id", "node"), "node"))
    left, right = unsettled.where("open").alias("x"), unsettled.alias("y")
    rest = (left.join(right, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.node") != F.col("y.node"))
                      & (~F.col("y.open") | (F.col("x.node") < F.col("y.node")))
                      & (estimate("x", "y") >= LEAST_ESTIMATE)
                      & similar_sets(F.col("x.shingles"), F.col("y.shingles")))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    return to_hubs.union(to_helpers).union(rest)


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that edges (a, b) connect it to.

    Each pass gives every node the smallest label among its neighbours and
    then that label's own label, so paths shorten quickly. Passes are written
    to the shared folder; only the number of changes reaches the driver.
    """
    both = stored(edges.union(edges.select("b", "a")).distinct(), "edges").toDF("node", "other")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components")
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "other"), "other")
                   .groupBy("node").agg(F.min("component").alias("offered")))
        closer = labels.join(offered, "node").select("node", F.col("component").alias("before"),
                                                     F.least("component", "offered").alias("label"))
        jumped = (closer.join(labels.select(F.col("node").alias("label"), F.col("component").alias("further")), "label",
                              "left")
                  .select("node", F.least("label", F.coalesce("further", "label")).alias("component"),
                          "before"))
        found = stored(jumped, "components")
        labels = found.select("node", "component")
        if not found.where("component <> before").limit(1).count():
            return labels


def group_documents(docs: DataFrame) -> DataFrame:
    """n_shingles, component_id and kept for each row of docs (doc_id, text).

    Documents whose shingle sets have a similarity of at least 0.75 are
    linked; component_id is the smallest doc_id that links lead to, and kept
    marks the document with that id. A text with fewer than five words is one
    shingle; null and empty texts have none and are linked with nothing. Rows
    that share a doc_id count as one document and stay as they are. A row with
    a null doc_id takes the component of equal texts; without any it has none
    and is kept.
    """
    sketched = stored(sketches(docs), "sketches")
    classes = stored(sketched.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node")), "classes")
    representatives = (sketched.join(classes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"],
                                     "left_semi").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "node"))
    found = components(links(representatives, docs))
    labels = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))
