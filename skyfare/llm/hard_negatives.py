"""Hard negatives for training embedding models, found with angular triangle bounds.

Every vector is stored with its norm and its angle to the nearest of a few
reference directions. By the triangle inequality for angles, the cosine of an
anchor and a candidate lies between cos(a + c) and cos(a - c), where a and c
are their angles to the same reference. Times both norms, and widened by more
than floating point can err, that bounds their inner product. Only candidates
whose bounds overlap the scores wanted are scored, in whole numbers.

Candidates lie in blocks of one reference and a narrow range of angles, so most
bounds are checked once for a block, and anchors only go to blocks they need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyfare.llm.common import stored

REFERENCES = 4
# Vectors that the reference directions are chosen from; any choice gives the same results.
SAMPLED_VECTORS = 2000
ANGLE_STEPS = 64
LABEL_GROUPS = 8
CANDIDATES_PER_BLOCK = 8192
ANCHORS_PER_GROUP = 4096
ANCHORS_AT_ONCE = 128
# Bounds are widened by this share of the largest possible score.
SLACK = 1e-7


def matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
    width = max(width, int(sizes.max(initial=0)))
    vectors = np.zeros((len(sizes), width), np.int64)
    vectors[np.arange(width) < sizes[:, None]] = flat
    return vectors


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(1))


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each vector to each reference direction; a right angle for a vector of zeros."""
    width = max(vectors.shape[1], references.shape[1])
    left, right = (np.pad(x.astype(np.float64), ((0, 0), (0, width - x.shape[1]))) for x in (vectors, references))
    return np.arccos(np.clip(left @ right.T / np.maximum(norms(vectors), 1e-300)[:, None], -1, 1))


def score(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products. Doubles hold them, and every partial sum, as long as norms allow no larger ones."""
    if norms(anchors).max(initial=0) * norms(candidates).max(initial=0) < 2**52:
        return (anchors.astype(np.float64) @ candidates.astype(np.float64).T).astype(np.int64)
    return anchors @ candidates.T


def choose_references(sample: np.ndarray) -> np.ndarray:
    """Directions that many sampled vectors lie close to, each far from those chosen before."""
    unit = sample[norms(sample) > 0]
    unit = unit / norms(unit)[:, None]
    chosen = []
    while len(unit) and len(chosen) < REFERENCES:
        close = unit @ unit.T
        chosen.append(unit[(np.maximum(close, 0) ** 8).sum(1).argmax()])
        unit = unit[unit @ chosen[-1] < 0.7]
    return np.array(chosen) if chosen else np.zeros((1, max(sample.shape[1], 1)))


def index_vectors(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """rows with the number of the nearest reference, the angle to it, its step, and the norm."""
    def locate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            vectors = matrix(batch)
            every = angles(vectors, references)
            nearest = every.argmin(1)
            angle = every[np.arange(len(every)), nearest]
            step = np.minimum(angle / np.pi * ANGLE_STEPS, ANGLE_STEPS - 1).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(nearest.astype(np.int32)), pa.array(step), pa.array(angle), pa.array(norms(vectors))],
                ["reference", "step", "angle", "norm"])

    place = F.arrow_udf(locate, "reference int, step int, angle double, norm double")
    return rows.withColumn("place", place("vector")).select("*", "place.*").drop("place")


def route(anchors: DataFrame, cells: list, references: np.ndarray) -> DataFrame:
    """anchors, each with every `block` that may hold a score from its `low` to its `high`.

    low and high may be null for no limit. With `label_group`, only blocks of that group count.
    """
    group, reference, start, number, nearest, farthest, longest = (np.array(c) for c in zip(*(
        (c["label_group"], c["reference"], c["first_block"], c["blocks"], c["nearest"], c["farthest"], c["longest"])
        for c in cells)))

    def blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for vectors, groups, low, high in batches:
            own = matrix(vectors)
            angle, top = angles(own, references)[:, reference], norms(own)[:, None] * longest
            low, high = (x.to_numpy(zero_copy_only=False).astype(np.float64)[:, None] for x in (low, high))
            # The closest and the farthest that a candidate of the cell can be from the anchor.
            gap = np.maximum(0, np.maximum(angle - farthest, nearest - angle))
            most = np.where(np.cos(gap) > 0, top * np.cos(gap), 0) + SLACK * top
            total = angle + np.where(np.abs(angle + farthest - np.pi) < np.abs(angle + nearest - np.pi), farthest, nearest)
            total = np.where((angle + nearest <= np.pi) & (angle + farthest >= np.pi), np.pi, total)
            # Candidates may be short, which brings a positive score down to nothing.
            least = np.minimum(top * np.cos(total), 0) - SLACK * top
            wanted = (np.isnan(low) | (most >= low)) & (np.isnan(high) | (least <= high))
            only = groups.to_numpy(zero_copy_only=False).astype(np.float64)[:, None]
            wanted &= np.isnan(only) | (only == group)
            yield pa.array([np.concatenate([np.arange(s, s + n) for s, n in zip(start[w], number[w])] or [[]]).astype(np.int64)
                            for w in wanted], pa.list_(pa.int64()))

    to_blocks = F.arrow_udf(blocks, "array<long>")
    return anchors.withColumn("block", F.explode(to_blocks("vector", "label_group", "low", "high")))


def overlapping(anchors: dict, candidates: dict, references: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which candidates of a block have score bounds that overlap the range of any of the anchors."""
    mine = angles(anchors["vector"], references[candidates["reference"][:1]])
    long, angle = norms(anchors["vector"])[:, None] * candidates["norm"], candidates["angle"]
    slack = SLACK * long
    return ((long * np.cos(mine - angle) + slack >= low[:, None])
            & (long * np.cos(mine + angle) - slack <= high[:, None])).any(0)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of the k highest allowed scores of each row; ties go to the first column."""
    left = np.where(allowed, scores, np.iinfo(np.int64).min)
    for _ in range(min(k, left.shape[1])):
        columns = left.argmax(1)
        rows = np.flatnonzero(left[np.arange(len(left)), columns] > np.iinfo(np.int64).min)
        yield rows, columns[rows]
        left[np.arange(len(left)), columns] = np.iinfo(np.int64).min


def scan(indexed: DataFrame, anchors: DataFrame, groups: int, search: Callable, schema: str) -> DataFrame:
    """Runs search on every block of candidates with each group of the anchors routed to it, a task for each pair."""
    names = [part.split()[0] for part in schema.split(",")]

    def columns(table: pa.Table, width: int) -> dict[str, np.ndarray]:
        found = {c: table[c].to_numpy() for c in table.column_names if c not in ("vector", "positives")}
        return found | {"vector": matrix(table["vector"], width)}

    def meet(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if candidates.num_rows and anchors.num_rows:
            width = max(matrix(t["vector"]).shape[1] for t in (candidates, anchors))
            block = columns(candidates.sort_by("vec_id"), width)
            for start in range(0, anchors.num_rows, ANCHORS_AT_ONCE):
                part = anchors.slice(start, ANCHORS_AT_ONCE)
                found += search(columns(part, width), part, block)
        rows = np.concatenate(found, axis=1) if found else np.zeros((len(names), 0), np.int64)
        return pa.table({name: pa.array(row) for name, row in zip(names, rows)})

    # An anchor group holds a bounded number of anchors, so a block is copied once for each group.
    groups_of = F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))
    blocks = (indexed.withColumn("group", F.explode(groups_of))
              .select("block", "group", "vec_id", "label", "vector", "reference", "angle", "norm"))
    asked = anchors.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
    asked = asked.toDF(*asked.columns)  # new names, as both sides come from one table
    return (blocks.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(meet, schema))


def ranked(found: DataFrame, keys: list[str], chosen: str, by: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(by).desc(), chosen)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         least: int = 50, most: int = 95) -> DataFrame:
    """Negatives for each anchor and each of its positives.

    rows has vec_id, label and vector, an array of whole numbers. An anchor's
    positives are the other rows of its label with the highest inner product;
    its negatives are the best rows of other labels whose score is from `least`
    to `most` percent of the positive's. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; anchors without positives or negatives have no row. Rows
    with a null id, label or vector take no part, and rows that share an id
    count once, with their smallest label and vector. Other columns are ignored.
    """
    rows = (rows.where("vec_id is not null and label is not null and vector is not null")
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_VECTORS).select("vector").toArrow()
    references = choose_references(matrix(sample["vector"]))
    indexed = stored(index_vectors(rows, references).withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False)))
                     .withColumn("label_group", F.pmod(F.xxhash64("label"), F.lit(LABEL_GROUPS)).cast("int")), "angles")

    # At most LABEL_GROUPS x REFERENCES x ANGLE_STEPS cells; a full one is cut into several blocks.
    keys = ["label_group", "reference", "step"]
    cells, first = [], 0
    for cell in indexed.groupBy(*keys).agg(
            F.count("*").alias("n"), F.sum(F.col("is_anchor").cast("long")).alias("anchors"), F.min("angle").alias("nearest"),
            F.max("angle").alias("farthest"), F.max("norm").alias("longest")).orderBy(*keys).collect():
        cells.append(cell.asDict() | {"first_block": first, "blocks": -(-cell["n"] // CANDIDATES_PER_BLOCK)})
        first += cells[-1]["blocks"]
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    if not cells:
        return rows.sparkSession.createDataFrame([], schema).select(
            "anchor_id", "positive_id", F.lit(0).alias("rank"), "negative_id", "positive_score", "negative_score")
    groups = -(-sum(c["anchors"] for c in cells) // ANCHORS_PER_GROUP) or 1
    places = rows.sparkSession.createDataFrame([(*(c[k] for k in keys), c["first_block"], c["blocks"]) for c in cells],
                                               "label_group int, reference int, step int, first_block long, blocks long")
    blocks = (indexed.join(F.broadcast(places), keys)
              .withColumn("block", F.col("first_block") + F.pmod(F.xxhash64("vec_id"), F.col("blocks"))))

    def find_positives(own: dict, _: pa.Table, block: dict) -> list[np.ndarray]:
        same = own["label"][:, None] == block["label"]
        same &= own["vec_id"][:, None] != block["vec_id"]
        near = np.flatnonzero(same.any(0))
        scores = score(own["vector"], block["vector"][near])
        return [np.stack([own["vec_id"][r], block["vec_id"][near[c]], scores[r, c]])
                for r, c in best(scores, same[:, near], positives)]

    anchors = indexed.where("is_anchor").select("vec_id", "label", "vector", "label_group")
    nothing = F.lit(None).cast("double")
    asked = route(anchors.withColumn("low", nothing).withColumn("high", nothing), cells, references)
    found = scan(blocks, asked.select("block", "vec_id", "label", "vector"), groups, find_positives,
                 "anchor_id long, vec_id long, score long")
    # Scores below zero have no range of negatives: its lower end would lie above its upper end.
    pairs = stored(ranked(found, ["anchor_id"], "vec_id", "score", positives).where("score >= 0")
                   .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")), "positives")

    def find_negatives(own: dict, asked: pa.Table, block: dict) -> list[np.ndarray]:
        near = np.flatnonzero(overlapping(own, block, references, own["low"], own["high"]))
        scores, other = score(own["vector"], block["vector"][near]), own["label"][:, None] != block["label"][near]
        listed, result = asked["positives"].to_pylist(), []
        for i in range(positives):
            has = np.array([len(p) > i for p in listed])
            ids, top = (np.array([p[i][c] if len(p) > i else 0 for p in listed], np.int64) for c in ("vec_id", "score"))
            low, high = limits(top)
            allowed = other & has[:, None] & (scores >= low[:, None]) & (scores <= high[:, None])
            result += [np.stack([own["vec_id"][r], ids[r], top[r], block["vec_id"][near[c]], scores[r, c]])
                       for r, c in best(scores, allowed, negatives)]
        return result

    def limits(top):
        """The whole scores from least to most percent of top, both ends included."""
        whole, rest = np.divmod(top, 100)  # the product with a percentage could be too large
        return whole * least - (-rest * least // 100), whole * most + rest * most // 100

    highest, lowest = (f(F.col("positives.score")).cast("double") for f in (F.array_max, F.array_min))
    ranges = (anchors.join(pairs, anchors["vec_id"] == pairs["anchor_id"]).drop("anchor_id").drop("label_group")
              .withColumn("label_group", F.lit(None).cast("int"))
              .withColumn("low", lowest * least / 100 * (1 - SLACK)).withColumn("high", highest * most / 100 * (1 + SLACK)))
    asked = route(ranges, cells, references)
    found = scan(blocks, asked.select("block", "vec_id", "label", "vector", "positives", "low", "high"), groups,
                 find_negatives, schema)
    return ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
