"""Exact top-k search by inner product over an impact-ordered index.

Candidates are indexed in blocks. Each component is written as a sum of
quantised impacts, so many steps of a large unit and then of ever smaller ones,
and each impact is a posting in the segment of its unit. Segments are processed
score-at-a-time, from the largest unit down, for many queries at once. What a
candidate can still gain is bounded by the lengths of the query and of what the
candidate has left in later segments. Once this proves that only few candidates
can enter a query's top k, they are rescored exactly and the query is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Every candidate is copied once for each block of queries, so these are large.
CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 16384
QUERIES_AT_ONCE = 256
# The most steps of its unit that an impact has.
STEPS = 128
# Candidates left per query, as a multiple of k, at which exact rescoring is cheaper than going on.
FEW = 8


def quantised(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) for each component as a double; null if any component is null or not finite."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(scale * x)))


class ImpactIndex:
    """A block of candidates whose components are split into segments of falling quantised impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        left = self.vectors.astype(np.float64)
        self.lengths = np.sqrt((left ** 2).sum(1))
        largest = np.abs(left).max(initial=1)
        self.segments, self.remaining = [], []
        unit = np.inf
        while unit > 1:  # whole numbers have nothing left after steps of one
            unit = max(2.0 ** np.ceil(np.log2(largest / STEPS)), 1.0)
            impacts = np.rint(left / unit) * unit
            left -= impacts
            # Nearly every component has a posting, so a segment's lists are stored as dense rows, one per dimension.
            self.segments.append(np.ascontiguousarray(impacts.T))
            self.remaining.append(np.sqrt((left ** 2).sum(1)))
            largest = unit / 2
        self.ended = [0] * len(self.segments)  # queries that were done after each segment

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yields each query's id, with the ids and exact scores of its k best in this block."""
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            here = slice(start, start + QUERIES_AT_ONCE)
            yield from self._search(query_ids[here], queries[here], min(k + 1, len(self.ids)))  # a query may meet itself

    def _search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        open_, exact = np.arange(len(queries)), queries.astype(np.float64)
        lengths = np.sqrt((exact ** 2).sum(1))
        partial = np.zeros((len(queries), len(self.ids)))
        for at, segment in enumerate(self.segments):
            partial += exact[open_] @ segment
            # What later segments can add or take away, with room for rounding.
            slack = lengths[open_, None] * (self.remaining[at] * (1 + 1e-9) + self.lengths * 1e-12) + 1e-6
            sure = np.partition(partial - slack, -k, axis=1)[:, -k]
            possible = partial + slack >= sure[:, None]
            done = (possible.sum(1) <= FEW * k) | (at == len(self.segments) - 1)
            self.ended[at] += int(done.sum())
            for row in np.flatnonzero(done):
                members, query = np.flatnonzero(possible[row]), open_[row]
                scores = self.vectors[members] @ queries[query]
                own = self.ids[members] != query_ids[query]
                members, scores = members[own], scores[own]
                best = np.lexsort((self.ids[members], -scores))[:k]
                yield query_ids[query], self.ids[members[best]], scores[best]
            open_, partial = open_[~done], partial[~done]
            if not len(open_):
                return


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """ids and vectors of a table, shorter vectors filled up with zeros."""
    column = table["vector"].combine_chunks()
    sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(sizes), width), np.int64)
    vectors[np.arange(width) < sizes[:, None]] = flat
    return table["vec_id"].to_numpy(), vectors


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k candidates with the largest inner product for each query: query_id, rank, vec_id, score.

    vectors has vec_id and vector, an array of whole numbers; is_query tells
    which rows are also queries. Each query meets every vector but its own;
    ties go to the smaller vec_id. Rows with a null id or vector take no part.
    Rows that share an id count once, with the smallest of their vectors.
    Vectors of different length are compared as if the shorter ended in zeros.
    """
    rows = (vectors.where("vec_id is not null and vector is not null")
            .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("is_query", is_query))
    candidates, queries = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("is_query").cast("long")), F.lit(0))).first()
    blocks, query_blocks = -(-candidates // CANDIDATES_PER_BLOCK) or 1, -(-queries // QUERIES_PER_BLOCK) or 1

    # Every block of queries meets every block of candidates, each pair in a task of its own.
    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1))))
                .select("candidate_block", "query_block", "vec_id", "vector"))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if candidates.num_rows and queries.num_rows:
            width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (candidates, queries))
            index = ImpactIndex(*_matrix(candidates, width))
            for query, ids, scores in index.search(*_matrix(queries, width), k):
                found += [(query, i, s) for i, s in zip(ids[:k], scores[:k])]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({name: pa.array(np.array(c, np.int64)) for name, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["candidate_block", "query_block"]
    best = (dealt(rows, "candidate_block", blocks, "query_block", query_blocks).groupBy(*keys)
            .cogroup(dealt(rows.where("is_query"), "query_block", query_blocks, "candidate_block", blocks).groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
