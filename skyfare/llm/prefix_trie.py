"""The trie of conversations that begin alike, from digests of blocks of turns.

Conversations are cut into blocks of a fixed number of turns, and grouped by the
digests of their successive blocks. Where all conversations that share what lies
before a block go on with the same block, its turns are a chain and need no
grouping of their own. Only where siblings diverge are turns compared, and then
only once for each distinct block, however many conversations hold it.

A node is named by two hashes that combine those of its blocks, so the name of
every prefix of a conversation is a running total over its blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import stored, word_array
from skyfare.operators.running import running_totals

TURNS_PER_BLOCK = 4


@dataclass
class Trie:
    """nodes: node, parent, depth, conv_id and parent_conv_id (the smallest members), n_convs, n_children,
    n_leaves and saved_words. ends: conv_id and the node that the whole conversation leads to."""

    nodes: DataFrame
    ends: DataFrame


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _hashes(block: Column, digests: Column) -> list[Column]:
    """Two independent 64-bit hashes of the first turns of a block."""
    return [F.xxhash64(F.lit(seed), block, F.array_join(digests, "")) for seed in (1, 2)]


def _extend(parent: Column, block: Column, digests: Column) -> Column:
    a, b = _hashes(block, digests)
    return F.struct(parent["a"].bitwiseXOR(a).alias("a"), parent["b"].bitwiseXOR(b).alias("b"))


def block_paths(turns: DataFrame) -> DataFrame:
    """One row for each block of each conversation: conv_id, block, parent, node and its turns.

    A turn has its depth, its words, the words before it and the digest of its role and text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    rows = stored(turns.select("conv_id", "turn", digest.alias("digest"),
                               F.size(word_array(F.col("text"))).cast("long").alias("words")), "turn-digests")
    one = F.lit(1).cast("long")
    placed = running_totals(rows, ["conv_id"], ["turn", "digest"], {"depth": ("sum", one), "upto": ("sum", F.col("words"))})
    turn = F.struct("depth", "digest", "words", (F.col("upto") - F.col("words")).alias("before"))
    blocks = stored(placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / TURNS_PER_BLOCK).alias("block"))
                    .agg(F.sort_array(F.collect_list(turn)).alias("turns")), "turn-blocks")
    a, b = _hashes(F.col("block"), F.col("turns.digest"))
    named = running_totals(blocks, ["conv_id"], ["block"], {"a": ("xor", a), "b": ("xor", b)})
    return named.select("conv_id", "block", "turns", F.struct("a", "b").alias("node"),
                        F.struct(F.col("a").bitwiseXOR(a).alias("a"), F.col("b").bitwiseXOR(b).alias("b")).alias("parent"))


def fold(paths: DataFrame, totals: dict[str, tuple]) -> DataFrame:
    """All nodes but the root, with totals over their members: node, parent, depth, words, before and the totals.

    totals maps a name to an aggregate, whose results can be aggregated again, and the column it starts from.
    """
    blocks = paths.groupBy("parent", "node", "block").agg(
        F.first("turns").alias("turns"), *[how(value).alias(name) for name, (how, value) in totals.items()])
    siblings = blocks.groupBy("parent").agg(F.count("*").alias("siblings"))

    def node(turn: Column, i: Column) -> Column:
        def upto(n: Column) -> Column:
            return _extend(F.col("parent"), F.col("block"), F.slice("turns.digest", F.lit(1), n))
        return F.struct(upto(i + 1).alias("node"), F.when(i == 0, F.col("parent")).otherwise(upto(i)).alias("parent"),
                        turn["depth"].alias("depth"), turn["words"].alias("words"), turn["before"].alias("before"))

    nodes = (blocks.join(siblings, "parent").select(F.explode(F.transform("turns", node)).alias("at"), "siblings", *totals)
             .select("at.*", "siblings", *totals))
    own = ["node", "parent", "depth", "words", "before"]
    chains = nodes.where("siblings = 1").select(*own, *totals)
    return chains.unionByName(nodes.where("siblings > 1").groupBy(*own).agg(
        *[how(F.col(name)).alias(name) for name, (how, _) in totals.items()]))


def build(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie over all conversations; the root is the empty beginning that all share.

    turns has conv_id, turn, role and text. Turns are taken by turn, nulls first;
    those with equal numbers in a fixed order. Null roles and texts count as empty,
    repeated rows are repeated turns, null conv_ids form one conversation, and other
    columns are ignored. conversations lists the conv_ids where some have no turns;
    those belong to the root. Without any conversation there are no nodes.

    saved_words is what storing shared turns once saves in the subtree of a node:
    the words of each node's turn for all its members but one.
    """
    paths = stored(block_paths(turns), "conversation-blocks")
    ids = (turns if conversations is None else conversations).select("conv_id").distinct()

    # A conversation's own words are those of nodes whose smallest member it is. Every
    # other word of it is shared, and stands in the subtree of each node on its path.
    first = stored(fold(paths, {"least": (F.min, F.struct("conv_id"))}), "trie-nodes")
    children = stored(first.groupBy("parent").agg(F.count("*").alias("n_children")), "trie-children").toDF("node", "n_children")
    own = (first.join(children, "node", "left").groupBy(F.col("least.conv_id").alias("conv_id"))
           .agg(F.sum("words").alias("own"), F.max(F.col("n_children").isNull().cast("long")).alias("leaves")))
    last = paths.groupBy("conv_id").agg(F.max(F.struct(
        "block", F.element_at("turns", -1).alias("turn"), "node")).alias("last"))

    def with_id(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("conv_id", "_id")
        return left.join(right, left["conv_id"].eqNullSafe(right["_id"]), "left").drop("_id")

    zero = F.lit(0).cast("long")
    members = stored(with_id(with_id(ids, last), own).select(
        "conv_id", F.coalesce("last.node", _root()).alias("end"), F.coalesce("leaves", zero).alias("leaves"),
        (F.coalesce(F.col("last.turn.before") + F.col("last.turn.words"), zero) - F.coalesce("own", zero)).alias("shared")),
        "trie-members")

    totals = {"n_convs": (F.sum, F.lit(1).cast("long")), "least": (F.min, F.struct("conv_id", "shared")),
              "shared": (F.sum, F.col("shared")), "n_leaves": (F.sum, F.col("leaves"))}
    root = (members.agg(*[how(value).alias(name) for name, (how, value) in totals.items()]).where("n_convs > 0")
            .select(_root().alias("node"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"), zero.alias("depth"),
                    zero.alias("words"), zero.alias("before"), *totals))
    nodes = stored(root.unionByName(fold(with_id(paths, members), totals)), "trie-totals")
    parents = nodes.select(F.col("node").alias("parent"), F.col("least.conv_id").alias("parent_conv_id"))
    found = (nodes.join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "parent", "depth", F.col("least.conv_id").alias("conv_id"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("shared") - F.col("least.shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_words")))
    return Trie(found, members.select("conv_id", F.col("end").alias("node")))
