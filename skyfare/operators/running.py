"""Running totals within groups of any size.

A window function sends each of its groups to one task. Here the rows are
range-partitioned by group and order instead, so a large group lies in several
slices. Each slice is summed on its own, and what the earlier slices of the
same group add up to is added afterwards; only groups that lie across slices
need that, one row for each slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What each kind of total does to rows, and how two partial totals combine.
KINDS = {
    "sum": (F.sum, lambda a, b: a + b),
    "max": (F.max, F.greatest),
    "xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b)),
}


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """df with the running total of each value up to and including the row, per group of keys.

    totals maps new column names to a kind (sum, max or xor) and a value that is
    not null. Rows are taken in ascending order, nulls first; rows that tie in
    `order` get totals in any order. Null keys form a group. df is evaluated
    twice, so what is costly to compute should be stored first.
    """
    values = {f"_{name}": value for name, (_, value) in totals.items()}
    # Slice numbers depend on how the rows were dealt, so they are fixed before they are used twice.
    sliced = (df.withColumns(values).repartitionByRange(*keys, *order)
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    parts = sliced.groupBy("_slice", *keys).agg(*[KINDS[kind][0](f"_{name}").alias(f"_{name}")
                                                  for name, (kind, _) in totals.items()])
    # Groups that lie in one slice need nothing from others, so all but one row for each slice drop out.
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(F.col("_slice").alias("_in"), *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                          *[KINDS[kind][0](f"_{name}").over(earlier).alias(f"_before_{name}")
                            for name, (kind, _) in totals.items()]).where(f"_before_{next(iter(totals))} is not null")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)],
                  F.col("_slice") == F.col("_in"))
    here = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.withColumns({f"_{name}": KINDS[kind][0](f"_{name}").over(here) for name, (kind, _) in totals.items()})
    joined = summed.join(F.broadcast(before), same, "left")
    return joined.select(*df.columns, *[
        F.when(F.col(f"_before_{name}").isNull(), F.col(f"_{name}"))
        .otherwise(KINDS[kind][1](F.col(f"_before_{name}"), F.col(f"_{name}"))).alias(name)
        for name, (kind, _) in totals.items()])
