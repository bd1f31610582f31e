"""Running totals equal a plain loop, also where one group holds most rows."""

from __future__ import annotations

import random

from skyfare.operators.running import running_totals
from pyspark.sql import functions as F


def test_running_totals_of_groups_larger_than_a_slice(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 1, None, 2, rng.randint(3, 40)]), i if rng.random() < 0.99 else None, rng.randint(-50, 50))
            for i in range(3000)]
    # At most one row of a group has no place, so that the order is total.
    rows = list({(k, p): (k, p, v) for k, p, v in rows}.values())
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "k int, place int, v long").repartition(5)
    found = running_totals(table, ["k"], ["place"], {"total": ("sum", F.col("v")), "top": ("max", F.col("v")),
                                                     "mixed": ("xor", F.col("v"))})
    want, state = [], {}
    for k, p, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0)):
        total, top, mixed = state.get(k, (0, -99, 0))
        state[k] = total + v, max(top, v), mixed ^ v
        want.append((k, p, v, *state[k]))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    whole = running_totals(table.where("place is not null"), [], ["place", "k"], {"n": ("sum", F.lit(1))})
    assert [r.n for r in whole.orderBy("place", "k").collect()] == list(range(1, whole.count() + 1))
