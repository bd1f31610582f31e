"""Hard negatives equal a brute-force search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfare.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def brute_force(rows, is_anchor, least, most, positives=5, negatives=3):
    kept = {}
    for i, label, vector, _ in rows:
        if None not in (i, label, vector):
            kept[i] = min(kept.get(i, (label, vector)), (label, vector))
    found = []
    for a, (label, vector) in kept.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, l == label) for i, (l, v) in kept.items() if i != a)
        for p, i, _ in [s for s in scores if s[2]][:positives]:
            fit = [s for s in scores if not s[2] and least * -p <= 100 * -s[0] <= most * -p][:negatives]
            found += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("scale,least,most", [(40, 50, 95), (3, 50, 95), (200_000_000, 10, 100)])
def test_negatives_equal_brute_force(spark, scale, least, most, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_GROUP", 30)
    rng = np.random.default_rng(scale % 97)
    centre = rng.normal(size=6)
    # A third of all rows lie close together; small scales bring many ties.
    vectors = [(centre * 3 + rng.normal(size=6) * 0.1 if i % 3 == 0 else rng.normal(size=6)) * scale for i in range(400)]
    rows = [(i, int(rng.integers(3)), [int(x) for x in v], "clash") for i, v in enumerate(vectors)]
    # Made up: rows without a part, of other lengths, repeated ones, and ids with two vectors.
    rows += [(None, 1, [1, 2], None), (900, None, [1, 2], None), (901, 1, None, None), (902, 1, [], None),
             (903, 2, [scale], None), (904, 1, [0] * 6, None), rows[5], (5, 0, [scale] * 7, None)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0, least=least, most=most)
    want = brute_force(rows, lambda i: i % 4 == 0, least, most)
    assert sorted(map(tuple, found.collect())) == want
    assert len(want) > 100


def test_tables_without_anchors_or_rows_have_no_negatives(spark):
    rows = spark.createDataFrame([(1, 1, [1, 2], ""), (2, 2, [1, 2], "")], SCHEMA)
    for table, anchor in ((rows.limit(0), F.lit(True)), (rows, F.lit(False)), (rows, F.lit(None).cast("boolean"))):
        found = hard_negatives.mine(table, anchor)
        assert found.isEmpty()
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
