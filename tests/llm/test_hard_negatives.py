"""Hard negatives against a search that scores every pair, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunledger.llm import hard_negatives


def plain_search(rows, anchors):
    found = []
    vectors = {i: np.array(vector) for i, _, vector in rows}
    labels = {i: label for i, label, _ in rows}
    for anchor in anchors:
        scores = sorted((-int(vectors[i] @ vectors[anchor]), i) for i in vectors if i != anchor)
        same = [(i, -score) for score, i in scores if labels[i] == labels[anchor]][:5]
        for positive, most in same:
            fit = [(i, -score) for score, i in scores if labels[i] != labels[anchor] and 80 * most <= -100 * score <= 100 * most]
            found += [(anchor, positive, n + 1, i, most, score) for n, (i, score) in enumerate(fit[:5])]
    return sorted(found)


@pytest.mark.parametrize("spread", [3, 40])
def test_matches_scoring_every_pair(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-100, 100, (6, 8))
    vectors = centres[rng.integers(0, 6, 900)] + rng.integers(-spread, spread, (900, 8))
    vectors[100:130] = vectors[100]  # ties
    vectors[200] = 0
    labels = np.where(rng.random(900) < 0.4, 1, rng.integers(0, 5, 900))
    rows = [(i, int(labels[i]), vectors[i].astype(float).tolist()) for i in range(900)]
    odd = [(1000, None, [1.0] * 8), (1020, 1, None), (1040, 1, [None] * 8), (1060, 1, [float("nan")] * 8), (None, 1, [1.0] * 8), rows[100], (120, 9, [1e6] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, label int, vector array<double>").withColumn("rank", F.lit(0))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0, group_vectors=300, group_anchors=20)
    expected = plain_search(rows, range(0, 900, 20))
    assert len(expected) > 50 and sorted(map(tuple, found.collect())) == expected


def test_search_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(5000, 4)) * 10)
    vectors[7] = 300
    lists = hard_negatives.SortedLists(np.arange(5000), vectors)
    scored = []
    window = hard_negatives.TopWindow(1)
    lists.search(np.ones(4), [window], lambda found: scored.extend(found) or np.ones(len(found), bool))
    assert window.ids.tolist() == [7] and len(scored) < 100


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 2 == 0).count() == 0
