"""The best pairs of each row equal those of a plain join, and no others leave their task."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortrec.config import RecommendConfig
from cohortrec.operators.best_pairs import best_pairs
from cohortrec.operators.similarity import item_vectors
from cohortrec.plans import recommend as rec


def _table(spark, n, seed):
    # Few different values, so that many scores are equal; row 3 has a far longer vector.
    vectors = np.random.default_rng(seed).integers(-2, 3, (n, 3)).astype(float)
    vectors[:, 0] += 0.5
    vectors[3] *= 1000
    return [("s" if i % 5 else "t", i, v.tolist()) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("most", [(16_384, 131_072), (7, 11)])
@pytest.mark.parametrize("positive, other", [(True, True), (False, False)])
def test_equals_a_plain_join(spark, most, positive, other):
    left, right = _table(spark, 60, 1), _table(spark, 90, 2)
    depth = {i: 1 + i % 9 for _, i, _ in left}
    norm = (lambda v: float(np.sqrt(sum(x * x for x in v)))) if positive else (lambda v: 1.0)
    got = best_pairs(spark.createDataFrame([(*r, norm(r[2]), depth[r[1]]) for r in left],
                                           "g string, x bigint, a array<double>, na double, depth bigint"),
                     spark.createDataFrame([(*r, norm(r[2])) for r in right], "g string, y bigint, b array<double>, nb double"),
                     ["g"], "x", "y", 3, positive, other, most)
    found = {}
    for r in got.collect():
        found.setdefault(r.x, []).append((-r.score, r.y))
    want = {}
    for g, x, a in left:
        scores = [(-((a[0] * b[0] + a[1] * b[1] + a[2] * b[2]) / norm(a) / norm(b)), y) for h, y, b in right
                  if g == h and not (other and x == y)]
        want[x] = sorted(s for s in scores if s[0] < 0 or not positive)[:depth[x]]
    assert {x: sorted(rows)[:depth[x]] for x, rows in found.items()} == {x: rows for x, rows in want.items() if rows}
    if most[1] > len(right):
        assert all(len(rows) <= depth[x] for x, rows in found.items())


def test_candidates_beyond_what_members_need_stay_behind(spark):
    vectors = item_vectors(spark.createDataFrame([("s", i, [1.0, i / 500]) for i in range(500)],
                                                 "segment_id string, item_id bigint, features array<float>"), dim=2)
    anchored = spark.createDataFrame([("s", user, user % 40, 1) for user in range(80)],
                                     "segment_id string, user_id bigint, anchor_item_id bigint, grade_label int")
    eligible = spark.range(500).select(F.col("id").alias("item_id"), (F.col("id") % 100).alias("group_id"), F.lit(1).alias("grade_label"))
    exclusions = spark.createDataFrame([(7, 8), (7, 8), (7, 9)], "user_id bigint, group_id bigint")
    depths = rec.list_depths(anchored, exclusions, eligible, k=3)
    assert {r.anchor_item_id: r.depth for r in depths.collect()} == {i: 13 if i == 7 else 3 for i in range(40)}
    pool = rec.candidate_pool(anchored, vectors, eligible, RecommendConfig(k=3, rank=2), depths=depths)
    assert pool.count() == 39 * 3 + 13


def test_each_list_leaves_its_task_as_one_row_in_order(spark):
    left = spark.createDataFrame([("s", i, [1.0, i / 9], 1.0, 1 + i % 4) for i in range(9)],
                                 "g string, x bigint, a array<double>, na double, depth bigint")
    right = spark.createDataFrame([("s", i, [i % 5 - 2.0, 1.0], 1.0, [i, -i]) for i in range(20)],
                                  "g string, y bigint, b array<double>, nb double, groups array<bigint>")
    rows = best_pairs(left, right, ["g"], "x", "y", 2).orderBy("x", F.desc("score"), "y").collect()
    lists = best_pairs(left, right, ["g"], "x", "y", 2, matches="found").collect()
    assert len(lists) == len({r.x for r in rows})
    assert [(r.x, p.score, p.y, p.groups) for r in sorted(lists, key=lambda r: r.x) for p in r.found] == [
        (r.x, r.score, r.y, r.groups) for r in rows]


@pytest.mark.parametrize("distinct", [False, True])
def test_lists_searched_in_parts_equal_whole_ones(spark, monkeypatch, distinct):
    vectors = item_vectors(spark.createDataFrame([("s", i, [1.0, i % 7 / 7]) for i in range(60)],
                                                 "segment_id string, item_id bigint, features array<float>"), dim=2)
    anchored = spark.createDataFrame([("s", user, user % 10, 1) for user in range(20)],
                                     "segment_id string, user_id bigint, anchor_item_id bigint, grade_label int")
    eligible = spark.range(120).select((F.col("id") % 60).alias("item_id"), (F.col("id") % 13).alias("group_id"), F.lit(1).alias("grade_label"))
    exclusions = spark.createDataFrame([(7, 8), (7, 9), (12, 1)], "user_id bigint, group_id bigint")
    config = RecommendConfig(k=5, rank=2)
    depths = rec.list_depths(anchored, exclusions, eligible, k=5)

    def lists(pool):
        return sorted(tuple(r) for r in rec.bounded_top_k(anchored, pool, exclusions, eligible, 5, distinct).collect())

    whole = lists(rec.candidate_pool(anchored, vectors, eligible, config))
    assert lists(rec.candidate_lists(anchored, vectors, eligible, depths, config)) == whole
    monkeypatch.setattr(rec, "best_pairs", lambda *a, **o: best_pairs(*a, **o, most=(4, 9)))
    assert lists(rec.candidate_lists(anchored, vectors, eligible, depths, config)) == whole
