"""Properties of the scale-oriented plans against brute-force versions."""

import random
from dataclasses import fields, replace

import pytest
from pyspark.sql import functions as F

from cohortrec.config import RecommendConfig
from cohortrec.operators import ranking as rk
from cohortrec.operators import segments as seg
from cohortrec.operators import similarity as sim
from cohortrec.operators.pairs import _blocks, tiled_pairs
from cohortrec.plans import jobs
from cohortrec.plans import recommend as rec
from cohortrec.sources.tables import read_tables
from tests.conftest import tables_dir


@pytest.mark.parametrize("block_rows", [1, 3, 50])
def test_tiled_pairs_equal_plain_join(spark, block_rows):
    rng = random.Random(block_rows)
    left = spark.createDataFrame([(rng.choice("abc"), i) for i in range(60)], "g string, a bigint")
    right = spark.createDataFrame([(rng.choice("abd"), i) for i in range(40)], "g string, b bigint")
    got = sorted(tuple(r) for r in tiled_pairs(left, right, ["g"], "a", "b", block_rows).collect())
    want = sorted(tuple(r) for r in left.join(right, "g").select("g", "a", "b").collect())
    assert got == want


def test_no_row_is_copied_to_more_tiles_as_groups_grow(spark):
    sizes = spark.createDataFrame([(1,), (256,), (257,), (8192,), (1_000_000,)], "n bigint")
    assert [r.b for r in sizes.select(_blocks(F.col("n"), 256).alias("b")).collect()] == [1, 1, 2, 32, 32]


@pytest.mark.parametrize("k, distinct", [(1, False), (4, False), (4, True), (30, True)])
def test_bounded_top_k_equals_full_lists(spark, k, distinct):
    t = read_tables(spark, tables_dir("sf0.01"))
    p = rec.prepare(t)
    vectors = sim.item_vectors(t.prior_item_factors)
    sims = sim.anchor_similarity(p.anchored, vectors)
    full = rk.top_k(rk.apply_exclusions(rk.anchor_candidates(p.anchored, sims, p.eligible), t.exclusions), k,
                    distinct)
    bounded = rec.recommend(p, vectors, t.exclusions, RecommendConfig(k=k), distinct)
    assert sorted(tuple(r) for r in bounded.collect()) == sorted(tuple(r) for r in full.collect())


def test_recommendation_lists_are_well_formed(spark):
    df = jobs.recommend_with_published_factors(spark, tables_dir("sf0.01"))
    rows = df.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault((r.segment_id, r.user_id), []).append(r)
        assert 0 < r.similarity <= 1 + 1e-12 and r.item_id != r.anchor_item_id
    for lst in by_user.values():
        lst.sort(key=lambda r: r.rank)
        assert [r.rank for r in lst] == list(range(1, len(lst) + 1)) and len(lst) <= 150
        assert all(a.similarity >= b.similarity for a, b in zip(lst, lst[1:]))
    excl = {(r.user_id, r.group_id) for r in read_tables(spark, tables_dir("sf0.01")).exclusions.collect()}
    cands = jobs.apply_exclusions(spark, tables_dir("sf0.01"))
    assert not any((r.user_id, r.group_id) in excl for r in cands.collect())


def test_result_ignores_input_partitioning(spark):
    t = read_tables(spark, tables_dir("sf0.001"))
    a = rec.recommend_with_published_factors(t)
    shuffled = replace(t, **{f.name: getattr(t, f.name).repartition(5) for f in fields(t)})
    b = rec.recommend_with_published_factors(shuffled)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_queries_meet_their_bounds(spark, scale):
    root = tables_dir(scale)
    sizes = dict(jobs.segment_sizes(spark, root).collect())
    for r in jobs.approx_segment_sizes(spark, root).collect():
        assert abs(r.approx_user_count - sizes[r.segment_id]) <= 0.02 * sizes[r.segment_id]
    key = ["segment_id", "item_id", "other_item_id"]
    exact = jobs.item_neighbours_top_n(spark, root)
    approx = jobs.approx_item_neighbours(spark, root)
    found = approx.select(*key).join(exact.select(*key), key).count()
    assert found >= 0.9 * exact.count()
    sims = {(r.segment_id, r.item_id, r.other_item_id): r.similarity for r in jobs.item_similarity(spark, root).collect()}
    for r in approx.collect():
        assert abs(r.similarity - sims[(r.segment_id, r.item_id, r.other_item_id)]) <= 1e-9 * abs(r.similarity)
    key = ["segment_id", "user_id", "item_id"]
    exact = jobs.recommend_with_published_factors(spark, root).select(*key).distinct()
    approx = jobs.approx_recommend_published_factors(spark, root)
    assert approx.select(*key).distinct().join(exact, key).count() >= 0.9 * exact.count()


def test_unseen_predictions_cover_the_fixed_row_set(spark):
    root = tables_dir("sf0.001")
    got = jobs.unseen_item_predictions(spark, root)
    ratings = jobs._selected_ratings(spark, root)
    users = ratings.select("segment_id", "user_id").distinct()
    items = ratings.select("segment_id", "item_id").distinct()
    want = users.join(items, "segment_id").join(ratings.select("segment_id", "user_id", "item_id"),
                                                ["segment_id", "user_id", "item_id"], "left_anti")
    key = ["segment_id", "user_id", "item_id"]
    assert got.count() == got.select(*key).distinct().count()
    assert sorted(tuple(r) for r in got.select(*key).collect()) == sorted(tuple(r) for r in want.collect())
    assert got.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0


def test_select_segments_keeps_text_ids(spark):
    us = spark.createDataFrame([(1, "0950"), (2, "950"), (3, "950"), (4, "1999"), (5, "1999"), (6, "1999")],
                               "user_id bigint, segment_id string")
    # '0950' and '950' are different segments; '950' sorts after '2000' as text.
    assert dict(seg.segment_sizes(us).collect()) == {"0950": 1, "950": 2, "1999": 3}
    assert {r.segment_id for r in seg.select_segments(us).collect()} == {"0950"}
    assert {r.segment_id for r in seg.select_segments(us, compare="number").collect()} == {"0950", "950"}
