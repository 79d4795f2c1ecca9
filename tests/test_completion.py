"""Derived vectors, neighbour drift and tuned models against plain versions and laws."""

import math

import numpy as np
import pytest
from cohortrec.operators.drift import neighbour_drift
from cohortrec.plans import jobs
from tests.conftest import tables_dir


def usable(v):
    return v is not None and len(v) == 10 and not any(map(math.isnan, v)) and any(v)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_derived_vectors_equal_least_squares(spark, scale):
    root = tables_dir(scale)
    table = lambda name: spark.read.parquet(f"{root}/{name}.parquet").collect()
    published = {(r.segment_id, r.item_id): r.features for r in table("prior_item_factors") if usable(r.features)}
    users = {(r.segment_id, r.user_id): r.features for r in table("prior_user_factors") if usable(r.features)}
    seen = {}
    for r in jobs.build_ratings(spark, root).collect():
        if (r.segment_id, r.item_id) not in published and (r.segment_id, r.user_id) in users:
            seen.setdefault((r.segment_id, r.item_id), []).append((users[r.segment_id, r.user_id], r.rating))
    found = {(r.segment_id, r.item_id): r for r in jobs.complete_item_vectors(spark, root).collect()}
    assert set(found) == set(published) | set(seen) and seen
    for key, r in found.items():
        if key in published:
            assert (r.source, r.features) == ("published", published[key])
        else:
            # Ridge regression as plain least squares: one more row per dimension pulls the vector towards zero.
            u, rating = (np.array(x, float) for x in zip(*seen[key]))
            pull = math.sqrt(0.01 * len(u)) * np.eye(10)
            best = np.linalg.lstsq(np.vstack((u, pull)), np.append(rating, np.zeros(10)), rcond=None)[0]
            assert r.source == "derived" and np.allclose(r.features, best, rtol=1e-6, atol=1e-8)


def test_a_model_does_not_drift_from_itself(spark):
    rng = np.random.default_rng(3)
    rows = [("s", i, rng.normal(size=10).tolist()) for i in range(40)] + [("t", 1, [1.0] * 10)]
    schema = "segment_id string, item_id bigint, features array<float>"
    old = spark.createDataFrame(rows, schema)
    assert {r.segment_id: tuple(r)[1:] for r in neighbour_drift(old, old, 5).collect()} == {"s": (40, 0, 0, 1.0), "t": (1, 0, 0, 1.0)}
    turned = spark.createDataFrame([(s, i, [-x if i % 2 else x for x in v]) for s, i, v in rows[5:40]] + [("u", 2, [1.0] * 10)], schema)
    found = {r.segment_id: tuple(r)[1:] for r in neighbour_drift(old, turned, 5).collect()}
    assert found["t"] == (0, 1, 0, None) and found["u"] == (0, 0, 1, None)
    assert found["s"][:3] == (35, 5, 0) and 0 < found["s"][3] < 0.7


def test_drift_counts(spark):
    root = tables_dir("sf0.001")
    rated = jobs._selected_ratings(spark, root).select("segment_id", "item_id").distinct().groupBy("segment_id").count()
    fitted = {r.segment_id: r["count"] for r in rated.collect()}
    found = jobs.segment_similarity_drift(spark, root).collect()
    assert {r.segment_id: r.shared_items + r.fitted_only_items for r in found} == fitted
    assert all(0 <= r.mean_overlap <= 1 for r in found if r.shared_items)
