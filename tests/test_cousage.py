"""Items used by the same users: the same lists however the pairs are cut."""

from itertools import product

from cohortrec.operators.cousage import co_used_items


def test_lists_do_not_depend_on_how_pairs_are_cut(spark):
    used = {(s, u, (u * i * i + i) % 23) for s, u, i in product(("a", "b"), range(30), range(9))} | {("a", 99, i) for i in range(23)}
    rows = spark.createDataFrame(sorted(used), "segment_id string, user_id long, item_id long")
    users = {}
    for s, u, i in used:
        users.setdefault((s, i), set()).add(u)
    expected = set()
    for s, i in users:
        shared = [(j, len(users[s, i] & users[s, j]), len(users[s, i] | users[s, j])) for t, j in users if t == s and j != i]
        best = sorted((-n / either, j, n) for j, n, either in shared if n)[:4]
        expected |= {(s, i, rank, j, n, -similarity) for rank, (similarity, j, n) in enumerate(best, 1)}
    for cut in ({}, {"pairs_per_task": 400, "pairs_at_once": 50}):
        assert {tuple(r) for r in co_used_items(rows, 4, **cut).collect()} == expected


def test_pairs_of_items_are_not_shuffled(spark):
    """Users of many items: their pairs are counted where they are formed, so no exchange stands behind the count."""
    rows = spark.createDataFrame([("a", u, i) for u in range(3) for i in range(5)], "segment_id string, user_id long, item_id long")
    plan = co_used_items(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("FlatMapCoGroupsInArrow")[0]
