"""Small hand-made inputs for the rules that the generated tables rarely exercise."""

import datetime as dt

import pytest

from cohortrec.config import RecommendConfig
from cohortrec.operators import anchors as anc
from cohortrec.operators import ranking as rk
from cohortrec.operators import ratings as rt
from cohortrec.operators import segments as seg
from cohortrec.operators import similarity as sim
from cohortrec.plans import recommend as rec
from cohortrec.sources.usage import ingest_usage, quarantine_usage, type_usage

TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def usage_rows(spark, rows):
    """rows: (log_id, user_id, item_id, period, score text)."""
    return spark.createDataFrame([(*r, TS) for r in rows],
                                 "log_id bigint, user_id bigint, item_id bigint, period string, score string, "
                                 "logged_at timestamp")


def test_score_typing_and_quarantine(spark):
    raw = usage_rows(spark, [
        (1, 10, 100, "202401", " 88.5 "), (2, 10, 100, "202401", "1e2"), (3, 10, 100, "202401", "N/A"),
        (4, 10, 100, "202401", "NaN"), (5, 10, 100, "202401", "7O.00"), (6, 10, 100, "202401", None),
        (7, 10, 100, "202401", ""), (8, 10, 100, "202401", "-5"), (8, 10, 100, "202401", "-5"),
        (9, None, 100, "202401", "70"), (10, 10, None, "202401", "70"), (11, None, None, None, None),
        (9, None, 100, "202401", "70"),
    ])
    got = {r.log_id: r.score for r in ingest_usage(raw).collect()}
    assert got == {1: 88.5, 2: 100.0, 3: None, 4: None, 5: None, 6: None, 7: None, 8: -5.0}
    q = sorted((r.log_id, r.reason) for r in quarantine_usage(raw).collect())
    assert q == [(9, "missing_user_id"), (9, "missing_user_id"), (10, "missing_item_id"), (11, "missing_user_id")]


def test_rating_buckets(spark):
    # Items 1-7 are in groups 10-16 of category 1; item 1 is also in group 20 (category 2);
    # item 8 is in the uncatalogued group 99 and item 9 in group 30 whose category is NULL.
    links = [(i, 9 + i) for i in range(1, 8)] + [(1, 20), (8, 99), (9, 30)]
    item_groups = spark.createDataFrame(links, "item_id bigint, group_id bigint")
    catalog = spark.createDataFrame([(10 + i, 1, "0002") for i in range(7)] + [(20, 2, "0002"), (30, None, "0002")],
                                    "group_id bigint, category_id bigint, grade_code string")
    rows = []
    log = 0
    for user in range(1, 8):
        for item in range(1, user + 1):
            log += 1
            rows.append(("s", log, user, item))
    rows += [("s", 900, 2, 2), ("s", 901, 7, 8), ("s", 902, 7, 9)]
    inter = spark.createDataFrame(rows, "segment_id string, log_id bigint, user_id bigint, item_id bigint")
    out = rt.build_ratings(inter, item_groups, catalog).collect()
    assert len(out) == 37
    by_cat1 = {r.user_id: r.rating for r in out if r.category_id == 1 and r.item_id == 1}
    assert [by_cat1[u] for u in range(1, 8)] == [1, 2, 3, 3, 4, 4, 5]
    assert all(r.rating == 1 for r in out if r.category_id == 2)
    assert {(r.item_id, r.category_id, r.rating) for r in out if r.user_id == 7 and r.item_id in (8, 9)} == {
        (8, None, 1), (9, None, 1)}


def test_anchor_policies(spark):
    rows = [(1, 1, "202401", 90.0), (1, 2, "202402", 10.0),
            (2, 1, "202402", 69.99), (2, 2, "202402", 70.0),
            (3, 1, "202401", 10.0), (3, 2, "202402", None),
            (4, 1, "202402", 80.0), (4, 2, "202402", 99.0),
            (5, 1, None, 90.0), (5, 2, "202401", 10.0),
            (5, 2, "202401", 10.0)]
    inter = spark.createDataFrame([("s", i, *r) for i, r in enumerate(rows)],
                                  "segment_id string, log_id bigint, user_id bigint, item_id bigint, period string, "
                                  "score double")
    latest = {r.user_id: r.item_id for r in anc.recent_anchor(inter, 70.0, anc.LATEST).collect()}
    first = {r.user_id: r.item_id for r in anc.recent_anchor(inter, 70.0, anc.QUALIFIED_FIRST).collect()}
    assert latest == {1: 2, 2: 2, 3: 2, 4: 1, 5: 2}
    assert first == {1: 1, 2: 2, 3: 2, 4: 1, 5: 1}


def test_users_meet_their_segments_with_one_row_each(spark):
    usage = type_usage(usage_rows(spark, [(1, 1, 9, "202501", "80"), (2, 1, 5, "202502", "60"), (3, 1, 4, None, "90"),
                                          (4, 2, 7, None, None), (5, 3, 8, "202501", "70")]))
    members = spark.createDataFrame([("a", 1), ("b", 1), ("a", 2), ("a", 4)], "segment_id string, user_id bigint")
    for policy, item in ((anc.LATEST, 5), (anc.QUALIFIED_FIRST, 9)):
        found = anc.anchors_of_members(usage, members, 70.0, policy)
        assert sorted((r.segment_id, r.user_id, r.item_id) for r in found.collect()) == [("a", 1, item), ("a", 2, 7), ("b", 1, item)]
        assert sorted(found.collect()) == sorted(anc.recent_anchor(usage.join(members, "user_id"), 70.0, policy).collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")  # the join is above the choice


def _vectors(spark, vecs, segment="s"):
    df = spark.createDataFrame([(segment, i, [float(x) for x in v] if v is not None else None)
                                for i, v in vecs.items()],
                               "segment_id string, item_id bigint, features array<float>")
    return sim.item_vectors(df, dim=2)


C3 = {1: [1, 0], 2: [3, 4], 3: [0, 1], 4: [-1, 0], 5: [0, 0], 6: [2, 0], 7: [float("nan"), 1], 8: None}


@pytest.mark.parametrize("block_rows", [1, 2, 256])
def test_cosine_pairs(spark, block_rows):
    got = {(r.item_id, r.other_item_id): round(r.similarity, 12)
           for r in sim.item_similarity(_vectors(spark, C3), dim=2, block_rows=block_rows).collect()}
    expected = {(1, 2): 0.6, (1, 6): 1.0, (2, 3): 0.8, (2, 6): 0.6}
    expected.update({(b, a): v for (a, b), v in list(expected.items())})
    assert got == expected


def _candidates(spark, exclusions):
    anchored = spark.createDataFrame([("s", 1, 2, 1)],
                                     "segment_id string, user_id bigint, anchor_item_id bigint, grade_label int")
    eligible = spark.createDataFrame([(1, 10, 1), (1, 11, 1), (3, 12, 1), (6, 13, 1)],
                                     "item_id bigint, group_id bigint, grade_label int")
    excl = spark.createDataFrame(exclusions, "user_id bigint, group_id bigint")
    vectors = _vectors(spark, C3)
    return anchored, eligible, excl, vectors


@pytest.mark.parametrize("exclusions, k, distinct, expected", [
    ([], 150, False, [3, 1, 1, 6]),
    ([], 150, True, [3, 1, 6]),
    ([(1, 10), (1, 12), (9, None)], 150, False, [1, 6]),
    ([(1, 10), (1, 12), (9, None)], 2, False, [1, 6]),
    ([(1, 10), (1, 10), (1, 11)], 1, False, [3]),
    ([(1, 10), (1, 11)], 2, True, [3, 6]),
])
def test_candidates_exclusions_and_ranks(spark, exclusions, k, distinct, expected):
    anchored, eligible, excl, vectors = _candidates(spark, exclusions)
    sims = sim.anchor_similarity(anchored, vectors, dim=2)
    full = rk.top_k(rk.apply_exclusions(rk.anchor_candidates(anchored, sims, eligible), excl), k, distinct)
    config = RecommendConfig(k=k, rank=2)
    pool = rec.candidate_pool(anchored, vectors, eligible, config)
    bounded = rec.bounded_top_k(anchored, pool, excl, pool, k, distinct, members_per_copy=1)
    for df in (full, bounded):
        got = df.orderBy("rank").collect()
        assert [r.item_id for r in got] == expected
        assert [r.rank for r in got] == list(range(1, len(expected) + 1))


def test_segment_selection(spark):
    rows = [(1, "1000"), (2, "1000"), (3, "1000"), (4, "1400"), (5, "1400"), (6, "1400"),
            (7, "1100"), (7, "1100"), (8, "1100"), (9, "300"), (10, "10000"), (11, "2000"), (12, None),
            (13, "0950")]
    us = spark.createDataFrame(rows, "user_id bigint, segment_id string")
    text = {r.segment_id for r in seg.select_segments(us, "2000", "text").collect()}
    number = {r.segment_id for r in seg.select_segments(us, "2000", "number").collect()}
    assert text == {"1100", "10000", "0950"}
    assert number == {"1100", "300", "0950"}
    sizes = {r.segment_id: r.user_count for r in seg.segment_sizes(us).collect()}
    assert sizes["1100"] == 2 and sizes[None] == 1


def test_all_tied_segments_select_nothing(spark):
    us = spark.createDataFrame([(1, "1000"), (2, "1100")], "user_id bigint, segment_id string")
    assert seg.select_segments(us).count() == 0
    empty = spark.createDataFrame([], "user_id bigint, segment_id string")
    assert seg.select_segments(empty).count() == 0


def test_grade_labels(spark):
    grades = spark.createDataFrame([(1, "1"), (2, "2"), (3, " 2"), (4, "02"), (5, None), (6, "4"), (6, "4")],
                                   "user_id bigint, grade string")
    us = spark.createDataFrame([(7, "1000"), (1, "1000")], "user_id bigint, segment_id string")
    got = {r.user_id: r.grade_label for r in seg.user_grade_labels(grades, us).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 3, 7: 3}


def test_membership_conflicts(spark):
    us = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, "a"), (2, "a"), (3, None), (3, "c")],
                               "user_id bigint, segment_id string")
    got = [(r.user_id, r.segment_count, list(r.segments)) for r in seg.segment_membership_conflicts(us).collect()]
    assert got == [(1, 2, ["a", "b"])]


def test_ingest_report_and_quarantine_file(spark, tmp_path):
    from cohortrec.sources.usage import ingest_snapshot
    raw = usage_rows(spark, [(1, 10, 100, "202401", "5"), (1, 10, 100, "202401", "5"), (2, None, 100, None, "x"),
                             (3, 11, None, "202402", None)])
    ingested, report = ingest_snapshot(raw, str(tmp_path / "q"))
    assert (report.rows_read, report.rows_kept, report.rows_quarantined) == (4, 1, 2)
    assert ingested.count() == 1
    assert sorted(r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect()) == [
        "missing_item_id", "missing_user_id"]


def test_missing_required_column_fails(spark, tmp_path):
    from cohortrec.sources.tables import MissingColumnsError, read_table
    spark.createDataFrame([(1, 2)], "log_id bigint, user_id bigint").write.parquet(str(tmp_path / "usage_log.parquet"))
    with pytest.raises(MissingColumnsError):
        read_table(spark, str(tmp_path), "usage_log")
