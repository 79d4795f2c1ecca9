"""Runnable jobs: each takes a session and the folder of one day's tables.

Each function reads what it needs with declared schemas and returns the
result DataFrame without collecting it.  The folder holds one Parquet file
per input table (``usage_log.parquet``, ``user_segments.parquet``, ...).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT
from cohortrec.operators import anchors as anc
from cohortrec.operators import ranking as rk
from cohortrec.operators import ratings as rt
from cohortrec.operators import segments as seg
from cohortrec.operators import similarity as sim
from cohortrec.plans import recommend as rec
from cohortrec.sources.tables import Tables, read_table, read_tables
from cohortrec.sources.usage import ingest_usage, quarantine_usage, type_usage


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _interactions(spark: SparkSession, root: str) -> DataFrame:
    usage = _t(spark, root, "usage_log")
    return seg.segment_interactions(ingest_usage(usage), seg.memberships(_t(spark, root, "user_segments")))


def _member_usage(spark: SparkSession, root: str) -> DataFrame:
    """Typed usage of segment members, redelivered copies included.

    Ratings (distinct pairs) and anchors (a maximum) do not change with
    repeated rows, so they skip the dedup shuffle and read only the columns
    they use.
    """
    from cohortrec.sources.usage import type_usage
    return type_usage(_t(spark, root, "usage_log")).join(seg.memberships(_t(spark, root, "user_segments")), "user_id")


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return rt.build_ratings(_member_usage(spark, root), _t(spark, root, "item_groups"),
                            _t(spark, root, "group_catalog"), DEFAULT.rating_bounds)


# -- ingest -----------------------------------------------------------------

def snapshot_ingest(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Ingest the day's usage feed: quarantine rows missing an id, log the row counts.

    The quarantine goes to ``quarantine_path`` or a fresh folder under the
    session's checkpoint folder.
    """
    import logging

    from cohortrec.session import scratch_path
    from cohortrec.sources.usage import ingest_snapshot
    path = quarantine_path or scratch_path(spark, "quarantine")
    ingested, report = ingest_snapshot(_t(spark, root, "usage_log"), path)
    logging.getLogger(__name__).info("usage ingest: %d rows read, %d kept, %d quarantined to %s",
                                     report.rows_read, report.rows_kept, report.rows_quarantined, path)
    return ingested


def quarantine_invalid_usage(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_usage(_t(spark, root, "usage_log"))


# -- segments -----------------------------------------------------------------

def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    return seg.segment_sizes(_t(spark, root, "user_segments"))


def approx_segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    return seg.approx_segment_sizes(_t(spark, root, "user_segments"))


def select_segments(spark: SparkSession, root: str) -> DataFrame:
    return seg.select_segments(_t(spark, root, "user_segments"), DEFAULT.segment_cutoff, "text")


def select_segments_numeric(spark: SparkSession, root: str) -> DataFrame:
    return seg.select_segments(_t(spark, root, "user_segments"), DEFAULT.segment_cutoff, "number")


def segment_grades(spark: SparkSession, root: str) -> DataFrame:
    members = seg.select_segments(_t(spark, root, "user_segments"), DEFAULT.segment_cutoff)
    return seg.segment_grades(members, _t(spark, root, "user_grades"))


def user_grade_labels(spark: SparkSession, root: str) -> DataFrame:
    return seg.user_grade_labels(_t(spark, root, "user_grades"), _t(spark, root, "user_segments"))


def segment_interactions(spark: SparkSession, root: str) -> DataFrame:
    return _interactions(spark, root)


def segment_membership_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return seg.segment_membership_conflicts(_t(spark, root, "user_segments"))


def build_user_segments(spark: SparkSession, root: str, snapshot_root: str | None = None, run_date=None) -> DataFrame:
    """Group users by the categories they use; the memberships are written as CSV, as the daily job reads them.

    They go to ``snapshot_root``, or a fresh folder under the session's checkpoint folder.
    """
    from cohortrec.operators import clustering
    from cohortrec.session import scratch_path
    from cohortrec.sources.csv_snapshot import read_csv_table
    from cohortrec.sources.usage import type_usage
    profiles = clustering.user_profiles(type_usage(_t(spark, root, "usage_log")), _t(spark, root, "item_groups"),
                                        _t(spark, root, "group_catalog"))
    path = clustering.write_segments(clustering.build_user_segments(profiles), snapshot_root or scratch_path(spark, "snapshot"),
                                     run_date or _today())
    return read_csv_table(spark, path, "user_segments").select("user_id", "segment_id")


def rolling_active_users(spark: SparkSession, root: str, summaries_path: str | None = None) -> DataFrame:
    """Each segment's estimated active users by day, week and four weeks, from one stored summary per segment and day.

    Summaries go to ``summaries_path``, or a fresh folder under the session's checkpoint folder.
    """
    from cohortrec.operators import activity
    from cohortrec.session import scratch_path
    path = summaries_path or scratch_path(spark, "daily-summaries")
    activity.store_daily_summaries(_member_usage(spark, root), path)
    return activity.rolling_active_users(activity.read_daily_summaries(spark, path))


# -- ratings and anchors ---------------------------------------------------------

def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    return rt.category_affinity(_member_usage(spark, root), _t(spark, root, "item_groups"),
                                _t(spark, root, "group_catalog"))


def build_ratings(spark: SparkSession, root: str) -> DataFrame:
    return _ratings(spark, root)


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rt.rating_histogram(_ratings(spark, root))


def repeated_rating_pairs(spark: SparkSession, root: str) -> DataFrame:
    return rt.repeated_rating_pairs(_ratings(spark, root))


def _anchors(spark: SparkSession, root: str, policy: str) -> DataFrame:
    return anc.anchors_of_members(type_usage(_t(spark, root, "usage_log")), seg.memberships(_t(spark, root, "user_segments")),
                              DEFAULT.qualify_threshold, policy)


def recent_anchor(spark: SparkSession, root: str) -> DataFrame:
    return _anchors(spark, root, anc.LATEST)


def recent_anchor_qualified_first(spark: SparkSession, root: str) -> DataFrame:
    return _anchors(spark, root, anc.QUALIFIED_FIRST)


def anchor_policy_differences(spark: SparkSession, root: str) -> DataFrame:
    inter = _member_usage(spark, root)
    return anc.anchor_policy_differences(
        anc.recent_anchor(inter, DEFAULT.qualify_threshold, anc.LATEST),
        anc.recent_anchor(inter, DEFAULT.qualify_threshold, anc.QUALIFIED_FIRST))


# -- similarity -----------------------------------------------------------------

def _prior_vectors(spark: SparkSession, root: str) -> DataFrame:
    return sim.item_vectors(_t(spark, root, "prior_item_factors"), DEFAULT.rank)


def item_similarity(spark: SparkSession, root: str) -> DataFrame:
    return sim.item_similarity(_prior_vectors(spark, root), DEFAULT.rank, DEFAULT.pair_block_rows)


def item_neighbours_top_n(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return sim.nearest_items(_prior_vectors(spark, root), n, DEFAULT.rank)


def co_used_items(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The items that share most of their users with each item of a segment."""
    from cohortrec.operators.cousage import co_used_items as co_used
    return co_used(_member_usage(spark, root), n)


def anchor_similar_items(spark: SparkSession, root: str) -> DataFrame:
    anchors = anc.recent_anchor(_member_usage(spark, root), DEFAULT.qualify_threshold, anc.LATEST)
    return sim.anchor_similar_items(anchors, _prior_vectors(spark, root), DEFAULT.k, DEFAULT.rank)


# -- candidates and ranking -------------------------------------------------------

def eligible_items(spark: SparkSession, root: str) -> DataFrame:
    return rk.eligible_items(_t(spark, root, "item_groups"), _t(spark, root, "group_catalog"),
                             _t(spark, root, "grade_rules"))


def anchor_candidates(spark: SparkSession, root: str) -> DataFrame:
    p = rec.prepare(read_tables(spark, root), DEFAULT)
    return _candidates(p, _prior_vectors(spark, root))


def apply_exclusions(spark: SparkSession, root: str) -> DataFrame:
    return rk.apply_exclusions(anchor_candidates(spark, root), _t(spark, root, "exclusions"))


def top_k_recommendations(spark: SparkSession, root: str, k: int = 150) -> DataFrame:
    return rec.recommend_with_published_factors(read_tables(spark, root), replace(DEFAULT, k=k))


def top_k_distinct_items(spark: SparkSession, root: str, k: int = 150) -> DataFrame:
    return rec.recommend_with_published_factors(read_tables(spark, root), replace(DEFAULT, k=k), distinct_items=True)


def recommend_with_published_factors(spark: SparkSession, root: str) -> DataFrame:
    return rec.recommend_with_published_factors(read_tables(spark, root), DEFAULT)


def recommend_distinct_items_published(spark: SparkSession, root: str) -> DataFrame:
    return rec.recommend_with_published_factors(read_tables(spark, root), DEFAULT, distinct_items=True)


def recommend_qualified_first_published(spark: SparkSession, root: str) -> DataFrame:
    return rec.recommend_with_published_factors(read_tables(spark, root), DEFAULT, policy=anc.QUALIFIED_FIRST)


# -- unseen-pair scoring ------------------------------------------------------------

def _rated_vectors(spark: SparkSession, root: str, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The published vectors of the rated users and of the rated items."""
    from cohortrec.operators.scoring import rated_with_vectors
    return (rated_with_vectors(ratings, _t(spark, root, "prior_user_factors"), "user_id", DEFAULT.rank),
            rated_with_vectors(ratings, _t(spark, root, "prior_item_factors"), "item_id", DEFAULT.rank))


def score_unseen(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.operators.scoring import score_unseen as score
    ratings = _ratings(spark, root)
    return score(ratings, *_rated_vectors(spark, root, ratings), DEFAULT.rank, DEFAULT.pair_block_rows)


def unseen_top_n_per_user(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    from cohortrec.operators.scoring import best_unseen
    from cohortrec.session import cut_lineage
    ratings = cut_lineage(_ratings(spark, root).select("segment_id", "user_id", "item_id").distinct(), "rated-pairs")
    return best_unseen(ratings, *_rated_vectors(spark, root, ratings), n, DEFAULT.rank)


# -- reports ----------------------------------------------------------------------

def usage_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.operators.reports import usage_quality_report as report
    return report(_t(spark, root, "usage_log"), _t(spark, root, "item_groups"))


def catalog_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.operators.reports import catalog_integrity_report as report
    return report(_t(spark, root, "item_groups"), _t(spark, root, "group_catalog"),
                  _t(spark, root, "grade_rules"), _t(spark, root, "usage_log"))


def degenerate_factor_report(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.operators.reports import degenerate_factor_report as report
    return report(_t(spark, root, "prior_item_factors"), _t(spark, root, "prior_user_factors"), DEFAULT.rank)


def segment_workload_profile(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.plans.run_reports import segment_workload_profile as report
    return report(read_tables(spark, root), DEFAULT)


def _published_run(spark: SparkSession, root: str):
    t = read_tables(spark, root)
    p = rec.prepare(t, DEFAULT)
    vectors = _prior_vectors(spark, root)
    return t, p, vectors, rec.recommend(p, vectors, t.exclusions, DEFAULT)


def _candidates(p: rec.Prepared, vectors: DataFrame) -> DataFrame:
    return rec.member_candidates(p.anchored, rec.candidate_pool(p.anchored, vectors, p.eligible, DEFAULT))


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.plans.run_reports import recommendation_coverage as report
    _, p, _, recs = _published_run(spark, root)
    return report(p, recs, DEFAULT.k)


def _candidate_counts(spark: SparkSession, root: str):
    """The prepared run, its vectors, and per member how many candidates there are and which ones exclusions remove."""
    from cohortrec.plans.run_reports import candidate_counts, removals
    from cohortrec.session import cut_lineage
    t, vectors = read_tables(spark, root), _prior_vectors(spark, root)
    p = rec.prepare(t, DEFAULT)
    anchored = cut_lineage(p.anchored, "anchored")
    pool = rec.candidate_pool(anchored, vectors, p.eligible, DEFAULT)
    group_rows = cut_lineage(pool.groupBy(*rec.KEY, "group_id").agg(F.count(F.lit(1)).alias("n")), "group-rows")
    removed = removals(anchored, group_rows, t.exclusions)
    return p, vectors, candidate_counts(anchored, group_rows, removed), removed


def users_without_recommendations(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.plans.run_reports import users_without_recommendations as report
    p, vectors, counts, _ = _candidate_counts(spark, root)
    return report(p, vectors, counts)


def exclusion_impact(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.plans.run_reports import exclusion_impact as report
    _, _, counts, removed = _candidate_counts(spark, root)
    return report(counts, removed)


def already_used_recommendations(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.plans.run_reports import already_used_recommendations as report
    _, p, _, recs = _published_run(spark, root)
    return report(p, recs)


# -- fitted factor models ------------------------------------------------------------

def _selected_ratings(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, with_factors=False)
    p = rec.prepare(t, DEFAULT)
    return rt.build_ratings(p.interactions, t.item_groups, t.group_catalog, DEFAULT.rating_bounds)


def segment_model_training(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.operators.factorization import fit_factors
    return fit_factors(_selected_ratings(spark, root), DEFAULT)


def unseen_item_predictions(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.operators.factorization import factor_table, fit_factors
    from cohortrec.operators.scoring import rated_with_vectors
    from cohortrec.operators.scoring import score_unseen as score
    ratings = _selected_ratings(spark, root)
    factors = fit_factors(ratings, DEFAULT)
    users = rated_with_vectors(ratings, factor_table(factors, "user", "user_id"), "user_id", DEFAULT.rank)
    items = rated_with_vectors(ratings, factor_table(factors, "item", "item_id"), "item_id", DEFAULT.rank)
    return score(ratings, users, items, DEFAULT.rank, DEFAULT.pair_block_rows)


def als_holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    from cohortrec.operators.factorization import holdout_evaluation
    return holdout_evaluation(_selected_ratings(spark, root), DEFAULT)


def segment_model_tuning(spark: SparkSession, root: str, vectors_path: str | None = None) -> DataFrame:
    """Held-out error of nine model settings per segment; vectors fitted with the best go to ``vectors_path``.

    Without a path, a fresh folder under the session's checkpoint folder is taken and logged.
    """
    import logging

    from cohortrec.operators.tuning import fit_chosen, tune
    from cohortrec.session import cut_lineage, scratch_path
    ratings = cut_lineage(_selected_ratings(spark, root), "ratings")
    tuned = cut_lineage(tune(ratings, DEFAULT), "tuned")
    path = vectors_path or scratch_path(spark, "tuned-vectors")
    fit_chosen(ratings, tuned, DEFAULT).write.parquet(path)
    logging.getLogger(__name__).info("tuned vectors written to %s", path)
    return tuned


def segment_similarity_drift(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of the item neighbours of freshly fitted models with those of the published vectors."""
    from cohortrec.functions.vectors import usable_vector
    from cohortrec.operators.drift import neighbour_drift
    from cohortrec.operators.factorization import factor_table, fit_factors
    fitted = factor_table(fit_factors(_selected_ratings(spark, root), DEFAULT), "item", "item_id")
    published = _t(spark, root, "prior_item_factors").where(usable_vector("features", DEFAULT.rank))
    moved = neighbour_drift(published, fitted, 20, DEFAULT.rank)
    kept = seg.kept_segments(_t(spark, root, "user_segments"), DEFAULT.segment_cutoff)
    return kept.join(moved, "segment_id", "left").na.fill(0, ["shared_items", "old_only_items", "new_only_items"]).select(
        "segment_id", "shared_items", F.col("old_only_items").alias("published_only_items"),
        F.col("new_only_items").alias("fitted_only_items"), "mean_overlap")


def complete_item_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The published item vectors, and derived ones for rated items that lack one."""
    from cohortrec.operators.completion import complete_item_vectors as complete
    return complete(_ratings(spark, root), _t(spark, root, "prior_item_factors"), _t(spark, root, "prior_user_factors"),
                    DEFAULT.rank, DEFAULT.reg_param)


def recommendation_backtest(spark: SparkSession, root: str, cut: str = "202510") -> DataFrame:
    """Items first used from the month ``cut`` on that lists made before it had named, against lists of popular items."""
    from cohortrec.plans.backtest import backtest
    return backtest(read_tables(spark, root, with_factors=False), cut, DEFAULT)


# -- published runs --------------------------------------------------------------------

def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def daily_recommendation_run(spark: SparkSession, root: str, run_date=None, **options) -> DataFrame:
    """The whole daily job with fitted models, published under the session's shared folder."""
    from cohortrec.plans.publish import publish_run
    from cohortrec.session import scratch_path
    from cohortrec.sources.schemas import RECOMMENDATION_COLUMNS
    base = scratch_path(spark, "daily-run")
    published = publish_run(spark, read_tables(spark, root, with_factors=False), f"{base}/published",
                            f"{base}/audit", run_date or _today(), DEFAULT, fitted=True,
                            quarantine_root=f"{base}/quarantine", **options)
    return published.select(*RECOMMENDATION_COLUMNS)


def daily_recommendation_run_distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """The daily job with fitted models and each item at most once in a member's list."""
    return daily_recommendation_run(spark, root, distinct_items=True)


def every_member_run(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Publish a list for every member: similar items where the anchor has or gets a vector, else the most used ones."""
    from cohortrec.plans.publish import publish_run
    from cohortrec.session import scratch_path
    base = scratch_path(spark, "every-member-run")
    published = publish_run(spark, read_tables(spark, root), f"{base}/published", f"{base}/audit", run_date or _today(), DEFAULT,
                            every_member=True)
    source = F.when(F.col("similarity").isNull(), "popular").otherwise("similar")
    return published.select("segment_id", "user_id", "rank", source.alias("source"), "anchor_item_id", "item_id", "similarity",
                            "grade_label")


def write_recommendation_files(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Publish the published-vector lists as TSV folders and read them back."""
    from cohortrec.session import scratch_path
    from cohortrec.sinks.files import read_recommendations, write_recommendations
    out = scratch_path(spark, "published")
    run_date = run_date or _today()
    write_recommendations(recommend_with_published_factors(spark, root), out, run_date,
                          DEFAULT.min_files_per_segment, DEFAULT.rows_per_file)
    return read_recommendations(spark, out, run_date)


def run_audit_log(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Audit records of one published-vector run."""
    from cohortrec.plans.publish import publish_run
    from cohortrec.session import scratch_path
    from cohortrec.sinks.audit import read_audit
    base = scratch_path(spark, "audited-run")
    run_date = run_date or _today()
    publish_run(spark, read_tables(spark, root), f"{base}/published", f"{base}/audit", run_date, DEFAULT)
    return read_audit(spark, f"{base}/audit", run_date)


# -- serving store -----------------------------------------------------------------------

LISTS_CHANGED_SINCE = dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc)


def _before(t: Tables, since: dt.datetime) -> Tables:
    """The tables without usage logged and exclusions listed from ``since`` on."""
    return replace(t, usage_log=t.usage_log.where(F.col("logged_at") < F.lit(since)),
                   exclusions=t.exclusions.where(F.col("listed_at") < F.lit(since)))


def published_list_changes(spark: SparkSession, root: str, since: dt.datetime = LISTS_CHANGED_SINCE) -> DataFrame:
    """Publish the lists as of ``since`` and those of all usage, and return what changed between the two."""
    from cohortrec.plans.publish import publish_run
    from cohortrec.plans.serving import list_changes
    from cohortrec.session import scratch_path
    t, base = read_tables(spark, root), scratch_path(spark, "two-days")
    past, day = _before(t, since), since.date()
    old, new = (publish_run(spark, tables, f"{base}/published", f"{base}/audit", date, DEFAULT)
                for tables, date in ((past, day - dt.timedelta(days=1)), (t, day)))
    return list_changes(old, new)


def refresh_changed_lists(spark: SparkSession, root: str, since: dt.datetime = LISTS_CHANGED_SINCE) -> DataFrame:
    """Publish the lists as of ``since``, then bring them up to date, working out again only those whose inputs changed."""
    from cohortrec.plans.publish import publish_run
    from cohortrec.plans.refresh import refresh_lists, store_inputs
    from cohortrec.session import scratch_path
    t, base, day = read_tables(spark, root), scratch_path(spark, "refreshed"), since.date()
    past, yesterday = _before(t, since), day - dt.timedelta(days=1)
    publish_run(spark, past, f"{base}/published", f"{base}/audit", yesterday, DEFAULT)
    store_inputs(rec.prepare(past, DEFAULT), _prior_vectors(spark, root), past.exclusions, f"{base}/inputs", yesterday)
    return refresh_lists(spark, t, f"{base}/published", f"{base}/inputs", yesterday, day, DEFAULT)


def fallback_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Most-used items for the members that the published-vector job leaves without a list."""
    from cohortrec.plans.serving import fallback_lists
    t, p, _, recs = _published_run(spark, root)
    return fallback_lists(p, recs, t.exclusions, DEFAULT)


# -- approximate variants --------------------------------------------------------------

def approx_item_neighbours(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return sim.approx_item_neighbours(_prior_vectors(spark, root), n, DEFAULT.rank,
                                      block_rows=DEFAULT.pair_block_rows)


def approx_recommend_published_factors(spark: SparkSession, root: str) -> DataFrame:
    return rec.recommend_with_published_factors(read_tables(spark, root), DEFAULT, approximate=True)
