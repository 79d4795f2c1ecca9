"""User segments: users who reach the same categories of items in the same proportions.

A user's profile holds the share of each category among the groups they reached.
Users with equal profiles are one weighted point, so they always share a segment
and the k-means fit passes over distinct profiles only.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.operators.ratings import category_affinity
from cohortrec.session import cut_lineage

#: The largest segment gets this number plus one, the next plus two, and so on.
FIRST_SEGMENT = 1000
#: Fits tried, each from other starting points, until no segment stays empty.
ATTEMPTS = 10


def user_profiles(usage: DataFrame, item_groups: DataFrame, group_catalog: DataFrame) -> DataFrame:
    """(user_id, profile): each user's categories with their share of the groups reached, in category order."""
    reached = category_affinity(usage.withColumn("segment_id", F.lit("")), item_groups, group_catalog)
    entry = F.struct("category_id", F.col("group_count").cast("double").alias("share"))
    users = reached.where(F.col("category_id").isNotNull()).groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("counts"))
    total = F.aggregate("counts", F.lit(0.0), lambda sum_, c: sum_ + c["share"])
    return users.select("user_id", F.transform("counts", lambda c: F.struct(
        c["category_id"].alias("category_id"), (c["share"] / total).alias("share"))).alias("profile"))


def _cluster(points: DataFrame, segments: int, seed: int) -> DataFrame:
    """``points (profile, users)`` with column ``cluster``."""
    if points.count() <= segments:
        return points.withColumn("cluster", F.row_number().over(Window.orderBy("profile")))
    # One number per category of the catalog; the fit's centres have as many.
    categories = [r[0] for r in points.select(F.explode("profile.category_id")).distinct().orderBy("col").collect()]
    shares = F.map_from_entries("profile")
    dense = F.transform(F.array(*map(F.lit, categories)), lambda c: F.coalesce(F.element_at(shares, c), F.lit(0.0)))
    points = cut_lineage(points.withColumn("features", array_to_vector(dense)), "profile-vectors")
    for attempt in range(ATTEMPTS):
        model = KMeans(k=segments, seed=seed + attempt, maxIter=100, tol=1e-7, weightCol="users", predictionCol="cluster",
                       initMode="random" if attempt else "k-means||").fit(points)
        clustered = model.transform(points)
        found = clustered.select("cluster").distinct().count()
        if found == segments:
            break
        logging.getLogger(__name__).warning("attempt %d left %d of %d segments empty", attempt, segments - found, segments)
    return clustered


def build_user_segments(profiles: DataFrame, segments: int = 9, seed: int = 42) -> DataFrame:
    """(user_id, segment_id) for every user of ``profiles``, numbered by falling size from '1001'.

    Fewer different profiles than ``segments`` get a segment each.
    """
    profiles = cut_lineage(profiles, "profiles")
    points = profiles.groupBy("profile").agg(F.count(F.lit(1)).alias("users"))
    clustered = cut_lineage(_cluster(cut_lineage(points, "distinct-profiles"), segments, seed).select("profile", "cluster", "users"),
                            "clusters")
    sizes = clustered.groupBy("cluster").agg(F.sum("users").alias("size"))
    number = F.lit(FIRST_SEGMENT) + F.row_number().over(Window.orderBy(F.desc("size"), "cluster"))  # one row per segment
    named = sizes.select("cluster", number.cast("string").alias("segment_id"))
    return profiles.join(clustered.join(named, "cluster"), "profile").select("user_id", "segment_id")


def write_segments(memberships: DataFrame, snapshot_root: str, run_date: dt.date) -> str:
    """Write ``memberships`` where the snapshot reader looks for the segments of ``run_date``; returns the folder."""
    path = f"{snapshot_root.rstrip('/')}/user_segments/run_date={run_date.isoformat()}"
    memberships.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    return path
