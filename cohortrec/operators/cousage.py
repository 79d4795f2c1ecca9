"""Items used by the same users: a neighbour list that needs no factor model.

Two items of a segment are as similar as their users overlap: the users they
share divided by the users of either.  The pairs of items are many more than the
usage rows, so they never leave the task that counts them: each task takes some of
a segment's items with the whole item lists of their users, and hands on the best
``n`` of each item.  A segment is cut into as many such tasks as its pairs call for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.operators.ratings import used_items
from cohortrec.operators.segments import INTERACTIONS_STEPS
from cohortrec.session import cut_lineage
from cohortrec.sql import with_steps

#: Pairs of items counted at once: 32 MB of keys.
PAIRS = 4_000_000


def _shared_users(items: np.ndarray, lists: np.ndarray, codes: np.ndarray, sizes: np.ndarray, n_items: int,
                  most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(item, other item, users they share), whole items at a time, from about ``most`` pairs at once.

    ``items`` is sorted and ``lists`` says in which user's list each occurrence stands;
    ``codes`` holds the lists one after another, ``sizes`` their lengths.
    """
    starts, lengths = np.cumsum(sizes) - sizes, sizes[lists]
    piece = np.cumsum(lengths) // most
    keys, counts = np.empty(0, "i8"), np.empty(0, "i8")
    cuts = [*np.flatnonzero(np.diff(piece, prepend=-1)), len(items)]
    for first, last in zip(cuts, cuts[1:]):
        n, begin = lengths[first:last], starts[lists[first:last]]
        others = codes[np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)]
        found = np.sort(np.repeat(items[first:last] * n_items, n) + others)
        at = np.flatnonzero(np.diff(found, prepend=-1))
        found, number = found[at], np.diff(at, append=len(found))
        if len(keys):  # an item that the last piece left unfinished
            keys, counts = np.concatenate([keys, found]), np.concatenate([counts, number])
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
            at = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, counts = keys[at], np.add.reduceat(counts, at)
        else:
            keys, counts = found, number
        done = len(keys) if last == len(items) else np.searchsorted(keys, items[last] * n_items)
        item, other = np.divmod(keys[:done], n_items)
        different = item != other
        yield item[different], other[different], counts[:done][different]
        keys, counts = keys[done:], counts[done:]


def _best(item: np.ndarray, other: np.ndarray, similarity: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and ranks of the ``n`` highest similarities of each item, ties by the lower other item."""
    starts = np.flatnonzero(np.diff(item, prepend=-1))
    sizes = np.diff(starts, append=len(item))
    least = np.zeros(len(starts))
    for i in np.flatnonzero(sizes > n):
        least[i] = np.partition(similarity[starts[i]:starts[i] + sizes[i]], sizes[i] - n)[sizes[i] - n]
    rows = np.flatnonzero(similarity >= np.repeat(least, sizes))
    rows = rows[np.lexsort((other[rows], -similarity[rows], item[rows]))]
    rank = np.arange(len(rows)) - np.searchsorted(item[rows], item[rows]) + 1
    return rows[rank <= n], rank[rank <= n]


def co_used_items(interactions: DataFrame, n: int = 20, pairs_per_task: int = 200_000_000, pairs_at_once: int = PAIRS) -> DataFrame:
    """The ``n`` items that share most of their users with each item of a segment.

    Columns: segment_id, item_id, rank, other_item_id, shared_users, similarity.
    Items that share no user with another have no rows.
    """
    used = cut_lineage(used_items(interactions), "used-items")
    lists = used.groupBy("segment_id", "user_id").agg(F.collect_list("item_id").alias("items"))
    size = F.count(F.lit(1))
    parts = (used.groupBy("segment_id", "user_id").agg((size * size).alias("pairs")).groupBy("segment_id")
             .agg(F.ceil(F.sum("pairs") / F.lit(float(pairs_per_task))).alias("parts")))

    def part(item: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(item), F.col("parts"))

    users = used.groupBy("segment_id", "item_id").agg(size.alias("users")).join(parts, "segment_id").select(
        "segment_id", "item_id", "users", part(F.col("item_id")).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    lists = lists.where(F.size("items") > 1).join(parts, "segment_id").select(
        "segment_id", "items", F.explode(F.array_distinct(F.transform("items", part))).alias("part"))

    def neighbours(key: tuple[pa.Scalar, ...], x: pa.Table, y: pa.Table) -> pa.Table:
        y = y.sort_by("item_id")
        ids, n_users, own = (y[c].to_numpy() for c in ("item_id", "users", "own"))
        found = []
        if x.num_rows:
            column = x["items"].combine_chunks()
            sizes = column.value_lengths().to_numpy().astype("i8")
            codes = np.searchsorted(ids, column.flatten().to_numpy())
            at = np.flatnonzero((own == key[1].as_py())[codes])
            at = at[np.argsort(codes[at], kind="stable")]
            held_by = np.repeat(np.arange(len(sizes)), sizes)[at]
            for item, other, shared in _shared_users(codes[at], held_by, codes, sizes, len(ids), pairs_at_once):
                similarity = shared / (n_users[item] + n_users[other] - shared)
                rows, rank = _best(item, other, similarity, n)
                found.append((ids[item[rows]], rank.astype("i4"), ids[other[rows]], shared[rows], similarity[rows]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, t) for t in ("i8", "i4", "i8", "i8", "f8")]
        segment = pa.array([key[0].as_py()] * len(columns[0]), pa.string())
        return pa.table([segment, *map(pa.array, columns)],
                        names=["segment_id", "item_id", "rank", "other_item_id", "shared_users", "similarity"])

    users = users.select(*[F.col(c).alias(c) for c in users.columns])  # both sides come from one table
    tasks = int(used.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # With a number of partitions, small parts are not merged into one task: their work is large.
    x, y = (side.repartition(tasks, "segment_id", "part").groupBy("segment_id", "part") for side in (lists, users))
    return x.cogroup(y).applyInArrow(
        neighbours, "segment_id string, item_id bigint, rank int, other_item_id bigint, shared_users bigint, similarity double")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CO_USED_ITEMS_SQL = with_steps({
    **INTERACTIONS_STEPS,
    "used": "SELECT DISTINCT segment_id, user_id, item_id FROM interactions",
    "users": "SELECT segment_id, item_id, count(*) AS users FROM used GROUP BY ALL",
    "shared": """
        SELECT a.segment_id, a.item_id, b.item_id AS other_item_id, count(*) AS shared_users
        FROM used a JOIN used b ON a.segment_id = b.segment_id AND a.user_id = b.user_id AND a.item_id <> b.item_id
        GROUP BY ALL""",
    "scored": """
        SELECT s.*, s.shared_users / (u.users + o.users - s.shared_users) AS similarity
        FROM shared s JOIN users u ON u.segment_id = s.segment_id AND u.item_id = s.item_id
        JOIN users o ON o.segment_id = s.segment_id AND o.item_id = s.other_item_id""",
}, """
SELECT segment_id, item_id, rank::INTEGER AS rank, other_item_id, shared_users, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_id, item_id ORDER BY similarity DESC, other_item_id) AS rank FROM scored) t
WHERE rank <= 20""")
