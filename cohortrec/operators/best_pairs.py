"""The best right rows of every left row, by the dot product of their vectors.

Comparing all rows of a segment takes many more pairs than anyone reads.  Here each
pair is scored inside the task that holds its tile, and only the best of each left
row leave the task, so what travels grows with the rows and not with their square.

A single-precision product of a few rows with many columns rules out nearly all
pairs; the rest are scored in double precision, products summed in index order, so
that results equal those of a plain join bit for bit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows and columns scored at once: 4 MB of rough scores.
ROWS, COLUMNS = 64, 16_384


def _tiles(left: DataFrame, right: DataFrame, keys: list[str], by: tuple[str, str],
           most: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Both sides with their tile ``(_lb, _rb)``; a tile has about ``most`` rows of each side."""
    counts = [side.groupBy(*keys).agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(float(n)))).cast("int").alias(name))
              for side, n, name in ((left, most[0], "_lbs"), (right, most[1], "_rbs"))]
    grid = counts[0].join(counts[1], keys)

    def dealt(side: DataFrame, column: str, own: str, other: str) -> DataFrame:
        return (side.join(grid, keys).withColumn(own, F.pmod(F.xxhash64(column), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("_lbs", "_rbs"))

    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # With a number of partitions, small tiles are not merged into one task: their work is large.
    return tuple(side.repartition(tasks, *keys, "_lb", "_rb")
                 for side in (dealt(left, by[0], "_lb", "_rb"), dealt(right, by[1], "_rb", "_lb")))


def _matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _search(a: np.ndarray, na: np.ndarray, depth: np.ndarray, b: np.ndarray, nb: np.ndarray,
            same: Callable[[np.ndarray, np.ndarray], np.ndarray], spare: int, positive: bool) -> tuple[np.ndarray, ...]:
    """Row numbers in ``a`` and ``b`` and scores of each row's best ``depth``; ties go to the first in ``b``.

    Pairs for which ``same`` holds are left out, at most ``spare`` of them for each row of ``a``.
    """
    unit_a, unit_b = a / na[:, None], b / nb[:, None]
    # More than single precision can be off, for vectors of these lengths.
    slack = 2e-7 * (a.shape[1] + 4) * np.linalg.norm(unit_a, axis=1) * np.linalg.norm(unit_b, axis=1).max()
    unit_a, unit_b, columns = unit_a.astype("f4"), np.ascontiguousarray(unit_b.T, "f4"), np.ascontiguousarray(b.T)
    out = []
    for top in range(0, len(a), ROWS):
        rows = slice(top, top + ROWS)
        least = np.full(len(a[rows]), 0.0 if positive else -np.inf)
        i, j, score = np.empty(0, int), np.empty(0, int), np.empty(0)
        for first in range(0, len(b), COLUMNS):
            rough = unit_a[rows] @ unit_b[:, first:first + COLUMNS]
            beyond = rough.shape[1] - int(depth[rows].max()) - spare
            if not first and beyond > 0:
                least = np.fmax(least, np.partition(rough, beyond, axis=1)[:, beyond] - slack[rows])
            at = np.flatnonzero(~(rough < (least - slack[rows])[:, None]))
            x, y = np.divmod(at, rough.shape[1])
            x, y = x + top, y + first
            exact = a[x, 0] * columns[0, y]
            for d in range(1, a.shape[1]):
                exact += a[x, d] * columns[d, y]
            exact = exact / na[x] / nb[y]
            keep = ~same(x, y) & ~(exact <= 0 if positive else np.zeros(len(x), bool))
            if not keep.any():
                continue
            i, j, score = (np.concatenate(both) for both in ((i, x[keep]), (j, y[keep]), (score, exact[keep])))
            order = np.lexsort((j, -np.where(np.isnan(score), np.inf, score), i))  # NaN counts as largest, as in SQL
            i, j, score = i[order], j[order], score[order]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            last = place == depth[i] - 1
            least[i[last] - top] = np.fmax(least[i[last] - top], score[last])
            keep = place < depth[i]
            i, j, score = i[keep], j[keep], score[keep]
        out.append((i, j, score))
    return tuple(np.concatenate(part) for part in zip(*out))


def best_pairs(left: DataFrame, right: DataFrame, keys: list[str], left_id: str, right_id: str, dim: int,
               positive: bool = True, other: bool = True, most: tuple[int, int] = (16_384, 131_072),
               matches: str | None = None) -> DataFrame:
    """The first ``depth`` rows of ``right`` for each row of ``left``, by score descending and ``right_id``.

    ``left`` has the vector ``a``, its norm ``na`` and ``depth``; ``right`` has ``b`` and ``nb``.  The score
    ``a . b / na / nb`` becomes the column ``score``; all other columns are kept.  ``positive`` keeps scores
    above 0 only, ``other`` leaves out pairs of equal ids.

    With ``matches`` each row of ``left`` comes once, its pairs in an array of that name: structs of
    ``score`` and the columns of ``right``, best first.

    Where ``right`` has more than ``most[1]`` rows of a key, each part of it gives its own best: rank the result again.
    """
    kept_left = [c for c in left.columns if c not in ("a", "na", "depth")]
    kept_right = [c for c in right.columns if c not in ("b", "nb", *keys)]
    schema, found = left.select(*kept_left).schema, right.select(*kept_right).schema
    if matches:
        fields = [T.StructField(f.name, f.dataType) for f in found]
        schema = schema.add(matches, T.ArrayType(T.StructType([T.StructField("score", T.DoubleType()), *fields])))
    else:
        schema = T.StructType([*schema, *found, T.StructField("score", T.DoubleType())])

    def best(x: pa.Table, y: pa.Table) -> pa.Table:
        y = y.sort_by(right_id)
        if x.num_rows and y.num_rows:
            ids, others = x[left_id].to_numpy(), y[right_id].to_numpy()
            spare = int(np.unique(others, return_counts=True)[1].max()) if other else 0
            i, j, score = _search(
                _matrix(x["a"], dim), x["na"].to_numpy(), x["depth"].to_numpy(), _matrix(y["b"], dim), y["nb"].to_numpy(),
                (lambda p, q: ids[p] == others[q]) if other else (lambda p, q: np.zeros(len(p), bool)), spare, positive)
        else:
            i, j, score = np.empty(0, int), np.empty(0, int), np.empty(0)
        if matches:
            rows, starts = np.unique(i, return_index=True)
            x, y = x.select(kept_left).take(pa.array(rows, "int64")), y.select(kept_right).take(pa.array(j)).combine_chunks()
            columns = [pa.array(score), *(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in y.columns)]
            pairs = pa.StructArray.from_arrays(columns, names=["score", *kept_right])
            lists = pa.ListArray.from_arrays(pa.array([*starts, len(i)], "int32"), pairs)
            return pa.table([*x.columns, lists], names=[*kept_left, matches])
        x, y = x.select(kept_left).take(pa.array(i)), y.select(kept_right).take(pa.array(j))
        return pa.table([*x.columns, *y.columns, pa.array(score)], names=[*kept_left, *kept_right, "score"])

    right = right.select(*[F.col(c).alias(c) for c in right.columns])  # both may come from one table
    x, y = _tiles(left, right, keys, (left_id, right_id), most)
    tile = [*keys, "_lb", "_rb"]
    return x.groupBy(*tile).cogroup(y.groupBy(*tile)).applyInArrow(best, schema)
