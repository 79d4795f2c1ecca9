"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Raises when the session has none: jobs that cut lineage or publish
    intermediate tables must not fall back to a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; name a shared folder for checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


#: Paths handed out inside each open :func:`temporary_tables` block.
_temporary: list[list[str]] = []


def scratch_path(spark: SparkSession, name: str, keep: bool = False) -> str:
    """A fresh folder under the checkpoint root for one run's written tables.

    Inside :func:`temporary_tables` it is deleted when the block ends, unless it is to ``keep``.
    """
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if _temporary and not keep:
        _temporary[-1].append(path)
    return path


def remove_tables(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete written tables; ``paths`` come from :func:`scratch_path` in the same run."""
    for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, paths):
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that the block wrote to cut lineage once it has written its result elsewhere."""
    _temporary.append([])
    try:
        yield
    finally:
        remove_tables(spark, _temporary.pop())


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where a result is read several times, or where recomputation after a
    lost executor must reproduce exactly the same rows (for example ids drawn
    from partition positions).  Unlike ``DataFrame.checkpoint`` the data is
    computed once, and later plans start from a columnar scan of it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
