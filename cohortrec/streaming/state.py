"""Start streaming queries whose state lies in RocksDB, so that it may outgrow the executors' heap."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def start_query(spark: SparkSession, writer: DataStreamWriter, trigger: dict) -> StreamingQuery:
    """Start ``writer``; other queries of the session keep the state store they are set to use.

    A query that restarts from a checkpoint goes on with the store it began with.
    """
    provider = spark.conf.get(PROVIDER_KEY)
    spark.conf.set(PROVIDER_KEY, ROCKSDB)  # a query keeps the settings that hold when it starts
    try:
        return writer.trigger(**trigger).start()
    finally:
        spark.conf.set(PROVIDER_KEY, provider)
