"""Change-log tables written one partition per micro-batch, and reading them back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BATCH = "batch_id"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in RocksDB, so that it need not fit in memory.

    A session that names a state store itself keeps it.
    """
    if spark.sparkContext.getConf().contains(STATE_STORE):
        yield
        return
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition; a replay overwrites the same partition."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of a change log, with ``batch_id``; an empty log gives no rows."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path) or not [s for s in fs.listStatus(path) if s.getPath().getName().startswith(BATCH)]:
        return spark.createDataFrame([], f"{schema}, {BATCH} int")
    return spark.read.option("basePath", table).parquet(f"{table.rstrip('/')}/{BATCH}=*")
