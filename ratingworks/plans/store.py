"""Where jobs write their tables.

Every stage a job materializes is written as Parquet under a folder of its own
inside the session's ``spark.checkpoint.dir`` (a shared folder on a cluster), and
read back from there.  Writing cuts the lineage, so a lost executor costs a
re-read instead of a re-derivation, and later stages plan against file sizes
that Catalyst and AQE can size broadcasts by.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When it is unset on a local master (a test or a laptop) a fresh local
    folder is created and registered; on a cluster it must be configured.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root
    found = spark.sparkContext._jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ratingworks-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


class TableStore:
    """Writes named tables under one run folder and reads them back."""

    def __init__(self, spark: SparkSession, root: str | None = None, run: str | None = None):
        self.spark = spark
        base = (root or shared_root(spark)).rstrip("/")
        self.root = f"{base}/ratingworks-{run or uuid.uuid4().hex}"

    def child(self, name: str) -> "TableStore":
        """A store for a nested run, inside this run's folder."""
        return TableStore(self.spark, root=self.root, run=name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` to a folder of its own, so that tables saved earlier under the name stay readable."""
        path = f"{self.path(name)}-{uuid.uuid4().hex[:12]}"
        writer = df.write.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        return self.save(df, name)
