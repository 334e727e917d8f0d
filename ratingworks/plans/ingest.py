"""Restartable ingest of delivered rating files.

Every run looks for files that aren't applied yet.  Their lines are judged together and
staged in one folder per file; then each folder is moved, in order of file name, into the
table of applied lines.  The move is a single rename, which both applies the file and
records it: a stop leaves a file either applied with all its lines, good and rejected, or
not at all, and the next run stages what is missing again.  Of runs that overlap, the first to move a
file applies it, and the others drop their copy.

The merge rule is a maximum over a total order (:mod:`ratingworks.operators.merge`), so the
merged table doesn't depend on the number or timing of runs.  On a store without atomic
renames of folders, only one run at a time may write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingworks.operators.merge import merge_deliveries
from ratingworks.plans.files import delete_folder, move_once
from ratingworks.sources.deliveries import GOOD_COLUMNS, assess_rating_lines

ASSESSED = "line_no bigint, line string, userId bigint, movieId bigint, rating double, timestamp bigint, reason string, file_name string"


class Folder:
    """A folder in any file system that Spark reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self.files = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.files.mkdirs(self.path)

    def partitions(self) -> dict[str, object]:
        """Paths of the partition folders by name."""
        found = {s.getPath().getName(): s.getPath() for s in self.files.listStatus(self.path) if s.isDirectory()}
        return {name: path for name, path in sorted(found.items()) if "=" in name}


def applied_lines(spark: SparkSession, state: str) -> DataFrame:
    """Every line of the applied files, with ``reason`` for the rejected ones."""
    return spark.read.schema(ASSESSED).parquet(Folder(spark, f"{state.rstrip('/')}/applied").path.toString())


def apply_new_files(spark: SparkSession, lines: DataFrame, state: str, stop_after: int | None = None) -> int:
    """Apply the files of ``lines`` that aren't yet, or the first ``stop_after`` of them; returns how many this run has applied."""
    applied = Folder(spark, f"{state}/applied")
    known = applied_lines(spark, state).select("file_name").distinct()
    new = assess_rating_lines(lines.join(known, "file_name", "left_anti"))
    staged = f"{state}/staged-{uuid.uuid4().hex}"
    new.repartition("file_name").write.partitionBy("file_name").parquet(staged)
    waiting, moved = list(Folder(spark, staged).partitions().items())[:stop_after], 0
    for name, path in waiting:
        moved += move_once(spark, path.toString(), f"{applied.path}/{name}")
    delete_folder(spark, staged)
    return moved


def ingest_files(spark: SparkSession, clean: DataFrame, lines: DataFrame, state: str) -> DataFrame:
    """Apply every new file of ``lines``, then return ``clean`` merged with all applied files.

    ``state`` is the folder that remembers applied files; later runs, in any process, go on from it.
    """
    apply_new_files(spark, lines, state.rstrip("/"))
    return merged_ratings(spark, clean, state)


def merged_ratings(spark: SparkSession, clean: DataFrame, state: str) -> DataFrame:
    return merge_deliveries(clean, applied_lines(spark, state).filter("reason IS NULL").select(*GOOD_COLUMNS))


def quarantined_lines(spark: SparkSession, state: str) -> DataFrame:
    return applied_lines(spark, state).filter("reason IS NOT NULL").select("file_name", "line_no", "line", "reason")
