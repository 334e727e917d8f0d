"""One complete version of the clean ratings per year of arrival, kept up to date by a stream.

Each micro-batch is added to a log.  Most ratings are the same in many versions, so each is stored once, with the
years from ``since`` until before ``until`` in whose versions it is: storage and work grow with the ratings and not with the
number of versions, and reading a version is a filter.  All versions are found in one grouping of the log.  They are written
aside and then renamed into place, so readers find them whole or not at all, and what a stop leaves unfinished is
built again from the log by the next run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingworks.plans.files import delete_folder, folder_names, move_once
from ratingworks.sources.landed import PAIR, RATING_COLUMNS, is_valid_record
from ratingworks.sources.schemas import RATINGS
from ratingworks.streaming.landed import _run
from ratingworks.streaming.tables import BATCH, read_log, write_batch

CLEAN = "userId bigint, movieId bigint, rating double, timestamp bigint, received_at timestamp"
LOG = f"{CLEAN}, year int"
HELD = f"{CLEAN}, since int, until int, replaced double"


def utc_year(moment: str) -> Column:
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int")))


def current_by_year(records: DataFrame) -> DataFrame:
    """Each valid record that is its pair's current one at the end of a ``year`` of arrival, once.

    It is current in the versions ``since`` its year until before ``until`` (null: to the last).  ``replaced`` is the rating that it
    took the place of, null for a new pair.  The records are exchanged and sorted once, by pair and year.
    """
    by_year = Window.partitionBy(*PAIR).orderBy("year")
    place = F.struct("timestamp", "received_at", "rating")
    current = records.withColumn("_newest", F.max(place).over(by_year)).filter(place == F.col("_newest"))
    first = current.withColumn("_before", F.lag("_newest").over(by_year)).filter(~F.col("_newest").eqNullSafe(F.col("_before")))
    return first.select(*RATING_COLUMNS, F.col("year").alias("since"), F.lead("year").over(by_year).alias("until"), F.col("_before.rating").alias("replaced"))


class RatingVersions:
    """The versions under the folder ``table``."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.root = spark, table.rstrip("/")
        self.made: set[str] = set()  # folders that this object has published

    def add(self, batch: DataFrame, number: int) -> None:
        """Log all records of a micro-batch; a year without a valid one has a version too."""
        write_batch(batch.select(*RATING_COLUMNS, utc_year("received_at").alias("year")), f"{self.root}/log", number)

    def stored(self) -> DataFrame:
        """The latest published ratings with the years that they are held for; a row without a movie marks each year."""
        names = folder_names(self.spark, f"{self.root}/versions")
        return self.spark.read.schema(HELD).parquet(f"{self.root}/versions/{names[-1]}") if names else self.spark.createDataFrame([], HELD)

    def read(self, year: int) -> DataFrame:
        """The clean ratings as they were at the end of ``year``."""
        held = (F.col("since") <= year) & (F.col("until").isNull() | (F.col("until") > year))
        return self.stored().filter(F.col("movieId").isNotNull() & held).select(*RATING_COLUMNS)

    def publish(self) -> None:
        """Build and publish the versions, unless they are up to date with the log."""
        log = read_log(self.spark, f"{self.root}/log", LOG)
        years = log.groupBy("year").agg(F.max(BATCH).alias("last")).collect()
        name = f"{max((r.last for r in years), default=-1):09d}"
        if not years or name in folder_names(self.spark, f"{self.root}/versions"):
            return
        marks = self.spark.createDataFrame([(None, None, None, None, None, r.year, None, None) for r in years], HELD)
        staged, path = f"{self.root}/staged-{uuid.uuid4().hex}", f"{self.root}/versions/{name}"
        current_by_year(log.filter(is_valid_record())).union(marks).write.option("compression", "zstd").parquet(staged)
        if not move_once(self.spark, staged, path):  # another run was faster
            delete_folder(self.spark, staged)
            return
        for old in self.made:
            delete_folder(self.spark, old)
        self.made = {path}

    def summary(self) -> DataFrame:
        """``version, pairs, added, changed, mean_rating`` of each version, read from the stored versions.

        ``added`` pairs are missing in the version before, and ``changed`` ones have another rating there.
        """
        stored = self.stored()
        years = stored.filter("movieId IS NULL").select(F.col("since").alias("version"))
        changed = F.count_if(F.col("replaced") != F.col("rating"))
        spans = stored.filter("movieId IS NOT NULL").groupBy("since", "until").agg(
            F.count("*").alias("n"), F.count_if(F.col("replaced").isNull()).alias("new"), changed.alias("other"), F.sum("rating").alias("total")
        )  # a row per two years at most
        starts = F.col("since") == F.col("version")
        held = years.join(spans, (F.col("since") <= F.col("version")) & (F.col("until").isNull() | (F.col("until") > F.col("version"))), "left")
        counts = {"pairs": F.col("n"), "added": F.when(starts, F.col("new")), "changed": F.when(starts, F.col("other"))}
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in counts.items()]
        return held.groupBy("version").agg(*sums, (F.sum("total") / F.sum("n")).alias("mean_rating"))


def stream_rating_versions(
    spark: SparkSession, folder: str, table: str, checkpoint: str, files_per_trigger: int = 1,
    stop_after: int | None = None, after_batch: Callable[[int], None] | None = None,
) -> RatingVersions:
    """Read the landed files of ``folder`` that no earlier run has read, then publish the versions."""
    versions = RatingVersions(spark, table)

    def apply(batch: DataFrame, number: int) -> None:
        versions.add(batch, number)
        if after_batch:
            after_batch(number)

    stream = spark.readStream.schema(RATINGS).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
    _run(spark, stream.writeStream.foreachBatch(apply), checkpoint, "rating_versions", stop_after)
    versions.publish()
    return versions
