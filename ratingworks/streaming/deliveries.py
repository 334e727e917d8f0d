"""Continuous ingest of delivered rating files.

The source is a folder of delivered files, each stored as Parquet rows
``(file_name, line_no, line)``.  Each micro-batch assesses its lines by the rules
of :mod:`ratingworks.sources.deliveries` and writes the good lines and the
quarantined ones to their own ``batch_id`` partitions, so a restart after a
stop neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingworks.sources.deliveries import GOOD_COLUMNS, assess_rating_lines
from ratingworks.sources.schemas import RATING_LINES
from ratingworks.streaming.tables import read_log, write_batch

GOOD_SCHEMA = "file_name string, line_no bigint, userId bigint, movieId bigint, rating double, timestamp bigint"
REJECT_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def read_deliveries(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(RATING_LINES).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def ingest_rating_lines(
    spark: SparkSession, folder: str, table: str, checkpoint: str, files_per_trigger: int = 1, stop_after: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Ingest every delivered file of ``folder``; returns ``(good lines, rejected lines)``.

    ``stop_after`` ends the run after that many micro-batches, as an operator
    stopping the job would; a later call resumes from the checkpoint.
    """
    root = table.rstrip("/")
    good, rejects = f"{root}/good", f"{root}/rejects"

    def process(df: DataFrame, bid: int) -> None:
        assessed = assess_rating_lines(df).persist()
        write_batch(assessed.filter(F.col("reason").isNull()).select(*GOOD_COLUMNS), good, bid)
        write_batch(
            assessed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"), rejects, bid
        )
        assessed.unpersist()

    writer = (
        read_deliveries(spark, folder, files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/ingest_rating_lines")
    )
    if stop_after is None:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        handle = writer.trigger(processingTime="0 seconds").start()
        while handle.isActive and len(handle.recentProgress) < stop_after:
            handle.awaitTermination(0.2)
        handle.stop()
    return ingested_lines(spark, root), rejected_lines(spark, root)


def ingested_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, f"{root}/good", GOOD_SCHEMA).drop("batch_id")


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, f"{root}/rejects", REJECT_SCHEMA).drop("batch_id")
