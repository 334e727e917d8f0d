"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingworks.llm import jobs
from ratingworks.llm.decontamination import drop_contaminated
from ratingworks.llm.mixing import mix_sources
from ratingworks.llm.near_duplicates import keep_one_of_each_group
from ratingworks.llm.weak_labels import fit_quality, keep_accepted
from ratingworks.plans.store import TableStore


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_accepted(docs, fit_quality(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, jobs.read(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_sources(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Copies of a document are spread over all files, as the mixture has them."""
    return jobs.write_tokens(docs.withColumn("place", F.xxhash64("doc_id", "text", "copy")), ["place"])


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("mixing", mix_to_weights),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, each written as Parquet and read again by the next."""
    store, docs = TableStore(spark), jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store.save(stage(spark, docs, data_dir), name)
    return docs
