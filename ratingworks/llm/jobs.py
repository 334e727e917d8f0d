"""One job per operator, each taking ``(spark, data_dir)``.

``data_dir`` holds ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, toxic``),
``benchmark`` (``item_id, text``), ``conversations`` (``conv_id, turn, role, text``) and ``embeddings``
(``vec_id, embedding``) as Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingworks.llm import (
    clusters,
    conversations,
    decontamination,
    language,
    mixing,
    near_duplicates,
    passages,
    personal_data,
    quality_rules,
    token_files,
    toxicity,
    weak_labels,
    whitening,
)
from ratingworks.plans.jobs import table_path
from ratingworks.plans.store import TableStore

END_ID = 2


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    """A file in the folder of public vocabularies that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """A fixed random split of documents by their id; documents without an id are in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out."""
    docs, held_out = read(spark, data_dir, "documents"), id_remainder(3) == 1
    pieces = language.read_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    found = language.identify_language(docs, *language.fit_languages(docs.filter(~held_out), pieces))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form counts of every document, and whether it is kept."""
    return quality_rules.judge_quality(read(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mixture as long as the corpus in which all sources have the same length."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones hold already, and a digest of what is left."""
    left = passages.remove_repeated_passages(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is accepted."""
    docs = read(spark, data_dir, "documents")
    return weak_labels.score_quality(docs, weak_labels.fit_quality(docs))


def render_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that isn't the beginning of another, as training text."""
    return conversations.render_conversations(read(spark, data_dir, "conversations"))


def write_tokens(docs: DataFrame, order: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """Write the token files of ``docs`` and read back where each document lies, with a checksum of its ids."""
    spark = docs.sparkSession
    path = TableStore(spark).path("tokens")
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), END_ID, order)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`write_tokens` for all documents."""
    return write_tokens(read(spark, data_dir, "documents"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontamination.find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of the four fifths that aren't held out."""
    docs, held_out = read(spark, data_dir, "documents"), id_remainder(5) == 0
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, and how close its members are."""
    return clusters.cluster_vectors(read(spark, data_dir, "embeddings"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four strongest directions, each with variance 1."""
    return whitening.whiten_vectors(read(spark, data_dir, "embeddings"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much of it the plain rules find."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    by_rule = F.filter("spans", lambda s: s["by_rule"])
    return found.select("doc_id", *map(counted, ("email", "ip", "card", "phone")), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
