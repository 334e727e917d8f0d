"""Laws of the stratified sample and the hold-out splits, over whole tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ratingworks.operators import split
from ratingworks.plans.jobs import open_study


@pytest.fixture(scope="module")
def study(spark, data_root):
    return open_study(spark, os.path.join(data_root, "sf0.01"), reuse=False)


def test_sample_takes_ceil_share_of_every_stratum(study):
    flags = study.outer_flags
    per = flags.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("sampled").cast("int")).alias("s"))
    for r in per.collect():
        assert r["s"] == math.ceil(r["n"] * 10 / 100)


def test_split_loses_no_row_and_holds_out_only_seen_keys(study):
    s = study.split
    assert s.count() == study.enriched.count()
    fit = s.filter(~F.col("is_holdout"))
    held = s.filter("is_holdout")
    assert held.join(fit.select("movieId").distinct(), "movieId", "left_anti").count() == 0
    assert held.join(fit.select("userId").distinct(), "userId", "left_anti").count() == 0
    assert s.select("userId", "movieId").distinct().count() == s.count()


def test_sample_does_not_depend_on_partitioning(spark, study):
    enriched = study.enriched
    breaks = split.rating_breaks(enriched)
    a = split.stratified_sample(enriched, 10, "1:outer", breaks=breaks).filter("sampled")
    b = split.stratified_sample(enriched.repartition(13, "rating"), 10, "1:outer", breaks=breaks).filter("sampled")
    key = ["userId", "movieId"]
    assert a.select(*key).exceptAll(b.select(*key)).count() == 0
    assert a.count() == b.count()


def test_tuning_split_plus_dropped_rows_is_the_fit_set(study):
    kept = study.tuning.count()
    dropped = study.dropped_tuning_rows.count()
    assert kept + dropped == study.fit_set.count()


def test_one_break_gives_one_stratum(spark):
    df = spark.createDataFrame([(u, 1, 3.0) for u in range(25)], "userId bigint, movieId bigint, rating double")
    out = split.stratified_sample(df, 10, "1:outer").collect()
    assert {r["stratum"] for r in out} == {1}
    assert sum(r["sampled"] for r in out) == 3


def test_salts_give_independent_samples(spark):
    df = spark.createDataFrame([(u, m, 1.0 + (u % 5)) for u in range(60) for m in range(20)], "userId bigint, movieId bigint, rating double")
    a = split.stratified_sample(df, 10, "1:outer").filter("sampled").select("userId", "movieId")
    b = split.stratified_sample(df, 10, "1:inner").filter("sampled").select("userId", "movieId")
    assert a.exceptAll(b).count() > 0.5 * a.count()


def test_only_sampled_rows_are_stored_again_by_the_repair(spark):
    """User 3 and movie 9 have sampled rows only."""
    rows = [(1, 1, False), (1, 2, False), (2, 1, False), (2, 2, True), (3, 1, True), (1, 9, True)]
    stored = []

    def save(df, name):
        stored.extend(df.collect())
        return df

    out = split.repair_cold_keys(spark.createDataFrame(rows, "userId bigint, movieId bigint, sampled boolean"), save=save)
    assert len(stored) == 3
    assert [(r.userId, r.movieId) for r in out.filter("is_holdout").collect()] == [(2, 2)]
    assert [r.userId for r in out.filter("unseen_user").collect()] == [3] and out.count() == 6


def test_copies_of_the_last_sampled_row_fill_the_sample_exactly(spark):
    df = spark.createDataFrame([(1, 1, 3.0)] * 25, "userId bigint, movieId bigint, rating double")
    assert split.stratified_sample(df, 10, "1:outer").filter("sampled").count() == 3
