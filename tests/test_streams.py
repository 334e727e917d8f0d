"""Stream jobs on a few landed records (made up for the tests)."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from ratingworks.sources.schemas import RATINGS
from ratingworks.streaming.versions import stream_rating_versions

DAY = 86_400


def at(seconds):
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def land(spark, folder, rows):
    spark.createDataFrame([(*r[:4], at(r[4])) for r in rows], RATINGS).coalesce(1).write.mode("append").parquet(folder)


def test_every_year_of_arrival_has_a_whole_version(spark, scratch):
    source, table, state = f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"
    first, second, third, fourth = (datetime(y, 1, 1, tzinfo=timezone.utc).timestamp() for y in (2020, 2021, 2022, 2023))

    def crash(batch):
        raise RuntimeError("stopped")

    land(spark, source, [(1, 1, 4.0, 100, first), (2, 1, 3.0, 100, first), (1, 1, 2.0, 200, second)])
    with pytest.raises(StreamingQueryException):
        stream_rating_versions(spark, source, table, state, after_batch=crash)
    versions = stream_rating_versions(spark, source, table, state)
    assert [tuple(r) for r in versions.summary().orderBy("version").collect()] == [(2020, 2, 2, 0, 3.5), (2021, 2, 0, 1, 2.5)]
    old = versions.read(2021)
    assert versions.stored().filter("movieId IS NOT NULL").count() == 3  # a rating is stored once, however many versions hold it
    land(spark, source, [(3, 1, 5.0, 50, second + DAY), (4, 1, 7.0, 50, third), (2, 1, 3.0, 300, fourth), (3, 1, 1.0, 40, fourth)])
    versions = stream_rating_versions(spark, source, table, state)
    summary = [tuple(r)[:4] for r in versions.summary().orderBy("version").collect()]
    assert summary == [(2020, 2, 2, 0), (2021, 3, 1, 1), (2022, 3, 0, 0), (2023, 3, 0, 0)]
    assert old.count() == 2 and versions.read(2020).count() == 2 and versions.read(2023).filter("userId = 2").first().timestamp == 300
