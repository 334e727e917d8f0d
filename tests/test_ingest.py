"""The file ingest applies every file once, however it is stopped and whenever files arrive."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from ratingworks.operators.merge import merge_deliveries
from ratingworks.plans import ingest, jobs
from ratingworks.sources import deliveries, landed
from tests.compare import assert_same_rows

PROCESS = """
import sys
from pyspark.sql import SparkSession
from ratingworks.plans import ingest
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
lines = spark.createDataFrame([("b.dat", 1, "2::1::5::20"), ("c.dat", 1, "3::1::5::30")], "file_name string, line_no bigint, line string")
print("applied", ingest.apply_new_files(spark, lines, sys.argv[1]))
"""


def test_stops_and_staged_leftovers_change_nothing(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    clean = landed.clean_ratings(landed.read_ratings(spark, f"{data_dir}/ratings.parquet")).cache()
    lines = deliveries.read_rating_lines(spark, f"{data_dir}/rating_lines.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    assert ingest.apply_new_files(spark, lines, scratch, stop_after=4) == 4
    assert ingest.apply_new_files(spark, lines, scratch, stop_after=3) == 3
    done = {r[0] for r in ingest.applied_lines(spark, scratch).select("file_name").distinct().collect()}
    assert done == set(names[:7])
    # A run that was killed while it staged a file leaves part of it behind.
    part = deliveries.assess_rating_lines(lines.filter(F.col("file_name") == names[7])).limit(3)
    part.write.partitionBy("file_name").parquet(f"{scratch}/staged-killed")
    expected = merge_deliveries(clean, deliveries.parse_rating_lines(lines)).collect()
    for _ in range(2):
        assert_same_rows(ingest.ingest_files(spark, clean, lines, scratch).collect(), expected)
    rejects = deliveries.rating_line_rejects(lines).collect()
    assert_same_rows(ingest.quarantined_lines(spark, scratch).collect(), rejects)


@pytest.fixture
def delivery(spark):
    def table(*rows):
        return spark.createDataFrame(list(rows), "file_name string, line_no bigint, line string")

    return table


def test_files_that_arrive_later_are_applied_by_later_runs_and_processes(spark, scratch, delivery):
    clean = spark.createDataFrame([(1, 1, 3.0, 5)], "userId bigint, movieId bigint, rating double, timestamp bigint")
    first, second = ("a.dat", 1, "1::1::4::10"), ("b.dat", 1, "2::1::5::20")
    assert ingest.ingest_files(spark, clean, delivery(first), scratch).count() == 1
    assert ingest.ingest_files(spark, clean, delivery(first, second), scratch).count() == 2
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run([sys.executable, "-c", PROCESS, scratch], env=env, capture_output=True, text=True, timeout=300)
    assert "applied 1" in run.stdout, run.stderr[-2000:]
    merged = {r.userId: r.rating for r in ingest.merged_ratings(spark, clean, scratch).collect()}
    assert merged == {1: 4.0, 2: 5.0, 3: 5.0}


def test_job_finds_new_files_of_its_folder(spark, scratch, delivery):
    movie = [(1, "1::Film (2000)::Drama")]
    spark.createDataFrame(movie, "line_no bigint, line string").write.parquet(f"{scratch}/movie_lines.parquet")
    spark.sql("SELECT 1L userId, 1L movieId, 3D rating, 5L timestamp, timestamp'2020-01-01' received_at").write.parquet(f"{scratch}/ratings.parquet")
    delivery(("a.dat", 1, "2::1::4::10")).write.parquet(f"{scratch}/rating_lines.parquet")
    before = jobs.resume_rating_line_ingest(spark, scratch)
    delivery(("b.dat", 1, "3::1::4::10")).write.mode("append").parquet(f"{scratch}/rating_lines.parquet")
    assert jobs.resume_rating_line_ingest(spark, scratch).count() == 3
    assert before.count() == 2


def test_overlapping_runs_apply_a_file_once(spark, scratch, delivery, monkeypatch):
    """Another run applies the same file after this one has staged it."""
    rows, move = delivery(("a.dat", 1, "1::1::4::10"), ("b.dat", 1, "2::1::4::10")), ingest.move_once

    def overtaken(*args):
        monkeypatch.setattr(ingest, "move_once", move)
        assert ingest.apply_new_files(spark, rows, scratch) == 2
        return move(*args)

    monkeypatch.setattr(ingest, "move_once", overtaken)
    assert ingest.apply_new_files(spark, rows, scratch) == 0
    assert ingest.applied_lines(spark, scratch).count() == 2
    assert [f for f in os.listdir(scratch) if f.startswith("staged")] == []
