"""Stored tables account for every input row, and stay readable after later calls."""

import os

import pytest

from ratingworks.plans import jobs


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_outcomes_add_up_to_the_input(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = jobs.load_and_reconcile(spark, data_dir).collect()
    for source in ("movie_lines", "ratings", "rating_lines"):
        counts = {r.outcome: r.n for r in rows if r.source == source}
        assert sum(counts.values()) == spark.read.parquet(f"{data_dir}/{source}.parquet").count()
        assert counts["accepted"] > 0 and len(counts) > 1


@pytest.mark.parametrize("name", ["rating_rejects", "parse_rating_lines", "orphan_ratings", "merge_rating_lines", "report_chart_tables"])
def test_a_second_call_leaves_the_first_result_readable(spark, data_root, name):
    job, data_dir = getattr(jobs, name), os.path.join(data_root, "sf0.001")
    first = job(spark, data_dir)
    n = first.count()
    assert job(spark, data_dir).count() == n
    assert len(first.collect()) == n
