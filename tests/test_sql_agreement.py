"""Every job agrees with the SQL statement of its result, over whole tables."""

import os

import pytest

from ratingworks.plans import jobs
from ratingworks.plans import statements as sql
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "parse_movie_lines": sql.PARSE_MOVIE_LINES_SQL,
    "movie_line_rejects": sql.MOVIE_LINE_REJECTS_SQL,
    "clean_ratings": sql.CLEAN_RATINGS_SQL,
    "rating_rejects": sql.RATING_REJECTS_SQL,
    "parse_rating_lines": sql.PARSE_RATING_LINES_SQL,
    "rating_line_rejects": sql.RATING_LINE_REJECTS_SQL,
    "enrich_ratings": sql.ENRICH_RATINGS_SQL,
    "orphan_ratings": sql.ORPHAN_RATINGS_SQL,
    "outer_sample": sql.OUTER_SAMPLE_SQL,
    "holdout_split": sql.HOLDOUT_SPLIT_SQL,
    "cold_start_rows": sql.COLD_START_ROWS_SQL,
    "tuning_split": sql.TUNING_SPLIT_SQL,
    "dropped_tuning_rows": sql.DROPPED_TUNING_ROWS_SQL,
    "preview": sql.PREVIEW_SQL,
    "column_summary": sql.COLUMN_SUMMARY_SQL,
    "rating_counts": sql.RATING_COUNTS_SQL,
    "rating_shares": sql.RATING_SHARES_SQL,
    "distinct_counts": sql.DISTINCT_COUNTS_SQL,
    "ratings_per_movie": sql.RATINGS_PER_MOVIE_SQL,
    "ratings_per_user": sql.RATINGS_PER_USER_SQL,
    "movie_count_histogram": sql.MOVIE_COUNT_HISTOGRAM_SQL,
    "user_count_histogram": sql.USER_COUNT_HISTOGRAM_SQL,
    "global_mean": sql.GLOBAL_MEAN_SQL,
    "ratings_released_after": sql.RATINGS_RELEASED_AFTER_SQL,
    "movie_counts_with_release": sql.MOVIE_COUNTS_WITH_RELEASE_SQL,
    "release_year_boxplot": sql.RELEASE_YEAR_BOXPLOT_SQL,
    "movie_mean_rating": sql.MOVIE_MEAN_RATING_SQL,
    "movie_genre_tags": sql.MOVIE_GENRE_TAGS_SQL,
    "genre_mean_rating": sql.GENRE_MEAN_RATING_SQL,
    "genre_ranking": sql.GENRE_RANKING_SQL,
    "model_mean": sql.MODEL_MEAN_SQL,
    "lambda_sweep": sql.LAMBDA_SWEEP_SQL,
    "approx_lambda_sweep": sql.APPROX_LAMBDA_SWEEP_SQL,
    "model_movie_curve": sql.MODEL_MOVIE_CURVE_SQL,
    "model_movie_user_curve": sql.MODEL_MOVIE_USER_CURVE_SQL,
    "model_movie_user_genres_curve": sql.MODEL_MOVIE_USER_GENRES_CURVE_SQL,
    "model_movie_user_genres_year_curve": sql.MODEL_MOVIE_USER_GENRES_YEAR_CURVE_SQL,
    "best_rmse_per_model": sql.BEST_RMSE_PER_MODEL_SQL,
    "best_lambda": sql.BEST_LAMBDA_SQL,
    "final_movie_effects": sql.FINAL_MOVIE_EFFECTS_SQL,
    "final_user_effects": sql.FINAL_USER_EFFECTS_SQL,
    "final_genres_effects": sql.FINAL_GENRES_EFFECTS_SQL,
    "final_year_effects": sql.FINAL_YEAR_EFFECTS_SQL,
    "predict_validation": sql.PREDICT_VALIDATION_SQL,
    "validation_rmse": sql.VALIDATION_RMSE_SQL,
    "validation_rmse_by_year": sql.VALIDATION_RMSE_BY_YEAR_SQL,
    "results_table": sql.RESULTS_TABLE_SQL,
    "learned_rating_predictions": sql.LEARNED_RATING_PREDICTIONS_SQL,
    "rating_in_context": sql.RATING_IN_CONTEXT_SQL,
    "rating_sessions": sql.RATING_SESSIONS_SQL,
    "similar_movies": sql.SIMILAR_MOVIES_SQL,
    "movie_leaderboard": sql.MOVIE_LEADERBOARD_SQL,
    "recommend_top10": sql.RECOMMEND_TOP10_SQL,
    "merge_rating_lines": sql.MERGE_RATING_LINES_SQL,
    "delivery_report": sql.DELIVERY_REPORT_SQL,
    "score_rating_lines": sql.SCORE_RATING_LINES_SQL,
    "refresh_results_after_delivery": sql.REFRESH_RESULTS_AFTER_DELIVERY_SQL,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = getattr(jobs, name)(spark, data_dir).collect()
    assert_same_rows(got, duck_rows(data_dir, CASES[name]), rel=1e-8, abs_=1e-9)
