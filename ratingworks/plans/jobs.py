"""One job per published table, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as Parquet: ``movie_lines`` (catalogue text
lines), ``ratings`` (landed rating records) and ``rating_lines`` (delivered
rating text).  Each job builds the stages it needs through a
:class:`~ratingworks.plans.study.RatingStudy`, writing them under the session's
checkpoint folder, and returns its table as a DataFrame.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingworks.operators import (
    approx,
    backtest,
    explore,
    factors,
    history,
    intervals,
    joint,
    merge,
    reception,
    recommend,
    sequences,
    similar,
    trends,
    tuning,
)
from ratingworks.operators import model as bias
from ratingworks.plans import ingest
from ratingworks.plans.store import TableStore, shared_root
from ratingworks.plans.study import RatingStudy
from ratingworks.sources import catalogue, deliveries, landed, text


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Studies already derived in this process, by session and input fingerprint.
_STUDIES: dict[tuple, RatingStudy] = {}


def fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """Length and modification time of each input path, read through Hadoop's FileSystem."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        summary = path.getFileSystem(conf).getContentSummary(path)
        status = path.getFileSystem(conf).getFileStatus(path)
        out.append((p, summary.getLength(), summary.getFileCount(), status.getModificationTime()))
    return tuple(out)


def open_study(spark: SparkSession, data_dir: str, reuse: bool = True) -> RatingStudy:
    """The study of the tables in ``data_dir``.

    Jobs called in one session over unchanged inputs share one study, so each
    stage is derived and stored once; ``reuse=False`` always starts afresh.
    """
    paths = [table_path(data_dir, "movie_lines"), table_path(data_dir, "ratings")]
    session = spark.sparkContext.applicationId
    for ended in [k for k in _STUDIES if k[0] != session]:
        del _STUDIES[ended]
    key = (session, fingerprint(spark, paths))
    if reuse and key in _STUDIES:
        return _STUDIES[key]
    lines = catalogue.read_movie_lines(spark, paths[0])
    ratings = landed.read_ratings(spark, paths[1])
    study = RatingStudy(spark, lines, ratings)
    _STUDIES[key] = study
    return study


def forget_studies() -> None:
    """Drop the shared studies; the next job derives every stage again."""
    _STUDIES.clear()


# Sources and validation


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue; lines that supply no movie are stored beside it."""
    study = open_study(spark, data_dir)
    study.movie_rejects
    return study.movies


def movie_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).movie_rejects


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ratings; invalid and superseded records are quarantined in the same stored table."""
    return open_study(spark, data_dir).clean


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).rating_rejects


def assessed_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered lines, stored with the reason for which each bad one is rejected."""
    lines = deliveries.read_rating_lines(spark, table_path(data_dir, "rating_lines"))
    return TableStore(spark).save(deliveries.assess_rating_lines(lines), "rating_lines")


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good lines; the others are quarantined in the same stored table."""
    return assessed_rating_lines(spark, data_dir).filter("reason IS NULL").select(*deliveries.GOOD_COLUMNS)


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return assessed_rating_lines(spark, data_dir).filter("reason IS NOT NULL").select("file_name", "line_no", "line", "reason")


def load_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the accepted and rejected rows of all sources and count both from the stored tables.

    The counts of a source add up to its rows, so nothing was lost or doubled on the way.
    """
    study, lines = open_study(spark, data_dir), assessed_rating_lines(spark, data_dir)
    accepted = F.lit("accepted").alias("reason")
    outcomes = {
        "movie_lines": study.movies.select(accepted).union(study.movie_rejects.select("reason")),
        "ratings": study.clean.select(accepted).union(study.rating_rejects.select("reason")),
        "rating_lines": lines.select(F.coalesce("reason", F.lit("accepted")).alias("reason")),
    }
    counts = [df.groupBy(F.lit(name).alias("source"), F.col("reason").alias("outcome")).agg(F.count("*").alias("n")) for name, df in outcomes.items()]
    return reduce(DataFrame.union, counts)


def load_text_files(spark: SparkSession, rating_files: str, movie_files: str) -> DataFrame:
    """Rating files joined with the movie files, both plain ``::``-delimited text.

    One row per good rating line, with null ``title`` and ``genres`` if no line describes its movie.
    """
    good = deliveries.parse_rating_lines(text.read_rating_text(spark, rating_files))
    movies = catalogue.parse_movie_lines(text.read_movie_text(spark, movie_files)).select("movieId", "title", "genres")
    joined = good.join(TableStore(spark).save(movies, "movies"), "movieId", "left")
    return joined.select("userId", "movieId", "rating", "timestamp", "title", "genres")


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).enriched


# Splits


def outer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = open_study(spark, data_dir).outer_flags
    return flags.filter(F.col("sampled")).select("userId", "movieId", "rating", "stratum")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = open_study(spark, data_dir).split
    return split.select(
        "userId", "movieId", "rating", "timestamp", "title", "genres", "year", "is_holdout"
    )


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split = open_study(spark, data_dir).split
    return split.filter(F.col("sampled") & ~F.col("is_holdout")).select(
        "userId", "movieId", "rating", "unseen_movie", "unseen_user"
    )


def tuning_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).tuning


def dropped_tuning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).dropped_tuning_rows


# Tuning


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).model_mean


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).sweep


def model_movie_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.model_curve(open_study(spark, data_dir).sweep, 2)


def model_movie_user_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.model_curve(open_study(spark, data_dir).sweep, 3)


def model_movie_user_genres_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.model_curve(open_study(spark, data_dir).sweep, 4)


def model_movie_user_genres_year_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.model_curve(open_study(spark, data_dir).sweep, 5)


def best_rmse_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.best_per_model(open_study(spark, data_dir).sweep)


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).best_lambda


# Refit and validation


def final_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).final_model.tables["b_m"]


def final_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).final_model.tables["b_u"]


def final_genres_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).final_model.tables["b_g"]


def final_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).final_model.tables["b_y"]


def predict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).predictions.select("userId", "movieId", "rating", "pred")


def validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).validation_rmse


def results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).results


# Exploration of the training rows


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.preview(open_study(spark, data_dir).fit_set)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    return explore.column_summary(study.store.save(study.fit_set.select(*explore.NUMERIC_PROFILE), "numeric_columns"))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.frequencies(open_study(spark, data_dir).training, "rating")


def rating_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.shares(open_study(spark, data_dir).training, "rating")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.distinct_counts(open_study(spark, data_dir).fit_set)


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.counts_by(open_study(spark, data_dir).training, "movieId")


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.counts_by(open_study(spark, data_dir).training, "userId")


def count_histogram(study: RatingStudy, key: str) -> DataFrame:
    """Ten log-spaced bins of the training ratings per ``key``, which are counted once and stored."""
    return explore.log_histogram(study.store.save(explore.counts_by(study.training, key), f"{key}_counts"))


def movie_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_histogram(open_study(spark, data_dir), "movieId")


def user_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_histogram(open_study(spark, data_dir), "userId")


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_study(spark, data_dir).training.agg(F.avg("rating").alias("mean_rating"))


def ratings_released_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.released_after(open_study(spark, data_dir).fit_set)


def movie_counts_with_release(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    return explore.counts_with_release(study.training, study.movies)


def release_year_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    counts = study.store.save(explore.counts_with_release(study.training, study.movies), "release_counts")
    return explore.box_stats(counts)


def movie_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    return explore.movie_means(study.training, study.movies)


def movie_genre_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    return explore.genre_tags(explore.movie_means(study.training, study.movies))


def genre_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    return explore.tag_means(explore.genre_tags(explore.movie_means(study.training, study.movies)))


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    tags = explore.tag_means(explore.genre_tags(explore.movie_means(study.training, study.movies)))
    return explore.tag_ranking(tags, bias.global_mean(study.training))


# Approximate profiles


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct(open_study(spark, data_dir).fit_set)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quartiles(open_study(spark, data_dir).fit_set)


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_movies(open_study(spark, data_dir).fit_set)


# Uses of the final model


def movie_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    return recommend.leaderboard(study.final_model.tables["b_m"], study.mu, study.movies)


def recommend_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    recs = recommend.recommend(study.training, study.final_model, study.movies, 10, save=study.store)
    return study.store.save(recs, "recommendations")


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often held-out ratings are in the users' top-ten lists, beside lists of the most rated movies."""
    study = open_study(spark, data_dir)
    held_out = study.split_ratings.filter("is_holdout").select("userId", "movieId", "rating")
    popular = recommend.most_rated(study.training, held_out.select("userId").distinct(), 10, save=study.store)
    lists = {"model": recommend_top10(spark, data_dir), "popular": study.store.save(popular, "popular_lists")}
    judged = [recommend.list_quality(rows, held_out).select(F.lit(name).alias("list"), "*") for name, rows in lists.items()]
    return judged[0].unionByName(judged[1])


def loss_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The losses of the results table and the gain of each step, with the ranges that hold 95% of them when users are redrawn."""
    study = open_study(spark, data_dir)
    errors = {i: f"e{i}" for i in range(1, 6)}
    tuned = intervals.redrawn_losses(study.tuning_errors, list(errors.values()))
    tuned = tuned.select("*", *[(F.col(errors[i - 1]) - F.col(errors[i])).alias(f"g{i}") for i in range(2, 6)])
    tuned = study.store.save(tuned, "redrawn_tuning_losses")
    final = intervals.redrawn_losses(study.predictions.select("userId", (F.col("rating") - F.col("pred")).alias("e6")), ["e6"])
    found = intervals.limits(tuned, tuned.columns[1:]).unionByName(intervals.limits(final, ["e6"]))
    found = found.select(F.substring("name", 2, 1).cast("int").alias("step"), F.substring("name", 1, 1).alias("of"), "low", "high")
    of_loss = found.filter("of = 'e'").select("step", "low", "high")
    of_gain = found.filter("of = 'g'").select("step", F.col("low").alias("gain_low"), F.col("high").alias("gain_high"))
    steps = study.results.select("step", F.col("RMSE").alias("rmse"))
    gain = F.when(F.col("step") < 6, F.lag("rmse").over(Window.orderBy("step")) - F.col("rmse"))  # six rows
    table = steps.withColumn("gain", gain).join(of_loss, "step", "left").join(of_gain, "step", "left")
    return study.store.save(table.select("step", "rmse", "low", "high", "gain", "gain_low", "gain_high"), "loss_intervals")


def latent_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taste vectors of all training users and movies, fitted on what the final model leaves unexplained."""
    study = open_study(spark, data_dir)
    scored = study.final_model.transform(study.fit_set)
    rest = study.store.save(scored.select("userId", "movieId", (F.col("rating") - F.col("pred")).alias("rest")), "unexplained")
    return study.store.save(factors.latent_factors(rest), "latent_factors", partition_by=["kind"]).select("kind", "id", "vector")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most alike each movie in how the same training users rated both."""
    study = open_study(spark, data_dir)
    return study.store.save(similar.similar_movies(study.training, study.lam), "similar_movies")


def validation_rmse_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = open_study(spark, data_dir).predictions
    return preds.groupBy("year").agg(F.count(F.lit(1)).alias("n"), bias.rmse(preds).alias("rmse"))


def learned_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = open_study(spark, data_dir).predictions
    return preds.filter(F.col("pred").isNotNull()).select("userId", "movieId", "pred")


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    orphans = study.clean.join(study.movies.select("movieId"), "movieId", "left_anti")
    report = orphans.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("userId").alias("users")
    )
    return study.store.save(report, "orphan_ratings")


# Ratings in time


def rating_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating beside what was known of its movie and its user just before it."""
    return history.ratings_in_context(open_study(spark, data_dir).clean)


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sittings in which users rate movies one after another, from all valid records."""
    ratings = landed.read_ratings(spark, table_path(data_dir, "ratings"))
    return history.rating_sessions(ratings.filter(landed.is_valid_record()))


def rating_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in which at least 1% of all users have rated the same movies."""
    study = open_study(spark, data_dir)
    return study.store.save(sequences.rating_sequences(study.clean), "rating_sequences")


def movie_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of every movie as a smooth curve over the months in which it is rated."""
    study = open_study(spark, data_dir)
    return study.store.save(trends.movie_drift(study.training, study.mu, study.lam), "movie_drift")


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a movie is rated unusually often, as after a re-release or in a campaign."""
    return trends.rating_bursts(open_study(spark, data_dir).clean)


# Deliveries


def good_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = deliveries.read_rating_lines(spark, table_path(data_dir, "rating_lines"))
    return deliveries.parse_rating_lines(lines)


def merge_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    merged = merge.merge_deliveries(study.clean, good_rating_lines(spark, data_dir))
    return study.store.save(merged, "merged_ratings")


def score_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    good = good_rating_lines(spark, data_dir)
    with_movie = bias.lookup(good, study.movies.select("movieId", "genres", "year"), "movieId")
    scored = study.final_model.transform(with_movie)
    return scored.select("file_name", "line_no", "userId", "movieId", "rating", "pred")


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivered file holds, what is broken or new in it, and how well the final model predicts it."""
    study = open_study(spark, data_dir)
    lines = deliveries.read_rating_lines(spark, table_path(data_dir, "rating_lines"))
    good = study.store.save(deliveries.parse_rating_lines(lines), "good_lines")
    return reception.delivery_report(lines, good, score_rating_lines(spark, data_dir), study.clean, study.movies)


def update_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """New effects of the users with delivered ratings, beside their old ones.

    The stored ``user_effects`` table holds these and all other users' old effects.
    """
    study = open_study(spark, data_dir)
    old = study.final_model.tables["b_u"]
    fresh = merge.refreshed_user_effects(
        merge_rating_lines(spark, data_dir), study.final_model.tables["b_m"], study.mu, study.lam)
    fresh = study.store.save(fresh, "refreshed_user_effects")
    others = old.join(fresh, "userId", "left_anti")
    study.store.save(others.unionByName(fresh.select(*old.columns)), "user_effects")
    return fresh.join(old.withColumnRenamed("b_u", "old_b_u"), "userId", "left")


def refresh_results_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    merged = merge.merge_deliveries(study.clean, good_rating_lines(spark, data_dir))
    fresh = RatingStudy(
        spark,
        study.movie_lines,
        merged.select("userId", "movieId", "rating", "timestamp"),
        store=study.store.child("refreshed"),
        cleaned=True,
    )
    return fresh.results


def resume_rating_line_ingest(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Apply the delivered files that earlier runs haven't, then read the merged table.

    ``state`` remembers the applied files.  By default it is a folder for ``data_dir`` in the
    session's checkpoint folder, which later sessions with the same setting find again.
    """
    study = open_study(spark, data_dir)
    lines = deliveries.read_rating_lines(spark, table_path(data_dir, "rating_lines"))
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    state = state or f"{shared_root(spark).rstrip('/')}/ratingworks-ingest-{name}"
    return study.store.save(ingest.ingest_files(spark, study.clean, lines, state), "ingested_ratings")


def joint_penalized_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    return study.store.save(joint.effect_rows(study.joint_model), "joint_effects")


def joint_biases_validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    scored = study.joint_model.transform(study.validation)
    return scored.agg(bias.rmse(scored).alias("rmse"))


def approx_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    curves = tuning.user_sample_sweep(study.tuning_train, study.tuning_test, save=study.store.child("user_sample"))
    return study.store.save(curves, "approx_lambda_sweep")


def approx_lambda_sweep_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuning curves of all users, fitted at a third of the penalties and interpolated."""
    study = open_study(spark, data_dir)
    return tuning.interpolated_sweep(study.tuning_train, study.tuning_test, study.mu, save=study.store.child("interpolated"))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    study = open_study(spark, data_dir)
    return backtest.yearly_backtest(study.enriched, study.store.child("backtest"))


def report_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables behind the report's charts in one long table ``(chart, item, measure, value)``."""
    study = open_study(spark, data_dir)
    fit = study.training
    parts = []
    bars = explore.frequencies(fit, "rating")
    parts.append(bars.select(F.lit("rating_bars").alias("chart"), F.col("rating").cast("string").alias("item"),
                             F.lit("n").alias("measure"), F.col("n").cast("double").alias("value")))
    for chart, key in (("movie_count_histogram", "movieId"), ("user_count_histogram", "userId")):
        hist = count_histogram(study, key)
        parts.append(
            hist.select(F.lit(chart).alias("chart"), F.col("bin").cast("string").alias("item"),
                        F.explode(F.map_from_arrays(F.array(F.lit("low"), F.lit("high"), F.lit("n_keys")),
                                                    F.array("low", "high", F.col("n_keys").cast("double")))))
            .select("chart", "item", F.col("key").alias("measure"), "value")
        )
    boxes = explore.box_stats(study.store.save(explore.counts_with_release(study.training, study.movies), "chart_release_counts"))
    measures = ["movies", "q1", "median", "q3", "lower", "upper"]
    parts.append(
        boxes.select(F.lit("release_year_boxes").alias("chart"), F.col("release").alias("item"),
                     F.explode(F.map_from_arrays(F.array(*[F.lit(m) for m in measures]),
                                                 F.array(*[F.col(m).cast("double") for m in measures]))))
        .select("chart", "item", F.col("key").alias("measure"), "value")
    )
    parts.append(
        boxes.select(F.lit("release_year_boxes").alias("chart"), F.col("release").alias("item"),
                     F.lit("outlier").alias("measure"), F.explode(F.col("outliers").cast("array<double>")).alias("value"))
    )
    tags = explore.tag_means(explore.genre_tags(explore.movie_means(fit, study.movies)))
    parts.append(tags.select(F.lit("genre_bars").alias("chart"), F.col("tag").alias("item"),
                             F.lit("r").alias("measure"), F.col("r").alias("value")))
    parts.append(fit.agg(F.avg("rating").alias("value")).select(
        F.lit("genre_bars").alias("chart"), F.lit(None).cast("string").alias("item"),
        F.lit("mean_rating").alias("measure"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return study.store.save(out, "chart_tables")
