"""The rating study: raw tables to a validated bias model, one stored stage at a time.

A :class:`RatingStudy` derives each stage on first use and writes it to its
:class:`~ratingworks.plans.store.TableStore`, so every later stage reads a
stored table instead of re-deriving its inputs.  The stages are

1. ``movies``, ``clean``: the parsed catalogue and one current rating per pair;
2. ``enriched``: ratings with title, genres and release year;
3. ``split_ratings``: a stratified 10% hold-out whose users and movies all occur in
   training; sampled rows with an unseen key are returned to training;
4. ``tuning_flags``: an 85/15 split of the training rows; here sampled rows with an
   unseen key are dropped;
5. ``sweep``: the losses of models 2 to 5 at 21 penalty values;
6. ``final_model``: the four effects refitted on all training rows at the
   penalty with the lowest model-5 loss, keeping the tuning mean;
7. ``predictions`` and ``results``: the validation loss and the six-row table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingworks.operators import model as bias
from ratingworks.operators import split, tuning
from ratingworks.operators.joint import joint_fit
from ratingworks.operators.prepare import ENRICHED_COLUMNS, attach_movies, enrich
from ratingworks.plans.store import TableStore
from ratingworks.sources import catalogue, landed

OUTER_SALT, OUTER_PCT = "1:outer", 10
INNER_SALT, INNER_PCT = "1:inner", 15

METHOD_LABELS = (
    "Average rating",
    "Movie Effects Model",
    "User + Movie Effects Model",
    "Genres + User + Movie Effects Model",
    "Year + Genres + User + Movie Effect Model",
    "Year + Genres + Movie + User Effect Model after validation",
)


class RatingStudy:
    """All stages of the study over one catalogue and one set of rating rows.

    ``ratings`` holds ``userId, movieId, rating, timestamp`` (and optionally
    ``received_at``); with ``cleaned=False`` they are landed records that still
    need :func:`~ratingworks.sources.landed.clean_ratings`.
    """

    def __init__(
        self,
        spark: SparkSession,
        movie_lines: DataFrame,
        ratings: DataFrame,
        store: TableStore | None = None,
        cleaned: bool = False,
    ):
        self.spark = spark
        self.movie_lines = movie_lines
        self.ratings = ratings
        self.cleaned = cleaned
        self.store = store or TableStore(spark)

    # 1-2: inputs
    @cached_property
    def movies(self) -> DataFrame:
        return self.store.save(catalogue.parse_movie_lines(self.movie_lines), "movies")

    @cached_property
    def movie_rejects(self) -> DataFrame:
        """Catalogue lines that supply no movie, with the reason."""
        return self.store.save(catalogue.movie_line_rejects(self.movie_lines), "movie_rejects")

    @cached_property
    def assessed_ratings(self) -> DataFrame:
        """All landed records, each with the reason for which it is rejected."""
        return self.store.save(landed.assess_ratings(self.ratings), "assessed_ratings")

    @property
    def rating_rejects(self) -> DataFrame:
        """Landed records that :attr:`clean` doesn't keep, with the reason."""
        return landed.rejected_ratings(self.assessed_ratings)

    @cached_property
    def clean(self) -> DataFrame:
        if self.cleaned:
            return self.store.save(self.ratings, "clean_ratings")
        return landed.current_ratings(self.assessed_ratings)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.store.save(enrich(self.clean, self.movies), "enriched_ratings")

    # 3: outer split.  Ratings go through both splits without their movie's columns, which are attached on reading.
    @cached_property
    def outer_flags(self) -> DataFrame:
        ratings = self.clean.select("userId", "movieId", "rating", "timestamp")
        return self.store.save(split.stratified_sample(ratings, OUTER_PCT, OUTER_SALT), "outer_sample_flags")

    @cached_property
    def split_ratings(self) -> DataFrame:
        """Every clean rating with ``is_holdout`` and the sampling flags."""
        return split.repair_cold_keys(self.outer_flags, save=self.store.child("outer"))

    @property
    def split(self) -> DataFrame:
        """:attr:`split_ratings` with title, genres and year."""
        return attach_movies(self.split_ratings, self.movies)

    @property
    def fit_set(self) -> DataFrame:
        """The training rows of the outer split, with their seven columns."""
        return self.split.filter(~F.col("is_holdout")).select(*ENRICHED_COLUMNS)

    @property
    def training(self) -> DataFrame:
        """The training rows without their movie's columns."""
        return self.split_ratings.filter(~F.col("is_holdout")).select("userId", "movieId", "rating", "timestamp")

    @property
    def validation(self) -> DataFrame:
        return self.split.filter(F.col("is_holdout")).select(*ENRICHED_COLUMNS)

    # 4: tuning split
    @cached_property
    def tuning_flags(self) -> DataFrame:
        training = self.split_ratings.filter(~F.col("is_holdout")).select("userId", "movieId", "rating")
        flagged = self.store.save(split.stratified_sample(training, INNER_PCT, INNER_SALT), "inner_sample_flags")
        return split.repair_cold_keys(flagged, save=self.store.child("inner"))

    @property
    def tuning(self) -> DataFrame:
        """Kept fit-set rows with ``role`` 'train' or 'test'."""
        kept = self.tuning_flags.filter(~F.col("sampled") | F.col("is_holdout"))
        role = F.when(F.col("sampled"), "test").otherwise("train").alias("role")
        return attach_movies(kept, self.movies).select("userId", "movieId", "rating", "genres", "year", role)

    @property
    def dropped_tuning_rows(self) -> DataFrame:
        return self.tuning_flags.filter(F.col("sampled") & ~F.col("is_holdout")).select(
            "userId", "movieId", "rating", "unseen_movie", "unseen_user"
        )

    @property
    def tuning_train(self) -> DataFrame:
        return self.tuning.filter(F.col("role") == "train")

    @property
    def tuning_test(self) -> DataFrame:
        return self.tuning.filter(F.col("role") == "test")

    @cached_property
    def mu(self) -> float | None:
        """Mean rating of the tuning-train rows; the baseline of every model."""
        return bias.global_mean(self.tuning_flags.filter(~F.col("sampled")))

    @cached_property
    def model_mean(self) -> DataFrame:
        mu = self.mu
        test = self.tuning_test.withColumn("pred", F.lit(mu).cast("double"))
        return test.agg(F.lit(mu).cast("double").alias("mu"), bias.rmse(test).alias("rmse"))

    @cached_property
    def tuning_errors(self) -> DataFrame:
        """The errors ``e1`` to ``e5`` of models 1 to 5 on each test row, each model at the penalty with its own lowest loss."""
        scored = self.tuning_test.withColumn("e1", F.col("rating") - F.lit(self.mu))
        for number in range(2, 6):
            best = tuning.best_lambda(tuning.model_curve(self.sweep, number)).first()
            error = F.lit(None).cast("double")
            if best is not None:
                effects = bias.EFFECTS[: number - 1]
                save = self.store.child(f"model_{number}")
                model = bias.fit(self.tuning_train, best["lambda"], mu=self.mu, effects=effects, save=save)
                scored = model.transform(scored).drop(*[name for _, name in effects])
                error = F.col("rating") - F.col("pred")
            scored = scored.withColumn(f"e{number}", error).drop("pred")
        return self.store.save(scored.select("userId", *[f"e{i}" for i in range(1, 6)]), "tuning_errors")

    # 5: sweep
    @cached_property
    def sweep(self) -> DataFrame:
        rows = [self.tuning_flags.filter(kept) for kept in (~F.col("sampled"), F.col("is_holdout"))]
        losses = tuning.sweep(*rows, self.mu, save=self.store, movies=self.movies)
        return self.store.save(losses, "lambda_sweep")

    @cached_property
    def best_lambda(self) -> DataFrame:
        return self.store.save(tuning.best_lambda(tuning.model_curve(self.sweep, 5)), "best_lambda")

    @cached_property
    def lam(self) -> float:
        row = self.best_lambda.first()
        if row is None:
            raise ValueError("every model-5 tuning loss is null; no penalty can be chosen")
        return row["lambda"]

    # 6-7: refit, validation, report
    @cached_property
    def final_model(self) -> bias.BiasModel:
        return bias.fit_rated(self.training, self.movies, self.lam, self.mu, save=self._save_final)

    def _save_final(self, df: DataFrame, name: str) -> DataFrame:
        return self.store.save(df, f"final_{name}")

    @cached_property
    def joint_model(self) -> bias.BiasModel:
        """The four effects solved jointly on the training rows at the chosen penalty."""
        model, _ = joint_fit(self.training, self.lam, self.mu, save=self.store.child("joint"), movies=self.movies)
        return model

    @cached_property
    def predictions(self) -> DataFrame:
        scored = self.final_model.transform(self.validation)
        return self.store.save(
            scored.select("userId", "movieId", "rating", "year", "pred"), "validation_predictions"
        )

    @cached_property
    def validation_rmse(self) -> DataFrame:
        return self.predictions.agg(bias.rmse(self.predictions).alias("rmse"))

    @cached_property
    def results(self) -> DataFrame:
        best = tuning.best_per_model(self.sweep)
        rows = [self.model_mean.select(F.lit(1).alias("step"), "rmse")]
        rows.append(best.select((F.col("model")).alias("step"), "rmse"))
        rows.append(self.validation_rmse.select(F.lit(6).alias("step"), "rmse"))
        steps = rows[0].unionByName(rows[1]).unionByName(rows[2])
        labels = F.element_at(F.array(*[F.lit(x) for x in METHOD_LABELS]), F.col("step"))
        table = steps.select(
            F.col("step").cast("int").alias("step"), labels.alias("method"), F.col("rmse").alias("RMSE")
        )
        return self.store.save(table, "results")

