"""SQL statements of the published tables, written for DuckDB over the raw tables.

Each constant states in plain SQL what one job returns, over views named
``movie_lines``, ``ratings`` and ``rating_lines``.  They use straightforward
window functions and cross joins with the penalty grid, so they are a
brute-force statement of the same rules that the jobs implement with bounded,
distributed steps; the tests compare the two.
"""

from __future__ import annotations

STAR_VALUES = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

MOVIE_LINES_PARSED = r"""
movie_body AS (
  SELECT line_no, line, regexp_replace(line, '\r$', '') AS body FROM movie_lines
),
movie_fields AS (
  SELECT line_no, line,
         CASE WHEN strpos(body, '::') = 0 THEN body ELSE substr(body, 1, strpos(body, '::') - 1) END AS f1,
         CASE WHEN strpos(body, '::') = 0 THEN NULL ELSE substr(body, strpos(body, '::') + 2) END AS rest
  FROM movie_body
),
movie_parsed AS (
  SELECT line_no, line,
         CASE WHEN regexp_full_match(trim(f1), '[+-]?[0-9]+') THEN TRY_CAST(trim(f1) AS BIGINT) END AS movieId,
         CASE WHEN rest IS NULL THEN ''
              WHEN strpos(rest, '::') = 0 THEN rest
              ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN ''
              ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
  FROM movie_fields
),
movie_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY line_no DESC) AS rn
  FROM movie_parsed WHERE movieId IS NOT NULL
),
movies AS (
  SELECT movieId, title, genres,
         CASE WHEN length(title) >= 5
                   AND regexp_full_match(trim(substr(title, length(title) - 4, 4)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(substr(title, length(title) - 4, 4)) AS INTEGER) END AS year
  FROM movie_ranked WHERE rn = 1
)
"""

CLEAN = f"""
valid_ratings AS (
  SELECT * FROM ratings
  WHERE movieId IS NOT NULL AND timestamp IS NOT NULL AND rating IN {STAR_VALUES}
),
ranked_ratings AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY timestamp DESC, received_at DESC, rating DESC) AS rn
  FROM valid_ratings
),
clean AS (
  SELECT userId, movieId, rating, timestamp, received_at FROM ranked_ratings WHERE rn = 1
)
"""

RATING_LINES_ASSESSED = r"""
line_body AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM rating_lines
),
line_fields AS (
  SELECT *, regexp_split_to_array(body, '::|\t') AS f FROM line_body
),
line_values AS (
  SELECT file_name, line_no, line, body, len(f) AS nf,
         CASE WHEN regexp_full_match(trim(f[1]), '[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS userId,
         CASE WHEN regexp_full_match(trim(f[2]), '[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS movieId,
         CASE WHEN regexp_full_match(trim(f[3]), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(trim(f[4]), '[0-9]+') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS timestamp
  FROM line_fields
),
assessed_lines AS (
  SELECT *,
         CASE WHEN trim(body) = '' THEN 'blank'
              WHEN nf <> 4 THEN 'field_count'
              WHEN userId IS NULL OR movieId IS NULL OR timestamp IS NULL OR timestamp >= 10000000000 THEN 'bad_number'
              WHEN rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
         END AS reason
  FROM line_values
),
good_lines AS (
  SELECT file_name, line_no, userId, movieId, rating, timestamp FROM assessed_lines WHERE reason IS NULL
)
"""

MERGED = """
merge_candidates AS (
  SELECT userId, movieId, rating, timestamp, false AS from_delivery, NULL AS file_name, NULL AS line_no FROM clean
  UNION ALL
  SELECT userId, movieId, rating, timestamp, true, file_name, line_no FROM good_lines
),
merged AS (
  SELECT userId, movieId, rating, timestamp, from_delivery FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId
              ORDER BY timestamp DESC, from_delivery DESC, file_name DESC NULLS LAST, line_no DESC NULLS LAST) AS rn
    FROM merge_candidates) WHERE rn = 1
)
"""


def _sample_ctes(prefix: str, source: str, salt: str, pct: int) -> str:
    """Strata, the hashed sample and the cold-key test of one split, as CTEs named ``{prefix}_*``."""
    return f"""
{prefix}_q AS (
  SELECT DISTINCT unnest(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])) AS b FROM {source}
),
{prefix}_inner AS (
  SELECT b FROM {prefix}_q WHERE b > (SELECT min(b) FROM {prefix}_q) AND b < (SELECT max(b) FROM {prefix}_q)
),
{prefix}_strata AS (
  SELECT s.*, CAST(1 + (SELECT count(*) FROM {prefix}_inner i WHERE s.rating > i.b) AS INTEGER) AS stratum
  FROM {source} s
),
{prefix}_ordered AS (
  SELECT *, row_number() OVER (PARTITION BY stratum
              ORDER BY md5('{salt}:' || CAST(userId AS VARCHAR) || ':' || CAST(movieId AS VARCHAR)), userId, movieId) AS pos,
         count(*) OVER (PARTITION BY stratum) AS stratum_rows
  FROM {prefix}_strata
),
{prefix}_flags AS (
  SELECT *, pos <= (stratum_rows * {pct} + 99) // 100 AS sampled FROM {prefix}_ordered
),
{prefix}_checked AS (
  SELECT f.*,
         f.sampled AND f.movieId NOT IN (SELECT movieId FROM {prefix}_flags WHERE NOT sampled) AS unseen_movie,
         f.sampled AND f.userId NOT IN (SELECT userId FROM {prefix}_flags WHERE NOT sampled) AS unseen_user
  FROM {prefix}_flags f
),
{prefix}_split AS (
  SELECT *, sampled AND NOT unseen_movie AND NOT unseen_user AS is_holdout FROM {prefix}_checked
)"""


EFFECT_CHAIN = """
grid AS (SELECT CAST(i AS DOUBLE) * 0.25 AS l FROM range(21) t(i)),
tune_train AS (SELECT * FROM inner_split WHERE NOT sampled),
tune_test AS (SELECT * FROM inner_split WHERE is_holdout),
mu AS (SELECT avg(rating) AS mu FROM tune_train),
sw_m AS (
  SELECT l, movieId, sum(rating - mu) / (count(*) + l) AS b_m FROM tune_train, mu, grid GROUP BY l, movieId
),
sw_u AS (
  SELECT g.l, t.userId, sum(t.rating - mu - m.b_m) / (count(*) + g.l) AS b_u
  FROM tune_train t CROSS JOIN mu CROSS JOIN grid g
  JOIN sw_m m ON m.l = g.l AND m.movieId IS NOT DISTINCT FROM t.movieId
  GROUP BY g.l, t.userId
),
sw_g AS (
  SELECT g.l, t.genres, sum(t.rating - mu - m.b_m - u.b_u) / (count(*) + g.l) AS b_g
  FROM tune_train t CROSS JOIN mu CROSS JOIN grid g
  JOIN sw_m m ON m.l = g.l AND m.movieId IS NOT DISTINCT FROM t.movieId
  JOIN sw_u u ON u.l = g.l AND u.userId IS NOT DISTINCT FROM t.userId
  GROUP BY g.l, t.genres
),
sw_y AS (
  SELECT g.l, t.year, sum(t.rating - mu - m.b_m - u.b_u - ge.b_g) / (count(*) + g.l) AS b_y
  FROM tune_train t CROSS JOIN mu CROSS JOIN grid g
  JOIN sw_m m ON m.l = g.l AND m.movieId IS NOT DISTINCT FROM t.movieId
  JOIN sw_u u ON u.l = g.l AND u.userId IS NOT DISTINCT FROM t.userId
  JOIN sw_g ge ON ge.l = g.l AND ge.genres IS NOT DISTINCT FROM t.genres
  GROUP BY g.l, t.year
),
sw_pred AS (
  SELECT g.l, t.rating, mu + m.b_m AS p2, mu + m.b_m + u.b_u AS p3,
         mu + m.b_m + u.b_u + ge.b_g AS p4, mu + m.b_m + u.b_u + ge.b_g + y.b_y AS p5
  FROM tune_test t CROSS JOIN mu CROSS JOIN grid g
  LEFT JOIN sw_m m ON m.l = g.l AND m.movieId IS NOT DISTINCT FROM t.movieId
  LEFT JOIN sw_u u ON u.l = g.l AND u.userId IS NOT DISTINCT FROM t.userId
  LEFT JOIN sw_g ge ON ge.l = g.l AND ge.genres IS NOT DISTINCT FROM t.genres
  LEFT JOIN sw_y y ON y.l = g.l AND y.year IS NOT DISTINCT FROM t.year
),
sweep AS (
  SELECT 2 AS model, l AS "lambda", CASE WHEN count(p2) = count(*) THEN sqrt(avg(power(rating - p2, 2))) END AS rmse FROM sw_pred GROUP BY l
  UNION ALL
  SELECT 3, l, CASE WHEN count(p3) = count(*) THEN sqrt(avg(power(rating - p3, 2))) END FROM sw_pred GROUP BY l
  UNION ALL
  SELECT 4, l, CASE WHEN count(p4) = count(*) THEN sqrt(avg(power(rating - p4, 2))) END FROM sw_pred GROUP BY l
  UNION ALL
  SELECT 5, l, CASE WHEN count(p5) = count(*) THEN sqrt(avg(power(rating - p5, 2))) END FROM sw_pred GROUP BY l
),
best AS (
  SELECT "lambda", rmse FROM sweep WHERE model = 5 AND rmse IS NOT NULL
  ORDER BY round(rmse, 12), "lambda" LIMIT 1
),
fit AS (SELECT * FROM outer_split WHERE NOT is_holdout),
validation AS (SELECT * FROM outer_split WHERE is_holdout),
fe_m AS (
  SELECT movieId, sum(rating - mu) / (count(*) + (SELECT "lambda" FROM best)) AS b_m FROM fit, mu GROUP BY movieId
),
fe_u AS (
  SELECT f.userId, sum(f.rating - mu - m.b_m) / (count(*) + (SELECT "lambda" FROM best)) AS b_u
  FROM fit f CROSS JOIN mu JOIN fe_m m ON m.movieId IS NOT DISTINCT FROM f.movieId GROUP BY f.userId
),
fe_g AS (
  SELECT f.genres, sum(f.rating - mu - m.b_m - u.b_u) / (count(*) + (SELECT "lambda" FROM best)) AS b_g
  FROM fit f CROSS JOIN mu JOIN fe_m m ON m.movieId IS NOT DISTINCT FROM f.movieId
  JOIN fe_u u ON u.userId IS NOT DISTINCT FROM f.userId GROUP BY f.genres
),
fe_y AS (
  SELECT f.year, sum(f.rating - mu - m.b_m - u.b_u - g.b_g) / (count(*) + (SELECT "lambda" FROM best)) AS b_y
  FROM fit f CROSS JOIN mu JOIN fe_m m ON m.movieId IS NOT DISTINCT FROM f.movieId
  JOIN fe_u u ON u.userId IS NOT DISTINCT FROM f.userId
  JOIN fe_g g ON g.genres IS NOT DISTINCT FROM f.genres GROUP BY f.year
),
predictions AS (
  SELECT v.userId, v.movieId, v.rating, v.year, mu + m.b_m + u.b_u + g.b_g + y.b_y AS pred
  FROM validation v CROSS JOIN mu
  LEFT JOIN fe_m m ON m.movieId IS NOT DISTINCT FROM v.movieId
  LEFT JOIN fe_u u ON u.userId IS NOT DISTINCT FROM v.userId
  LEFT JOIN fe_g g ON g.genres IS NOT DISTINCT FROM v.genres
  LEFT JOIN fe_y y ON y.year IS NOT DISTINCT FROM v.year
),
validation_loss AS (
  SELECT CASE WHEN count(pred) = count(*) THEN sqrt(avg(power(rating - pred, 2))) END AS rmse FROM predictions
),
results AS (
  SELECT 1 AS step, 'Average rating' AS method,
         (SELECT sqrt(avg(power(rating - mu, 2))) FROM tune_test, mu) AS RMSE
  UNION ALL SELECT 2, 'Movie Effects Model', (SELECT min(rmse) FROM sweep WHERE model = 2)
  UNION ALL SELECT 3, 'User + Movie Effects Model', (SELECT min(rmse) FROM sweep WHERE model = 3)
  UNION ALL SELECT 4, 'Genres + User + Movie Effects Model', (SELECT min(rmse) FROM sweep WHERE model = 4)
  UNION ALL SELECT 5, 'Year + Genres + User + Movie Effect Model', (SELECT min(rmse) FROM sweep WHERE model = 5)
  UNION ALL SELECT 6, 'Year + Genres + Movie + User Effect Model after validation', (SELECT rmse FROM validation_loss)
)
"""


def study_sql(final: str, rating_rows: str = "clean", with_deliveries: bool = False, extra: str = "") -> str:
    """The whole study as CTEs over ``rating_rows``, then ``extra`` CTEs and ``final``."""
    parts = [MOVIE_LINES_PARSED, CLEAN]
    if with_deliveries:
        parts += [RATING_LINES_ASSESSED, MERGED]
    enriched = f"""
enriched AS (
  SELECT r.userId, r.movieId, r.rating, r.timestamp, m.title, m.genres, m.year
  FROM {rating_rows} r LEFT JOIN movies m ON r.movieId = m.movieId
)"""
    parts.append(enriched)
    parts.append(_sample_ctes("outer", "enriched", "1:outer", 10))
    parts.append("fit_rows AS (SELECT userId, movieId, rating, timestamp, title, genres, year FROM outer_split WHERE NOT is_holdout)")
    parts.append(_sample_ctes("inner", "fit_rows", "1:inner", 15))
    parts.append(EFFECT_CHAIN)
    if extra:
        parts.append(extra)
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n" + final


PARSE_MOVIE_LINES_SQL = "WITH " + MOVIE_LINES_PARSED.strip() + "\nSELECT * FROM movies"

MOVIE_LINE_REJECTS_SQL = "WITH " + MOVIE_LINES_PARSED.strip() + """
SELECT p.line_no, p.line, CASE WHEN p.movieId IS NULL THEN 'bad_id' ELSE 'superseded' END AS reason
FROM movie_parsed p LEFT JOIN movie_ranked r ON r.line_no = p.line_no AND r.rn = 1
WHERE r.line_no IS NULL
"""

CLEAN_RATINGS_SQL = "WITH " + CLEAN.strip() + "\nSELECT * FROM clean"

RATING_REJECTS_SQL = f"""
WITH ranked AS (
  SELECT *, CASE WHEN movieId IS NULL THEN 'null_movie'
                 WHEN timestamp IS NULL THEN 'null_timestamp'
                 WHEN rating IS NULL OR rating NOT IN {STAR_VALUES} THEN 'bad_rating' END AS invalid,
         row_number() OVER (PARTITION BY userId, movieId,
                            (movieId IS NOT NULL AND timestamp IS NOT NULL AND rating IN {STAR_VALUES})
                            ORDER BY timestamp DESC, received_at DESC, rating DESC) AS rn
  FROM ratings
)
SELECT userId, movieId, rating, timestamp, received_at, coalesce(invalid, 'superseded') AS reason
FROM ranked WHERE invalid IS NOT NULL OR rn > 1
"""

PARSE_RATING_LINES_SQL = "WITH " + RATING_LINES_ASSESSED.strip() + "\nSELECT * FROM good_lines"

RATING_LINE_REJECTS_SQL = (
    "WITH " + RATING_LINES_ASSESSED.strip() + "\nSELECT file_name, line_no, line, reason FROM assessed_lines WHERE reason IS NOT NULL"
)

ENRICH_RATINGS_SQL = study_sql("SELECT * FROM enriched")

ORPHAN_RATINGS_SQL = study_sql(
    "SELECT movieId, count(*) AS n, count(DISTINCT userId) AS users FROM clean "
    "WHERE movieId NOT IN (SELECT movieId FROM movies) GROUP BY movieId"
)

OUTER_SAMPLE_SQL = study_sql("SELECT userId, movieId, rating, stratum FROM outer_split WHERE sampled")

HOLDOUT_SPLIT_SQL = study_sql(
    "SELECT userId, movieId, rating, timestamp, title, genres, year, is_holdout FROM outer_split"
)

COLD_START_ROWS_SQL = study_sql(
    "SELECT userId, movieId, rating, unseen_movie, unseen_user FROM outer_split WHERE sampled AND NOT is_holdout"
)

TUNING_SPLIT_SQL = study_sql(
    "SELECT userId, movieId, rating, genres, year, CASE WHEN sampled THEN 'test' ELSE 'train' END AS role "
    "FROM inner_split WHERE NOT sampled OR is_holdout"
)

DROPPED_TUNING_ROWS_SQL = study_sql(
    "SELECT userId, movieId, rating, unseen_movie, unseen_user FROM inner_split WHERE sampled AND NOT is_holdout"
)

PREVIEW_SQL = study_sql(
    "SELECT CAST(row_number() OVER (ORDER BY userId, movieId) AS INTEGER) AS pos, userId, movieId, rating, "
    "timestamp, title, genres, year FROM fit ORDER BY userId, movieId LIMIT 6"
)


def _profile(c: str) -> str:
    return (
        f"SELECT '{c}' AS column, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, "
        f"quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, "
        f"CAST(max({c}) AS DOUBLE) AS max, count(*) - count({c}) AS nulls, count(*) AS rows FROM fit"
    )


COLUMN_SUMMARY_SQL = study_sql(
    "\nUNION ALL\n".join(
        [_profile(c) for c in ("userId", "movieId", "rating", "timestamp", "year")]
        + [
            f"SELECT '{c}', NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(*) FROM fit"
            for c in ("title", "genres")
        ]
    )
)

RATING_COUNTS_SQL = study_sql("SELECT rating, count(*) AS n FROM fit GROUP BY rating")

RATING_SHARES_SQL = study_sql(
    "SELECT rating, count(*) / (SELECT count(*) FROM fit) AS share FROM fit GROUP BY rating"
)

DISTINCT_COUNTS_SQL = study_sql(
    "SELECT count(DISTINCT userId) AS users, count(DISTINCT movieId) AS movies, "
    "count(DISTINCT coalesce(genres, chr(0) || 'null')) AS genres FROM fit"
)

RATINGS_PER_MOVIE_SQL = study_sql("SELECT movieId, count(*) AS n FROM fit GROUP BY movieId")

RATINGS_PER_USER_SQL = study_sql("SELECT userId, count(*) AS n FROM fit GROUP BY userId")


def _histogram(key: str) -> str:
    return study_sql(
        """
SELECT CAST(b.i AS INTEGER) AS bin, power(10, (b.i - 0.5) * w) AS low, power(10, (b.i + 0.5) * w) AS high,
       (SELECT count(*) FROM binned WHERE bin = b.i) AS n_keys
FROM span, width, range(span.lo, span.hi + 1) b(i)
""",
        extra=f"""
keys AS (SELECT log10(count(*)) AS x FROM fit GROUP BY {key}),
width AS (SELECT CASE WHEN max(x) = min(x) THEN 0.1 ELSE (max(x) - min(x)) / 9 END AS w FROM keys),
binned AS (SELECT CAST(ceil(x / w - 0.5) AS INTEGER) AS bin FROM keys, width),
span AS (SELECT min(bin) AS lo, max(bin) AS hi FROM binned)""",
    )


MOVIE_COUNT_HISTOGRAM_SQL = _histogram("movieId")
USER_COUNT_HISTOGRAM_SQL = _histogram("userId")

GLOBAL_MEAN_SQL = study_sql("SELECT avg(rating) AS mean_rating FROM fit")

_RELEASED = (
    "SELECT userId, movieId, rating, substr(title, length(title) - 4, 4) AS release FROM fit "
    "WHERE length(title) >= 5 AND regexp_full_match(trim(substr(title, length(title) - 4, 4)), '[+-]?[0-9]+') "
    "AND CAST(trim(substr(title, length(title) - 4, 4)) AS INTEGER) > 1958"
)

RATINGS_RELEASED_AFTER_SQL = study_sql(_RELEASED)

MOVIE_COUNTS_WITH_RELEASE_SQL = study_sql(
    f"SELECT movieId, min(release) AS release, count(*) AS n FROM ({_RELEASED}) GROUP BY movieId"
)

RELEASE_YEAR_BOXPLOT_SQL = study_sql(
    """
SELECT s.release, s.movies, s.q1, s.median, s.q3, w.lower, w.upper,
       coalesce((SELECT list(n ORDER BY n) FROM counts c WHERE c.release = s.release AND (n < w.lower OR n > w.upper)),
                []::BIGINT[]) AS outliers
FROM stats s JOIN whiskers w USING (release)
""",
    extra=f"""
counts AS (SELECT movieId, min(release) AS release, count(*) AS n FROM ({_RELEASED}) GROUP BY movieId),
stats AS (SELECT release, count(*) AS movies, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
                 quantile_cont(n, 0.75) AS q3 FROM counts GROUP BY release),
whiskers AS (SELECT s.release, min(n) FILTER (WHERE n >= q1 - 1.5 * (q3 - q1)) AS lower,
                    max(n) FILTER (WHERE n <= q3 + 1.5 * (q3 - q1)) AS upper
             FROM counts c JOIN stats s USING (release) GROUP BY s.release)""",
)

_MOVIE_MEANS = "SELECT movieId, avg(rating) AS r, min(title) AS title, min(genres) AS genres FROM fit GROUP BY movieId"

MOVIE_MEAN_RATING_SQL = study_sql(_MOVIE_MEANS)

_TAGS = f"""
SELECT movieId, CAST(coalesce(t.pos, 1) AS INTEGER) AS pos, t.tag, r
FROM ({_MOVIE_MEANS}) mm
LEFT JOIN LATERAL (
  SELECT unnest(string_split(mm.genres, '|')) AS tag, unnest(range(1, len(string_split(mm.genres, '|')) + 1)) AS pos
) t ON true
"""

MOVIE_GENRE_TAGS_SQL = study_sql(_TAGS)

_TAG_MEANS = (
    f"SELECT tag, avg(r) AS r, count(*) AS movies FROM ({_TAGS}) WHERE tag IS NOT NULL "
    "AND tag <> '(no genres listed)' GROUP BY tag"
)

GENRE_MEAN_RATING_SQL = study_sql(_TAG_MEANS)

GENRE_RANKING_SQL = study_sql(
    f"SELECT CAST(row_number() OVER (ORDER BY r, tag) AS INTEGER) AS pos, tag, r, "
    f"(SELECT avg(rating) FROM fit) AS mean_rating FROM ({_TAG_MEANS})"
)

MODEL_MEAN_SQL = study_sql("SELECT mu, (SELECT sqrt(avg(power(rating - mu, 2))) FROM tune_test) AS rmse FROM mu")

LAMBDA_SWEEP_SQL = study_sql("SELECT * FROM sweep")

MODEL_MOVIE_CURVE_SQL = study_sql('SELECT "lambda", rmse FROM sweep WHERE model = 2')
MODEL_MOVIE_USER_CURVE_SQL = study_sql('SELECT "lambda", rmse FROM sweep WHERE model = 3')
MODEL_MOVIE_USER_GENRES_CURVE_SQL = study_sql('SELECT "lambda", rmse FROM sweep WHERE model = 4')
MODEL_MOVIE_USER_GENRES_YEAR_CURVE_SQL = study_sql('SELECT "lambda", rmse FROM sweep WHERE model = 5')

BEST_RMSE_PER_MODEL_SQL = study_sql("SELECT model, min(rmse) AS rmse FROM sweep GROUP BY model")

BEST_LAMBDA_SQL = study_sql("SELECT * FROM best")

FINAL_MOVIE_EFFECTS_SQL = study_sql("SELECT * FROM fe_m")
FINAL_USER_EFFECTS_SQL = study_sql("SELECT * FROM fe_u")
FINAL_GENRES_EFFECTS_SQL = study_sql("SELECT * FROM fe_g")
FINAL_YEAR_EFFECTS_SQL = study_sql("SELECT * FROM fe_y")

PREDICT_VALIDATION_SQL = study_sql("SELECT userId, movieId, rating, pred FROM predictions")

VALIDATION_RMSE_SQL = study_sql("SELECT rmse FROM validation_loss")

VALIDATION_RMSE_BY_YEAR_SQL = study_sql(
    "SELECT year, count(*) AS n, CASE WHEN count(pred) = count(*) THEN sqrt(avg(power(rating - pred, 2))) END AS rmse "
    "FROM predictions GROUP BY year"
)

RESULTS_TABLE_SQL = study_sql("SELECT * FROM results")

MOVIE_LEADERBOARD_SQL = study_sql(
    "SELECT CAST(row_number() OVER (ORDER BY score DESC, movieId) AS INTEGER) AS rank, movieId, title, score FROM ("
    "SELECT e.movieId, m.title, mu + e.b_m AS score FROM fe_m e CROSS JOIN mu LEFT JOIN movies m USING (movieId) "
    "WHERE e.movieId IS NOT NULL) ORDER BY score DESC, movieId LIMIT 20"
)

RECOMMEND_TOP10_SQL = study_sql(
    """
SELECT userId, CAST(rank AS INTEGER) AS rank, movieId, pred FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY pred DESC, movieId) AS rank
  FROM cand WHERE pred IS NOT NULL) WHERE rank <= 10
""",
    extra="""
movie_keys AS (SELECT movieId, min(genres) AS genres, min(year) AS year FROM fit GROUP BY movieId),
users AS (SELECT DISTINCT userId FROM fit),
cand AS (
  SELECT u.userId, e.movieId, mu + e.b_m + fu.b_u + g.b_g + y.b_y AS pred
  FROM users u CROSS JOIN fe_m e CROSS JOIN mu
  JOIN movie_keys k ON k.movieId = e.movieId
  LEFT JOIN fe_u fu ON fu.userId = u.userId
  LEFT JOIN fe_g g ON g.genres IS NOT DISTINCT FROM k.genres
  LEFT JOIN fe_y y ON y.year IS NOT DISTINCT FROM k.year
  WHERE NOT EXISTS (SELECT 1 FROM fit f WHERE f.userId = u.userId AND f.movieId = e.movieId)
)""",
)

MERGE_RATING_LINES_SQL = study_sql("SELECT * FROM merged", with_deliveries=True)

SCORE_RATING_LINES_SQL = study_sql(
    """
SELECT l.file_name, l.line_no, l.userId, l.movieId, l.rating, mu + m.b_m + u.b_u + g.b_g + y.b_y AS pred
FROM good_lines l CROSS JOIN mu
LEFT JOIN movies mv ON mv.movieId = l.movieId
LEFT JOIN fe_m m ON m.movieId IS NOT DISTINCT FROM l.movieId
LEFT JOIN fe_u u ON u.userId IS NOT DISTINCT FROM l.userId
LEFT JOIN fe_g g ON g.genres IS NOT DISTINCT FROM mv.genres
LEFT JOIN fe_y y ON y.year IS NOT DISTINCT FROM mv.year
""",
    with_deliveries=True,
)

REFRESH_RESULTS_AFTER_DELIVERY_SQL = study_sql(
    "SELECT * FROM results", rating_rows="merged", with_deliveries=True
)

RESUME_RATING_LINE_INGEST_SQL = MERGE_RATING_LINES_SQL

LEARNED_RATING_PREDICTIONS_SQL = study_sql("SELECT userId, movieId, pred FROM predictions WHERE pred IS NOT NULL")

_USER_SHARE = "CAST('0x' || substr(md5('1:users:' || CAST(userId AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0"

APPROX_LAMBDA_SWEEP_SQL = study_sql("SELECT * FROM sweep").replace(
    "tune_train AS (SELECT * FROM inner_split WHERE NOT sampled),\ntune_test AS (SELECT * FROM inner_split WHERE is_holdout),",
    f"tune_train AS (SELECT * FROM inner_split WHERE NOT sampled AND {_USER_SHARE} < 0.2),\n"
    f"tune_test AS (SELECT * FROM inner_split WHERE is_holdout AND {_USER_SHARE} < 0.2 "
    "AND movieId IN (SELECT movieId FROM tune_train)),",
)

RATING_IN_CONTEXT_SQL = "WITH " + CLEAN.strip() + """
SELECT userId, movieId, rating, timestamp,
       count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_mean,
       count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean
FROM clean
WINDOW m AS (PARTITION BY movieId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY userId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RATING_SESSIONS_SQL = f"""
WITH counted AS (
  SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings
  WHERE movieId IS NOT NULL AND timestamp IS NOT NULL AND rating IN {STAR_VALUES}
),
spaced AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) >= 1800, true) AS begins FROM counted
),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY userId ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session FROM spaced
)
SELECT userId, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS n, avg(rating) AS mean_rating
FROM numbered GROUP BY userId, session
"""

SIMILAR_MOVIES_SQL = study_sql("""
SELECT movieId, CAST(rank AS INTEGER) AS rank, similar_movieId, similarity, shared_users FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, similar_movieId) AS rank FROM (
    SELECT a.movieId, b.movieId AS similar_movieId, count(*) AS shared_users,
           round(sum(a.d * b.d) / sqrt(sum(a.d * a.d) * sum(b.d * b.d)) * count(*) / (count(*) + (SELECT "lambda" FROM best)), 9) AS similarity
    FROM (SELECT userId, movieId, rating - avg(rating) OVER (PARTITION BY userId) AS d FROM fit) a
    JOIN (SELECT userId, movieId, rating - avg(rating) OVER (PARTITION BY userId) AS d FROM fit) b
      ON a.userId = b.userId AND a.movieId <> b.movieId
    GROUP BY a.movieId, b.movieId
    HAVING sum(a.d * a.d) > 0 AND sum(b.d * b.d) > 0
  ) WHERE similarity > 0
) WHERE rank <= 10
""")

DELIVERY_REPORT_SQL = study_sql(
    """
SELECT l.file_name, l.lines, coalesce(g.good, 0) AS good, coalesce(g.repeats, 0) AS repeats, coalesce(g.applied, 0) AS applied,
       coalesce(g.new_users, 0) AS new_users, coalesce(g.unknown_movies, 0) AS unknown_movies, g.rmse
FROM (SELECT file_name, count(*) AS lines FROM rating_lines GROUP BY file_name) l
LEFT JOIN (
  SELECT file_name, count(*) AS good, count(*) FILTER (WHERE copy > 1) AS repeats,
         count(*) FILTER (WHERE latest = 1 AND timestamp >= coalesce(known, timestamp)) AS applied,
         count(DISTINCT userId) FILTER (WHERE userId NOT IN (SELECT userId FROM clean)) AS new_users,
         count(DISTINCT movieId) FILTER (WHERE movieId NOT IN (SELECT movieId FROM movies)) AS unknown_movies,
         sqrt(avg(power(rating - pred, 2))) AS rmse
  FROM judged GROUP BY file_name
) g ON g.file_name = l.file_name
""",
    with_deliveries=True,
    extra="""
judged AS (
  SELECT l.*, c.timestamp AS known, mu + m.b_m + u.b_u + g.b_g + y.b_y AS pred,
         row_number() OVER (PARTITION BY l.userId, l.movieId, l.rating, l.timestamp ORDER BY l.file_name, l.line_no) AS copy,
         row_number() OVER (PARTITION BY l.userId, l.movieId ORDER BY l.timestamp DESC, l.file_name DESC, l.line_no DESC) AS latest
  FROM good_lines l CROSS JOIN mu
  LEFT JOIN clean c ON c.userId = l.userId AND c.movieId = l.movieId
  LEFT JOIN movies mv ON mv.movieId = l.movieId
  LEFT JOIN fe_m m ON m.movieId = l.movieId
  LEFT JOIN fe_u u ON u.userId = l.userId
  LEFT JOIN fe_g g ON g.genres IS NOT DISTINCT FROM mv.genres
  LEFT JOIN fe_y y ON y.year IS NOT DISTINCT FROM mv.year
)""",
)
