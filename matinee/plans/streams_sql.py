"""Expected final results of the streaming jobs, expressed in DuckDB SQL over the full tables."""

from matinee.plans.inputs_sql import CATALOGUE, PROFILES, RATINGS, SCORE_TERMS

RATING_LOG_STREAM = (
    "SELECT user_id, movie_id, rating, rated_at, batch_at FROM new_ratings"
)

LANDED_BATCH_REPORT = """
SELECT batch_at, count(*) AS batch_rows, count(DISTINCT user_id) AS batch_users,
       count(DISTINCT user_id) FILTER (batch_at = first_batch) AS first_time_users,
       CAST(sum(count(*)) OVER (ORDER BY batch_at) AS BIGINT) AS log_rows
FROM (SELECT *, min(batch_at) OVER (PARTITION BY user_id) AS first_batch FROM new_ratings)
GROUP BY batch_at
"""

LATEST_RATING_UPSERT = f"""
WITH {RATINGS}
SELECT user_id, movie_id, rating, rated_at,
       count(*) OVER (PARTITION BY user_id, movie_id) AS times_rated
FROM usable_ratings
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""

GENRE_PROFILE_STREAM = f"""
WITH {CATALOGUE}
SELECT user_id, genre, count(*) AS rating_count, avg(rating) AS mean_rating,
       max(rated_at) AS last_rated_at
FROM new_ratings JOIN movie_genres USING (movie_id)
WHERE user_id IS NOT NULL AND isfinite(rating) GROUP BY user_id, genre
"""

TRENDING_STREAM = """
WITH counts AS (
    SELECT CAST(floor(rated_at / 3600) AS BIGINT) * 3600 AS hour_start, movie_id,
           count(DISTINCT user_id) AS raters
    FROM new_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL)
SELECT hour_start,
       CAST(row_number() OVER (PARTITION BY hour_start ORDER BY raters DESC, movie_id) AS INTEGER)
           AS list_rank,
       movie_id, raters
FROM counts QUALIFY list_rank <= 10
"""

# The exact rater counts that the sketches approximate.
EXACT_RATER_COUNTS = f"""
WITH {RATINGS}
SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS raters
FROM all_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id
"""

RANKER_ERROR_STREAM = f"""
WITH {CATALOGUE}, {PROFILES}, {SCORE_TERMS},
misses AS (
    SELECT batch_at, CASE WHEN isfinite(rating) THEN rating - user_term - movie_term END AS miss
    FROM new_ratings LEFT JOIN user_terms USING (user_id) LEFT JOIN movie_terms USING (movie_id))
SELECT batch_at, count(miss) AS scored, count(*) - count(miss) AS skipped,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM misses GROUP BY batch_at
"""

COOCCURRENCE_STREAM = f"""
WITH {RATINGS}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_users,
       count(*) FILTER (NOT (a.in_history AND b.in_history)) AS gained
FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 2
"""

CURRENT_LISTS_UPSERT = """
WITH newest AS (
    SELECT user_id, movie_id, served_at, max(prediction) AS prediction
    FROM served_recs GROUP BY user_id, movie_id, served_at
    QUALIFY served_at = max(served_at) OVER (PARTITION BY user_id))
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS INTEGER)
           AS list_rank,
       movie_id, prediction, served_at
FROM newest QUALIFY list_rank <= 10
"""
