"""Expected results of the serving queries, expressed in DuckDB SQL."""

from matinee.plans import streams_sql
from matinee.plans.inputs_sql import (
    CATALOGUE,
    ELIGIBLE,
    IMPUTED_PROFILES,
    PROFILES,
    RATINGS,
    SCORE_TERMS,
)

_TOP_TEN_BY_SCORE = """
SELECT user_id,
       CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY max(scored.prediction) DESC, movie_id
       ) AS INTEGER) AS list_rank,
       movie_id, max(scored.prediction) AS prediction
FROM scored GROUP BY user_id, movie_id QUALIFY list_rank <= 10"""

# Every movie eligible for a sampled recommendation list, with its expected score.
SCORED_ELIGIBLE_MOVIES = f"""
WITH {CATALOGUE}, {RATINGS}, {ELIGIBLE}, {PROFILES}, {SCORE_TERMS}
SELECT user_id, seed_movie_id, movie_id, user_term + movie_term AS prediction
FROM eligible JOIN user_terms USING (user_id) JOIN movie_terms USING (movie_id)
"""

# Eligible movies and expected scores for the list generated after each landed batch.
SCORED_ELIGIBLE_MOVIES_BY_BATCH = f"""
WITH {CATALOGUE}, {PROFILES}, {SCORE_TERMS},
logged AS (
    SELECT DISTINCT due.batch_at, due.user_id, r.movie_id
    FROM (SELECT DISTINCT batch_at, user_id FROM new_ratings) due
    JOIN new_ratings r ON r.user_id = due.user_id AND r.batch_at <= due.batch_at),
alike AS (
    SELECT DISTINCT batch_at, user_id, movie_id
    FROM (SELECT DISTINCT batch_at, user_id, genre FROM logged JOIN movie_genres USING (movie_id))
    JOIN movie_genres USING (genre))
SELECT batch_at, user_id, movie_id, user_term + movie_term AS prediction
FROM alike ANTI JOIN logged USING (batch_at, user_id, movie_id)
ANTI JOIN ratings USING (user_id, movie_id)
JOIN user_terms USING (user_id) JOIN movie_terms USING (movie_id)
"""

# The number of distinct users with a valid rating for every movie in the catalogue.
MOVIE_RATERS = """
SELECT movie_id, count(DISTINCT user_id) FILTER (isfinite(rating)) AS raters
FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY movie_id"""

RECOMMEND_EXHAUSTIVE = f"WITH scored AS ({SCORED_ELIGIBLE_MOVIES}) {_TOP_TEN_BY_SCORE}"

LISTS_FOR_EVERYONE = f"""
WITH {RATINGS},
users AS (SELECT user_id FROM viewers UNION SELECT user_id FROM all_ratings),
offered AS (
    SELECT user_id, 'fresh' AS source, list_rank AS place, movie_id
    FROM ({RECOMMEND_EXHAUSTIVE.replace(PROFILES, IMPUTED_PROFILES)})
    UNION ALL SELECT user_id, 'kept', list_rank, movie_id FROM ({streams_sql.CURRENT_LISTS_UPSERT})
    UNION ALL SELECT user_id, 'top',
        row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, movie_id) AS place, movie_id
    FROM users CROSS JOIN ({MOVIE_RATERS}) ANTI JOIN seen USING (user_id, movie_id)
    WHERE user_id IS NOT NULL QUALIFY place <= 10)
SELECT user_id, source,
       CAST(row_number() OVER (PARTITION BY user_id, source ORDER BY place) AS INTEGER)
           AS list_rank,
       movie_id
FROM offered ANTI JOIN seen USING (user_id, movie_id)
QUALIFY source = min(source) OVER (PARTITION BY user_id)
"""

TOP_TEN_PER_USER = f"WITH scored AS (SELECT * FROM served_recs) {_TOP_TEN_BY_SCORE}"

TOP_SCORES_PER_PAIR = """
SELECT user_id, movie_id,
       CAST(row_number() OVER (PARTITION BY user_id, movie_id ORDER BY prediction DESC) AS INTEGER)
           AS score_rank,
       prediction
FROM served_recs QUALIFY score_rank <= 10
"""

PRUNE_RATED_RECOMMENDATIONS = f"""
WITH {RATINGS} SELECT * FROM served_recs ANTI JOIN seen USING (user_id, movie_id)
"""

SERVED_LIST_QUALITY = """
WITH offered AS (
    SELECT CAST(floor(served_at / 86400) AS BIGINT) * 86400 AS day_start, user_id, movie_id,
           min(served_at) AS first_served
    FROM served_recs GROUP BY ALL),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM new_ratings r
        WHERE r.user_id = o.user_id AND r.movie_id = o.movie_id AND r.rated_at > o.first_served
    ) AS is_hit
    FROM offered o)
SELECT day_start, count(*) AS offers, count(DISTINCT user_id) AS user_count,
       count(DISTINCT movie_id) AS movie_count, count(*) FILTER (is_hit) AS hits,
       count(*) FILTER (is_hit) / count(*) AS hit_rate
FROM judged GROUP BY day_start
"""
