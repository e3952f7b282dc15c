"""DuckDB reference SQL for the recall queries, computed by enumerating every candidate."""

from matinee.plans.inputs_sql import CATALOGUE, ELIGIBLE, FACTOR_SCORES, RATINGS
from matinee.plans.neighbours_sql import MOVIE_NEIGHBOURS as _NEIGHBOURS

_RATER_COUNTS = """
audiences AS (
    SELECT movie_id, count(DISTINCT user_id) AS raters
    FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY movie_id)"""

# The full candidate pool for random sampling.
ELIGIBLE_MOVIES = f"WITH {CATALOGUE}, {RATINGS}, {ELIGIBLE} SELECT * FROM eligible"

SEEN_MOVIES = f"WITH {RATINGS} SELECT * FROM seen SEMI JOIN new_ratings USING (user_id)"

MOVIES_BY_GENRE = f"""
WITH {CATALOGUE} SELECT genre, movie_id, title FROM movie_genres JOIN movies USING (movie_id)
"""

GENRE_CANDIDATE_COUNTS = f"""
WITH {CATALOGUE}, {RATINGS}, {ELIGIBLE}
SELECT user_id, seed_movie_id, count(a.movie_id) AS alike, count(e.movie_id) AS eligible
FROM seeds LEFT JOIN alike a USING (user_id, seed_movie_id)
LEFT JOIN eligible e USING (user_id, seed_movie_id, movie_id)
GROUP BY user_id, seed_movie_id
"""

RATING_AWARE_RECALL = f"""
WITH {CATALOGUE}, {RATINGS}, {_RATER_COUNTS},
means AS (
    SELECT user_id, genre, avg(rating) AS mean_rating
    FROM usable_ratings JOIN movie_genres USING (movie_id)
    WHERE source_name = 'new_ratings' GROUP BY user_id, genre),
tastes AS (
    SELECT user_id, list(genre) FILTER (mean_rating >= 4) AS liked,
           list(genre) FILTER (mean_rating <= 2) AS disliked
    FROM means WHERE mean_rating >= 4 OR mean_rating <= 2 GROUP BY user_id),
suited AS (
    SELECT user_id, movie_id FROM tastes, catalogue
    WHERE coalesce(list_has_any(genre_names, liked), true)
      AND NOT coalesce(list_has_any(genre_names, disliked), false))
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, movie_id) AS INTEGER)
           AS list_rank,
       movie_id, raters
FROM suited ANTI JOIN seen USING (user_id, movie_id) JOIN audiences USING (movie_id)
QUALIFY list_rank <= 100
"""

MERGED_RECALL = f"""
WITH {CATALOGUE}, {RATINGS}, {ELIGIBLE}, {_RATER_COUNTS}, {FACTOR_SCORES},
popular AS (
    SELECT user_id, movie_id
    FROM (SELECT DISTINCT user_id, movie_id FROM eligible) JOIN audiences USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, movie_id) <= 100),
modelled AS (
    SELECT user_id, movie_id
    FROM factor_scores SEMI JOIN new_ratings USING (user_id)
    ANTI JOIN seen USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) <= 100)
SELECT user_id, movie_id, p.user_id IS NOT NULL AS by_genre, m.user_id IS NOT NULL AS by_factors
FROM popular p FULL JOIN modelled m USING (user_id, movie_id)
"""

GENRE_RECALL_HIT_RATE = f"""
WITH {CATALOGUE}, {RATINGS},
latest AS (
    SELECT user_id, movie_id AS seed_movie_id FROM ratings WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id) = 1),
judged AS (
    SELECT user_id, seed_movie_id, count(*) AS targets
    FROM latest JOIN seen USING (user_id) WHERE NOT in_history GROUP BY user_id, seed_movie_id),
alike AS (
    SELECT DISTINCT j.user_id, other.movie_id
    FROM judged j JOIN movie_genres own ON own.movie_id = j.seed_movie_id
    JOIN movie_genres other ON other.genre = own.genre),
counted AS (
    SELECT user_id, seed_movie_id, targets,
           count(movie_id) FILTER (in_history IS NOT TRUE) AS eligible,
           count(movie_id) FILTER (NOT in_history) AS reachable
    FROM judged LEFT JOIN alike USING (user_id) LEFT JOIN seen USING (user_id, movie_id)
    GROUP BY user_id, seed_movie_id, targets)
SELECT *, reachable * least(1, 100 / greatest(eligible, 1)) AS expected_hits FROM counted
"""

REFRESH_ROUTING = """
WITH old AS (SELECT user_id, count(movie_id) AS n FROM ratings GROUP BY user_id),
recent AS (SELECT user_id, count(movie_id) AS n FROM new_ratings GROUP BY user_id)
SELECT user_id, coalesce(old.n, 0) AS history_rows, coalesce(recent.n, 0) AS new_rows,
       CASE WHEN recent.n > 0 THEN 'refresh' WHEN old.n > 0 THEN 'keep'
            ELSE 'cold_start' END AS route,
       coalesce(gender IS NOT NULL AND age IS NOT NULL AND occupation >= 0, false) AS rankable
FROM viewers FULL JOIN old USING (user_id) FULL JOIN recent USING (user_id)
WHERE user_id IS NOT NULL
"""

COMPARE_RECALL_SOURCES = f"""
WITH {RATINGS}, {FACTOR_SCORES},
history AS (SELECT user_id, movie_id FROM seen WHERE in_history),
targets AS (SELECT user_id, movie_id, true AS is_hit FROM seen WHERE NOT in_history),
users AS (SELECT user_id, count(*) AS wanted FROM targets GROUP BY user_id),
scored AS (
    SELECT 'top' AS source_name, user_id, movie_id, score
    FROM users, (SELECT movie_id, count(*) AS score FROM history GROUP BY movie_id)
    UNION ALL SELECT 'factors', * FROM factor_scores
    UNION ALL SELECT 'neighbours', user_id, neighbour_id, sum(similarity)
    FROM history JOIN ({_NEIGHBOURS}) USING (movie_id) GROUP BY ALL),
listed AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_name, user_id ORDER BY round(score, 9) DESC, movie_id) AS place
    FROM scored JOIN users USING (user_id) ANTI JOIN history USING (user_id, movie_id)
    LEFT JOIN targets USING (user_id, movie_id)),
marked AS (
    SELECT *,
           place = min(place) FILTER (is_hit) OVER (PARTITION BY source_name, user_id) AS is_first
    FROM listed WHERE place <= 100)
SELECT s.source_name, cutoff, count(DISTINCT user_id) AS users_served,
       count(DISTINCT movie_id) AS movies_listed, count(is_hit) AS hits,
       coalesce(sum(1 / wanted) FILTER (is_hit), 0) / any_value(everyone) AS recall,
       coalesce(sum(1 / place) FILTER (is_first), 0) / any_value(everyone) AS mrr
FROM unnest(['top', 'factors', 'neighbours']) s(source_name) CROSS JOIN unnest([10, 100]) c(cutoff)
CROSS JOIN (SELECT nullif(count(*), 0) AS everyone FROM users)
LEFT JOIN marked ON marked.source_name = s.source_name AND place <= cutoff
GROUP BY s.source_name, cutoff
"""
