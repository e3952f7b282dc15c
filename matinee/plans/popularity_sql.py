"""DuckDB reference SQL for the popularity queries."""

from matinee.plans.inputs_sql import CATALOGUE, RATINGS

_STATISTICS = f"""{RATINGS},
statistics AS (
    SELECT movie_id, title, count(DISTINCT user_id) AS raters, count(*) AS rating_count,
           avg(rating) AS mean_rating
    FROM usable_ratings JOIN movies USING (movie_id)
    WHERE source_name = 'ratings' GROUP BY movie_id, title),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY raters DESC, movie_id) AS INTEGER) AS list_rank, *
    FROM statistics)"""

TOP_MOVIES = f"WITH {_STATISTICS} SELECT * FROM ranked WHERE list_rank <= 100"

TOP_RATED_PER_GENRE = f"""
WITH {_STATISTICS}, {CATALOGUE}
SELECT genre,
       CAST(row_number() OVER (
           PARTITION BY genre ORDER BY round(mean_rating, 9) DESC, movie_id
       ) AS INTEGER) AS list_rank,
       movie_id, raters, mean_rating
FROM statistics JOIN movie_genres USING (movie_id) WHERE raters >= 20 QUALIFY list_rank <= 10
"""

TOP_MOVIES_PER_SEGMENT = """
WITH counts AS (
    SELECT gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_decade, movie_id,
           count(DISTINCT user_id) AS raters
    FROM ratings JOIN viewers USING (user_id) JOIN movies USING (movie_id)
    WHERE isfinite(rating) AND gender IS NOT NULL AND age IS NOT NULL GROUP BY ALL)
SELECT gender, age_decade,
       CAST(row_number() OVER (
           PARTITION BY gender, age_decade ORDER BY raters DESC, movie_id
       ) AS INTEGER) AS list_rank,
       movie_id, raters
FROM counts QUALIFY list_rank <= 10
"""

COLD_START_LISTS = f"""
WITH {_STATISTICS}, cold AS (SELECT user_id FROM viewers ANTI JOIN seen USING (user_id))
SELECT user_id, list_rank, movie_id, raters FROM cold, ranked WHERE list_rank <= 10
"""
