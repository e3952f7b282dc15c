"""DuckDB reference SQL for the collaborative-filtering queries, computed over all pairs."""

from matinee.plans.inputs_sql import RATINGS

_ENTRIES = f"""{RATINGS},
entries AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS audience,
           count(*) OVER (PARTITION BY user_id) AS set_size
    FROM seen WHERE in_history)"""

_NEIGHBOURS = f"""{_ENTRIES},
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS common_users,
           count(*) / sqrt(any_value(a.audience * b.audience)) AS similarity
    FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 2),
neighbours AS (
    SELECT movie_id,
           CAST(row_number() OVER (
               PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id
           ) AS INTEGER) AS list_rank,
           neighbour_id, common_users, similarity
    FROM pairs QUALIFY list_rank <= 20)"""

MOVIE_NEIGHBOURS = f"WITH {_NEIGHBOURS} SELECT * FROM neighbours"

NEIGHBOUR_RECALL = f"""
WITH {_NEIGHBOURS},
scored AS (
    SELECT user_id, neighbour_id AS movie_id, sum(similarity) AS score
    FROM seeds JOIN neighbours n ON n.movie_id = seed_movie_id GROUP BY user_id, neighbour_id)
SELECT user_id,
       CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id
       ) AS INTEGER) AS list_rank,
       movie_id, score
FROM scored ANTI JOIN seen USING (user_id, movie_id) QUALIFY list_rank <= 100
"""

# Exact similarity of all users with a movie in common: ground truth for the approximate search.
USER_SIMILARITIES = f"""
WITH {_ENTRIES}
SELECT a.user_id, b.user_id AS neighbour_id,
       count(*) / sqrt(any_value(a.set_size * b.set_size)) AS similarity
FROM entries a JOIN entries b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
GROUP BY a.user_id, b.user_id
"""
