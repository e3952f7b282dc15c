"""Reference DuckDB SQL for the queries on the saved factor model, computed over all pairs."""

from matinee.plans.inputs_sql import (
    CATALOGUE,
    FACTOR_SCORES,
    PROFILES,
    RATINGS,
    SCORE_TERMS,
)

_RECALLED = f"""{FACTOR_SCORES},
recalled AS (
    SELECT user_id,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER)
               AS list_rank,
           movie_id, score
    FROM factor_scores QUALIFY list_rank <= 100)"""

_PREDICTION = (
    "list_dot_product(CAST(u.factors AS DOUBLE[]), CAST(m.factors AS DOUBLE[]))"
)

ALS_PREDICT_PAIRS = f"""
SELECT user_id, movie_id, rating, {_PREDICTION} AS prediction
FROM new_ratings JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
"""

ALS_SAVED_MODEL_RMSE = f"""
WITH {RATINGS}
SELECT source_name,
       count(*) FILTER (u.factors IS NOT NULL AND m.factors IS NOT NULL) AS scored,
       count(*) FILTER (u.factors IS NULL) AS cold_user,
       count(*) FILTER (u.factors IS NOT NULL AND m.factors IS NULL) AS cold_movie,
       sqrt(avg(pow(rating - {_PREDICTION}, 2))) AS rmse
FROM usable_ratings
LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
GROUP BY source_name
"""

ALS_RECALL_SAVED_MODEL = f"""
WITH {_RECALLED} SELECT * FROM recalled SEMI JOIN ratings USING (user_id)
"""

ALS_USER_SUBSET = f"""
WITH {_RECALLED}
SELECT user_id,
       list(struct_pack(movie_id := movie_id, rating := score) ORDER BY list_rank)
           AS recommendations
FROM recalled SEMI JOIN ratings USING (user_id)
GROUP BY user_id ORDER BY user_id LIMIT 3
"""

ALS_RECALL_THEN_RANK = f"""
WITH {_RECALLED}, {RATINGS}, {CATALOGUE}, {PROFILES}, {SCORE_TERMS},
scored AS (
    SELECT user_id, movie_id, score AS recall_score, user_term + movie_term AS prediction
    FROM recalled ANTI JOIN seen USING (user_id, movie_id)
    JOIN user_terms USING (user_id) JOIN movie_terms USING (movie_id))
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS INTEGER)
           AS list_rank,
       movie_id, recall_score, prediction
FROM scored QUALIFY list_rank <= 10
"""

ALS_SIMILAR_MOVIES = """
WITH vectors AS (
    SELECT movie_id, CAST(factors AS DOUBLE[]) AS vector,
           sqrt(list_dot_product(vector, vector)) AS size
    FROM movie_factors),
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id,
           list_dot_product(a.vector, b.vector) / a.size / b.size AS similarity
    FROM vectors a, vectors b WHERE a.movie_id <> b.movie_id AND a.size > 0 AND b.size > 0)
SELECT movie_id,
       CAST(row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id
       ) AS INTEGER) AS list_rank,
       neighbour_id, similarity
FROM pairs QUALIFY list_rank <= 10
"""
