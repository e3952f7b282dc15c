"""DuckDB reference SQL for the scoring queries."""

from matinee.plans.inputs_sql import CATALOGUE, IMPUTED_PROFILES, PROFILES, SCORE_TERMS

SCORE_PAIRS = f"""
WITH {CATALOGUE}, {PROFILES}, {SCORE_TERMS}
SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating, user_term + movie_term AS prediction
FROM ratings JOIN user_terms USING (user_id) JOIN movie_terms USING (movie_id)
"""

SCORE_COLD_USERS = f"""
WITH {CATALOGUE}, {IMPUTED_PROFILES}, {SCORE_TERMS}
SELECT DISTINCT user_id, movie_id, filled_fields > 0 AS imputed,
       user_term + movie_term AS prediction
FROM new_ratings JOIN profiles USING (user_id)
JOIN user_terms USING (user_id) JOIN movie_terms USING (movie_id)
"""

IMPORT_SAVED_MODELS = f"""
WITH {CATALOGUE}, {PROFILES}, {SCORE_TERMS}
SELECT DISTINCT user_id, movie_id, user_term + movie_term AS rank_score,
       list_dot_product(CAST(u.factors AS DOUBLE[]), CAST(m.factors AS DOUBLE[])) AS recall_score
FROM new_ratings LEFT JOIN user_terms USING (user_id) LEFT JOIN movie_terms USING (movie_id)
LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
"""
