"""Common table expressions (CTEs) shared by the reference SQL modules."""

_RELEASE_YEAR_EXPR = """
    CASE WHEN regexp_full_match(right(left(title, -1), 4), '[0-9]+')
         THEN CAST(right(left(title, -1), 4) AS INTEGER) ELSE 0 END"""

_GENRE_NAMES_EXPR = """
    list_sort(list_distinct(
        list_filter(string_split(coalesce(genres, ''), '|'), lambda name: name <> '')))"""

_MOVIE_COLUMNS = f"""
    movie_id, title, coalesce(genres, '') AS genre_text,
    {_GENRE_NAMES_EXPR} AS genre_names, {_RELEASE_YEAR_EXPR} AS release_year"""

# Defines `catalogue` and `movie_genres`.
CATALOGUE = f"""
catalogue AS (SELECT {_MOVIE_COLUMNS} FROM movies),
movie_genres AS (SELECT movie_id, unnest(genre_names) AS genre FROM catalogue)"""

# Defines `vocabulary` and the single-row `genre_order`. Requires CATALOGUE.
VOCABULARY = """
vocabulary AS (
    SELECT genre, count(*) AS movie_count,
           row_number() OVER (
               ORDER BY min([movie_id, list_position(string_split(genre_text, '|'), genre)])
           ) - 1 AS slot
    FROM movie_genres JOIN catalogue USING (movie_id) GROUP BY genre),
genre_order AS (SELECT coalesce(list(genre ORDER BY slot), []) AS all_genres FROM vocabulary)"""

# Defines `parsed_lines` and `delivered` (valid lines only).
MOVIE_LINES = f"""
split_lines AS (SELECT raw_line, string_split(rtrim(raw_line, ','), ',') AS f FROM movie_lines),
numbered_lines AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], '[0-9]+')
                   THEN TRY_CAST(f[1] AS BIGINT) ELSE 0 END AS movie_id
    FROM split_lines),
parsed_lines AS (
    SELECT raw_line, movie_id, array_to_string(f[2:-2], ' ') AS title, f[-1] AS genres,
           CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN movie_id IS NULL THEN 'id_overflow'
                WHEN len(f) > 5 THEN 'too_many_fields' ELSE 'kept' END AS status
    FROM numbered_lines),
delivered AS (SELECT {_MOVIE_COLUMNS} FROM parsed_lines WHERE status = 'kept')"""

# Defines `user_fields` and `raw_users`.
USER_LINES = """
user_fields AS (SELECT string_split(raw_line, ',') AS f FROM user_lines WHERE trim(raw_line) <> ''),
raw_users AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
           nullif(f[2], '') AS gender,
           TRY_CAST(regexp_extract(f[3], '^[+-]?[0-9]+$') AS INTEGER) AS age,
           TRY_CAST(regexp_extract(f[4], '^[+-]?[0-9]+$') AS INTEGER) AS occupation,
           nullif(f[5], '') AS zip_code
    FROM user_fields)"""

# Defines `profiles` (complete profiles only).
PROFILES = """
profiles AS (
    SELECT * FROM viewers WHERE gender IS NOT NULL AND age IS NOT NULL AND occupation >= 0)"""

# Defines `typical`, a single row with the median age and the most frequent gender and occupation.
TYPICAL_PROFILE = """
typical AS (
    SELECT (SELECT gender FROM viewers WHERE gender IS NOT NULL
            GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1) AS gender,
           (SELECT quantile_disc(age, 0.5) FROM viewers) AS age,
           (SELECT occupation FROM viewers WHERE occupation >= 0
            GROUP BY occupation ORDER BY count(*) DESC, occupation LIMIT 1) AS occupation)"""

# Defines `profiles` for all viewers and active users, with missing values imputed.
IMPUTED_PROFILES = f"""{TYPICAL_PROFILE},
profiles AS (
    SELECT user_id, coalesce(v.gender, t.gender) AS gender, coalesce(v.age, t.age) AS age,
           CASE WHEN v.occupation >= 0 THEN v.occupation ELSE t.occupation END AS occupation,
           CAST(v.gender IS NULL AS INTEGER) + CAST(v.age IS NULL AS INTEGER)
               + CAST(coalesce(v.occupation, -1) < 0 AS INTEGER) AS filled_fields
    FROM (SELECT user_id FROM viewers UNION SELECT user_id FROM new_ratings)
    LEFT JOIN viewers v USING (user_id), typical t
    WHERE user_id IS NOT NULL)"""

# Defines `user_terms` and `movie_terms`. Requires CATALOGUE and a `profiles` CTE.
SCORE_TERMS = """
user_terms AS (
    SELECT user_id,
           coalesce(sum(weight * CASE WHEN feature = 'age' THEN age ELSE 1 END), 0)
               AS user_term
    FROM profiles LEFT JOIN ranker_weights
      ON feature IN ('intercept', 'age', 'gender=' || gender, 'occupation=' || occupation)
    GROUP BY user_id),
movie_terms AS (
    SELECT movie_id, coalesce(sum(weight * amount), 0) AS movie_term
    FROM (SELECT movie_id, 'year' AS feature, release_year AS amount FROM catalogue
          UNION ALL SELECT movie_id, 'genre=' || genre, 1 FROM movie_genres)
    LEFT JOIN ranker_weights USING (feature)
    GROUP BY movie_id)"""

# Defines `all_ratings`, `usable_ratings`, `seen` and `seeds`.
RATINGS = """
all_ratings AS (
    SELECT 'ratings' AS source_name, user_id, movie_id, CAST(rating AS DOUBLE) AS rating, rated_at
    FROM ratings
    UNION ALL SELECT 'new_ratings', user_id, movie_id, rating, rated_at FROM new_ratings),
usable_ratings AS (
    SELECT * FROM all_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)),
seen AS (
    SELECT user_id, movie_id, bool_or(source_name = 'ratings') AS in_history,
           bool_or(source_name = 'new_ratings') AS in_new
    FROM all_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id),
seeds AS (SELECT user_id, movie_id AS seed_movie_id FROM seen WHERE in_new)"""

# Defines `alike` (every movie sharing a genre with a seed) and `eligible` (the unseen subset).
# Requires CATALOGUE and RATINGS.
ELIGIBLE = """
alike AS (
    SELECT DISTINCT s.user_id, s.seed_movie_id, other.movie_id
    FROM seeds s JOIN movie_genres own ON own.movie_id = s.seed_movie_id
    JOIN movie_genres other ON other.genre = own.genre),
eligible AS (SELECT * FROM alike ANTI JOIN seen USING (user_id, movie_id))"""

# Defines `factor_scores` for every user-movie pair in the factor model.
FACTOR_SCORES = """
factor_scores AS (
    SELECT user_id, movie_id, list_dot_product(u.vector, m.vector) AS score
    FROM (SELECT user_id, CAST(factors AS DOUBLE[]) AS vector FROM user_factors) u,
         (SELECT movie_id, CAST(factors AS DOUBLE[]) AS vector FROM movie_factors) m)"""

# Defines `examples` (labelled feature vectors).
EXAMPLES = f"""{CATALOGUE}, {VOCABULARY}, {PROFILES},
gender_order AS (
    SELECT list(gender ORDER BY size DESC, gender)[1:-2] AS all_genders
    FROM (SELECT gender, count(*) AS size FROM viewers WHERE gender IS NOT NULL GROUP BY gender)),
codes AS (SELECT range(max(occupation)) AS all_codes FROM viewers),
examples AS (
    SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS label,
           CAST([age]
                || list_transform(all_genders, lambda g: CAST(g = gender AS INTEGER))
                || list_transform(all_codes, lambda c: CAST(c = occupation AS INTEGER))
                || list_transform(all_genres, lambda g: CAST(g IN genre_names AS INTEGER))
                || [release_year] AS DOUBLE[]) AS features
    FROM ratings JOIN profiles USING (user_id) JOIN catalogue USING (movie_id),
         gender_order, codes, genre_order
    WHERE isfinite(rating))"""
