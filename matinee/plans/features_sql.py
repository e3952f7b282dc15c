"""DuckDB reference SQL for the feature queries."""

from matinee.plans.inputs_sql import (
    CATALOGUE,
    EXAMPLES,
    IMPUTED_PROFILES,
    MOVIE_LINES,
    USER_LINES,
    VOCABULARY,
)

_VALID_USERS = f"""{USER_LINES},
kept_users AS (
    SELECT * FROM raw_users WHERE user_id IS NOT NULL AND gender IS NOT NULL AND occupation >= 0)"""

# The stored movie features, excluding the learned title embedding.
MOVIE_FLAGS_AND_YEARS = f"""
WITH {MOVIE_LINES},
known AS (SELECT list_sort(list_distinct(flatten(list(genre_names)))) AS all_genres FROM delivered)
SELECT movie_id, list_filter(all_genres, lambda g: contains(genre_text, g)) AS flags_set,
       release_year
FROM delivered, known
"""

BUILD_USER_FEATURES = f"""
WITH {_VALID_USERS},
genders AS (
    SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS slot,
           count(*) OVER () AS gender_count
    FROM kept_users GROUP BY gender),
codes AS (SELECT max(occupation) AS highest FROM kept_users)
SELECT user_id, age, zip_code, CAST(slot AS DOUBLE) AS gender_index,
       list_transform(range(gender_count - 1), lambda i: CAST(i = slot AS DOUBLE)) AS gender_vec,
       list_transform(range(highest), lambda i: CAST(i = occupation AS DOUBLE)) AS occupation_vec
FROM kept_users JOIN genders USING (gender), codes
"""

BUILD_ALL_FEATURES = f"""
WITH {MOVIE_LINES}, {_VALID_USERS}
SELECT 'movie' AS source_name, count(*) AS lines_read,
       count(*) FILTER (status = 'kept') AS rows_written
FROM parsed_lines
UNION ALL SELECT 'user', count(*), (SELECT count(*) FROM kept_users) FROM user_lines
UNION ALL SELECT 'rating', count(*), count(*) FILTER (trim(raw_line) <> '') FROM rating_lines
"""

GENRE_VOCABULARY = f"""
WITH {CATALOGUE}, {VOCABULARY}
SELECT genre, CAST(slot AS INTEGER) AS slot,
       CASE WHEN genre = '(no genres listed)' THEN 'is_no_genres_listed' ELSE 'is' || genre END
           AS flag_column,
       movie_count
FROM vocabulary
"""

GENRE_FLAGS = f"""
WITH {CATALOGUE}, {VOCABULARY}
SELECT movie_id,
       list_transform(all_genres, lambda g: CAST(list_contains(genre_names, g) AS INTEGER))
           AS name_flags,
       list_transform(all_genres, lambda g: CAST(contains(genre_text, g) AS INTEGER))
           AS substring_flags
FROM catalogue, genre_order
"""

TITLE_YEAR_TOKENS = f"""
WITH {CATALOGUE}
SELECT movie_id, release_year, left(title, -6) AS short_title,
       CASE WHEN regexp_full_match(short_title, ' +') THEN []
            ELSE string_split(rtrim(short_title, ' '), ' ') END AS tokens
FROM catalogue
"""

# Title word counts, excluding the learned word embeddings.
TITLE_WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(tokens) AS word FROM ({TITLE_YEAR_TOKENS})) GROUP BY word
"""

ENCODE_NEW_MOVIES = f"""
WITH {CATALOGUE}, {VOCABULARY}, {MOVIE_LINES}
SELECT movie_id,
       list_transform(all_genres, lambda g: CAST(list_contains(genre_names, g) AS INTEGER))
           AS name_flags,
       list_filter(genre_names, lambda g: NOT list_contains(all_genres, g)) AS unseen_genres,
       release_year
FROM delivered, genre_order
"""

RATINGS_WITH_FEATURES = f"""
WITH {CATALOGUE}
SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating, gender, age, occupation,
       release_year, genre_names
FROM ratings LEFT JOIN viewers USING (user_id) LEFT JOIN catalogue USING (movie_id)
"""

TRAINING_EXAMPLES = f"WITH {EXAMPLES} SELECT * FROM examples"

IMPUTE_PROFILES = f"WITH {IMPUTED_PROFILES} SELECT * FROM profiles"
