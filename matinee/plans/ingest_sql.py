"""DuckDB reference SQL for the ingestion queries."""

from matinee.plans.inputs_sql import EXAMPLES, MOVIE_LINES, PROFILES, RATINGS

REPAIR_MOVIE_LINES = f"""
WITH {MOVIE_LINES}
SELECT raw_line, status, movie_id, title, genres FROM parsed_lines
WHERE status IN ('kept', 'too_many_fields')
UNION ALL
SELECT raw_line, status, NULL, NULL, NULL FROM parsed_lines
WHERE status IN ('too_few_fields', 'id_overflow')
"""

CSV_FIELD_VALIDATION = """
WITH layout(source_name, field_name, place, kind) AS (VALUES
    ('user', 'user_id', 1, 'bigint'), ('user', 'gender', 2, 'text'), ('user', 'age', 3, 'int'),
    ('user', 'occupation', 4, 'int'), ('user', 'zip_code', 5, 'text'),
    ('rating', 'user_id', 1, 'bigint'), ('rating', 'movie_id', 2, 'bigint'),
    ('rating', 'rating', 3, 'decimal'), ('rating', 'rated_at', 4, 'bigint')),
fields AS (
    SELECT source_name, field_name, kind, nullif(string_split(raw_line, ',')[place], '') AS field
    FROM (SELECT 'user' AS source_name, raw_line FROM user_lines
          UNION ALL SELECT 'rating', raw_line FROM rating_lines)
    JOIN layout USING (source_name) WHERE trim(raw_line) <> ''),
judged AS (
    SELECT *, CASE kind
        WHEN 'text' THEN field IS NOT NULL
        WHEN 'decimal' THEN coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false)
        WHEN 'int' THEN TRY_CAST(regexp_extract(field, '^[+-]?[0-9]+$') AS INTEGER) IS NOT NULL
        ELSE TRY_CAST(regexp_extract(field, '^[+-]?[0-9]+$') AS BIGINT) IS NOT NULL END AS parses
    FROM fields)
SELECT source_name, field_name, count(*) FILTER (parses) AS parsed,
       count(*) FILTER (field IS NULL) AS absent,
       count(*) FILTER (field IS NOT NULL AND NOT parses) AS unparsable
FROM judged GROUP BY source_name, field_name
"""

RATING_INTEGRITY_REPORT = f"""
WITH {RATINGS}, {PROFILES}
SELECT source_name,
       CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_id'
            WHEN rating IS NULL OR NOT isfinite(rating) THEN 'no_rating'
            WHEN user_id NOT IN (SELECT user_id FROM viewers) THEN 'unknown_user'
            WHEN user_id NOT IN (SELECT user_id FROM profiles) THEN 'incomplete_user'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM all_ratings GROUP BY ALL
"""

LIBSVM_ROUND_TRIP = f"""
WITH {EXAMPLES}
SELECT label, CAST(len(features) AS INTEGER) AS width,
       CAST(list_filter(range(1, len(features) + 1), lambda i: features[i] <> 0) AS INTEGER[])
           AS indices,
       list_filter(features, lambda x: x <> 0) AS feature_values
FROM examples
"""
