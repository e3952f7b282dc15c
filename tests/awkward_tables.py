"""Small input tables with known patterns and as many edge cases as the schemas allow.

All titles, profiles and malformed lines are synthetic test data.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = 1_735_689_600

GENRES = [
    "Drama",
    "Comedy",
    "Sci-Fi",
    "Opera",
    "Space-Opera",
    "Kids' Own",
    "Neo.Noir",
    "Épopée",
]
GENRE_PROBABILITIES = [0.34, 0.2, 0.12, 0.1, 0.08, 0.06, 0.05, 0.05]
EDGE_CASE_MOVIES = [
    (LOWEST_ID, None, "Comedy|Drama"),
    (HIGHEST_ID, "", "Drama"),
    (0, "Up", None),
    (-3, "12", ""),
    (2**40, " (1995)", "(no genres listed)"),
    (2**40 + 1, "Padded (1995) ", "(no genres listed)"),
    (2**40 + 2, "Harbour,  The (1987)", "Drama||Drama|"),
    (2**40 + 3, "🎞 霧 (２０１５)", "drama| Comedy|back`tick"),
    (2**40 + 4, "Everything (2001)", "|".join([*GENRES, "drama", "back`tick"])),
    (2**40 + 5, "Nearly Everything (2002)", "|".join([*GENRES, " Comedy"])),
    (2**40 + 6, "long " * 1200 + "(1999)", "Opera"),
]
EDGE_CASE_VIEWERS = [
    (LOWEST_ID, "F", 0, 0, "00501"),
    (HIGHEST_ID, "M", 125, 6, None),
    (0, "X", -4, 2, ""),
    (-7, "f", 30, 1, "9" * 300),
    (2**41, None, None, None, None),
    (2**41 + 1, "M", None, 3, "1"),
    (2**41 + 2, "F", 40, -1, "2"),
    (2**41 + 3, None, 22, 8, "3"),
]
WEIGHTS = {
    "intercept": 2.5,
    "age": 2**-6,
    "year": 2**-12,
    "gender=F": 0.25,
    "occupation=1": -0.5,
    "genre=Drama": -0.125,
    "genre=Opera": 0.5,
    "genre=Neo.Noir": 0.25,
    "genre=Gone": 9.0,
}
MALFORMED_LINES = [
    "",
    "  ",
    ",",
    ",,,",
    "id,name,kinds",
    "1;2;3;4",
    "#5,6,3,7",
    '8,"9,4,1',
    "7",
]
EDGE_CASE_MOVIE_LINES = [
    "901,One, Two, Go (2001),Sci-Fi",
    "902,A, B, C, D (1999),Drama",
    "903,No Genre (2000),",
    "904,Trailing (2000),Drama,,",
    "-905,Signed (1990),Western|Drama",
    " 906,Padded (1990),Western",
    "9223372036854775808,Overflow (1990),Drama",
    "907,,Drama",
    "100,Same Id Other Title (1980),Comedy",
]
EDGE_CASE_USER_LINES = [
    "+71,M,30,2,01234",
    " 72,M,30,2,1",
    "73,F,old,2,1,extra",
    "74,F,30,2147483648,1",
    "75,F",
    "７６,F,30,1,1",
    "77, M,30,1, 1 ",
    "1000,F,77,0,2",
]
EDGE_CASE_RATING_LINES = [
    "1000,100,n/a,5",
    "1000,m1,3,2024-01-01",
    "1000,100",
    "1001,102,4.5,9,tv",
]


def _generate_movies(rng):
    movies = []
    for i in range(420):
        genres = rng.choice(
            GENRES, rng.choice([1, 1, 2, 3]), False, GENRE_PROBABILITIES
        )
        words = [f"{genres[0][-3:]}{letter}" for letter in rng.choice(list("abcd"), 2)]
        title = f"The {' '.join(words)} ({rng.integers(1990, 2000)})"
        movies.append((100 + 2 * i, title, "|".join(genres)))
    return movies + EDGE_CASE_MOVIES


def _generate_viewers(rng):
    viewers = []
    for i in range(220):
        age = int(rng.integers(15, 70))
        occupation = int(rng.integers(5))
        viewers.append((1000 + i, "MMF"[i % 3], age, occupation, "01234"))
    return viewers + EDGE_CASE_VIEWERS


def _simulate_rating(rng, viewer, movie):
    """Simulate a rating with positive age and comedy effects and a gender-drama interaction."""
    genres = (movie[2] or "").split("|")
    interaction = (1 if viewer[1] == "F" else -1) * (1 if "Drama" in genres else -1)
    mean_rating = (
        2.4 + 0.01 * (viewer[2] or 0) + 0.6 * ("Comedy" in genres) + 0.8 * interaction
    )
    return round(2 * (mean_rating + rng.normal(0, 0.3))) / 2


def _generate_ratings(rng, viewers, movies, max_per_user, start_timestamp):
    rows = []
    for viewer in viewers:
        movie_indices = rng.choice(
            len(movies), rng.integers(1, max_per_user), replace=False
        )
        for movie in [movies[0], *(movies[index] for index in movie_indices)]:
            rated_at = start_timestamp + int(rng.integers(20_000))
            rows.append(
                (viewer[0], movie[0], _simulate_rating(rng, viewer, movie), rated_at)
            )
    user, movie = viewers[1][0], movies[1][0]
    return [
        *rows,
        *rows[:20],
        *[(viewers[0][0], movies[0][0], 4.0, start_timestamp)] * (len(rows) // 10),
        *[
            (user, other[0], invalid, 5)
            for other, invalid in zip(movies[2:], [NAN, INF, -INF, None])
        ],
        *[
            (user, movie, *update)
            for update in [(10.0, None), (-1.0, 7), (2.0, 7), (3.0, -9)]
        ],
        (None, movie, 3.0, 1),
        (user, None, 3.0, 1),
        (None, None, None, None),
        (55, movie, 3.0, 0),
        (user, 55, 3.0, 0),
    ]


def _generate_factors(rng, ids):
    basis = rng.normal(0, 0.3, (4, 50))
    vectors = rng.normal(0.5, 1, (len(ids), 4)) @ basis
    vectors = np.round((vectors + rng.normal(0, 0.05, vectors.shape)) * 16) / 16
    vectors[:2], vectors[2:30] = 0, vectors[30]
    return list(zip(ids, vectors.tolist()))


def _generate_served_recs(rng, viewers, movies):
    rows = []
    for viewer in viewers[::4]:
        for served_at in rng.choice(
            [-1, 90_000, BASE_TIMESTAMP - 9, BASE_TIMESTAMP + 9000], 3
        ):
            for index in rng.integers(0, 30, rng.integers(1, 16)):
                prediction = int(rng.integers(6, 10)) / 2
                rows.append((viewer[0], movies[index][0], prediction, int(served_at)))
    return rows + rows[:1] * 12


def _lines(rows, edge_case_lines):
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]
    return [
        (line,) for line in [*lines, *lines[:3], *edge_case_lines, *MALFORMED_LINES]
    ]


def write_edge_case_tables(folder):
    rng = np.random.default_rng(7)
    movies = _generate_movies(rng)
    viewers = _generate_viewers(rng)
    ratings = _generate_ratings(rng, viewers[8:], movies, 90, 1_700_000_000)
    # One user has rated almost every movie.
    ratings += [
        (1020, movie[0], _simulate_rating(rng, viewers[20], movie), 9)
        for movie in movies[5:]
    ]
    new_ratings = _generate_ratings(
        rng, viewers[4::2] + EDGE_CASE_VIEWERS, movies, 8, BASE_TIMESTAMP
    )
    new_ratings += [(1006, movie[0], 1.0, BASE_TIMESTAMP) for movie in EDGE_CASE_MOVIES]
    landed = [
        (*row, BASE_TIMESTAMP + 600 * int(rng.integers(5))) for row in new_ratings
    ]

    int64 = pa.int64()
    string = pa.string()
    float64 = pa.float64()
    int32 = pa.int32()
    key_fields = {"user_id": int64, "movie_id": int64}
    vector_type = pa.list_(pa.float32())
    profile_fields = {
        "gender": string,
        "age": int32,
        "occupation": int32,
        "zip_code": string,
    }
    tables = {
        "movies": (movies, {"movie_id": int64, "title": string, "genres": string}),
        "viewers": (viewers, {"user_id": int64, **profile_fields}),
        "ratings": (ratings, {**key_fields, "rating": pa.float32(), "rated_at": int64}),
        "new_ratings": (
            landed,
            {**key_fields, "rating": float64, "rated_at": int64, "batch_at": int64},
        ),
        "served_recs": (
            _generate_served_recs(rng, viewers, movies),
            {**key_fields, "prediction": float64, "served_at": int64},
        ),
        "ranker_weights": (WEIGHTS.items(), {"feature": string, "weight": float64}),
        "user_factors": (
            _generate_factors(rng, [row[0] for row in viewers[12:]] + [56]),
            {"user_id": int64, "factors": vector_type},
        ),
        "movie_factors": (
            _generate_factors(
                rng, [row[0] for row in movies[:200] + movies[260:]] + [57]
            ),
            {"movie_id": int64, "factors": vector_type},
        ),
        "movie_lines": (_lines(movies, EDGE_CASE_MOVIE_LINES), {"raw_line": string}),
        "user_lines": (_lines(viewers, EDGE_CASE_USER_LINES), {"raw_line": string}),
        "rating_lines": (
            _lines(ratings[::3], EDGE_CASE_RATING_LINES),
            {"raw_line": string},
        ),
    }
    for name, (rows, fields) in tables.items():
        records = [dict(zip(fields, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)), folder / f"{name}.parquet"
        )
