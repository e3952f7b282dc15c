"""Feature encoding and the fixed feature vector layout used by the rankers."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.genres import multi_hot
from matinee.functions.ratings import has_rating
from matinee.functions.vectors import one_hot, one_hot_at, position_in
from matinee.operators.catalogue import parse_movie_metadata, build_genre_vocabulary
from matinee.operators.lookups import BucketedRows, attach
from matinee.operators.partitioning import collect_bounded
from matinee.operators.profiles import filter_complete_profiles
from matinee.schemas import USER_MOVIE_KEYS
from matinee.sources.libsvm import format_libsvm_entries, write_libsvm

# Feature limit for a ranker's dense solver, which also bounds the weights collected to the driver.
MAX_FEATURES = 4096

# A Spark row cannot exceed 2 GiB, so no vector of doubles can be longer than this.
_MAX_VECTOR_LENGTH = 2**27

# Feature names used in saved weights. The last three are prefixes, followed by a category value.
INTERCEPT, AGE, YEAR = "intercept", "age", "year"
GENDER = "gender="
OCCUPATION = "occupation="
GENRE = "genre="
TITLE_PREFIX = "tv"

# A ratings DataFrame, or the bucketed output of `FeatureSpace.profiled`.
Ratings = DataFrame | BucketedRows


def title_vector_columns(size: int) -> list[str]:
    """Return the title vector's column names, which are also its feature names."""
    return [f"{TITLE_PREFIX}{dimension}" for dimension in range(1, size + 1)]


@dataclass(frozen=True)
class UserLayout:
    """User feature layout: the gender and occupation categories to one-hot encode."""

    genders: Sequence[str]
    occupations: Sequence[int]

    @classmethod
    def fit(cls, viewers: DataFrame) -> Self:
        """Index genders by descending frequency and occupations from 0, dropping the last of each."""
        gender_stats = viewers.groupBy("gender").agg(F.count("*"), F.max("occupation"))
        gender_counts, max_code = Counter(), 0
        for gender, count, code in collect_bounded(
            gender_stats, MAX_FEATURES, "genders"
        ):
            max_code = max(max_code, code or 0)
            if gender is not None:
                gender_counts[gender] = count
        if max_code > _MAX_VECTOR_LENGTH:
            raise ValueError(
                f"occupation code {max_code} is too large to one-hot encode"
            )
        genders = sorted(
            gender_counts, key=lambda gender: (-gender_counts[gender], gender)
        )
        return cls(genders[:-1], range(max_code))

    @property
    def names(self) -> list[str]:
        """The feature name of each element of `vector`."""
        genders = [GENDER + gender for gender in self.genders]
        return [AGE, *genders, *(f"{OCCUPATION}{code}" for code in self.occupations)]

    def gender_vector(self) -> Column:
        """One-hot encode the `gender` column."""
        return one_hot(F.col("gender"), self.genders, "string")

    def occupation_vector(self) -> Column:
        """One-hot encode the `occupation` column."""
        return one_hot_at(self._occupation_position(), len(self.occupations))

    def vector(self) -> Column:
        """Assemble the feature vector for a user profile."""
        age = F.array(F.col("age").cast("double"))
        return F.concat(age, self.gender_vector(), self.occupation_vector())

    def libsvm_text(self) -> Column:
        """Format user features like `format_libsvm_entries`, without building the dense `vector`."""

        def format_one_hot(position: Column, offset: int) -> Column:
            return F.when(
                position > 0, F.concat(F.lit(" "), position + offset, F.lit(":1.0"))
            )

        age = F.when(
            F.col("age") != 0, F.concat(F.lit(" 1:"), F.col("age").cast("double"))
        )
        gender = format_one_hot(position_in(F.col("gender"), self.genders, "string"), 1)
        occupation = format_one_hot(self._occupation_position(), 1 + len(self.genders))
        return F.concat_ws("", age, gender, occupation)

    def _occupation_position(self) -> Column:
        code = F.col("occupation")
        codes = self.occupations
        if isinstance(codes, range):
            return F.when(code.between(0, len(codes) - 1), code + 1).otherwise(0)
        return position_in(code, codes, "int")


@dataclass(frozen=True)
class MovieLayout:
    """Movie feature layout: the genres to multi-hot encode and the title vector size (0 for none)."""

    genres: Sequence[str]
    title_size: int = 0

    @classmethod
    def fit(cls, movies: DataFrame, title_size: int = 0) -> Self:
        """Index all genres in order of first appearance."""
        return cls([genre.name for genre in build_genre_vocabulary(movies)], title_size)

    @property
    def names(self) -> list[str]:
        """The feature name of each element of `vector`."""
        return [
            *(GENRE + genre for genre in self.genres),
            YEAR,
            *title_vector_columns(self.title_size),
        ]

    def vector(self) -> Column:
        """Assemble the feature vector for a catalogue row."""
        numeric_features = F.array(
            "release_year", *title_vector_columns(self.title_size)
        )
        return F.concat(multi_hot(F.col("genres"), self.genres), numeric_features).cast(
            "array<double>"
        )


@dataclass(frozen=True)
class FeatureSpace:
    """Rankable user profiles and the catalogue, each unique by id, with their feature layouts."""

    profiles: DataFrame
    catalogue: DataFrame
    user_layout: UserLayout
    movie_layout: MovieLayout

    @classmethod
    def fit(cls, viewers: DataFrame, movies: DataFrame) -> Self:
        """Fit the linear ranker's feature space, which excludes title vectors."""
        return cls(
            filter_complete_profiles(viewers),
            parse_movie_metadata(movies),
            UserLayout.fit(viewers),
            MovieLayout.fit(movies),
        )

    @classmethod
    def observed(
        cls, viewers: DataFrame, movies: DataFrame, ratings: DataFrame
    ) -> Self:
        """Index every category observed in the examples, for models with feature interactions."""
        profiles = filter_complete_profiles(viewers)
        catalogue = parse_movie_metadata(movies)
        feature_names = F.concat(
            F.array(
                F.concat(F.lit(GENDER), "gender"),
                F.concat(F.lit(OCCUPATION), "occupation"),
            ),
            F.transform("genres", lambda genre: F.concat(F.lit(GENRE), genre)),
        )
        joined = attach(
            _select_labelled_pairs(ratings),
            user_id=profiles,
            movie_id=catalogue.drop("title"),
        )
        categories = joined.select("gender", "occupation", "genres").distinct()
        rows = collect_bounded(
            categories.select(F.explode(feature_names)).distinct(),
            MAX_FEATURES,
            "features",
        )
        sorted_names = sorted((name for (name,) in rows), key=_natural_sort_key)
        return cls.named(sorted_names, profiles, catalogue)

    @classmethod
    def named(
        cls, feature_names: Sequence[str], profiles: DataFrame, catalogue: DataFrame
    ) -> Self:
        """Build a feature space from feature names, such as those saved with a model."""

        def get_suffixes(prefix: str) -> list[str]:
            return [
                name.removeprefix(prefix)
                for name in feature_names
                if name.startswith(prefix)
            ]

        user_layout = UserLayout(
            get_suffixes(GENDER), list(map(int, get_suffixes(OCCUPATION)))
        )
        movie_layout = MovieLayout(get_suffixes(GENRE), len(get_suffixes(TITLE_PREFIX)))
        return cls(profiles, catalogue, user_layout, movie_layout)

    @property
    def names(self) -> list[str]:
        """All feature names in order: age, gender, occupation, genres, year, title vector."""
        return self.user_layout.names + self.movie_layout.names

    def with_features(self, pairs: DataFrame) -> DataFrame:
        """Add the `features` array, dropping rows with an unknown user or movie.

        Profiles are one-hot encoded after both joins, so the shuffle carries three profile columns
        per rating instead of a full vector.
        """
        joined = attach(pairs, user_id=self.profiles, movie_id=self._movie_vectors())
        return joined.select(*pairs.columns, self._features())

    def profiled(self, ratings: DataFrame) -> BucketedRows:
        """Join labelled ratings to user profiles and bucket them by movie for reuse across passes."""
        labelled = _select_labelled_pairs(ratings)
        return BucketedRows.store(
            attach(labelled, user_id=self.profiles), "movie_id", labelled
        )

    def examples(self, ratings: Ratings) -> DataFrame:
        """Return `user_id`, `movie_id`, `label` and `features` for each rating usable in training."""
        if isinstance(ratings, BucketedRows):
            return ratings.attach(self._movie_vectors()).select(
                *USER_MOVIE_KEYS, "label", self._features()
            )
        return self.with_features(_select_labelled_pairs(ratings))

    def export_libsvm(
        self, ratings: Ratings, path: str, compression: str | None = None
    ) -> None:
        """Write the examples as LibSVM text, formatting each movie only once."""
        user_text = self.user_layout.libsvm_text().alias("user_text")
        movie_text = format_libsvm_entries(
            self.movie_layout.vector(), len(self.user_layout.names) + 1
        )
        movies = self.catalogue.select("movie_id", movie_text.alias("movie_text"))
        if isinstance(ratings, BucketedRows):
            joined = ratings.attach(movies).select("*", user_text)
        else:
            users = self.profiles.select("user_id", user_text)
            joined = attach(
                _select_labelled_pairs(ratings), user_id=users, movie_id=movies
            )
        examples = joined.withColumn("entries", F.concat("user_text", "movie_text"))
        write_libsvm(examples, path, compression)

    def _movie_vectors(self) -> DataFrame:
        return self.catalogue.select(
            "movie_id", self.movie_layout.vector().alias("movie_vector")
        )

    def _features(self) -> Column:
        return F.concat(self.user_layout.vector(), "movie_vector").alias("features")


def _select_labelled_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.filter(has_rating()).select(
        *USER_MOVIE_KEYS, F.col("rating").alias("label")
    )


def _natural_sort_key(name: str) -> tuple[int, str]:
    """Return a key that sorts occupations by numeric code and other features by name."""
    return (
        int(name.removeprefix(OCCUPATION)) if name.startswith(OCCUPATION) else 0
    ), name
