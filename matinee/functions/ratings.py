"""Predicates for rating and profile rows, and prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores equal to this many decimals are ties, so floating-point error cannot change a ranking.
TIE_DECIMALS = 9


def has_ids() -> Column:
    """Check that `user_id` and `movie_id` are both non-null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def has_rating() -> Column:
    """Check that the rating is non-null and finite.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return F.col("rating").isNotNull() & (F.abs("rating") < float("inf"))


def is_valid_rating() -> Column:
    """Check that the row is usable for training. Out-of-range ratings are accepted as is."""
    return has_ids() & has_rating()


def has_categories() -> Column:
    """Check that the profile has a gender and an occupation. Negative occupations mean unknown."""
    occupation = F.col("occupation")
    return F.col("gender").isNotNull() & occupation.isNotNull() & (occupation >= 0)


def is_rankable() -> Column:
    """Check that the profile has all the fields a ranker requires."""
    return has_categories() & F.col("age").isNotNull()


def residual() -> Column:
    """Return the rating minus the prediction."""
    return F.col("rating") - F.col("prediction")


def rmse() -> Column:
    """Aggregate the root mean squared error over rows with a prediction; null if there are none."""
    return F.sqrt(F.avg(residual() * residual()))


def score_sort_key(score_col: str) -> Column:
    """Return a sort key equivalent to the score rounded to `TIE_DECIMALS`."""
    return F.rint(F.col(score_col) * 10.0**TIE_DECIMALS)


def round_down(column: str, step: int) -> Column:
    """Round a column to a multiple of `step`, toward negative infinity."""
    return F.col(column) - F.pmod(F.col(column), F.lit(step))
