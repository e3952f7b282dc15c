"""User profiles used by the rankers: `user_id`, `gender`, `age` and `occupation`."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from matinee.functions.ratings import is_rankable
from matinee.operators.lookups import attach

PROFILE_FIELD_TYPES = {"gender": "string", "age": "int", "occupation": "int"}


def filter_complete_profiles(viewers: DataFrame) -> DataFrame:
    """Return the profiles that have all three fields populated."""
    return viewers.filter(is_rankable()).select("user_id", *PROFILE_FIELD_TYPES)


def _clean_profile_fields(viewers: DataFrame) -> DataFrame:
    occupation = F.col("occupation")
    profiles = viewers.select("user_id", *PROFILE_FIELD_TYPES)
    return profiles.withColumn("occupation", F.when(occupation >= 0, occupation))


def compute_imputation_defaults(viewers: DataFrame) -> Row:
    """Compute the mode of gender, the lower median of age and the mode of occupation."""
    return (
        _clean_profile_fields(viewers)
        .agg(
            F.mode("gender", deterministic=True).alias("gender"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY age)").alias("age"),
            F.mode("occupation", deterministic=True).alias("occupation"),
        )
        .first()
    )


def with_imputed_profiles(
    df: DataFrame, viewers: DataFrame, defaults: Row | None = None
) -> DataFrame:
    """Add an imputed profile to each row, with the number of imputed fields in `filled_fields`.

    Missing fields, including all fields of an unknown user, are filled from `defaults`. A field
    that is null for every viewer stays null.
    """
    profiles, defaults = _clean_profile_fields(
        viewers
    ), defaults or compute_imputation_defaults(viewers)
    imputed_cols = {
        name: F.coalesce(name, F.lit(defaults[name]).cast(dtype))
        for name, dtype in PROFILE_FIELD_TYPES.items()
    }
    null_count = sum(F.col(name).isNull().cast("int") for name in PROFILE_FIELD_TYPES)
    return attach(df, "left", user_id=profiles).withColumns(
        {**imputed_cols, "filled_fields": null_count}
    )
