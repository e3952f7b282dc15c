"""Bounded samples of labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.batches import select_id_and_text


def is_held_out(num_folds: int) -> Column:
    """Return whether a row is in the holdout fold (fold 0), by the CRC-32 of `doc_id` as a string.

    Rows with a null id belong to no fold: the result is null and they are excluded from training.
    """
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `text` and `label` for a deterministic sample of at most `limit` document ids.

    Null labels and ids are dropped, and conflicting labels for an id resolve to the maximum.
    The limit keeps the sample small enough to broadcast, which avoids shuffling the text.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col(label_col).cast("int").alias("label")
    )
    deduplicated = (
        typed_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled = deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return (
        select_id_and_text(docs)
        .join(F.broadcast(sampled), "doc_id")
        .select("text", "label")
    )
