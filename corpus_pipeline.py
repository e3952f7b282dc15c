"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The input directory also provides the labelled
documents used to train the quality and toxicity filters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.jaccard_join import deduplicate_documents
from matinee.llm.queries import (
    fit_quality_model,
    pack_documents,
    read_corpus,
    read_labels,
)
from matinee.llm.stages import Stage
from matinee.llm.substring_dedup import deduplicate_passages
from matinee.llm.toxicity import ToxicityModel


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted documents."""
    return fit_quality_model(spark, sf_dir, docs).keep(docs)


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of being toxic is above 0.5."""
    return ToxicityModel.fit(
        read_corpus(spark, sf_dir), read_labels(spark, sf_dir)
    ).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return deduplicate_documents(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    return deduplicate_passages(docs).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_low_quality),
    ("toxicity", filter_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing the output of each."""
    docs = read_corpus(spark, sf_dir)
    for name, transform in STAGES:
        with Stage(spark, name) as stage:
            docs = stage.keep(transform(spark, docs, sf_dir))
    return docs
