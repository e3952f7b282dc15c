"""Queries that run each operator with its production settings on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import byte_bpe, packing
from matinee.llm.html_extraction import Extractor, generate_synthetic_pages
from matinee.llm.jaccard_join import cluster_documents
from matinee.llm.katz import KatzModel
from matinee.llm.labelled import is_held_out, sample_labelled_docs
from matinee.llm.quality import QualityModel
from matinee.llm.substring_dedup import remove_duplicate_spans
from matinee.llm.tokenizing import (
    JsonTokenizer,
    token_count,
    tokenizer_file,
    pretokenize_uncased,
)
from matinee.llm.top_k_search import MTreeIndex, quantize
from matinee.llm.toxicity import ToxicityModel
from matinee.operators.partitioning import ensure_min_partitions
from matinee.sources.tables import input_path, read_table

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
MAX_TRUSTED_DOCUMENTS = 200_000
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def read_corpus(
    spark: SparkSession, input_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with at least one partition per core."""
    return ensure_min_partitions(read_table(spark, input_path(input_dir, table_name)))


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the human-annotated labels: `doc_id`, `quality` and `toxic`."""
    return read_table(spark, input_path(input_dir, "labels"))


def fit_quality_model(
    spark: SparkSession, input_dir: str, raw_df: DataFrame
) -> QualityModel:
    """Fit a quality model comparing the documents labelled good in `input_dir` with `raw_df`."""
    positive_labels = read_labels(spark, input_dir).filter(F.col("quality") == 1)
    trusted_df = sample_labelled_docs(
        read_corpus(spark, input_dir), positive_labels, "quality", MAX_TRUSTED_DOCUMENTS
    )
    return QualityModel.fit(trusted_df, raw_df)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's placement and token id checksum."""
    encoded = JsonTokenizer(
        tokenizer_file(WORD_TOKENIZER_FILE), pretokenize_uncased
    ).encode(docs)
    chunks = packing.split_into_chunks(encoded, END_OF_DOCUMENT_ID)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packing.assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and bytes."""
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_file(BYTE_RANKS_FILE))
    return byte_bpe.round_trip(read_corpus(spark, sf_dir), vocabulary).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, training on 80% of the labels."""
    docs = read_corpus(spark, sf_dir)
    held_out = is_held_out(TOXICITY_FOLDS)
    model = ToxicityModel.fit(docs, read_labels(spark, sf_dir).filter(~held_out))
    scored = model.score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def packed_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per chunk."""
    return pack_documents(read_corpus(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, log-likelihood ratio and `kept` flag."""
    docs = read_corpus(spark, sf_dir)
    return fit_quality_model(spark, sf_dir, docs).judge(docs)


def duplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans each document duplicates from earlier ones, and a digest of the remaining words."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return remove_duplicate_spans(
        read_corpus(spark, sf_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "removed",
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by integer inner product, excluding itself."""
    vectors = read_corpus(spark, sf_dir, "embeddings").select(
        F.col("vec_id").cast("bigint").alias("id"),
        quantize(F.col("embedding"), VECTOR_SCALE).alias("vector"),
    )
    queries = vectors.filter(F.col("id") % QUERY_STRIDE == 0)
    return (
        MTreeIndex.build(vectors)
        .search(queries, NUM_NEIGHBOURS)
        .withColumnRenamed("id", "vec_id")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scored = KatzModel.fit(read_corpus(spark, sf_dir), learn=~held_out).score()
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return cluster_documents(read_corpus(spark, sf_dir))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on prose from the same crawl."""
    pages = read_corpus(spark, sf_dir, "pages")
    return Extractor.fit(generate_synthetic_pages(pages)).extract(pages)
