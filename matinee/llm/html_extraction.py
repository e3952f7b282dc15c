"""Extract the main text of web pages by labelling blocks with a conditional random field (CRF)."""

import math
from dataclasses import asdict, dataclass
from difflib import SequenceMatcher
from itertools import compress
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.batches import compute_text_fields, map_batches
from matinee.llm.crf import ChainModel
from matinee.llm.html_blocks import parse_page
from matinee.llm.html_features import build_chain
from matinee.llm.html_layouts import generate_page
from matinee.llm.stages import store
from matinee.operators.partitioning import get_core_count
from matinee.sources.files import read_json, write_json

MAX_TRAINING_PAGES = 1200
BLOCK_SEPARATOR = "\n\n"

_CHAINS_SCHEMA = "digest bigint, features array<array<string>>, links array<boolean>, kept array<boolean>"


@dataclass(frozen=True)
class Extractor:
    """A trained model that labels text blocks as main content or boilerplate."""

    model: ChainModel

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
    ) -> Self:
        """Train on at most `max_pages` rows of `html` and the expected `text`."""
        sample = _sample_pages(labelled_pages.select("html", "text"), max_pages)
        chains = (
            map_batches(sample, _build_labelled_chains, _CHAINS_SCHEMA, "html")
            .toArrow()
            .sort_by("digest")
        )
        return cls(
            ChainModel.fit(*(column.to_pylist() for column in chains.columns[1:]))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file. Fails if the file already exists."""
        write_json(spark, path, asdict(self.model))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an extractor written by `save`."""
        return cls(ChainModel(**read_json(spark, path)))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return `page_id`, `url`, the main `text` and `n_chars` for each row, without a shuffle.

        Blocks are separated by a blank line. Null, empty and boilerplate-only pages yield empty
        text. Duplicate rows and null ids or URLs are passed through unchanged.
        """
        model = self.model

        def extract_batch(htmls: pa.Array) -> list[list[str]]:
            return [[extract_main_text(html, model) for html in htmls.to_pylist()]]

        text = compute_text_fields(F.col("html"), extract_batch, "text string")["text"]
        extracted = pages.select("page_id", "url", text.alias("text"))
        return extracted.withColumn("n_chars", F.char_length("text").cast("bigint"))


def extract_main_text(html: str, model: ChainModel) -> str:
    """Join the blocks of a page that the model labels as main content."""
    chain = build_chain(html)
    labels = model.decode(chain.features, chain.continues)
    return BLOCK_SEPARATOR.join(compress(chain.texts, labels))


def generate_synthetic_pages(
    pages: DataFrame, count: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Generate about `count` rows of `html` and `text` from the prose of an unlabelled crawl."""
    sample = _sample_pages(pages.select("html"), count)
    layouts_per_page = math.ceil(count / max(sample.count(), 1))

    def generate_batch(batch: pa.RecordBatch) -> list[list[str]]:
        generated = [
            generate_page(paragraphs, row["digest"] + layout_index)
            for row in batch.to_pylist()
            if (
                paragraphs := [
                    b.text for b in parse_page(row["html"])[1] if b.link_share < 0.5
                ]
            )
            for layout_index in range(layouts_per_page)
        ]
        return [[html for html, _ in generated], [text for _, text in generated]]

    return map_batches(sample, generate_batch, "html string, text string", "html")


def _sample_pages(pages: DataFrame, count: int) -> DataFrame:
    """Deterministically sample at most `count` pages, deduplicated on an added `digest` column."""
    hashed = pages.filter(F.col("html") != "").withColumn("digest", F.xxhash64("html"))
    sampled_digests = hashed.select("digest").distinct().orderBy("digest").limit(count)
    sample = hashed.join(F.broadcast(sampled_digests), "digest").dropDuplicates(
        ["digest"]
    )
    return store(sample, "page-sample").repartition(get_core_count(pages))


def _build_labelled_chains(batch: pa.RecordBatch) -> list:
    chains = [build_chain(html) for html in batch["html"].to_pylist()]
    labels = []
    for chain, text in zip(chains, batch["text"].to_pylist(), strict=True):
        expected_blocks = (text or "").split(BLOCK_SEPARATOR)
        labels.append([False] * len(chain.texts))
        alignment = SequenceMatcher(None, chain.texts, expected_blocks, autojunk=False)
        for start, _, size in alignment.get_matching_blocks():
            labels[-1][start : start + size] = [True] * size
    features = [chain.features for chain in chains]
    links = [chain.continues for chain in chains]
    return [batch["digest"], features, links, labels]
