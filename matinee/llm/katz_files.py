"""Save and load Katz backoff models so they can be reused to score other corpora."""

import numpy as np
from pyspark.sql import SparkSession

from matinee.llm.good_turing import Discounts
from matinee.llm.katz import KatzModel
from matinee.llm.ngram_tables import ShardLayout, NgramTable
from matinee.llm.parcels import MessageRouter
from matinee.llm.token_blocks import TaskSizes, UnigramCounts, Vocabulary
from matinee.sources.files import read_json, require_paths_absent, write_json
from matinee.sources.tables import read_table, write_table


def save_model(model: KatzModel, path: str) -> None:
    """Write the vocabulary, n-gram tables and JSON metadata. Fails if `path` already exists."""
    spark = model.vocabulary.words.sparkSession
    unigrams = model.vocabulary.unigrams
    require_paths_absent(spark, path)
    write_table(model.vocabulary.words, f"{path}/words")
    orders = []
    for table in model.tables:
        layout = table.layout
        write_table(table.rows, f"{path}/{layout.order}-grams")
        arrays = (layout.keys, layout.parts, table.discounts.amounts, *table.wholes)
        scalars = (
            layout.order,
            layout.shards.count,
            layout.part_tokens,
            layout.rare_ids,
        )
        orders.append(
            {"numbers": scalars, "arrays": [array.tolist() for array in arrays]}
        )
    unigram_arrays = [unigrams.first_ids.tolist(), unigrams.counts.tolist()]
    write_json(
        spark, f"{path}/model.json", {"unigrams": unigram_arrays, "orders": orders}
    )


def load_model(
    spark: SparkSession, path: str, sizes: TaskSizes = TaskSizes()
) -> KatzModel:
    """Load a model written by `save_model`. The corpus is not saved, so `score` needs documents."""
    metadata = read_json(spark, f"{path}/model.json")
    unigrams = UnigramCounts(*map(np.array, metadata["unigrams"]))
    tables = []
    for order_metadata in metadata["orders"]:
        order, num_shards, part_tokens, rare_ids = order_metadata["numbers"]
        keys, parts, amounts, totals, weights = order_metadata["arrays"]
        keys, parts, totals = (
            np.array(values, np.int64) for values in (keys, parts, totals)
        )
        router = MessageRouter(num_shards, sizes.fan_out)
        layout = ShardLayout(
            order, unigrams, router, part_tokens, rare_ids, keys, parts
        )
        shards_df = read_table(spark, f"{path}/{order}-grams")
        context_stats = (totals, np.array(weights))
        tables.append(
            NgramTable(layout, Discounts(np.array(amounts)), shards_df, context_stats)
        )
    vocabulary = Vocabulary(read_table(spark, f"{path}/words"), unigrams)
    return KatzModel(vocabulary, tuple(tables), None, sizes)
