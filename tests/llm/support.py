"""Small synthetic corpora for the tests."""

import os
import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from matinee.llm.batches import arrow_schema
from matinee.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "digest",
    "others",
    "score",
    "start",
    "task",
    "token_ids",
    "verdict",
    "_0",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "  two  words \n",
    "It's 2024,  isn't it?\r\n\r\n\tYes…  they'll   say so. ",
    "no break    space   wide　\n x\u0085 y\x1c z \x1f",
    "ÉTÉ İstanbul straße ΟΔΟΣ é 日本語のテキスト 🙂🙂 \x00 nul",
    "line\nline\n \n \nline \nline",
    "a" * 3000,
    "ab " * 400,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=2000):
    """Generate text with Zipf-like word frequencies and occasional full stops."""
    rng = Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(f"w{rank}" + "." * (rng.random() < 0.1) for rank in ranks)


def make_edge_case_rows(first_id=1000):
    """Return rows covering each edge-case text, an exact duplicate, an ID collision and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate_row = (first_id + 100, generate_text("repeated", 70))
    same_id_rows = [
        (first_id + 101, generate_text(seed, 60)) for seed in ("left", "right")
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text("repeated", 70)),
    ]


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (ID, text) rows, adding `CONFLICTING_COLUMNS`."""
    schema = "doc_id bigint, text string, " + ", ".join(
        f"{name} string" for name in CONFLICTING_COLUMNS
    )
    return create_small_dataframe(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).repartition(3)


def write_table(folder, name, rows, schema_ddl):
    schema = arrow_schema(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")
    return str(folder)


def write_documents(folder, rows, labels=()):
    write_table(folder, "labels", labels, LABELS_SCHEMA)
    documents = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows]
    return write_table(folder, "documents", documents, DOCUMENTS_SCHEMA)


def get_test_data_dir(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_test_rows(table_name, *columns, folder="sf0.01"):
    table = pq.read_table(
        f"{get_test_data_dir(folder)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
