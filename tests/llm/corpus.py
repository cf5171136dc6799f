"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from twinshelf.llm.statements import load_sql

SYLLABLES = "ka lo mi ren sta vo thi pel ün ço".split()
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"row row_id hash word rank ids score kept spans rest length offset node tree text_sha256 label".split(),
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  spaces,   three and    four ",
    " " * 47 + "indented" + " " * 15,
    "It's <|endoftext|> we'll<|startoftext|>see <s> <unk> <0x41>",
    "ΟΔΟΣ İstanbul ẞ É é ́x ﬁ ▁marked▁ ▁",
    "no break em line\x85next\x1cfile\x00nul�",
    "日本語のテキスト 🙂👩‍👩‍👧 \U0001faf6",
    "a" * 5000,
    "line\nline\r\n\nline\n \n \nLine\n",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate text by sampling words from a Zipf distribution."""
    return " ".join(random.Random(seed).choices(WORDS, WEIGHTS, k=num_words))


def generate_foreign_text(prefix: str, seed: int, num_words: int) -> str:
    """Generate text that simulates another language by prepending `prefix` to every word."""
    return " ".join(prefix + word for word in generate_text(seed, num_words).split())


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words with new words unique to the seed and position."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}at{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, and duplicate, null and boundary ids."""
    duplicate_row = (50, generate_text(1, 120))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (40, generate_text(0, 30_000)),
        duplicate_row,
        duplicate_row,
        (51, generate_text(2, 90)),
        (51, generate_text(3, 90)),
        (None, generate_text(4, 80)),
        (None, generate_text(5, 80)),
        (None, None),
        (-(2**63), generate_text(6, 70)),
        (2**63 - 1, generate_text(6, 70).upper()),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, adding null source and n_chars and the conflicting columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    table = table.append_column("source", pa.nulls(len(table), pa.string()))
    table = table.append_column("n_chars", pa.nulls(len(table), pa.int64()))
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat(name, len(table)))
    return spark.createDataFrame(table).repartition(partitions)


def check_and_collect_texts(filtered_df: DataFrame, input_df: DataFrame) -> list[tuple]:
    """Assert that a filter preserved the schema and conflicting columns, then return its (doc_id, text) rows."""
    assert filtered_df.dtypes == input_df.dtypes
    rows = filtered_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [(row.doc_id, row.text) for row in rows]


def read_document_rows(data_dir: str) -> list[tuple[int, str]]:
    """Read (doc_id, text) rows from the documents table in `data_dir`."""
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return list(zip(columns["doc_id"], columns["text"]))


def run_reference_query(data_dir: str, query_name: str) -> list[tuple]:
    """Run the named reference SQL query in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(load_sql(query_name)).fetchall()
