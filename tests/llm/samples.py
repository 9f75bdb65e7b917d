"""Synthetic test documents, including edge cases."""

import re
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row key size shard slot range node component component_id ids term label lot score kept"
    " measured graded found set text_key row_key perplexity language digest vector n_words record"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "oNE"),
    (6, "A repeated row, id and all."),
    (6, "A repeated row, id and all."),
    (7, "One id with two texts"),
    (7, "and this is the other text of that id"),
    (None, "A row without an id"),
    (None, None),
    (8, "Ünï cödé İ ΣΑΣ é   日本語 😀 \x00\x1c it's <|endoftext|> 12,5"),
    (9, generate_text(9, 60_000)),
    (10, "a" * 200_000),
    (-(2**63), "The smallest id\nline\nline\n\n \nline\r\n# a b c * a b c"),
]


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with extra columns that collide with the operators' internal names."""
    df = make_df(spark, schema, rows).coalesce(3)
    return df.withColumns(
        {name: lit("clash") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as ``rows_of`` (nulls first)."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def run_reference_sql(sql: str, corpus_dir: str) -> list[tuple]:
    """Run a reference query in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        return sort_rows(connection.sql(sql).fetchall())
