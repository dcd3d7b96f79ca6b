"""Small test corpora. All texts are synthetic, including the edge cases and malformed ones."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide import llm
from tests.support import create_df

# Names that the operators use for intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "row key keep chunk cell root slice words seed position label score token pieces digest count"
    " payload time host path rule prompt id vector shard block text_hash n_lines"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "\n\ntwo  lines \n",
    "ÉCOLE école İstanbul ΟΔΟΣ, ǅ J\u030c e\u0301.",
    "no\u00a0break\u2003em\u0085next\u2028line\u001cunit\ufeff",
    "日本語のテキスト 🙂👩‍💻 \U0001fae8\U00031350x \x00 nul",
    "It's 12,345.60 they'RE ''quoted'' we'll a.b, c.,",
    "a<|endoftext|>b  <|endoftext|><|endoftext|> <|startoftext|>, <|ENDOFTEXT|> !<|endoftext|>",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate reproducible text of `n_words` random alphabetic words."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeioulmnrs")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digit_to_letter)
        for _ in range(n_words)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("x")
        for name in (*COLLIDING_COLUMN_NAMES, "a.b")
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition `(doc_id, text)` DataFrame, plus columns to test name collisions."""
    return with_colliding_columns(
        create_df(spark, list(rows), "doc_id bigint, text string")
    )


def run_sql_statement(name: str, **tables: pa.Table) -> pa.Table:
    """Run the package's SQL statement `name` on `tables` in DuckDB and return the result."""
    connection = duckdb.connect()
    for table_name, table in tables.items():
        connection.register(table_name, table)
    statement = (Path(llm.__file__).parent / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return connection.sql(statement).to_arrow_table()
