"""Convert raw documents into packed training sequences in five stages.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage.
All stages except the last preserve the columns of `docs`, including any extra columns. Empty
input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.decontamination import drop_contaminated
from pricetide.llm.jaccard_join import drop_near_duplicates
from pricetide.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from pricetide.llm.packing import SequenceLimits, assemble_sequences
from pricetide.llm.queries import (
    SCORE_THRESHOLD,
    pack_documents,
    quality_model,
    read_documents,
    read_table,
)
from pricetide.scratch import settle
from pricetide.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out rows rejected by the quality classifier, including null and empty texts.

    The classifier is trained on the documents and labels in `data_dir`. Scores depend only on
    the text, so duplicate rows and null ids do not affect them.
    """
    return docs.filter(quality_model(spark, data_dir).score("text") >= SCORE_THRESHOLD)


def remove_shared_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that appear in many documents and recompute `n_chars`.

    Documents reduced to whitespace by the removal are dropped. Rows with a null id or text keep
    their original text, and duplicate rows are preserved.
    """
    is_emptied = (F.col("n_dropped") > 0) & ~F.col("row.text").rlike(r"\S")
    cleaned_df = (
        apply_bitmaps(docs, build_keep_bitmaps(docs))
        .filter(~is_emptied)
        .select("row.*")
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the smallest id in each group of near duplicates.

    Rows with a null id or no words never match as near duplicates and are retained.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage, regardless of id."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows and return the chunks with their ids. Null text yields only an end token."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `STAGES` on the documents, writing each result to the shared directory as Parquet.

    Once a stage's output is written, its intermediate tables and the previous output are freed.
    """
    docs = read_documents(spark, data_dir)
    checkpoint_df = None
    for _, stage in STAGES:
        docs = checkpoint_df = settle(
            partial(stage, spark, docs, data_dir), replacing=checkpoint_df
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the packed sequences.

    Each sequence is padded to the token limit unless its length is a power of two.
    """
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args(argv)
    chunks_df = run_pipeline(build_session(), options.data)
    sequences_df = assemble_sequences(
        chunks_df, SequenceLimits().tokens, pad_powers_of_two=False
    )
    sequences_df.write.parquet(options.output)


if __name__ == "__main__":
    main()
