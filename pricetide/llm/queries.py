"""Corpus operators with their production settings, exposed as functions of `(spark, data_dir)`.

`data_dir` contains the tables listed in `SCHEMAS`, each stored as `NAME.parquet`.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.alignment import align_tokens, with_link_support
from pricetide.llm.capture_index import build_capture_index
from pricetide.llm.decontamination import find_overlaps
from pricetide.llm.jaccard_join import JaccardJoin
from pricetide.llm.labelled import in_fold
from pricetide.llm.licenses import summarize_licenses
from pricetide.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from pricetide.llm.neighbours import find_nearest_neighbours
from pricetide.llm.packing import pack_examples
from pricetide.llm.quality import QualityModel, train_quality_model
from pricetide.llm.token_counts import count_tokens
from pricetide.llm.tokenizer_files import tokenizer_path
from pricetide.llm.toxicity import train_toxicity_model
from pricetide.llm.url_filter import apply_url_rules
from pricetide.llm.warc import write_warc
from pricetide.scratch import materialize, create_scratch_folder
from pricetide.sources import filesystem

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)
SCORE_THRESHOLD = 0.7
# (held-out fold, number of folds) for each classifier.
QUALITY_FOLD = (2, 4)
TOXICITY_FOLD = (1, 3)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_MIN_DOCS_PER_TASK = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `SCHEMAS`, including any extra columns in its files."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, partitioned so that text processing uses the session's cores.

    Each row group is read by a single task, so a corpus with far fewer row groups than cores is
    first rewritten into smaller files. Otherwise the source files are read directly.
    """
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * len(docs.inputFiles()) >= n_cores:
        return docs
    partition_counts = docs.groupBy(F.spark_partition_id()).count()
    n_nonempty, n_docs = partition_counts.agg(F.count("*"), F.sum("count")).first()
    n_partitions = min(n_cores, (n_docs or 0) // _MIN_DOCS_PER_TASK)
    return (
        materialize(docs.repartition(n_partitions))
        if n_partitions > 2 * n_nonempty
        else docs
    )


def training_labels(
    labels: DataFrame, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    """Return `doc_id, label` for the rows outside the held-out fold."""
    return labels.filter(~in_fold(*fold)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, excluding labels in the held-out fold."""
    labels = training_labels(
        read_table(spark, data_dir, "labels"), "quality", QUALITY_FOLD
    )
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 4,096-token sequences; return pieces with token ids and their checksum."""
    pieces = pack_examples(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    doc_cols = (
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*doc_cols, "sequence_id", "offset", "loss_tokens", "ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold's labels."""
    score = quality_model(spark, data_dir).score("text").alias("score")
    scored = read_documents(spark, data_dir).select("doc_id", score)
    return scored.select(*_prediction_columns(QUALITY_FOLD))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed `TOKEN_LIMIT`."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dropped line count and the SHA-256 of its deduplicated text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "row.doc_id", "n_lines", "n_dropped", digest
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark passage, with the matched item and position."""
    return find_overlaps(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_documents(spark, data_dir)).drop("loss_tokens", "ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by the group's smallest id."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a scratch folder and build a sorted capture index from them.

    The table has no capture times, so every record uses the placeholder date for an unknown time.
    """
    archive_dir = filesystem.join(create_scratch_folder(spark), "archives")
    pages = read_table(spark, data_dir, "pages")
    archives = write_warc(pages, archive_dir, captured_at=F.lit(None).cast("timestamp"))
    return build_capture_index(archives).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for every 20th id."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return find_nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, training without the held-out labels."""
    docs = read_documents(spark, data_dir)
    labels = training_labels(
        read_table(spark, data_dir, "labels"), "toxic", TOXICITY_FOLD
    )
    scored = docs.select(
        "doc_id", train_toxicity_model(docs, labels).judge("text").alias("it")
    )
    return scored.select("doc_id", "it.*").select(
        *_prediction_columns(TOXICITY_FOLD), "evidence"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output for each document and report how frequent its links are."""
    paths = map(tokenizer_path, ALIGNED_TOKENIZERS)
    docs = read_documents(spark, data_dir)
    aligned = align_tokens(
        docs, *paths, links="end", details=("groups", "a_ids", "b_ids")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    with_support = with_link_support(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return with_support.select("doc_id", *count_cols, "groups_sha256")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with mention positions for common ones."""
    return summarize_licenses(read_documents(spark, data_dir))


def _prediction_columns(fold: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return [
        "doc_id",
        in_fold(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
