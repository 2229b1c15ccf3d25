"""Predefined corpus queries. Each takes a Spark session and a data directory, and reports on every row.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding). Large values, such as texts and token lists, are returned as SHA-256 digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.errors import SettingsError
from glyphmill.llm import bpe
from glyphmill.llm.decontamination import find_contamination
from glyphmill.llm.licenses import scan_licenses
from glyphmill.llm.near_dedup import NearDuplicateConfig, cluster_near_duplicates
from glyphmill.llm.quality import fit_quality_model, score_quality
from glyphmill.llm.substring_dedup import remove_repeated_words
from glyphmill.llm.suffix_dedup import remove_repeated_bytes
from glyphmill.llm.topk import build_index, top_inner_products
from glyphmill.session import repartition_if_small
from glyphmill.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence mentions, their positions, and its similarity to a known licence notice."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    decoded = bpe.round_trip(
        _read_documents(spark, data_dir), tokenizer_path(tokenizer_dir)
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        _sha256_column("packed_ids").alias("ids_sha256"),
        _sha256_column("decoded"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of any 200-byte substring that appears more than once in the corpus."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), min_bytes=200, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _size_column("spans", "n_spans"),
        _sha256_column("kept"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the labels of the 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, training_labels(spark, data_dir)), threshold=0.3
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any 50-word sequence that also appears in an earlier document."""
    return remove_repeated_words(_read_documents(spark, data_dir), min_words=50).select(
        "doc_id", "n_words", "n_removed", _sha256_column("kept")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share at least 85% of their 3-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir),
        NearDuplicateConfig(shingle_words=3, threshold=0.85),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, return the top 20 other vectors by quantised inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        build_index(vectors, scale=64), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, using 10-word windows, and the matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = find_contamination(
        _read_documents(spark, data_dir), benchmark, window=10
    )
    return contamination.withColumn("items", F.array_join("item_ids", ",")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_column("item_ids", "n_items"),
        _sha256_column("items"),
        "contaminated",
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate that is true when ``doc_id`` is in the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingsError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _sha256_column(name: str) -> Column:
    return F.sha2(name, 256).alias(f"{name}_sha256")


def _size_column(values: Column | str, name: str) -> Column:
    return F.size(values).cast("long").alias(name)
