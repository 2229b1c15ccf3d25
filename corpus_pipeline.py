"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, redaction and tokenization.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. ``TABLES`` is the directory containing ``documents``,
``labels`` and ``benchmark``, and ``TOKENIZER_DIR`` points to the directory containing the tokenizer file.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns. Null text is treated
as an empty string, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.llm import bpe
from glyphmill.llm.decontamination import decontaminate
from glyphmill.llm.near_dedup import NearDuplicateConfig, drop_near_duplicates
from glyphmill.llm.quality import fit_quality_model, score_quality
from glyphmill.llm.queries import read_corpus_table, tokenizer_path, training_labels
from glyphmill.llm.secret_scan import redact_secrets
from glyphmill.session import build_session, repartition_if_small, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the documents and drop those predicted to be low quality."""
    docs = repartition_if_small(docs)
    model = fit_quality_model(docs, training_labels(spark, sf_dir))
    scored = score_quality(
        docs.select(F.struct("*").alias("doc"), "text"), model, threshold=0.3
    )
    return scored.filter("predicted = 1").select("doc.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% similarity of 5-word shingles and keep the smallest id in each cluster."""
    return drop_near_duplicates(
        docs, NearDuplicateConfig(shingle_words=5, threshold=0.8)
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontaminate(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        window=10,
        remove="documents",
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each document and recompute ``n_chars`` if the column is present."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ``ids`` and ``n_tokens``."""
    return bpe.encode(docs, tokenizer_path())


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", deduplicate_documents),
    ("decontamination", drop_contaminated_documents),
    ("secrets", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
