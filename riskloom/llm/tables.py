"""Corpus table access and settings shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tokenization import DocumentTokenizer, tokenizer_path
from riskloom.sources.tables import table_path

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def document_site() -> tuple[Column, Column]:
    """Return the source and language columns to use as host and path, as documents have no URL."""
    return F.col("source"), F.col("lang")


def load_packing_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    """Load the tokenizer with the vocabulary and end token id used for training sequences."""
    path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return DocumentTokenizer.from_file(spark, path, end_id=1)
