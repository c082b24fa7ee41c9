"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All
stages except the last preserve the input schema. See the underlying operators for how null, empty,
long and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import tables
from riskloom.llm.mixing import mix_sources
from riskloom.llm.near_duplicates import deduplicate_documents
from riskloom.llm.packing import explode_pieces, pack_sequences
from riskloom.llm.quality_classifier import filter_by_quality
from riskloom.llm.quality_rules import filter_by_quality_rules
from riskloom.llm.staging import staged


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a quality classifier trained on ``labels`` scores above 0.5."""
    return filter_by_quality(
        docs, tables.read(spark, sf_dir, "labels"), *tables.document_site()
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return filter_by_quality_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return deduplicate_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return mix_sources(docs, tables.SOURCE_WEIGHTS).resample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning a row per piece with its position and token IDs."""
    return explode_pieces(pack_sequences(docs, tables.load_packing_tokenizer(spark)))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
