"""Corpus jobs that run each operator with standard settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.html_extraction import extract_articles
from riskloom.llm.language_model import train_and_score
from riskloom.llm.mixing import mix_sources
from riskloom.llm.near_duplicates import find_near_duplicate_groups
from riskloom.llm.nearest_neighbours import build_index, search_index
from riskloom.llm.packing import explode_pieces, pack_sequences
from riskloom.llm.quality_classifier import with_quality
from riskloom.llm.quality_rules import evaluate_quality_rules
from riskloom.llm.tables import (
    SOURCE_WEIGHTS,
    document_site,
    load_packing_tokenizer,
    read,
)
from riskloom.llm.token_store import write_token_store
from riskloom.llm.tokenization import DocumentTokenizer, tokenizer_path

# One in N documents is held out from language model training, and one in N vectors is a query.
_HOLDOUT_MODULUS = 10
_QUERY_MODULUS = 20


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on 90% of the documents and use it to score all of them."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % _HOLDOUT_MODULUS == 0
    model, scores = train_and_score(
        read(spark, data_dir, "documents"), ~is_held_out, output_dir
    )
    return scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and compression metrics, and any rejection reason."""
    docs = read(spark, data_dir, "documents")
    rule_result = evaluate_quality_rules(F.col("text")).alias("verdict")
    return docs.select("doc_id", rule_result).select("doc_id", "verdict.*")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, output_dir: str | None = None
) -> DataFrame:
    """Index all embeddings and find the top ``k`` by inner product for every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % _QUERY_MODULUS == 0)
    return search_index(build_index(vectors, output_dir), queries, k, skip_own_id=True)


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good from its text, source and language."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    scored = with_quality(docs, labels, *document_site())
    return scored.select(
        "document.doc_id", "evidence", "host_rate", "path_rate", "quality", "kept"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read back their offsets and checksums."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    tokenizer = DocumentTokenizer.from_file(spark, path, end_id=2)
    store = write_token_store(read(spark, data_dir, "documents"), tokenizer, output_dir)
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report how many words each document contributes."""
    usage = mix_sources(read(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    docs = read(spark, data_dir, "documents")
    return explode_pieces(
        pack_sequences(docs, load_packing_tokenizer(spark, tokenizer_dir))
    ).drop("ids")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page."""
    return extract_articles(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents")).drop("first")
