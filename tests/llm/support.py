"""Small synthetic corpora and helpers for the tests."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row identity document features site host quality kept score size start length block draw group"
    " node digest first weight target copies tie_break is_training _salt _slice"
).split()

_SYLLABLES = (
    "an be co da el fi go hu in ja ko lu me no or pa qui re so tu ve wa".split()
)
_VOCABULARY = [
    a + b + c for c in ("", "n", "ter") for a in _SYLLABLES for b in ("", *_SYLLABLES)
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]


def generate_text(num_words, seed):
    """Generate sentences of synthetic words following a Zipf distribution."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, _FREQUENCIES, k=num_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words_of((text or "").encode().lower().decode())


def document(doc_id, text, source="web", lang="en"):
    return doc_id, text, lang, source, None if text is None else len(text)


# Nulls in every column, empty, blank and very long texts, special characters, ties and duplicates.
EDGE_CASE_DOCUMENTS = [
    document(7, None),
    document(3, ""),
    document(-4, " \t\r\n\v\f"),
    document(None, None, None, None),
    document(None, generate_text(40, 1), lang=None),
    document(2**62, generate_text(60_000, 2), source=None),
    *[document(5, generate_text(30, 3))] * 3,
    document(5, generate_text(35, 4), source=""),
    document(8, generate_text(30, 3), source="Web"),
    document(
        9,
        "Éa ÉA éa\N{NO-BREAK SPACE}b \0 \0\0 🎮\x1c\x85 <|endoftext|> # *\n\nx\nx\n x",
    ),
    document(10, "one"),
]


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame with at most three partitions."""
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "a.b")}
    )


def sorted_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def run_sql_on_documents(sql, docs):
    """Run a DuckDB query against a DataFrame of documents and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return pa.table(connection.sql(sql))
