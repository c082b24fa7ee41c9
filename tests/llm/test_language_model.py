import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.language_model import NgramConfig, load_model, score, train_and_score
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document,
    create_df,
    sorted_rows,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sample_dir, read_sample_table

END = " "


class ReferenceModel:
    """Dictionary-based n-gram model that applies the same smoothing one token at a time."""

    def __init__(self, texts, settings=NgramConfig()):
        self.settings = settings
        ngrams = [ngram for text in texts for ngram in self.ngrams(text)]
        self.counts = Counter(
            ngram[i:] for ngram in ngrams for i in range(settings.order)
        )
        self.tokens = len(ngrams)
        self.vocabulary = {ngram[-1] for ngram in ngrams}

    def ngrams(self, text):
        tokens = [*[END] * (self.settings.order - 1), *split_lowercase_words(text), END]
        return list(zip(*(tokens[i:] for i in range(self.settings.order))))

    def alone(self, word):
        return (self.counts[word,] + 0.1) / (
            self.tokens + 0.1 * (len(self.vocabulary) + 1)
        )

    def prior(self, context):
        expected = self.tokens * math.prod(
            self.counts[word,] / self.tokens for word in context
        )
        return self.settings.strength * (1 + expected) ** self.settings.growth

    def probability(self, ngram):
        contexts = [ngram[-size:-1] for size in range(2, len(ngram) + 1)]
        probability = self.alone(ngram[-1])
        for group in (contexts[:1], contexts[1:] if ngram[-2] != END else []):
            probability += sum(
                self.counts[*ctx, ngram[-1]] / self.prior(ctx) for ctx in group
            )
            probability /= 1 + sum(self.counts[ctx] / self.prior(ctx) for ctx in group)
        return probability

    def assert_scores(self, row, text):
        ngrams = self.ngrams(text)
        assert row.n_tokens == len(ngrams)
        assert row.n_known == sum(ngram[-1] in self.vocabulary for ngram in ngrams)
        assert row.base_score == pytest.approx(
            sum(math.log10(self.alone(n[-1])) for n in ngrams)
        )
        exact_score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        # The quantised values span less than 8, and the per-token error is at most half a bin plus
        # one rounding unit from the summation.
        per_token_tolerance = 4 / 2**self.settings.code_bits + 1e-6
        assert row.score == pytest.approx(
            exact_score, abs=per_token_tolerance * len(ngrams)
        )
        return exact_score


@pytest.mark.parametrize("order", [2, 3, 4])
def test_conditional_probabilities_sum_to_one(order):
    model = ReferenceModel(
        [generate_text(40, n) for n in range(9)] + [""], NgramConfig(order)
    )
    for *context, _ in model.ngrams(generate_text(12, 0) + " unseen an"):
        total = sum(
            model.probability((*context, word))
            for word in (*model.vocabulary, "unseen")
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_model_across_blocks_and_shards(spark, tmp_path, order):
    skewed_rows = [
        document(n, " ".join(f"w{n * k} of the" for k in range(40)))
        for n in range(20, 29)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *skewed_rows,
        *[document(200 + n, generate_text(80, n % 15)) for n in range(40)],
    ]
    settings = NgramConfig(order, code_bits=18, block_bytes=1000, shard_tokens=5000)
    docs = with_conflicting_columns(create_df(spark, rows))
    model_dir = str(tmp_path / "model")
    model, scores = train_and_score(docs, F.col("doc_id") % 4 != 1, model_dir, settings)
    reference = ReferenceModel(
        [r[1] for r in rows if r[0] is not None and r[0] % 4 != 1], settings
    )
    assert model.tokens == reference.tokens and model.shards > 10

    actual = sorted(scores.collect(), key=lambda row: (str(row.doc_id), row.n_tokens))
    input_rows = sorted(
        rows, key=lambda row: (str(row[0]), len(split_lowercase_words(row[1])))
    )
    for row, (doc_id, text, *_) in zip(actual, input_rows, strict=True):
        assert row.doc_id == doc_id
        reference.assert_scores(row, text)

    rescored = score(docs.repartition(2), load_model(spark, model_dir)).select(
        "doc_id", "score"
    )
    assert sorted_rows(rescored.collect()) == sorted_rows(
        (row.doc_id, row.score) for row in actual
    )


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    docs = read_sample_table("documents").select(["doc_id", "text"]).to_pydict()
    texts = dict(zip(*docs.values()))
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out]
    )
    rows = queries.language_model_scores(spark, sample_dir("sf0.001")).collect()
    assert len(rows) == len(texts) and {row.train_tokens for row in rows} == {
        reference.tokens
    }
    assert {row.doc_id for row in rows if row.held_out} == held_out
    expected_total = sum(
        reference.assert_scores(row, texts[row.doc_id]) for row in rows
    )
    assert sum(row.score for row in rows) == pytest.approx(expected_total, rel=1e-4)
    gains = sorted(row.score - row.base_score for row in rows if row.held_out)
    assert sum(gains) > 0 and gains[len(gains) // 2] > 0


@pytest.mark.parametrize(
    "rows", [[], [document(1, "never seen")]], ids=["no rows", "no training"]
)
def test_scores_are_zero_without_training_data(spark, rows):
    _, scores = train_and_score(create_df(spark, rows), F.lit(False))
    assert sorted_rows(scores.collect()) == [(1, False, 3, 0, 0.0, 0.0)][: len(rows)]
