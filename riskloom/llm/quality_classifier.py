"""Document quality scoring with hierarchical empirical Bayes.

A logistic classifier scores each document's text as a log likelihood ratio. This evidence updates
a prior: the rate of good documents at the document's path. The path rate is a beta posterior shrunk
towards the host rate, which is in turn shrunk towards the corpus rate, so a site with few documents
stays close to its parent. The shrinkage strength is estimated from the variance between sites.

Each document contributes its predicted probability to its site's rate, and each label adds one
more observation. Labels therefore also affect unlabelled documents from the same site.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.constants import sql_double
from riskloom.functions.numeric import clamp, logistic, weighted_sum
from riskloom.llm.frames import map_texts
from riskloom.llm.kernels.ragged import Ragged
from riskloom.llm.kernels.text_features import extract_text_features
from riskloom.llm.staging import staged
from riskloom.operators.lookups import join_lookup

MAX_EXAMPLES = 100_000

_PENALTY = 0.05
_MAX_NEWTON_STEPS = 100
# Prior strength bounds in pseudo-counts, for sites that differ completely and not at all.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e6
# Keep site rates away from 0 and 1 so that text evidence can still override the prior.
_MIN_RATE = 1e-4


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on surface features. ``base_rate`` is the positive rate in training."""

    intercept: float
    weights: tuple[float, ...]
    base_rate: float

    def margin(self) -> Column:
        """Return the log-odds that a document is good, given its ``features``."""
        if not self.weights:
            return F.lit(self.intercept)
        feature_exprs = [
            f"get(features, {index})" for index in range(len(self.weights))
        ]
        return self.intercept + weighted_sum(
            feature_exprs, map(sql_double, self.weights)
        )


def with_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return each input row as a ``document`` struct alongside its quality scores.

    ``docs`` has ``doc_id`` and ``text``. ``host`` and ``path`` define the site hierarchy, and
    ``parse_url_site`` derives them from a URL. ``labels`` has ``doc_id`` and a 0/1 ``quality``.
    The classifier is trained on at most ``max_examples`` labelled rows, sampled by hash, while site
    rates use all rows. Texts are read twice, and not shuffled if the site table can be broadcast.

    The added columns are ``evidence``, ``host_rate``, ``path_rate`` (excluding the row's own text),
    the posterior ``quality`` and ``kept``, which is true when ``quality >= threshold``.

    A text that is null or has no words gets quality 0 and is excluded from all estimates. A null
    host or path is treated as a regular site. Duplicate rows are counted each time, duplicate
    labels are averaged, and labels other than 0 and 1 or without an id are ignored. Text evidence
    is zero unless both classes are labelled; without labels every text has quality 0.5. Empty input
    produces empty output. Input columns are left unchanged.
    """
    site = F.struct(
        host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    docs_with_features = docs.select(
        F.struct("*").alias("document"),
        F.col("doc_id").cast("bigint"),
        F.to_json(F.array(site["host"])).alias("host"),
        F.to_json(site).alias("site"),
        map_texts(_extract_feature_lists, "array<float>", F.col("text")).alias(
            "features"
        ),
    )
    features = staged(docs_with_features.drop("document")).filter(
        "features IS NOT NULL"
    )
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    labelled = staged(
        features.join(
            valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("good")), "doc_id"
        )
    )
    classifier = _fit_classifier(labelled, max_examples)
    probability = logistic(classifier.margin())
    observations = features.select(
        "host", "site", probability.alias("good")
    ).unionByName(labelled.select("host", "site", "good"))

    leave_one_out_rate = (F.col("successes") - probability) / (F.col("trials") - 1)
    path_rate = clamp(leave_one_out_rate, _MIN_RATE, 1 - _MIN_RATE)
    evidence = classifier.margin() - _logit(classifier.base_rate)
    has_words = F.col("features").isNotNull()
    # Round so that floating-point summation order can't flip a document at the threshold.
    quality = F.round(logistic(evidence + F.log(path_rate / (1 - path_rate))), 9)
    return (
        join_lookup(
            docs_with_features,
            _compute_site_posteriors(observations),
            "site",
            ["doc_id"],
        )
        .select(
            "document",
            F.when(has_words, evidence).alias("evidence"),
            "host_rate",
            F.when(has_words, path_rate).alias("path_rate"),
            F.when(has_words, quality).otherwise(0.0).alias("quality"),
        )
        .withColumn("kept", F.col("quality") >= threshold)
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, **options
) -> DataFrame:
    """Return the input rows that ``with_quality`` marks as ``kept``, unchanged."""
    return (
        with_quality(docs, labels, host, path, **options)
        .filter("kept")
        .select("document.*")
    )


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and top-level directory, or nulls if it can't be parsed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features, has_words = extract_text_features(texts)
    offsets = pa.array(np.arange(len(texts) + 1) * features.shape[1], pa.int32())
    values = features.astype(np.float32).ravel()
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~has_words))


def _fit_classifier(labelled: DataFrame, max_examples: int) -> TextClassifier:
    sample_key = F.pmod(F.xxhash64("doc_id", "features"), F.lit(1 << 53)) / (1 << 53)
    # Pre-filter to about twice the sample size across all tasks, however many rows are labelled.
    candidates = labelled.filter(sample_key * labelled.count() < 2 * max_examples)
    sample = (
        candidates.orderBy(sample_key)
        .limit(max_examples)
        .select("features", "good")
        .toArrow()
    )
    labels = sample["good"].to_numpy()
    base_rate = float(labels.sum() + 0.5) / (len(labels) + 1)
    if not 0 < labels.sum() < len(labels):
        return TextClassifier(_logit(base_rate), (), base_rate)

    features = Ragged.from_arrow(sample["features"]).values.reshape(len(labels), -1)
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    penalty = np.r_[0.0, np.full(features.shape[1], _PENALTY)]
    weights = np.zeros(len(penalty))
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = np.exp(-np.logaddexp(0.0, -design_matrix @ weights))
        gradient = (predicted - labels) @ design_matrix + penalty * weights
        hessian = (
            design_matrix.T * predicted * (1 - predicted)
        ) @ design_matrix + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return TextClassifier(float(weights[0]), tuple(weights[1:].tolist()), base_rate)


def _compute_site_posteriors(observations: DataFrame) -> DataFrame:
    """Return each ``site`` with its ``host_rate`` and posterior ``successes`` and ``trials``."""
    good = F.col("good")
    path_stats = staged(
        observations.groupBy("host", "site").agg(
            F.count("*").cast("double").alias("n"),
            F.sum(good).alias("good"),
            F.sum(good * good).alias("squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(*_sum_statistics())
    overall_rate, host_prior = _estimate_prior(host_stats, [])
    _, path_prior = _estimate_prior(path_stats, ["host"])
    host_rate = (good + host_prior * overall_rate) / (F.col("n") + host_prior)
    return path_stats.join(
        host_stats.select("host", host_rate.alias("host_rate")), "host"
    ).select(
        "site",
        "host_rate",
        (good + path_prior * F.col("host_rate")).alias("successes"),
        (F.col("n") + path_prior).alias("trials"),
    )


def _estimate_prior(
    group_stats: DataFrame, parent_keys: list[str]
) -> tuple[float, float]:
    """Estimate the overall rate and the strength of the beta prior centred on each group's parent.

    Uses the method of moments: an ANOVA subtracts the variation explained by within-group sampling
    noise from the variation between groups with the same parent.
    """
    parent_stats = group_stats.groupBy(*parent_keys).agg(
        *_sum_statistics(),
        F.expr("count(*) AS groups"),
        F.expr("sum(good * good / n) AS explained"),
        F.expr("sum(n * n) AS pairs"),
    )
    rate, ms_within, ss_between, dof_between, effective_n = parent_stats.selectExpr(
        "sum(good) / sum(n)",
        "try_divide(sum(squares - explained), sum(n - groups))",
        "sum(explained - good * good / n)",
        "sum(groups - 1)",
        "sum(n - pairs / n)",
    ).first()
    if ms_within is None or not dof_between or ss_between <= dof_between * ms_within:
        return rate or 0.0, _STRONGEST_PRIOR
    variance = (ss_between - dof_between * ms_within) / effective_n
    return rate, min(
        max(rate * (1 - rate) / variance - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _sum_statistics() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n", "good", "squares")]


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
