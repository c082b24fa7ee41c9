"""Naive reference implementations of the numerical algorithms, used to verify the jobs."""

import math
from itertools import combinations

import numpy as np

from riskloom.operators.features import STATISTICS


def pairwise_auc(labels, probabilities):
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    pairwise_diffs = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def log_loss(labels, probabilities):
    labels = np.asarray(labels)
    p = np.clip(probabilities, 1e-15, 1 - 1e-15)
    return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))


def sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_reference_logistic(inputs, labels, C=1.0):
    """Fit logistic regression with damped IRLS and return a function predicting probabilities."""
    inputs = np.asarray(inputs, float)
    labels = np.asarray(labels, float)
    mean = inputs.mean(axis=0)
    scale = inputs.std(axis=0) + 1e-3

    def build_design_matrix(rows):
        return np.c_[np.ones(len(rows)), (np.asarray(rows, float) - mean) / scale]

    x = build_design_matrix(inputs)
    penalty = np.r_[0, 1 / (C * scale**2)]
    beta = np.zeros(x.shape[1])
    for _ in range(200):
        p = sigmoid(x @ beta)
        gradient = x.T @ (p - labels) + penalty * beta
        beta -= (
            0.5 * np.linalg.pinv((x.T * p * (1 - p)) @ x + np.diag(penalty)) @ gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return lambda rows: sigmoid(build_design_matrix(rows) @ beta)


def one_hot_inputs(features_pdf, vocabulary_pdf):
    """Build a matrix of statistics and one-hot columns from a pandas DataFrame of features."""
    indicators = [
        features_pdf[column] == value
        for column in ("modal_category", "modal_channel")
        for value in sorted(set(vocabulary_pdf[column]))
    ]
    return np.column_stack([features_pdf[list(STATISTICS)], *indicators]).astype(float)


def nearest_centres(points, centres):
    squared_distances = ((points[:, None, :] - np.asarray(centres)) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def run_lloyd_kmeans(points, centres):
    """Run Lloyd's algorithm until no point changes cluster; return centres and assignments."""
    centres = np.array(centres, float)
    assignment = None
    while True:
        previous = assignment
        assignment = nearest_centres(points, centres)[0]
        for cluster in set(assignment):
            centres[cluster] = points[assignment == cluster].mean(axis=0)
        if previous is not None and (previous == assignment).all():
            return centres, assignment


def min_kmeans_cost(points, k, num_restarts=150):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centres = [rng.choice(points)]
        while len(centres) < k:
            weights = nearest_centres(points, centres)[1] ** rng.choice([1, 3])
            centres.append(rng.choice(points, p=weights / weights.sum()))
        costs.append(
            nearest_centres(points, run_lloyd_kmeans(points, centres)[0])[1].sum()
        )
    return min(costs)


def predict_tree(nodes, values):
    node = nodes[0]
    while node["leaf_value"] is None:
        child_key = (
            "left_node"
            if values[node["feature"]] <= node["threshold"]
            else "right_node"
        )
        node = nodes[node[child_key]]
    return node["leaf_value"]


def brute_force_shapley(model, trees, values):
    """Compute exact Shapley values by enumerating every subset of each tree's features."""
    baseline = dict(zip(model["feature_names"], model["baseline"]))
    if model["model_family"] == "logistic_regression":
        return {
            n: w * (values[n] - baseline[n]) for n, w in zip(baseline, model["weights"])
        }
    divisor = len(trees) if model["model_family"] == "random_forest" else 1
    shapley = dict.fromkeys(baseline, 0.0)
    for nodes in trees:
        split_features = sorted({node["feature"] for node in nodes} - {None})
        preds = {
            frozenset(subset): predict_tree(
                nodes, baseline | {name: values[name] for name in subset}
            )
            for size in range(len(split_features) + 1)
            for subset in combinations(split_features, size)
        }
        for subset in preds:
            for name in set(split_features) - subset:
                normalizer = len(split_features) * math.comb(
                    len(split_features) - 1, len(subset)
                )
                shapley[name] += (
                    (preds[subset | {name}] - preds[subset]) / normalizer / divisor
                )
    return shapley
