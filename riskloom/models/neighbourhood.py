"""Generate perturbed samples for a batch of rows and fit linear surrogates to their predictions.

Like ``trees``, this module is pickled by value and shipped with the tasks.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from riskloom.models.trees import Tree

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLES_PER_INPUT = 10
# Samples are weighted by exp(-(fraction of features replaced) / KERNEL_WIDTH ** 2).
KERNEL_WIDTH = 0.75

_MAX_BATCH_CELLS = 500_000


class Neighbourhood(NamedTuple):
    """A perturbation design: a feature mask (``kept``) and a weight (``closeness``) per sample.

    Features that are not kept take their baseline value. All rows share this design, so its
    regression is solved once and applied as a matrix product.
    """

    baseline: np.ndarray
    kept: np.ndarray
    closeness: np.ndarray
    solver: np.ndarray

    @classmethod
    def around(cls, baseline: np.ndarray, seed: int) -> Neighbourhood:
        """Generate a design whose first sample is the unperturbed row.

        Single-feature perturbations follow, which guarantees full rank. Each random mask is paired
        with its complement (antithetic sampling) to reduce variance.
        """
        num_features = len(baseline)
        random_masks = (
            np.random.default_rng(seed).random(
                (SAMPLES_PER_INPUT * num_features // 2, num_features)
            )
            < 0.5
        )
        masks = np.vstack(
            [
                np.ones(num_features, dtype=bool),
                ~np.eye(num_features, dtype=bool),
                random_masks,
                ~random_masks,
            ]
        )
        sample_weights = np.exp(-(1 - masks.mean(axis=1)) / KERNEL_WIDTH**2)
        sample_weights /= sample_weights.sum()
        design = np.c_[np.ones(len(masks)), masks]
        solver = np.linalg.solve(
            (design.T * sample_weights) @ design, design.T * sample_weights
        )
        return cls(baseline, masks, sample_weights, solver)

    def linear_sums(self, inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of weights and perturbed inputs, per row and sample."""
        return (
            (inputs - self.baseline) * weights
        ) @ self.kept.T + self.baseline @ weights

    def leaf_sums(self, inputs: np.ndarray, trees: tuple[Tree, ...]) -> np.ndarray:
        """Return the sum of leaf values, per row and sample.

        Rows with the same outcome at every split of a tree also get identical predictions for
        their samples, so each tree is evaluated on only one row per distinct split pattern.
        """
        sums = np.zeros((len(inputs), len(self.kept)))
        chunk_size = max(_MAX_BATCH_CELLS // self.kept.size, 1)
        for tree in trees:
            split_bits = np.packbits(
                (inputs[:, tree.feature] > tree.threshold) | tree.is_leaf, axis=1
            )
            split_patterns = (
                np.ascontiguousarray(split_bits).view(f"S{split_bits.shape[1]}").ravel()
            )
            _, unique_indices, inverse = np.unique(
                split_patterns, return_index=True, return_inverse=True
            )
            chunks = np.split(
                inputs[unique_indices],
                range(chunk_size, len(unique_indices), chunk_size),
            )
            leaf_values = np.concatenate(
                [tree.predict(self._copies(chunk)) for chunk in chunks]
            )
            sums += leaf_values.reshape(-1, len(self.kept))[inverse]
        return sums

    def fit(
        self, inputs: np.ndarray, predictions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit a weighted linear regression to each row's sample predictions.

        Returns the coefficients (intercept first) and the weighted R-squared for each row.
        """
        # Perturbing a feature that already equals the baseline has no effect, so its coefficient
        # is noise. Zero it and move its mean contribution into the intercept.
        coefficients = predictions @ self.solver.T
        noise = np.where(inputs == self.baseline, coefficients[:, 1:], 0.0)
        weights = coefficients[:, 1:] - noise
        intercept = coefficients[:, 0] + noise @ (self.closeness @ self.kept)

        mse = (
            predictions - intercept[:, None] - weights @ self.kept.T
        ) ** 2 @ self.closeness
        variance = (
            predictions - (predictions @ self.closeness)[:, None]
        ) ** 2 @ self.closeness
        unexplained_fraction = np.divide(
            mse, variance, out=np.zeros(len(inputs)), where=variance > 1e-24
        )
        return np.c_[intercept, weights], 1 - unexplained_fraction

    def _copies(self, inputs: np.ndarray) -> np.ndarray:
        return np.where(self.kept, inputs[:, None], self.baseline).reshape(
            -1, len(self.baseline)
        )
