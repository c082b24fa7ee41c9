"""Common representation used to store, serve and explain fitted classifiers of any family."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from riskloom.models.trees import Tree

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "boosted_trees"
# Ordered from most to least interpretable, which is also the tie-breaking order.
FAMILIES = (LOGISTIC, FOREST, BOOSTED)

# Every scoring task holds a copy of the model, at 28 bytes per node.
MAX_NODES = 16_000_000


@dataclass(frozen=True, eq=False)
class RiskModel:
    """A model that predicts the probability that a customer is high risk.

    ``feature_names`` defines the input order and, through its indicator features, the vocabulary.
    ``baseline`` is a typical input, used as the reference point for explanations.

    The margin of a logistic model is ``intercept`` plus the dot product of ``weights`` and inputs.
    For a boosted model it is ``intercept`` plus the sum of leaf values. Both are log-odds. A
    forest's margin is the mean leaf value, which is already a probability.
    """

    family: str
    feature_names: tuple[str, ...]
    baseline: tuple[float, ...]
    intercept: float = 0.0
    weights: tuple[float, ...] = ()
    trees: tuple[Tree, ...] = ()
    params: Mapping[str, object] = field(default_factory=dict)
    model_id: int | None = None

    def __post_init__(self):
        if self.family not in FAMILIES:
            raise ValueError(f"unknown model family {self.family!r}")
        if len(self.baseline) != len(self.feature_names):
            raise ValueError("a model needs one baseline value per feature")
        if self.family == LOGISTIC and len(self.weights) != len(self.feature_names):
            raise ValueError("a logistic model needs one weight per feature")
        if self.family != LOGISTIC and not self.trees:
            raise ValueError(f"a {self.family} model needs trees")

    @property
    def leaf_divisor(self) -> int:
        """Divisor for the sum of leaf values: the number of trees for a forest, otherwise 1."""
        return len(self.trees) if self.family == FOREST else 1


def require_broadcastable(num_nodes: int) -> None:
    """Raise if a model has too many nodes to broadcast. Call before collecting its trees."""
    if num_nodes > MAX_NODES:
        raise ValueError(
            f"a model of {num_nodes} nodes exceeds the {MAX_NODES} that a task can hold; "
            "fit it with a smaller max_depth or max_examples"
        )
