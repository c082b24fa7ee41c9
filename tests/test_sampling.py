import math
from collections import Counter

import pytest
from riskloom.plans import training
from tests.support import add_file, collect_by_key


@pytest.mark.parametrize(
    ("sizes", "places"),
    [
        ((0, 0), (0, 0)),
        ((1, 1), (1, 0)),
        ((0, 6), (0, 2)),
        ((5, 5), (1, 1)),
        ((703, 299), (141, 60)),
    ],
)
def test_split_and_folds_have_exact_sizes(spark, data_dir, sizes, places):
    labels = [0] * sizes[0] + [1] * sizes[1] + [None, 2]
    rows = [{"customer_id": i, "is_high_risk": label} for i, label in enumerate(labels)]
    add_file(data_dir, "customer_labels", rows)
    result = collect_by_key(
        training.stratified_folds(spark, data_dir), "customer_id"
    ).values()
    assert len(result) == sum(sizes)
    assert all((row.fold is None) == (row.split == "test") for row in result)
    counts = Counter((row.is_high_risk, row.fold) for row in result)
    assert (counts[0, None], counts[1, None]) == places
    for classes in ([0], [1], [0, 1]):
        fold_sizes = [
            sum(counts[label, fold] for label in classes) for fold in range(3)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1
