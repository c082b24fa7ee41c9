import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import near_duplicates, queries, queries_sql
from riskloom.llm.components import connected_components
from riskloom.llm.kernels.minhash import Similarity, sketch
from riskloom.llm.near_duplicates import (
    deduplicate_documents,
    find_near_duplicate_groups,
)
from riskloom.llm.tables import read
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document,
    create_df,
    sorted_rows,
    split_lowercase_words,
    run_sql_on_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def shingles(text):
    words = split_lowercase_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(rows):
    sets = [shingles(row[1]) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    ids = [row[0] for row in rows]
    min_ids = [min({ids[i] for i in group} - {None}, default=None) for group in groups]
    return [
        (doc_id, len(s), min_id, doc_id == min_id)
        for doc_id, s, min_id in zip(ids, sets, min_ids)
    ]


def test_duplicate_groups_match_reference_sql_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_sql_on_documents(
        queries_sql.DUPLICATE_GROUPS, read(spark, data_dir, "documents")
    )
    assert_same_rows(queries.duplicate_groups(spark, data_dir).toArrow(), expected)


def test_handles_edge_case_rows_and_pairs_at_similarity_threshold(spark):
    texts = [
        # A Jaccard similarity of 75/100 meets the threshold; 74/100 does not.
        *(make_numbered_words("a", 0, size + 4) for size in (75, 100)),
        *(make_numbered_words("b", 0, size + 4) for size in (74, 100)),
        *("Two Words", "two\twords", "words two", "ÉA", "éa"),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(document(100 + n, text) for n, text in enumerate(texts)),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    expected = brute_force_near_duplicates(rows)
    assert sorted_rows(
        find_near_duplicate_groups(docs).drop("first").collect()
    ) == sorted_rows(expected)
    assert [row[2] for row in expected[-9:]] == [
        100,
        100,
        102,
        103,
        104,
        104,
        106,
        107,
        108,
    ]

    deduplicated = deduplicate_documents(docs)
    assert deduplicated.columns == docs.columns
    canonical_rows = {row for row, assignment in zip(rows, expected) if assignment[3]}
    assert sorted_rows(row[:5] for row in deduplicated.collect()) == sorted_rows(
        canonical_rows
    )


def test_groups_match_brute_force_when_split_across_blocks(spark, monkeypatch):
    rng = random.Random(0)

    def make_edited_text(num_edits):
        words = make_numbered_words("w", 0, 120).split()
        for _ in range(num_edits):
            words[rng.randrange(0, 120, 12)] = "x"
        return " ".join(words)

    texts = [
        *(make_edited_text(rng.randrange(3)) for _ in range(150)),
        *(
            make_edited_text(9) + f" {make_numbered_words(f'own{n}-', 0, 12)}"
            for n in range(60)
        ),
        *(make_numbered_words("chain", 10 * n, 10 * n + 100) for n in range(40)),
        *(
            f"{make_numbered_words('passage', 0, 60)} {make_numbered_words(f'rest{n}-', 0, 30)}"
            for n in range(60)
        ),
    ]
    ids = rng.sample(range(1000), len(texts))
    rows = list(map(document, ids, texts))
    round_results = []
    monkeypatch.setattr(
        near_duplicates,
        "connected_components",
        lambda edges: round_results.append(connected_components(edges))
        or round_results[-1],
    )
    actual = (
        find_near_duplicate_groups(create_df(spark, rows), block_shingles=2000)
        .drop("first")
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(brute_force_near_duplicates(rows))
    assert round_results[0].count() < round_results[1].count()


def test_minhash_values_match_independently_with_jaccard_probability():
    texts = [
        make_numbered_words(f"t{n}-", 0, size + 4)
        for n in range(2000)
        for size in (30, 40)
    ]
    signatures = np.array(
        sketch(Similarity(), pa.array(texts)).field("signature").to_pylist()
    )
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.75, abs=0.4)
    assert matches.var() == pytest.approx(128 * 0.75 * 0.25, rel=0.15)
    assert matches.min() > Similarity().least_matches == 71


def test_connected_components_maps_long_path_to_min_node(spark):
    nodes = random.Random(0).sample(range(100), 20)
    edges = [*zip(nodes, nodes[1:]), (500, 501), (501, 500), (600, 600)]
    components = connected_components(
        create_df(spark, edges, "node bigint, parent bigint")
    )
    expected = [
        *((node, min(nodes)) for node in nodes if node > min(nodes)),
        (501, 500),
    ]
    assert sorted_rows(components.collect()) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_documents(create_df(spark, [])).collect() == []
