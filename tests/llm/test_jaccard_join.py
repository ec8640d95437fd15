"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldledger.llm import jaccard_join
from fieldledger.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from fieldledger.llm.shingles import SimilarityConfig
from tests.comparing import assert_same_rows
from tests.llm.brute_force import (
    meets_jaccard_threshold,
    near_duplicate_groups,
    shingles,
    smallest_id,
)
from tests.llm.corpora import (
    Document,
    apply_random_edits,
    to_dataframe,
    generate_prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def expected_classes(rows: list[Document], config: SimilarityConfig) -> list[tuple]:
    groups = near_duplicate_groups(rows, config.words, config.percent)
    return [
        (*row, len(shingles(row[1], config.words)), smallest_id(group))
        for group in groups
        for row in group
    ]


@given(
    st.integers(1, 600),
    st.sampled_from([30, 80, 85, 100]),
    st.floats(0, 1),
    st.integers(0, 99),
)
@settings(deadline=None, max_examples=300)
def test_sets_at_similarity_threshold_share_a_signature(
    overlap, percent, split_fraction, seed
):
    config = SimilarityConfig(percent=percent)
    num_differing = overlap * (100 - percent) // percent
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, overlap + num_differing, np.uint64
    )
    split_index = round(split_fraction * num_differing)
    left = np.sort(hashes[: split_index + overlap])
    right = np.sort(hashes[split_index:])
    common_parts = np.sort(config.parts(left, config.bands(len(left))[0])[0][::3])
    assert set(config.signatures(left, common_parts)) & set(
        config.signatures(right, common_parts)
    )


def test_clusters_match_brute_force_on_edge_cases(
    awkward_docs, awkward_rows, as_if_large
):
    clusters_df = cluster_near_duplicates(
        add_conflicting_columns(awkward_docs, "n_shingles")
    )
    assert_same_rows(
        check_and_drop_conflicting_columns(clusters_df),
        expected_classes(awkward_rows, SimilarityConfig()),
    )


def test_oversized_block_loses_no_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FIRST_BLOCK_SETS", 3)
    monkeypatch.setattr(jaccard_join, "GRID_BLOCK_SETS", 40)
    rng = random.Random(7)
    config = SimilarityConfig(4, 85)
    texts = [generate_prose(rng, 130)]
    for _ in range(250):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(1, 5)))
    # Sets of 17 and 20 shingles, whose similarity is exactly at the threshold.
    texts += [" ".join(map(str, range(num_words))) for num_words in (20, 23)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_same_rows(
        cluster_near_duplicates(to_dataframe(spark, rows), config),
        expected_classes(rows, config),
    )


def test_each_similar_pair_of_representatives_is_returned_once(
    awkward_docs, awkward_rows, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "GRID_BLOCK_SETS", 8)
    rows_by_shingles = defaultdict(list)
    for i, row in enumerate(awkward_rows):
        rows_by_shingles[shingles(row[1], 5) or frozenset([i])].append(row)
    ids = {key: smallest_id(rows) for key, rows in rows_by_shingles.items()}
    similar_pairs = [
        pair for pair in combinations(ids, 2) if meets_jaccard_threshold(*pair, 80)
    ]

    pairs_df, membership_df = find_similar_pairs(awkward_docs)
    assert_same_rows(
        pairs_df,
        [
            (*sorted([ids[a], ids[b]]), len(a & b) / len(a | b))
            for a, b in similar_pairs
        ],
    )
    assert_same_rows(
        membership_df,
        [
            (doc_id, ids[key])
            for key, rows in rows_by_shingles.items()
            for doc_id, _ in rows
        ],
    )


def test_keeps_exactly_one_row_per_cluster(awkward_docs, awkward_rows):
    groups = near_duplicate_groups(awkward_rows, 5, 80)
    expected = [
        next(row for row in group if row[0] == smallest_id(group)) for group in groups
    ]
    assert_same_rows(
        check_and_drop_conflicting_columns(
            drop_near_duplicates(add_conflicting_columns(awkward_docs))
        ),
        expected,
    )


def test_empty_corpus(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
