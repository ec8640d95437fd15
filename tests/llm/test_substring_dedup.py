"""Tests for suffix arrays and substring deduplication."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldledger.llm.substring_dedup import remove_duplicate_substrings
from fieldledger.llm.suffix_arrays import (
    build_lcp_array,
    flag_cross_run_duplicates,
    build_suffix_array,
)
from tests.comparing import assert_same_rows
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    to_dataframe,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), max_size=40
).map(b"".join)


def normalize_rows(rows: list[tuple]) -> list[tuple]:
    return [
        (*row, bytes(kept), list(map(tuple, removed))) for *row, kept, removed in rows
    ]


@given(REPETITIVE_BYTES, st.integers(1, 400))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected


@given(
    st.lists(
        st.sets(st.tuples(*[st.sampled_from([0, 1, 200])] * 3).map(bytes), min_size=1),
        min_size=1,
        max_size=7,
    )
)
@settings(deadline=None)
def test_flags_duplicates_across_sorted_runs(runs):
    runs = list(map(sorted, runs))
    counts = Counter(sum(runs, []))
    is_duplicate = flag_cross_run_duplicates(
        [np.frombuffer(b"".join(run), "S3") for run in runs]
    )
    assert is_duplicate.tolist() == [counts[string] > 1 for string in sum(runs, [])]


@pytest.mark.parametrize("shard_bytes", [1 << 17, 1000])
def test_dedup_matches_brute_force_on_edge_cases(
    awkward_docs, awkward_rows, as_if_large, shard_bytes
):
    result = remove_duplicate_substrings(
        add_conflicting_columns(awkward_docs, "kept"), 400, shard_bytes
    )
    assert_same_rows(
        normalize_rows(check_and_drop_conflicting_columns(result)),
        remove_repeated_spans(awkward_rows, 400),
    )


@pytest.mark.parametrize("width", [13, 30])
def test_removes_short_duplicates_across_many_small_shards(spark, width):
    rng = random.Random(width)
    fragments = ["a", "b"] if width < 20 else ["aaaab", "abbbb", "é\0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for n in range(150)
    ]
    expected = remove_repeated_spans(rows, width)
    assert sum(len(removed) > 1 for *_, removed in expected) > 5
    assert_same_rows(
        normalize_rows(
            remove_duplicate_substrings(
                to_dataframe(spark, rows), width, shard_bytes=500
            ).collect()
        ),
        expected,
    )


def test_empty_corpus_returns_empty_result(no_docs):
    result = remove_duplicate_substrings(no_docs)
    assert result.columns == ["doc_id", "text", "kept", "removed"] and result.isEmpty()
