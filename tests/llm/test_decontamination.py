"""Tests for benchmark contamination detection. The items and the edits applied to them are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldledger.llm.decontamination import (
    EDIT,
    MATCH,
    find_benchmark_matches,
    flag_contaminated,
    local_alignment,
    align_with_threshold,
)
from fieldledger.llm.documents import read_table
from fieldledger.llm.queries import contamination_report
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    apply_random_edits,
    to_dataframe,
    generate_prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_prose(random.Random(f"item {size}"), size) for size in (20, 40, 60, 5)
]
SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


@pytest.fixture
def benchmark(spark):
    edge_cases = [
        (7, BENCHMARK_ITEMS[0].upper()),
        (8, None),
        (9, ""),
        (10, "ka ro"),
        (None, "an item that has no id at all"),
    ]
    return spark.createDataFrame(
        [*enumerate(BENCHMARK_ITEMS), *edge_cases], "item_id long, text string"
    )


def best_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            pair_score = MATCH if item_token == passage_token else EDIT
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + pair_score,
                scores[i, j + 1] + EDIT,
                scores[i + 1, j] + EDIT,
            )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_local_alignment_score_matches_brute_force(item, passage):
    score, start, end = local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


@given(
    st.lists(st.integers(0, 7), max_size=40),
    st.lists(st.integers(4, 11), max_size=40),
    st.integers(1, 10),
)
@settings(deadline=None, max_examples=500)
def test_pruning_preserves_alignments_that_meet_threshold(item, passage, min_score):
    item, passage = np.array(item), np.array(passage)
    unpruned = local_alignment(item, passage)
    assert align_with_threshold(item, passage, min_score, {}) == (
        unpruned if unpruned[0] >= min_score else (0, 0, 0)
    )


@pytest.mark.parametrize(
    ("shared", "expected", "alignments"), [(60, (120, 10, 70), 1), (5, (0, 0, 0), 0)]
)
def test_span_shared_by_items_is_aligned_at_most_once(shared, expected, alignments):
    items = [np.r_[1000 + i, 10 : 10 + shared, 2000 + i] for i in range(50)]
    cache = {}
    assert {
        align_with_threshold(item, np.arange(100), 26, cache) for item in items
    } == {expected}
    assert len(cache) == alignments


def test_flags_only_exact_and_fuzzy_matches(
    spark, benchmark, awkward_rows, as_if_large
):
    rng = random.Random(3)
    copies = [
        (0, BENCHMARK_ITEMS[0]),
        (3, BENCHMARK_ITEMS[3]),
        (1, "“" + BENCHMARK_ITEMS[1].upper().replace(" ", "”—“")),
    ]
    copies += [
        (2, " ".join(BENCHMARK_ITEMS[2].split()[20:36])),
        (None, "An item that has no id, at all!"),
    ]
    copies += [
        (item_id, apply_random_edits(rng, BENCHMARK_ITEMS[item_id], 4 * (item_id + 1)))
        for item_id in (0, 1, 2)
        for _ in range(10)
    ]
    copies += [(1, apply_random_edits(rng, BENCHMARK_ITEMS[1], 8))] * 100
    contaminated = [
        (20_000 + n, f"{generate_prose(rng, n)} {copy} {generate_prose(rng, 9)}")
        for n, (_, copy) in enumerate(copies)
    ]
    contaminated += [
        (None, f"{generate_prose(rng, 30_000)} {BENCHMARK_ITEMS[2]}"),
        contaminated[0],
    ]
    near_misses = [
        (1, " ".join(sorted(BENCHMARK_ITEMS[2].split()))),
        (2, " ".join(BENCHMARK_ITEMS[0].split()[:6])),
        (3, "ka ro"),
    ]

    docs_df = add_conflicting_columns(
        to_dataframe(spark, contaminated + near_misses + awkward_rows), "contaminated"
    )
    expected = [
        (*row, True, item_id)
        for row, item_id in zip(
            contaminated, [*(item_id for item_id, _ in copies), 2, 0]
        )
    ]
    expected += [(*row, False, None) for row in near_misses + awkward_rows]
    assert_same_rows(
        [
            row[:-1]
            for row in check_and_drop_conflicting_columns(
                flag_contaminated(docs_df, benchmark)
            )
        ],
        expected,
    )


def test_flags_match_with_no_shared_trigram(spark, benchmark):
    def replace_every_third_word(item: str, offset: int) -> str:
        return " ".join(
            "other" if i % 3 == offset else word for i, word in enumerate(item.split())
        )

    docs_df = to_dataframe(
        spark,
        [
            (item_id, replace_every_third_word(BENCHMARK_ITEMS[item_id], offset))
            for item_id in (1, 2)
            for offset in range(3)
        ],
    )
    assert_same_rows(
        flag_contaminated(docs_df, benchmark).select("doc_id", "item_id"),
        [(1, 1), (2, 2)] * 3,
    )


def test_text_shared_by_many_items_matches_each_item(spark):
    rng = random.Random(11)
    passage = generate_prose(rng, 60)
    prefix = generate_prose(rng, 20)
    suffix = generate_prose(rng, 19)
    items = [f"{passage} {generate_prose(rng, 10)}" for _ in range(17)] + [
        f"{prefix} {n} {suffix}" for n in range(40)
    ]
    items_df = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    docs_df = to_dataframe(
        spark,
        [
            (1, f"it says {passage}"),
            (2, f"{prefix} 999 {suffix}"),
            (3, " ".join(passage.split()[:6])),
        ],
    )
    expected = [(1 if item_id < 17 else 2, item_id) for item_id in range(len(items))]
    assert_same_rows(
        find_benchmark_matches(docs_df, items_df).select("doc_id", "item_id"), expected
    )


def test_flags_short_excerpt_of_long_item_regardless_of_frequency(spark):
    rng = random.Random(12)
    sizes = [(103, 13), (300, 13), (300, 32), (600, 60), (300, 12)]
    items = [generate_prose(rng, size) for size, _ in sizes]
    excerpts = [
        " ".join(item.split()[50 : 50 + length])
        for item, (_, length) in zip(items, sizes)
    ]
    items_df = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    docs_df = to_dataframe(spark, enumerate(excerpts + [excerpts[1]] * 200))
    expected = [*enumerate([0, 1, 2, 3, None] + [1] * 200)]
    assert_same_rows(
        flag_contaminated(docs_df, items_df).select("doc_id", "item_id"), expected
    )


def test_flags_match_with_evenly_spaced_deletions_or_insertions(spark, benchmark):
    def delete_every_third_word(item: str, offset: int) -> str:
        return " ".join(word for i, word in enumerate(item.split()) if i % 3 != offset)

    def insert_after_every_second_word(item: str, offset: int) -> str:
        return " ".join(
            f"{word} other" if i % 2 == offset else word
            for i, word in enumerate(item.split())
        )

    rows = [
        (item_id, delete_every_third_word(BENCHMARK_ITEMS[item_id], offset))
        for item_id in (1, 2)
        for offset in range(3)
    ]
    rows += [
        (item_id, insert_after_every_second_word(BENCHMARK_ITEMS[item_id], offset))
        for item_id in (0, 1, 2)
        for offset in range(2)
    ]
    flagged_df = flag_contaminated(to_dataframe(spark, rows), benchmark)
    assert_same_rows(
        flagged_df.select("doc_id", "item_id"),
        [(item_id, item_id) for item_id, _ in rows],
    )


def test_flags_match_with_single_distinct_seed(spark):
    items_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEMS[2] + " 0" * 13), (2, "just three words")],
        "item_id long, text string",
    )
    docs_df = to_dataframe(
        spark,
        [
            (1, "0 " * 13),
            (2, "just three words"),
            (3, "0 " * 12),
            (4, "just three more words"),
        ],
    )
    expected = [(1, 1), (2, 2), (3, None), (4, None)]
    assert_same_rows(
        flag_contaminated(docs_df, items_df).select("doc_id", "item_id"), expected
    )


def test_match_position_is_reported_as_byte_offsets(spark, benchmark):
    prefix = "é😀 " * 500
    (match,) = find_benchmark_matches(
        to_dataframe(
            spark,
            [(4, f"{prefix}{BENCHMARK_ITEMS[1]}, and again {BENCHMARK_ITEMS[1]}")] * 2,
        ),
        benchmark,
    ).collect()
    assert match[1:] == (
        4,
        1,
        1.0,
        len(prefix.encode()),
        len((prefix + BENCHMARK_ITEMS[1]).encode()),
    )


def test_report_flags_exactly_the_sample_documents_containing_an_item(
    spark, medium_tables
):
    def read_normalized_rows(table_name: str):
        normalized_text = F.trim(
            F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")
        )
        return (
            read_table(spark, medium_tables, table_name)
            .withColumn("text", normalized_text)
            .collect()
        )

    items = [item.text for item in read_normalized_rows("benchmark")]
    expected_ids = {
        row.doc_id
        for row in read_normalized_rows("documents")
        if any(item in row.text for item in items)
    }
    flagged_rows = (
        contamination_report(spark, medium_tables).filter("contaminated").collect()
    )
    assert expected_ids and {row.doc_id for row in flagged_rows} == expected_ids


def test_empty_tables(no_docs, awkward_docs, benchmark):
    assert flag_contaminated(no_docs, benchmark).isEmpty()
    assert flag_contaminated(awkward_docs, benchmark.limit(0)).select(
        "contaminated"
    ).distinct().collect() == [(False,)]
