"""Tests for line-level deduplication and its index of sorted runs."""

from pathlib import Path
from unittest import mock

import pytest

from fieldledger.errors import SettingsError
from fieldledger.llm.line_dedup import LineIndex, drop_common_lines, hash_lines
from tests.comparing import assert_same_rows
from tests.llm.brute_force import remove_common_lines
from tests.llm.corpora import (
    to_dataframe,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def test_drop_common_lines_matches_brute_force_on_edge_cases(
    awkward_docs, awkward_rows, as_if_large
):
    expected = remove_common_lines(awkward_rows)
    assert_same_rows(
        check_and_drop_conflicting_columns(
            drop_common_lines(add_conflicting_columns(awkward_docs, "n_lines"))
        ),
        expected,
    )
    remaining_text = " ".join(text or "" for _, text, _, _ in expected)
    assert (
        "sign up" not in remaining_text.lower()
        and "Élan" in remaining_text
        and "nine" in remaining_text
    )


def test_filter_on_long_document_does_not_resplit_text_per_line(spark):
    unique_text = "\n".join(map(str, range(200_000)))
    deduped_df = drop_common_lines(
        to_dataframe(spark, [(1, f"menu\n{unique_text}"), (2, "menu")]),
        min_documents=2,
        batches=1,
    )
    assert deduped_df.filter("text != ''").collect() == [(1, unique_text, 200_001, 1)]


def test_empty_corpus(no_docs):
    deduped_df = drop_common_lines(no_docs)
    assert (
        deduped_df.columns == ["doc_id", "text", "n_lines", "n_dropped"]
        and deduped_df.isEmpty()
    )


def test_counts_accumulate_across_batches_compactions_and_restarts(spark, out):
    batches = [
        to_dataframe(
            spark, [(n, f"always\nown {n}\n{'even' if n % 2 == 0 else 'odd'}")]
        )
        for n in range(5)
    ]
    for batch_id, batch_df in enumerate(batches):
        index = LineIndex(spark, out, min_documents=3, fan_in=2)
        index.add(hash_lines(batch_df), batch_id)
        index.add(hash_lines(batch_df), batch_id)
    assert list(map(len, index.levels)) == [1, 0, 1]
    assert_same_rows(
        index.strip(batches[0].union(batches[1])),
        [(0, "own 0", 3, 2), (1, "own 1\nodd", 3, 1)],
    )
    # "always" was already known to be common, so the last batch's run contains only its other two lines.
    assert spark.read.parquet(f"{out}/runs/{index.levels[0][0]}").count() == 2
    with pytest.raises(SettingsError):
        LineIndex(spark, out, min_documents=4)


def test_batch_is_shuffled_once_and_runs_are_never_shuffled(spark, out):
    index = LineIndex(spark, out, fan_in=3)
    lines_df = hash_lines(spark.sql("SELECT 1 AS doc_id, 'a' AS text FROM range(9)"))
    with mock.patch.object(index, "_write_run", wraps=index._write_run) as write_spy:
        for batch_id in range(3):
            index.add(lines_df, batch_id)
    *_, third_plan, compaction_plan = (
        call.args[0]._jdf.queryExecution().executedPlan().toString()
        for call in write_spy.mock_calls
    )
    assert (
        third_plan.count("SortMergeJoin")
        == third_plan.count("LeftAnti")
        == third_plan.count("Bucketed: true")
        == 2
    )
    assert third_plan.count("Exchange") == 1 and "Exchange" not in compaction_plan
    assert len(list(Path(out, "runs").iterdir())) == 1 and not spark.catalog.listTables(
        pattern="line_run*"
    )
