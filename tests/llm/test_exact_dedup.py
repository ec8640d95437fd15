"""Tests for streaming exact deduplication."""

import re
from collections import defaultdict
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fieldledger.llm.exact_dedup import DedupStore
from fieldledger.streaming.runner import await_queries
from tests.comparing import assert_same_rows
from tests.llm.brute_force import smallest_id
from tests.llm.corpora import write_documents


def test_hash_collisions_do_not_merge_distinct_texts(
    spark, awkward_corpus, awkward_rows, out, as_if_large
):
    groups = defaultdict(list)
    for row in sorted(awkward_rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[ \t-\r]+", " ", row[1] or "")].append(row)
    expected = [
        (row[0], smallest_id(rows), len(rows), n == 0)
        for rows in groups.values()
        for n, row in enumerate(rows)
    ]

    store = DedupStore(
        spark,
        f"{awkward_corpus}/documents.parquet",
        out,
        lambda text: F.substring(text, 1, 1),
    )
    await_queries(store.follow())
    assert_same_rows(store.groups().drop("digest"), expected)


def test_state_survives_crash_and_late_smaller_id_becomes_canonical(
    spark, tmp_path, out
):
    input_dir = tmp_path / "in box+1"
    write_documents(input_dir, [(5, "a  b"), (6, "c")], "monday")
    store = DedupStore(spark, f"{input_dir}/documents.parquet", out)
    assert store.groups().isEmpty()
    record_batch = store._record

    def record_then_crash(*args) -> None:
        record_batch(*args)
        raise OSError("the machine went down")

    with mock.patch.object(store, "_record", record_then_crash), pytest.raises(
        StreamingQueryException
    ):
        await_queries(store.follow())
    write_documents(input_dir, [(2, "a\nb"), (7, " a b")], "tuesday")
    await_queries(query := store.follow())

    expected_decisions = [(5, 5, False), (6, 6, False), (2, 5, True), (7, 7, False)]
    assert_same_rows(
        store.verdicts().select("doc_id", "witness_id", "is_copy"), expected_decisions
    )
    expected_groups = [
        (5, 2, 2, False),
        (6, 6, 1, True),
        (2, 2, 2, True),
        (7, 7, 1, True),
    ]
    assert_same_rows(store.groups().drop("digest"), expected_groups)
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        "rocksdbSstFileSize" in state_operator.customMetrics
        and query.lastProgress.numInputRows == 2
    )


def test_stream_fails_when_source_file_of_matched_document_is_deleted(
    spark, tmp_path, out
):
    store = DedupStore(
        spark,
        f"{write_documents(tmp_path, [(1, 'a')], 'monday')}/documents.parquet",
        out,
    )
    await_queries(store.follow())
    Path(tmp_path, "documents.parquet", "monday.parquet").unlink()
    write_documents(tmp_path, [(2, "a")], "tuesday")
    with pytest.raises(
        StreamingQueryException, match="has gone since it arrived.*monday"
    ):
        await_queries(store.follow())
