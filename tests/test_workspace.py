"""Tests for the storage location and cleanup of materialized intermediate results."""

from unittest import mock

import pytest

from fieldledger import storage
from fieldledger.errors import SettingsError
from fieldledger.workspace import (
    Scratch,
    materialize,
    shared_copies,
    get_shared_folder,
    short_lived_copy,
)


def mock_cluster_session(shared_folder: str | None) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = shared_folder
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_shared_folder_without_local_fallback():
    assert (
        get_shared_folder(mock_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    )
    with pytest.raises(SettingsError):
        get_shared_folder(mock_cluster_session(None))


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = storage.qualify_path(spark, get_shared_folder(spark))
    assert all(
        storage.qualify_path(spark, path).startswith(shared_folder)
        for path in materialize(spark.range(9)).inputFiles()
    )


def test_short_lived_copy_is_deleted_on_context_exit(spark):
    with short_lived_copy(spark.range(9)) as temp_df:
        folder = temp_df.inputFiles()[0].rpartition("/")[0]
        assert temp_df.count() == 9 and storage.list_names(spark, folder)
    assert storage.list_names(spark, folder) == []


def test_shared_copies_are_reused_only_for_same_plan_and_deleted_on_exit(spark):
    with shared_copies() as get_or_materialize:
        shared_df = get_or_materialize(spark.range(9))
        assert get_or_materialize(spark.range(9)) is shared_df
        assert get_or_materialize(spark.range(8)).count() == 8
        assert [
            get_or_materialize(spark.range(9).toDF(name)).columns for name in "ab"
        ] == [["a"], ["b"]]
    assert not storage.exists(spark, shared_df.inputFiles()[0])


def test_scratch_deletes_only_its_own_copies(spark):
    source_df = materialize(spark.range(9))
    with Scratch() as scratch:
        first_df = scratch.copy(source_df)
        second_df = scratch.copy(source_df)
        scratch.release(first_df, source_df)
        assert [
            storage.exists(spark, df.inputFiles()[0])
            for df in (source_df, first_df, second_df)
        ] == [True, False, True]
    assert source_df.count() == 9 and not storage.exists(
        spark, second_df.inputFiles()[0]
    )
