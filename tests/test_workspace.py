"""Test that intermediate tables use the cluster's shared folder, with no local fallback."""

from types import SimpleNamespace

import pytest

from shelfgraph.workspace import (
    SHARED_FOLDER_SETTING,
    materialize_with_count,
    get_shared_folder,
)


def test_intermediate_tables_are_written_to_shared_folder(spark):
    df, row_count = materialize_with_count(spark.range(5))
    assert (df.count(), row_count) == (5, 5)
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in df.inputFiles()
    )


def test_missing_shared_folder_raises_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
