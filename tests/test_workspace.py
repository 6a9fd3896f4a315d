"""Test that intermediate results use the shared directory, never a cluster node's local disk."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from isohyet.sources.filesystem import temporary_folder
from isohyet.workspace import ScratchSpace, materialize, get_shared_dir


def make_session_without_workspace_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_configured_dir(spark):
    df = materialize(spark.range(10))
    assert df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_workspace_dir(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_session_without_workspace_dir("local[2]")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        str(next(tmp_path.iterdir()))
    )


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").write_text("stays")
    with temporary_folder(spark, str(tmp_path)) as temp_dir:
        Path(temp_dir, "scratch").write_text("goes")
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_scratch_space_deletes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(path.removeprefix("file://")) for path in df.inputFiles()]

    external_df = materialize(spark.range(3))
    with ScratchSpace() as scratch:
        first_df = scratch.replace(external_df, external_df.filter("id > 0"))
        second_df = scratch.replace(first_df, first_df.filter("id > 1"))
        assert not any(path.exists() for path in get_input_paths(first_df))
        result_df = materialize(second_df)
    assert not any(path.exists() for path in get_input_paths(second_df))
    assert (external_df.count(), result_df.count()) == (3, 1)
