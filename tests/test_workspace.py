"""Scratch and output directories are created under the session's shared folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from ledgerwing.sources import workspace


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_session_without_checkpoint_dir(master))


@pytest.mark.parametrize("named", [True, False])
def test_local_mode_uses_env_var_or_falls_back_to_warehouse_dir(monkeypatch, named):
    session = mock_session_without_checkpoint_dir("local[2]")
    session.conf.get.side_effect = {"spark.sql.warehouse.dir": "/tables"}.get
    monkeypatch.setenv(workspace.LOCAL_DIR_ENV_VAR, "/chosen")
    if not named:
        monkeypatch.delenv(workspace.LOCAL_DIR_ENV_VAR)
    shared_dir = workspace.get_shared_folder(session)
    assert shared_dir == ("/chosen" if named else "/tables/ledgerwing-work")
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_scratch_folder_is_deleted_on_exception_without_affecting_siblings(spark):
    sibling_dir = Path(
        workspace.resolve_output_path(spark, "result").removeprefix("file:")
    )
    sibling_dir.mkdir(parents=True)
    with pytest.raises(ZeroDivisionError), workspace.scratch_folder(
        spark, "work"
    ) as scratch_uri:
        scratch_dir = Path(scratch_uri.removeprefix("file:"))
        assert scratch_dir.parent == sibling_dir.parent
        (scratch_dir / "state").write_text("x")
        raise ZeroDivisionError
    assert sibling_dir.is_dir() and not scratch_dir.exists()
