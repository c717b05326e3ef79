from types import SimpleNamespace

import pytest

from salescope.session import checkpoint_root


def session_without_folder(master):
    """A stand-in for a session of ``master`` that names no checkpoint folder."""
    folders = []
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: folders[-1] if folders else None, setCheckpointDir=folders.append
    )
    settings = {"spark.sql.warehouse.dir": "/data/warehouse"}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)), sparkContext=context)


def test_only_local_sessions_choose_their_own_checkpoint_folder():
    assert checkpoint_root(session_without_folder("local[2]")) == "/data/warehouse/_checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session_without_folder("spark://head:7077"))
