"""Where file-writing jobs put their work: the shared checkpoint folder, never a local one on a cluster."""

from __future__ import annotations

import pytest

from railpulse import session


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in with just the settings the folder choice reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_session_uses_the_configured_shared_folder():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/cp/"})
    assert session.shared_root(s) == "hdfs://nn/shared/cp"
    assert session.workspace(s, "raw").startswith("hdfs://nn/shared/cp/raw-")


def test_cluster_session_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.shared_root(_Session("spark://master:7077"))


def test_local_session_without_a_folder_gets_its_own(tmp_path, monkeypatch):
    monkeypatch.setattr(session.tempfile, "mkdtemp", lambda prefix: str(tmp_path / "own"))
    s = _Session("local[4]")
    assert session.shared_root(s) == str(tmp_path / "own")
    assert s.conf.get("spark.checkpoint.dir") == str(tmp_path / "own")
