"""Where jobs write: the session's shared folder, or a local fallback only in local mode."""

from __future__ import annotations

import pytest

from feedmart import workspace


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == workspace.CHECKPOINT_KEY else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """Stand-in for a session: only the settings the workspace reads."""

    def __init__(self, value, master):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_uses_the_configured_shared_folder():
    s = _Session("hdfs:///shared/work/", "yarn")
    assert workspace.shared_root(s) == "hdfs:///shared/work"
    assert s.sparkContext.getCheckpointDir() == "hdfs:///shared/work/lineage"


def test_local_mode_without_setting_gets_one_stable_folder():
    s = _Session(None, "local[2]")
    first = workspace.shared_root(s)
    assert first == workspace.shared_root(s)
    assert workspace.new_run_root(s, "job").startswith(first + "/feedmart-runs/job-")


def test_cluster_without_setting_refuses():
    with pytest.raises(RuntimeError):
        workspace.shared_root(_Session(None, "yarn"))
