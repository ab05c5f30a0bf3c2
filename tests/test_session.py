"""Where jobs write: the session's shared folder, never a local one on a cluster."""

import pytest

from slotyard.session import new_run_dir, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = folder


class _Session:
    """A stand-in with just the parts of a session that shared_dir reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_the_configured_folder_is_used():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert shared_dir(session) == "hdfs:///shared/ckpt"
    assert new_run_dir(session, "job").startswith("hdfs:///shared/ckpt/slotyard/job-")


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("spark://cluster:7077"))


def test_a_local_session_gets_a_folder_of_its_own():
    session = _Session("local[2]")
    folder = shared_dir(session)
    assert folder and session.sparkContext.getCheckpointDir() == folder
    assert shared_dir(session) == folder
