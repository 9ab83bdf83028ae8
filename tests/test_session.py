"""Where jobs keep their intermediate tables."""

from types import SimpleNamespace

import pytest

from tracekit.session import checkpoint_dir


def session(master, settings):
    """Stands in for a session on ``master`` that has not chosen a checkpoint folder yet."""
    chosen = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: chosen[-1] if chosen else None,
        setCheckpointDir=chosen.append,
        getConf=lambda: SimpleNamespace(get=lambda name, default=None: settings.get(name, default)),
    )
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default=None: settings.get(name, default)))


def test_a_cluster_must_name_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session("spark://host:7077", {"spark.sql.warehouse.dir": "/tables"}))


def test_the_named_folder_is_used():
    named = {"spark.checkpoint.dir": "hdfs:///shared", "spark.sql.warehouse.dir": "/tables"}
    assert checkpoint_dir(session("yarn", named)) == "hdfs:///shared"


def test_one_machine_falls_back_to_the_warehouse():
    assert checkpoint_dir(session("local[2]", {"spark.sql.warehouse.dir": "/tables/"})).startswith("/tables/")
