"""Test shared directory resolution and temporary Spark configuration defaults."""

import threading
from types import SimpleNamespace

import pytest

from hardwood.queries import lake
from hardwood.session import default_settings, run_concurrently, get_shared_dir

PARALLELISM_CONF_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def make_stub_session(master: str, **settings) -> SimpleNamespace:
    """Return a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn"))
    session = make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_shared_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_local_session_reuses_default_shared_dir():
    session = make_stub_session("local[2]")
    assert get_shared_dir(session) == get_shared_dir(session)
    with pytest.raises(ValueError):
        get_shared_dir(make_stub_session("spark://localhost:7077"))


def test_default_settings_persist_until_last_context_exits(spark):
    first_entered, second_entered, first_exited = (threading.Event() for _ in range(3))

    def run_first_job():
        with default_settings(spark, {PARALLELISM_CONF_KEY: 3}):
            first_entered.set()
            second_entered.wait(10)
        first_exited.set()

    def run_second_job():
        first_entered.wait(10)
        with default_settings(spark, {PARALLELISM_CONF_KEY: 3}):
            second_entered.set()
            first_exited.wait(10)
            assert spark.conf.get(PARALLELISM_CONF_KEY) == "3"

    run_concurrently(spark, run_first_job, run_second_job)
    assert spark.conf.get(PARALLELISM_CONF_KEY, None) is None


def test_user_settings_take_precedence_over_defaults(spark):
    with default_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_job_restores_session_config(spark, awkward_dir):
    original_conf = spark.conf.getAll
    lake.players_backfill(spark, awkward_dir)
    assert spark.conf.getAll == original_conf
