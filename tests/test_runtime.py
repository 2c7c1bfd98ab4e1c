"""Test output and checkpoint directory resolution and session state handling."""

from types import SimpleNamespace

import pytest

from reviewlens.runtime import (
    cached,
    resolve_output_dir,
    map_concurrently,
    get_checkpoint_dir,
    repartition_if_small,
)


class SessionStub:
    """Minimal SparkSession stub for testing directory resolution with any master URL."""

    def __init__(self, master: str, conf: dict):
        self.conf, self.checkpoint_dir = conf, None
        self.sparkContext = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: self.checkpoint_dir,
            setCheckpointDir=lambda path: setattr(self, "checkpoint_dir", path),
        )


def test_checkpoints_and_default_outputs_use_configured_dir():
    session = SessionStub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    first_dir = resolve_output_dir(session, None)
    second_dir = resolve_output_dir(session, None)
    assert first_dir != second_dir and first_dir.startswith("hdfs:///shared/")
    assert session.checkpoint_dir == "hdfs:///shared"
    assert (
        resolve_output_dir(session, "hdfs:///mine/", "reports")
        == "hdfs:///mine/reports"
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SessionStub("yarn", {}))
    local_session = SessionStub("local[2]", {})
    assert (
        get_checkpoint_dir(local_session)
        == get_checkpoint_dir(local_session)
        == local_session.checkpoint_dir
    )


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk


def test_map_concurrently_preserves_order_and_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly")
    try:
        results = map_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("spark.job.description")), range(9)
        )
    finally:
        sc.setJobDescription(None)
    assert results == [(n, "nightly") for n in range(9)]


@pytest.mark.parametrize("rows", [10, 10**12])
def test_repartition_if_small_skips_tiny_and_large_tables(spark, rows):
    df = spark.range(rows)
    assert repartition_if_small(df) is df
