from __future__ import annotations

from unittest.mock import Mock

import pytest

from gatecast.session import run_concurrently, checkpoint_rows, get_shared_dir
from gatecast.sources.files import Folder


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    """Return a mock cluster SparkSession with a placeholder master URL."""
    context = Mock(
        master="spark://example:7077", getCheckpointDir=Mock(return_value=None)
    )
    return Mock(sparkContext=context, conf=settings)


def test_cluster_session_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_writes_to_shared_dir_and_truncates_lineage(spark, tmp_path):
    shared_dir = Folder(spark, get_shared_dir(spark))
    source_path = tmp_path / "lines.txt"
    existing_checkpoints = set(shared_dir.glob("rdd-*"))
    source_path.write_text("first\n")
    checkpointed_df = checkpoint_rows(spark.read.text(str(source_path)))
    source_path.write_text("other\n")
    assert set(shared_dir.glob("rdd-*")) - existing_checkpoints
    assert checkpointed_df.first().value == "first"


def test_run_concurrently_preserves_result_order_and_job_description(spark):
    context = spark.sparkContext
    context.setJobDescription("outer")
    try:
        steps = [lambda: 1, lambda: context.getLocalProperty("spark.job.description")]
        assert run_concurrently(spark, steps) == [1, "outer"]
    finally:
        context.setJobDescription(None)
