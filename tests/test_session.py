"""Tests for the shared folder that holds checkpoints and intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from moodmill.session import (
    IterationMaterializer,
    checkpoint,
    materialize,
    get_shared_folder,
)


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared")
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn"))


def test_iteration_materializer_retains_only_latest_tables(spark):
    def list_step_tables():
        return set(Path(get_shared_folder(spark)).glob("step-*"))

    existing_tables = list_step_tables()
    df = spark.range(3)
    with IterationMaterializer(spark, keep=2) as materialize_step:
        for _ in range(4):
            df = materialize_step(df.selectExpr("id + 1 AS id"))
        assert (
            len(list_step_tables() - existing_tables) == 2
            and df.groupBy().sum().first()[0] == 15
        )
    assert list_step_tables() <= existing_tables
