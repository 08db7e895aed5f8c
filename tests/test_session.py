"""Tests for the shared scratch directory and DataFrame materialization."""

from types import SimpleNamespace

import pytest

from closebell.session import materialize, new_scratch_dir, get_shared_dir
from tests.builders import values


def test_scratch_dirs_are_unique_and_under_configured_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, name, default: f"{tmp_path}/"
    )
    first_dir = new_scratch_dir(spark, "trial")
    second_dir = new_scratch_dir(spark, "trial")
    assert first_dir != second_dir and first_dir.startswith(
        f"{tmp_path}/closebell-trial-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session)


def test_materialized_df_is_computed_once(spark):
    df = materialize(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID') AS drawn")
    )
    assert values(df, "drawn") == values(df, "drawn")


def test_materialized_df_can_be_joined_to_its_source(spark):
    source_df = spark.range(3).selectExpr("id + 1 AS key")
    assert values(
        source_df.join(materialize(source_df.filter("key > 1")), "key"), "key"
    ) == [2, 3]
