"""The shared folder is the configured checkpoint folder; state paths are stable per job and input."""

from __future__ import annotations

from carelens.session import shared_root, state_path


def test_shared_root_is_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark).rstrip("/").endswith(configured.rstrip("/").split(":", 1)[-1])
    assert spark.sparkContext.getCheckpointDir()


def test_state_paths(spark):
    a = state_path(spark, "job", "/data/one")
    assert a == state_path(spark, "job", "/data/one/")
    assert a != state_path(spark, "job", "/data/two") and a != state_path(spark, "other", "/data/one")
    uri = state_path(spark, "job", "s3a://bucket/tables")
    assert uri.startswith(shared_root(spark)) and uri != a
