"""Checkpoints go where the session says."""

from __future__ import annotations

from chronoweave.session import checkpoint_root


def test_checkpoint_root_is_the_session_setting(spark):
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    assert checkpoint_root(spark) == named.rstrip("/")
