"""The work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from shoplake.workspace import new_run_dir, work_root


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a.startswith(root + "/shoplake/x/") and a != b
    assert spark.sparkContext.getCheckpointDir()
