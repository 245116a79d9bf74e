"""Where jobs write: the shared checkpoint folder and qualified paths."""

from __future__ import annotations

from usagelens.sources.storage import checkpoint_dir, qualified, shared_work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    first, second = shared_work_dir(spark, "job"), shared_work_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_paths_are_qualified_against_the_default_file_system(spark):
    assert qualified(spark, "s3a://bucket/x") == "s3a://bucket/x"
    local = qualified(spark, "/tmp/some/folder")
    assert local.endswith("/tmp/some/folder") and "://" in local
