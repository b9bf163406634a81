"""Session helpers: spreading narrow inputs, path checks, work folders."""

from __future__ import annotations

import tempfile

from relayline.session import checkpoint_root, new_work_dir, path_exists, spread


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 1000, 1, cores * 2)
    assert spread(wide) is wide


def test_path_checks_and_work_folders(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert path_exists(spark, root)
    assert path_exists(spark, f"file:{root}")
    assert not path_exists(spark, f"{root}/missing")
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark))
    assert spark.sparkContext.getCheckpointDir() is not None
