"""Session helpers: shared work folders and the UTC convention.

Jobs write snapshots, versioned tables and stream checkpoints under a work
folder. On a cluster that folder must be shared storage, so it is taken from
``spark.checkpoint.dir``, the folder the cluster already names for lineage
cuts. Only a local-mode session without that setting gets a private
temporary folder, which is then also set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset on a cluster; sets a private one in local mode.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/lineage")
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; relayline needs a shared folder "
            "for work files on a cluster"
        )
    root = tempfile.mkdtemp(prefix="relayline-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root + "/lineage")
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/relayline/{name}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """Jobs read and render timestamps as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def unique_name(prefix: str) -> str:
    """A catalog or database table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def spread(df):
    """Round-robin a DataFrame over the session's cores when its scan yields
    fewer partitions than that (one large row group, a few files).

    Wide scans, as on a cluster reading many files, are left as they are, so
    this adds no shuffle there; for a narrow input it lets CPU-heavy parsing
    use every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system Spark resolves the path on.

    An error of that file system is raised, never taken for a missing path.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system Spark resolves it on."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(hadoop_path).toString()
