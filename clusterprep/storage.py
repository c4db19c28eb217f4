"""Where jobs put the files they write.

Jobs write their outputs, snapshots and stream checkpoints below the shared
folder the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh,
uniquely named sub-folder, so a job never overwrites or deletes earlier output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, taken from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a private temporary folder is created and registered as the checkpoint
    folder. On a cluster the setting is required, because a machine-local
    folder is not visible to executors on other hosts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="clusterprep-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of the job ``name``."""
    return f"{shared_root(spark)}/clusterprep/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualify(spark: SparkSession, path: str) -> str:
    """``path`` with its file-system scheme, as Spark reports it in ``_metadata``."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory."""
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def checkpointed(df):
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    Registers ``spark.checkpoint.dir`` with the SparkContext first when the
    setting was given but not yet applied.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)
