"""File-system helpers on the Hadoop FileSystem API, so paths may be any URI
Spark can read (``file://``, ``hdfs://``, ``s3a://``).

Only metadata operations run on the Spark driver: existence checks, listings,
renames and marker files. Data is always read and written by executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly in ``path`` (empty when it does not exist)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isFile()]


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; atomic on HDFS and local file systems."""
    return bool(_fs(spark, src).rename(_path(spark, src), _path(spark, dst)))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    _fs(spark, path).create(_path(spark, path), True).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (a staging folder)."""
    _fs(spark, path).delete(_path(spark, path), True)


def scratch_dir(spark: SparkSession, prefix: str = "genoframe") -> str:
    """A fresh folder under the session's checkpoint directory.

    Clusters name a shared folder in ``spark.checkpoint.dir``; this function
    never falls back to a machine-local folder there. In local mode with no
    setting, it creates a temporary folder and sets it as the checkpoint
    directory, as a test session would.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for scratch output")
        import tempfile

        base = tempfile.mkdtemp(prefix=f"{prefix}-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    path = f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    mkdirs(spark, path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read from there."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        scratch_dir(spark)
    return df.checkpoint()
