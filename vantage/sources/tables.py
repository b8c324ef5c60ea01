"""Named Parquet tables in a data folder, and scratch storage for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    This is the folder named by ``spark.checkpoint.dir`` (or the one already
    given to the SparkContext).  With neither, a local session gets a fresh
    temporary folder; on a cluster a folder on the default file system is
    used, and a default file system that is each machine's own disk is an
    error, since executors could not read each other's files there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if not current:
        hadoop = sc._jsc.hadoopConfiguration()
        sc.setCheckpointDir(_own_folder(sc.master, hadoop.get("fs.defaultFS", "file:///")))
        current = sc.getCheckpointDir()
    return current


def _own_folder(master: str, default_fs: str) -> str:
    """A new scratch folder for a session that names none."""
    if master.split("[")[0] == "local":
        return tempfile.mkdtemp(prefix="vantage-")
    if default_fs.startswith("file:"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share: "
            f"the default file system {default_fs} is local to each machine"
        )
    return f"{default_fs.rstrip('/')}/tmp/vantage-{uuid.uuid4().hex[:12]}"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path inside the shared folder (not yet created)."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def persisted(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Cuts the lineage like ``checkpoint()``, but in a columnar format that
    later steps can prune; lost executors cost no recomputation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, place = _file_system(spark, path)
    return fs.exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder in order, without hidden and bookkeeping ones; none if it is missing."""
    fs, place = _file_system(spark, path)
    if not fs.exists(place):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(place)]
    return sorted(n for n in names if not n.startswith(("_", ".")))
