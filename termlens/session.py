"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "termlens") -> SparkSession:
    """Return a session configured the way the jobs expect.

    The jobs build every timestamp with zone-independent expressions, but UTC is
    pinned anyway so that displayed values and ad-hoc SQL agree with them.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def dealt_out(df: DataFrame, column: str) -> DataFrame:
    """The rows dealt out by a column over as many tasks as a shuffle has partitions.

    For rows that take long to work on. Without a given number, adaptive execution
    merges partitions until they have enough bytes, and leaves most cores idle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a
    local-mode session without the setting gets a private temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        path = tempfile.mkdtemp(prefix="termlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder, one level per part. The library version
    is part of the path, so state written by another version is never reused."""
    from termlens import __version__

    return "/".join([shared_dir(spark), "termlens", __version__, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared folder."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def remove_created(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller got from ``fresh_dir`` and filled in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def path_key(path: str) -> str:
    """A short, stable folder name derived from an input path."""
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
