"""Spark session defaults for riskloom jobs."""

from __future__ import annotations

import os
import re
import tempfile
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every riskloom job relies on: UTC session time so that zone-less
# timestamps behave predictably, adaptive execution to coalesce small shuffle
# partitions and split skewed join partitions at run time, and Arrow for the
# few vectorised Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "riskloom",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the riskloom defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` as configured for the
    application (a shared file system). Only a local session may leave it unset:
    it gets a fresh private folder, which executors elsewhere could not read.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="riskloom-ckpt-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for an intermediate table."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{next(_counter)}-{os.getpid()}")


@contextmanager
def _own_shuffles_removed(spark: SparkSession):
    """Have the shuffle files of a write removed when it ends."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing an earlier run's table, and return what was
    written, so that later steps read the table instead of computing it again."""
    with _own_shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and expensive columns are computed once. The write's own
    shuffle files are removed when it ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with _own_shuffles_removed(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` before several passes over it. Stored columns are compressed, and a
    pass reads only those it uses."""
    return stored(df, "stored")


def ship_package(spark: SparkSession) -> None:
    """Make ``riskloom`` importable by Python workers (like ``--py-files``).

    Needed only by the stages that run Python in tasks (the LSTM and the
    streaming state function) when the package is not installed on the
    executors. The archive is built once per application on the driver and
    handed to ``addPyFile``, which serves it to every executor.
    """
    import shutil

    sc = spark.sparkContext
    if getattr(sc, "_riskloom_shipped", False):
        return
    import riskloom
    pkg = os.path.dirname(os.path.abspath(riskloom.__file__))
    folder = tempfile.mkdtemp(prefix="riskloom-package-")
    archive = shutil.make_archive(os.path.join(folder, "riskloom"), "zip",
                                  root_dir=os.path.dirname(pkg), base_dir="riskloom")
    sc.addPyFile(archive)
    sc._riskloom_shipped = True
