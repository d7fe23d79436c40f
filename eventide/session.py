"""Session settings the jobs rely on, and the shared work folder.

Jobs set the session time zone to UTC so that casts between zoned and
wall-clock timestamps are stable. Anything a job writes (sinks, checkpoints,
lineage cuts) goes below the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``; nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Make the session evaluate zoned timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, registered with the SparkContext.

    Raises when the session names none: a job must not fall back to a local
    folder that other executors cannot see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    return "/".join([shared_root(spark), "eventide", *parts, uuid.uuid4().hex])


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """The same rows, written below the shared root and read back. This cuts their
    lineage, and Spark then plans joins by their true size; its estimate for an
    aggregate follows the size of what was aggregated."""
    path = work_dir(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_back(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """What a job wrote below ``path``. A job without rows may have left no file, or no folder."""
    nothing = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return nothing
    return spark.read.schema(nothing.schema).format(fmt).load(path).select(*nothing.columns)


@contextmanager
def own_database(spark: SparkSession) -> Iterator[str]:
    """A new database for one run's tables, dropped afterwards; tables of the user stay out of reach."""
    name = f"eventide_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")
