"""Where jobs keep their outputs and streaming state: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster it must be set (every executor has to reach it). Only a local
    session without the setting gets a fresh temporary folder, which is then
    recorded as its checkpoint folder.
    """
    value = spark.conf.get(CHECKPOINT_SETTING, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
    value = tempfile.mkdtemp(prefix="touchline-")
    spark.sparkContext.setCheckpointDir(value)
    return value


def job_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared folder for one job; fresh=True adds a unique run folder."""
    path = "/".join([shared_dir(spark), "touchline", *parts])
    if fresh:
        path += "/run-" + uuid.uuid4().hex[:12]
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write df once to the shared checkpoint folder and continue from the written copy.

    For a small intermediate that several branches of a plan read: the sources
    under it are scanned once, and a lost executor rereads the written copy
    instead of recomputing it.
    """
    try:
        context = df.sparkSession.sparkContext
    except PySparkException:
        # A remote session has no local context; the server's checkpoint folder applies.
        return df.checkpoint(eager=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


class Scratch:
    """Intermediate tables of one run, written to a new folder under the shared one.

    Every executor can read them, and a lost one costs no recomputation. A result that is read lazily
    still needs the tables it was made from, so only those given to drop() are removed.
    """

    def __init__(self, spark: SparkSession, *parts: str):
        self.spark = spark
        self.path = job_dir(spark, *parts, fresh=True)
        self.names: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write df under a name new to this run and return the written copy."""
        df.write.parquet(f"{self.path}/{name}", compression="zstd")
        self.names.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table that this run wrote and no longer needs."""
        self.names.remove(name)
        jvm, context = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        folder.getFileSystem(context.hadoopConfiguration()).delete(folder, True)
