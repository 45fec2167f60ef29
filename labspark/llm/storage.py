"""The folder for intermediate tables that all executors share."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use ``spark.checkpoint.dir``; a session without it (a local test run) gets a temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps that nothing needs any more.

    Spark deletes them when both Python and the JVM have dropped their plans,
    which a driver with spare memory would put off until disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def finished(df: DataFrame) -> DataFrame:
    """``df`` computed and checkpointed, once the shuffle files of earlier steps are gone."""
    ensure_checkpoint_dir(df.sparkSession)
    release_shuffles(df.sparkSession)
    return df.checkpoint()


class WrittenTable:
    """``df`` as a compressed table in the shared folder; ``remove`` deletes it when all is read."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        ensure_checkpoint_dir(self.spark)
        self.path = f"{self.spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(self.path)
        self.schema = df.schema

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def remove(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


class TextsByDocument(WrittenTable):
    """Texts stored in buckets of doc_id, so that joins on doc_id shuffle only the other side."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        ensure_checkpoint_dir(self.spark)
        self.name = f"texts_{uuid.uuid4().hex}"
        self.path = f"{self.spark.sparkContext.getCheckpointDir()}/{self.name}"
        buckets = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
        placed = df.repartition(buckets, "doc_id").write.bucketBy(buckets, "doc_id")
        placed.option("compression", "zstd").option("path", self.path).saveAsTable(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)
