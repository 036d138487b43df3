"""The folder where iterative jobs cut their lineage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    Iterative jobs write each round there with ``checkpoint()``; on a cluster
    it must be a folder every executor can reach. Raises if none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


class RoundFiles:
    """Writes each round of an iterative job as Parquet under the checkpoint folder.

    Reading a round back gives a plain relation with no history, so neither
    the lineage nor the optimizer's knowledge of earlier rounds grows with
    the number of rounds. Only folders written by this object are removed:
    a round's files once the next round no longer needs them, the rest when
    the session's JVM ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        import uuid

        root = require_checkpoint_dir(spark).rstrip("/")
        self.spark = spark
        self.base = f"{root}/{name}-{uuid.uuid4().hex}"
        self.written: list[str] = []
        self.count = 0

    def save(self, df, label: str):
        path = f"{self.base}/{label}-{self.count}"
        self.count += 1
        df.write.mode("errorifexists").parquet(path)
        self.written.append(path)
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, keep_last: int = 1) -> None:
        """Removes all but the newest ``keep_last`` rounds written here."""
        stale, self.written = self.written[:-keep_last] if keep_last else self.written, (
            self.written[-keep_last:] if keep_last else []
        )
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in stale:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
