"""Where jobs keep intermediate tables and outputs they create themselves.

Jobs cut long lineages by writing to the folder the cluster names in
``spark.checkpoint.dir``; that folder must be shared by all executors.  Only a
local session without the setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, configured on first use.

    Reads ``spark.checkpoint.dir``.  When it is unset and Spark runs in local
    mode, a fresh folder is created for this process; on a cluster an unset
    value is an error, because a machine-local folder would not survive the
    loss of the machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or None
    if root is not None:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local-cluster") or not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="geomarts-checkpoints-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder path under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder under the shared checkpoint root and reads it back.

    The result has no lineage above the write, so it survives the loss of any
    executor without recomputing upstream shuffles, and consumers that read
    it more than once scan compact columnar files.  Unlike
    ``Dataset.checkpoint`` it does not compute the plan twice.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, deleted together when the job no longer reads them.

    Use as a context manager around the steps that read the tables.  A table
    that the returned result still reads is written with :func:`materialize`
    instead.  Only the folder this object created is removed.
    """

    def __init__(self, spark: SparkSession, name: str = "scratch"):
        self.spark = spark
        self.path = new_run_folder(spark, name)
        self._tables = 0

    def __enter__(self) -> Scratch:
        return self

    def table_path(self) -> str:
        """A fresh path inside the scratch folder."""
        self._tables += 1
        return f"{self.path}/t{self._tables:05d}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` as Parquet into the scratch folder and reads it back under the same schema."""
        path = self.table_path()
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Deletes one table that :meth:`keep` returned, ahead of the rest."""
        for folder in {name.rsplit("/", 1)[0] for name in df.inputFiles()}:
            if f"{self.path.rstrip('/').rsplit('/', 1)[-1]}/t" in folder:
                delete_folder(self.spark, folder)

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None,
                 trace: TracebackType | None) -> None:
        if self._tables:
            delete_folder(self.spark, self.path)


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps now.

    Spark keeps them until the garbage collector of its driver finds their plans unused, which can be
    much later than a job with many steps has disk for.
    """
    spark.sparkContext._jvm.System.gc()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the calling job created earlier in the same run."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


# HotSpot does not JIT-compile methods above 8,000 bytes of bytecode.  Spark's
# default limit for whole-stage generated methods is the JVM maximum (65,535),
# so a wide fused stage (scan, time parsing, zone search) can be generated as
# one method that then runs interpreted.  At 8,000 Spark falls back to
# per-operator code for such stages instead, which the JIT compiles.
JIT_METHOD_LIMIT = "8000"
_SPARK_DEFAULT_METHOD_LIMIT = "65535"


def tune_session(spark: SparkSession) -> None:
    """Applies settings that change speed, never results, unless the session already overrides them."""
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, _SPARK_DEFAULT_METHOD_LIMIT) == _SPARK_DEFAULT_METHOD_LIMIT:
        spark.conf.set(key, JIT_METHOD_LIMIT)
