"""Versioned Parquet tables written by micro-batches.

Version ``n`` lives in ``<root>/version=<n>``.  Writing a version replaces
that folder only; a version counts once its ``_SUCCESS`` marker exists, so
readers never see a half-written batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version}"


def latest_before(spark: SparkSession, root: str, version: int) -> int | None:
    """The newest committed version older than ``version``, or None."""
    older = [v for v in committed_versions(spark, root) if v < version]
    return older[-1] if older else None


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed version, or an empty frame of ``schema``."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def read_all_versions(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of every committed version (for append-only tables split by batch)."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[version_path(root, v) for v in versions])
