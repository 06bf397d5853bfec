"""Writing folder-partitioned tables with few, evenly sized files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_for_partitioned_write(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Brings the rows of a folder together, in as few tasks as their size allows.

    The hint shuffles once, without sampling the input first; adaptive
    execution then merges small folders into one task and splits a large one
    (a busy day) over several.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], mode: str = "overwrite",
                      dynamic: bool = False) -> None:
    w = cluster_for_partitioned_write(df, partition_cols).write.mode(mode).partitionBy(*partition_cols)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
