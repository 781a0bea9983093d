"""Cutting lineage in the cluster's shared checkpoint folder.

Jobs that must not recompute a step differently after an executor loss (range
assignments, random draws) materialise it with a reliable ``checkpoint``.
The folder comes from the session's ``spark.checkpoint.dir`` setting.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session in local mode runs on one machine, where a new temporary folder
    is shared by all its executor threads; it gets one when none is set. On a
    cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tonality-local-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context at the session's checkpoint folder, if it has none yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def freeze(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably so later stages read fixed rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's stored output, under the shared checkpoint folder.

    Every run writes to its own folder, so no run ever deletes another's output.
    """
    return os.path.join(checkpoint_root(spark), "tonality-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin rows over the cluster when the input has fewer partitions than cores.

    Heavy per-row work (stemming, model fitting) on a file read as one or two
    splits would otherwise run in one or two tasks. Large inputs already have
    more partitions than cores and are left as they are, with no shuffle.
    """
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def pack(df: DataFrame, rows_per_partition: int) -> DataFrame:
    """As few partitions as the row count needs, never more than the input has.

    Iterative learners run one small job per iteration; on small inputs,
    many near-empty tasks per iteration cost more than the work itself.
    """
    n = df.count()
    want = max(1, -(-n // rows_per_partition))
    have = df.rdd.getNumPartitions()
    if want >= have:
        return df
    return df.coalesce(want) if want > 1 else df.repartition(1)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
