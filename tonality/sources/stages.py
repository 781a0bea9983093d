"""A log of finished stages, by which later jobs and sessions find their output.

Every run of a stage writes to a new folder. Once it is complete, one row goes
to the log in the shared checkpoint folder. Readers take the newest run that
was made from the same input, so a new run replaces an earlier one without
deleting it, and a run that was stopped half-way is never read.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.operators.lineage import checkpoint_root, path_exists
from tonality.sources.tables import table_path

LOG_SCHEMA = "stage string, version string, folder string, finished_at timestamp"


def input_version(spark: SparkSession, root: str, names: Sequence[str]) -> str:
    """A key of the files behind some tables; it changes with their paths, sizes and times of change.

    Only the files' listing is read, not their content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(root, n) for n in names]).select("path", "length", "modificationTime"))
    key = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count(F.lit(1)), F.sum(key)).first()
    return f"{n}:{total}"


def _log_folder(spark: SparkSession) -> str:
    return os.path.join(checkpoint_root(spark), "tonality-stages")


def finished_runs(spark: SparkSession, stage: str, version: str) -> DataFrame | None:
    """The logged runs of a stage on one version of its input, or None before the first log entry."""
    folder = _log_folder(spark)
    if not path_exists(spark, folder):
        return None
    return spark.read.schema(LOG_SCHEMA).json(folder).where((F.col("stage") == stage) & (F.col("version") == version))


def renew(spark: SparkSession, stage: str, version: str, build: Callable[[], str]) -> str:
    """Run a stage and log the folder that ``build`` returns as its newest output."""
    folder = build()
    entry = spark.range(1).select(F.lit(stage).alias("stage"), F.lit(version).alias("version"),
                                  F.lit(folder).alias("folder"), F.current_timestamp().alias("finished_at"))
    entry.coalesce(1).write.mode("append").json(_log_folder(spark))
    return folder


def reuse(spark: SparkSession, stage: str, version: str, build: Callable[[], str]) -> str:
    """The folder of a stage's newest finished run on this input; without one, the stage runs now."""
    runs = finished_runs(spark, stage, version)
    newest = runs.orderBy(F.col("finished_at").desc()).first() if runs is not None else None
    return newest.folder if newest else renew(spark, stage, version, build)
