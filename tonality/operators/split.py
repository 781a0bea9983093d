"""Train, validation and test assignment.

``hash_split`` is a pure function of a key: the same review lands in the
same split on every run, on any partitioning and after any executor loss,
and no shuffle or join is needed to attach it. ``random_split`` draws a
seeded uniform number per row, as ``DataFrame.randomSplit`` does, but in a
single pass that labels every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.columns import as_col, let

SPLITS = ("train", "validation", "test")
DEFAULT_WEIGHTS = (0.6, 0.2, 0.2)


def _cut_points(weights: Sequence[float]) -> list[float]:
    total = float(sum(weights))
    acc, cuts = 0.0, []
    for w in weights[:-1]:
        acc += w / total
        cuts.append(acc)
    return cuts


def hash_bucket(key, seed: int = 42, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def split_of_bucket(bucket, weights: Sequence[float] = DEFAULT_WEIGHTS, names: Sequence[str] = SPLITS,
                    buckets: int = 100) -> Column:
    cuts = [round(c * buckets) for c in _cut_points(weights)]
    expr = None
    for cut, name in zip(cuts, names):
        expr = (F.when(as_col(bucket) < cut, F.lit(name)) if expr is None
                else expr.when(as_col(bucket) < cut, F.lit(name)))
    return expr.otherwise(F.lit(names[-1]))


def hash_split(key, seed: int = 42, weights: Sequence[float] = DEFAULT_WEIGHTS,
               names: Sequence[str] = SPLITS) -> Column:
    """Split name of a key: train below bucket 60, validation below 80, test otherwise."""
    return split_of_bucket(hash_bucket(key, seed), weights, names)


def random_split(seed: int = 42, weights: Sequence[float] = DEFAULT_WEIGHTS,
                 names: Sequence[str] = SPLITS) -> Column:
    """Seeded pseudo-random split name per row, independent of content.

    Apply it next to the scan: the draw depends on the partition and the row
    order within it, which a file scan reproduces after a task is retried.
    """
    def pick(u: Column) -> Column:
        expr = None
        for cut, name in zip(_cut_points(weights), names):
            expr = F.when(u < cut, F.lit(name)) if expr is None else expr.when(u < cut, F.lit(name))
        return expr.otherwise(F.lit(names[-1]))

    # One draw per row, shared by every branch of the choice.
    return let(F.rand(seed), pick)


def split_names(spark: SparkSession, names: Sequence[str] = SPLITS) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "split string")


def count_per_split(df: DataFrame, split: str = "split", names: Sequence[str] = SPLITS,
                    total_name: str | None = "all") -> DataFrame:
    """Rows per split, every split present (0 when empty), plus an overall row."""
    spark = df.sparkSession
    counts = df.groupBy(split).agg(F.count(F.lit(1)).alias("n_rows"))
    per = (split_names(spark, names).join(counts, "split", "left")
           .select("split", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))
    if total_name is None:
        return per
    total = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(total_name).alias("split"), "n_rows")
    return per.unionByName(total)
