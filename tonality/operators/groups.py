"""Groups of rows that are connected, directly or through others."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.operators.lineage import freeze

# Lookup tables of narrow rows are broadcast up to this size.
MAX_BROADCAST_ROWS = 2_000_000


def _lookup(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS else df


def connected(links: DataFrame) -> DataFrame:
    """node, group (its smallest node) for every node that ``links`` (a, b) tie to another.

    In each round every node is tied to the smallest node around it, first its
    larger neighbours, then its smaller ones. Groups shrink to stars around
    their smallest node in a number of rounds that grows with the logarithm of
    their size. Each round is written to the checkpoint folder.
    """
    def closer(ties: DataFrame, around: DataFrame) -> DataFrame:
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        return ties.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))).where("a > b").distinct()

    down = freeze(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        up = down.select(F.col("b").alias("a"), F.col("a").alias("b"))
        down = closer(up, down.unionByName(up))
        down = freeze(closer(down, down))
        last, state = state, down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            ends = down.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
            return down.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(ends)


def linked_groups(rows: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    """The distinct keys of ``rows`` with ``group_id``, the smallest key of their group.

    Rows are linked when they agree in a column of ``by`` that is not null, so a
    group holds all that are linked directly or through others. Rows that agree
    in every column are counted together first: copies cost no links, however
    many there are.
    """
    rows = freeze(rows.select(key, *by).distinct())
    classes = freeze(rows.groupBy(*by).agg(F.min(key).alias("node"), F.count(F.lit(1)).alias("_n")).where(reduce(lambda a, b: a | b, (F.col(c).isNotNull() for c in by))))
    links = []
    for c in by:
        shared = classes.where(F.col(c).isNotNull()).groupBy(c).agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("_c")).where("_c > 1")
        links.append(classes.join(_lookup(shared), c).select(F.col("node").alias("a"), "b"))
    found = classes.join(connected(reduce(DataFrame.unionByName, links)), "node", "left")
    found = found.where("_n > 1 or group is not null").select(*[F.col(c).alias(f"_{c}") for c in by], F.coalesce("group", "node").alias("group_id"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by))
    return rows.join(_lookup(found), same, "left").groupBy(key).agg(F.min(F.coalesce("group_id", key)).alias("group_id"))
