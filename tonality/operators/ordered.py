"""Positions and running totals over a total order, without a single-task window.

A window ordered over a whole table (or over one hot group) moves every row
to one task. Here the rows are range-partitioned on the order instead; each
range numbers and totals its own rows, a small table of per-range totals
gives each range its offset, and the offsets are added back. The result is
exact for any range bounds, and no task holds more than one range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonality.operators.lineage import freeze

# Target rows per range; a range is one task of the windowed step.
ROWS_PER_RANGE = 2_000_000
# Offsets are broadcast only below this many (range, group) rows.
MAX_BROADCAST_OFFSETS = 1_000_000


def running_totals(df: DataFrame, order: Sequence[Column], sums: Sequence[str] = (),
                   groups: Sequence[str] = (), index: str | None = None,
                   rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add inclusive running totals of ``sums`` (as ``cum_<col>``) and a 1-based ``index``.

    Totals and positions restart for each combination of ``groups``. ``order``
    must be a total order within a group (ties would make positions arbitrary).
    """
    # The input is read once: cached while it is counted and the ranges are pinned.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    n_ranges = max(1, math.ceil(n / rows_per_range))
    keys = [F.col(g) for g in groups] + list(order)
    ranged = df.repartitionByRange(n_ranges, *keys).withColumn("_range", F.spark_partition_id())
    w = (Window.partitionBy("_range", *groups).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged
    for s in sums:
        local = local.withColumn(f"_loc_{s}", F.sum(s).over(w))
    local = local.withColumn("_loc__rows", F.count(F.lit(1)).over(w))
    # Pin the range assignment: totals and rows must see the same ranges.
    local = freeze(local)
    df.unpersist()

    totals = local.groupBy("_range", *groups).agg(
        F.count(F.lit(1)).alias("_tot__rows"), *[F.sum(s).alias(f"_tot_{s}") for s in sums])
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *groups,
        F.coalesce(F.sum("_tot__rows").over(before), F.lit(0)).alias("_off__rows"),
        *[F.coalesce(F.sum(f"_tot_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums])
    if totals.count() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    offsets = offsets.select(*[F.col(c).alias(f"_o{c}") if c in groups or c == "_range" else F.col(c)
                               for c in offsets.columns])
    cond = F.col("_range") == F.col("_o_range")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o{g}"))
    out = local.join(offsets, cond, "left").drop("_o_range", *[f"_o{g}" for g in groups])
    for s in sums:
        out = out.withColumn(f"cum_{s}", F.col(f"_loc_{s}") + F.col(f"_off_{s}"))
    if index:
        out = out.withColumn(index, F.col("_loc__rows") + F.col("_off__rows"))
    drop = ["_range", "_loc__rows", "_off__rows"] + [f"_loc_{s}" for s in sums] + [f"_off_{s}" for s in sums]
    return out.drop(*drop)


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank",
                rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Number rows 1, 2, 3 ... within each group along ``order`` (a total order)."""
    return running_totals(df, order=order, groups=groups, index=name, rows_per_range=rows_per_range)
