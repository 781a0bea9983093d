"""Class-balanced sampling without replacement.

Every row gets a seeded uniform draw next to the scan. Per class, a
mergeable quantile sketch finds the draw below which the wanted number of
rows fall, and rows under their class's threshold are kept: two passes over
the data, no sort and no per-class window, so a class holding most of the
rows is handled like any other. The kept count per class is the target up
to the sketch's rank error (1 / accuracy of the class size).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(df: DataFrame, class_col: str, classes: Sequence, fraction: float,
                    seed: int = 42, accuracy: int = 100_000) -> DataFrame:
    """``floor(fraction * M / len(classes))`` rows of each class, M the rows of all ``classes``.

    A class with fewer rows than that is kept whole. Columns are unchanged.
    """
    eligible = df.where(F.col(class_col).isin(list(classes)))
    drawn = eligible.withColumn("_u", F.rand(seed))
    sizes = {r[0]: r[1] for r in eligible.groupBy(class_col).count().collect()}
    total = sum(sizes.values())
    target = math.floor(fraction * total / max(1, len(classes)))
    levels = {c: min(1.0, target / n) for c, n in sizes.items()}
    distinct_levels = sorted(set(levels.values()))
    q = drawn.groupBy(class_col).agg(F.percentile_approx("_u", distinct_levels, accuracy).alias("_q"))
    thresholds = []
    for r in q.collect():
        level = levels[r[0]]
        thresholds.append((r[0], 2.0 if level >= 1.0 else r["_q"][distinct_levels.index(level)]))
    schema = f"`{class_col}` {df.schema[class_col].dataType.simpleString()}, _t double"
    cut = df.sparkSession.createDataFrame(thresholds, schema)
    return drawn.join(F.broadcast(cut), class_col).where(F.col("_u") <= F.col("_t")).select(*df.columns)
