"""How far metrics would move on other rows: bootstrap resamples in one pass.

Every row takes part in each resample as many times as a Poisson draw with mean
1 says, which needs no second look at the other rows. The draws follow from the
row's key, so all groups (models) see the same resamples. A task only keeps
sums: the weights of its rows by group, score range, label and prediction.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 1000
# Score ranges of about equal size from which a resample's curves are drawn.
RANGES = 500
# Rows whose draws are held at a time.
ROWS_AT_ONCE = 500

METRICS = ("auc_pr", "auc_roc", "weighted_f1", "accuracy")


def _scatter(x: np.ndarray) -> np.ndarray:
    """Spread whole numbers evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def poisson_draws(keys: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each key is drawn in each resample: Poisson with mean 1, the same for the same key and seed."""
    chance = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])
    limits = (chance * 2.0**53).astype(np.uint64)
    each = _scatter(np.arange(1, resamples + 1, dtype=np.uint64) + np.uint64(seed << 32))
    return np.searchsorted(limits, _scatter(keys.view(np.uint64)[:, None] ^ each) >> np.uint64(11), side="right")


def resampled_sums(scored: DataFrame, by: str, key: str, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Per group, score range (higher scores first), label and prediction: the rows in each resample, as ``sums``."""
    cuts = scored.groupBy(by).agg(F.percentile_approx("score", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("cuts"))
    edges = {r[by]: np.unique(r["cuts"]) for r in cuts.collect()}

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            names, keys = np.array(batch.column(by).to_pylist(), object), batch.column("_key").to_numpy()
            score, label, prediction = (batch.column(c).to_numpy() for c in ("score", "label", "prediction"))
            for name in set(names.tolist()):
                rows = np.flatnonzero(names == name)
                ranges = -np.searchsorted(edges[name], score[rows], side="left")
                cells, cell = np.unique(np.stack([ranges, label[rows], prediction[rows]]), axis=1, return_inverse=True)
                order = np.argsort(cell, kind="stable")
                for at in range(0, len(order), ROWS_AT_ONCE):
                    part = order[at : at + ROWS_AT_ONCE]
                    firsts = np.flatnonzero(np.diff(cell[part], prepend=-1))
                    found = np.add.reduceat(poisson_draws(keys[rows[part]], resamples, seed), firsts, axis=0)
                    for c, total in zip(cell[part][firsts].tolist(), found):
                        own = (name, int(cells[0, c]), float(cells[1, c]), float(cells[2, c]))
                        sums[own] = sums.get(own, 0) + total
        columns = list(zip(*sums)) or [()] * 4
        kinds = (pa.string(), pa.int32(), pa.float64(), pa.float64())
        yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(list(sums.values()), pa.list_(pa.int64()))], names=[*cell_names, "sums"])

    def merge(group: pa.Table) -> pa.Table:
        total = np.sum([np.array(x) for x in group.column("sums").to_pylist()], axis=0)
        return pa.table([*(group.column(c)[:1] for c in cell_names), pa.array([total], pa.list_(pa.int64()))], names=[*cell_names, "sums"])

    cell_names = [by, "range", "label", "prediction"]
    schema = f"{by} string, range int, label double, prediction double, sums array<long>"
    rows = scored.select(F.col(by).cast("string").alias(by), F.col(key).alias("_key"), "score", "label", "prediction")
    return rows.mapInArrow(add, schema).groupBy(*cell_names).applyInArrow(merge, schema)


def metrics_of_sums(cells: list) -> dict[str, np.ndarray]:
    """The four metrics of every resample from one group's rows of ``resampled_sums``; areas are NaN without both classes."""
    ranges = sorted({c["range"] for c in cells})
    pos, neg = np.zeros((2, len(ranges), len(cells[0]["sums"])))
    right, actual, predicted, true = 0, {}, {}, {}
    for c in cells:
        n = np.array(c["sums"], np.float64)
        (pos if c["label"] == 1 else neg)[ranges.index(c["range"])] += n
        actual[c["label"]] = actual.get(c["label"], 0) + n
        predicted[c["prediction"]] = predicted.get(c["prediction"], 0) + n
        if c["label"] == c["prediction"]:
            right, true[c["label"]] = right + n, true.get(c["label"], 0) + n
    tp, fp = np.cumsum(pos, axis=0), np.cumsum(neg, axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        precision = tp / (tp + fp)
        before = np.where(tp - pos + fp - neg > 0, (tp - pos) / (tp - pos + fp - neg), precision)
        both = np.where((tp[-1] > 0) & (fp[-1] > 0), 1.0, np.nan)
        f1 = sum(n * np.nan_to_num(2 * true.get(label, 0) / (n + predicted.get(label, 0))) for label, n in actual.items())
        return {
            "auc_pr": np.nansum(pos * (precision + before) / 2, axis=0) / tp[-1] * both,
            "auc_roc": (neg * (tp - pos / 2)).sum(axis=0) / (tp[-1] * fp[-1]) * both,
            "weighted_f1": f1 / (tp[-1] + fp[-1]),
            "accuracy": right / (tp[-1] + fp[-1]),
        }


def intervals(scored: DataFrame, by: str, key: str, resamples: int = RESAMPLES, seed: int = 42, level: float = 0.95) -> DataFrame:
    """``by``, metric, lower, upper: the middle ``level`` of each metric over all resamples.

    ``key`` is a whole number that tells rows apart and is the same for a row in
    every group. What reaches the driver is bounded by the number of groups.
    """
    groups: dict[str, list] = {}
    for r in resampled_sums(scored, by, key, resamples, seed).collect():
        groups.setdefault(r[by], []).append(r)
    out = []
    for name, cells in groups.items():
        for metric, values in metrics_of_sums(cells).items():
            values = values[~np.isnan(values)]
            low, high = np.quantile(values, [(1 - level) / 2, (1 + level) / 2]).tolist() if len(values) else (None, None)
            out.append((name, metric, low, high))
    return scored.sparkSession.createDataFrame(out, f"{by} string, metric string, lower double, upper double")
