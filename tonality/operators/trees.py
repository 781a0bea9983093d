"""Decision trees and random forests grown on sparse features, over any number of rows.

The rows are cut into blocks of sparse entries, sorted by feature. Each level of
all trees takes one pass over the blocks: stored entries are counted by node,
bin and label, and zeros follow by subtracting these counts from the node's
total. So nothing dense is ever built, rows are never gathered, and only the
bins' limits and the chosen splits, one per node, reach Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BINS = 32
# Stored entries of a block; a task works on one block at a time.
BLOCK_ENTRIES = 1_000_000

SPLIT = "slot int, feature int, threshold double, l0 double, l1 double, r0 double, r1 double"
ENTRY_COUNTS = pa.schema({"slot": pa.int32(), "bin": pa.int32(), "negative": pa.int64(), "positive": pa.int64()})


def _entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of the non-zero entries of ML vectors."""
    _, _, indices, values = vectors.flatten()
    sizes = pc.fill_null(pc.list_value_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    features = (np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
    features[pc.is_valid(indices).to_numpy(zero_copy_only=False)[rows]] = indices.flatten().to_numpy()
    values = values.flatten().to_numpy()
    stored = values != 0
    return rows[stored], features[stored], values[stored]


def _count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, features, values = _entries(batch.column("features"))
        # Complex numbers sort by their real part, then by the other.
        found, n = np.unique(features + 1j * values, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.real.astype(np.int32)), pa.array(found.imag), pa.array(n)], names=["feature", "value", "n"])


def _limits(rows: DataFrame, n_rows: int, max_bins: int) -> np.ndarray:
    """The limits between each feature's bins, in order, as feature + limit * 1j.

    Features with few values, zero included, have a bin for each; others are cut
    at equal shares of the rows. So there are ``max_bins`` a feature at most.
    """
    stored = rows.select("features").mapInArrow(_count_values, "feature int, value double, n long").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    stored = stored.persist(StorageLevel.MEMORY_AND_DISK)
    zeros = stored.groupBy("feature").agg((F.lit(n_rows) - F.sum("n")).alias("n")).where("n > 0").select("feature", F.lit(0.0).alias("value"), "n")
    by_value = Window.partitionBy("feature").orderBy("value")
    up_to = F.sum("n").over(by_value)

    def share_of(n):
        return F.floor(n * max_bins / F.lit(n_rows))

    few = F.count(F.lit(1)).over(Window.partitionBy("feature")) <= max_bins
    cut = F.when(few | (share_of(up_to) > share_of(up_to - F.col("n"))), (F.col("value") + F.lead("value").over(by_value)) / 2)
    found = stored.unionByName(zeros).select("feature", cut.alias("limit")).where("limit is not null").toArrow()
    stored.unpersist()
    return np.sort(found["feature"].to_numpy() + 1j * found["limit"].to_numpy())


@dataclass
class _Bins:
    """Numbers for all features' bins, which rise with the feature and the value."""

    limits: np.ndarray
    n_features: int

    def of(self, features: np.ndarray, values) -> np.ndarray:
        return (np.searchsorted(self.limits, features + 1j * values) + features).astype(np.int32)

    def firsts(self) -> np.ndarray:
        """The first bin of every feature, and the number of bins."""
        features = np.arange(self.n_features + 1)
        return np.searchsorted(self.limits.real, features) + features


def _blocks(bins: _Bins):
    """Cut rows into blocks: their labels, and the row and bin of each stored entry in the order of bins."""

    def block(held: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        table = pa.concat_batches(held)
        rows, features, values = _entries(table["features"])
        found = bins.of(features, values)
        order = np.argsort(found, kind="stable")
        columns = [[x.tobytes()] for x in (table["label"].to_numpy().astype(np.int8), rows[order], found[order])]
        place = [pa.array([x], pa.int32()) for x in (TaskContext.get().partitionId(), number)]
        return pa.RecordBatch.from_arrays([*place, *(pa.array(c, pa.binary()) for c in columns)], names=["part", "number", "labels", "rows", "bins"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("features").flatten()[3].flatten())
            if size >= BLOCK_ENTRIES:
                yield block(held, number)
                held, size, number = [], 0, number + 1
        if held:
            yield block(held, number)

    return cut


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places starts[0], starts[0] + 1 ... of each span, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _place(n: int, rows: np.ndarray, values: np.ndarray, splits: list[tuple]) -> np.ndarray:
    """The node where each of ``n`` rows ends up.

    ``splits`` has, from the root down, the node, where its feature's entries
    begin and end in ``rows`` and ``values``, the limit, and whether zero lies above it.
    """
    at = np.ones(n, np.int32)
    levels: dict[int, list[tuple]] = {}
    for s in splits:
        levels.setdefault(s[0].bit_length(), []).append(s)
    for depth in sorted(levels):
        below = np.arange(1 << depth, dtype=np.int32)
        for node, *_, above in levels[depth]:
            below[node] = 2 * node + above
        to = below[at]
        for node, begin, end, limit, _ in levels[depth]:
            held = rows[begin:end]
            mine = at[held] == node
            to[held[mine]] = 2 * node + (values[begin:end][mine] > limit)
        at = to
    return at


def _split_table(tree: dict[int, dict]) -> tuple[list[int], np.ndarray, np.ndarray]:
    nodes = sorted(i for i, node in tree.items() if "feature" in node)
    return nodes, np.array([tree[i]["feature"] for i in nodes], np.int64), np.array([tree[i]["threshold"] for i in nodes], np.float64)


def _count_entries(trees: list[dict[int, dict]], slots: dict[tuple[int, int], int], bins: _Bins, n_chosen: int, seed: int):
    """Count the labels of the rows in each open node, in all (as the bin after the last) and by bin of their stored entries."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = bins.firsts()
        width = int(firsts[-1]) + 1
        tables = [_split_table(tree) for tree in trees]
        cuts = [(nodes, features, bins.of(features, limits), bins.of(features, 0.0)) for nodes, features, limits in tables]
        chosen = {key: np.sort(np.random.default_rng([seed, *key]).choice(bins.n_features, n_chosen, replace=False)) for key in slots} if n_chosen < bins.n_features else {}
        open_nodes: dict[int, list[int]] = {}
        for tree, node in slots:
            open_nodes.setdefault(tree, []).append(node)

        def keys_of(block: dict) -> Iterator[np.ndarray]:
            labels, rows, found = (np.frombuffer(block[c], t) for c, t in (("labels", np.int8), ("rows", np.int32), ("bins", np.int32)))
            columns = np.searchsorted(found, firsts)
            for tree, nodes in open_nodes.items():
                split, features, limits, zeros = cuts[tree]
                at = _place(len(labels), rows, found, list(zip(split, columns[features], columns[features + 1], limits, zeros > limits)))
                slot_of = np.full(max(int(at.max()), *nodes) + 1, -1)
                slot_of[nodes] = [slots[tree, node] for node in nodes]
                slot = slot_of[at]
                # A forest's trees take each row as often as a Poisson draw with mean 1 says, the same at every level.
                times = np.random.default_rng([seed, tree, block["part"], block["number"]]).poisson(1, len(labels)) if len(trees) > 1 else np.ones(len(labels), np.int64)
                times[slot < 0] = 0
                whole = (slot * width + width - 1) * 2 + labels
                yield np.repeat(whole, times)
                if chosen:
                    picked = np.concatenate([chosen[tree, node] for node in nodes])
                    sizes = columns[picked + 1] - columns[picked]
                    places = _spans(columns[picked], sizes)
                    owner = np.repeat(np.repeat([slots[tree, node] for node in nodes], n_chosen), sizes)
                    places = places[slot[rows[places]] == owner]
                    held, own = rows[places], found[places]
                else:
                    held, own = rows, found
                often = times[held]
                yield np.repeat((slot[held] * width + own) * 2 + labels[held], often)

        for batch in batches:
            for block in batch.to_pylist():
                keys, n = np.unique(np.concatenate(list(keys_of(block))), return_counts=True)
                place, label = keys // 2, keys % 2
                columns = (place // width, place % width, n * (1 - label), n * label)
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, ENTRY_COUNTS.types)], schema=ENTRY_COUNTS)

    return count


def _gini(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
    n = negative + positive
    return 1 - (negative / n) ** 2 - (positive / n) ** 2


def _best_split(bins: _Bins):
    """The split that makes a node purest, with the label counts on both sides; without one, all rows count as left.

    Of equal splits the one with the lowest feature and threshold is taken.
    """

    def best(node: pa.Table) -> pa.Table:
        firsts = bins.firsts()
        found = node["bin"].to_numpy()
        counts = np.stack([node["negative"].to_numpy(), node["positive"].to_numpy()]).astype(np.float64)
        total = counts[:, found == firsts[-1]].sum(axis=1)
        order = np.argsort(found)[:-1]  # without the node's total
        found, counts = found[order], counts[:, order]
        split = (None, None, *total.tolist(), 0.0, 0.0)
        if len(found):
            features = np.searchsorted(firsts, found, side="right") - 1
            begins = np.flatnonzero(np.diff(features, prepend=-1))
            held = features[begins]
            zeros = total[:, None] - np.add.reduceat(counts, begins, axis=1)
            found, counts = np.concatenate([found, bins.of(held, 0.0)]), np.concatenate([counts, zeros], axis=1)
            order = np.argsort(found, kind="stable")
            found, counts = found[order], counts[:, order]
            features = np.searchsorted(firsts, found, side="right") - 1
            # A feature's rows add up to the node's, so what came before it is a multiple of the total.
            before = total[:, None] * (np.cumsum(np.diff(features, prepend=-1) > 0) - 1)
            left = np.cumsum(counts, axis=1) - before
            right = total[:, None] - left
            ends = np.diff(found, append=-1) != 0
            useful = np.flatnonzero(ends & (found + 1 < firsts[features + 1]) & (left.sum(axis=0) > 0) & (right.sum(axis=0) > 0))
            if len(useful):
                left, right, n = left[:, useful], right[:, useful], total.sum()
                gain = _gini(*total) - left.sum(axis=0) / n * _gini(*left) - right.sum(axis=0) / n * _gini(*right)
                i = int(np.argmax(gain))
                if gain[i] > 0:
                    feature = int(features[useful[i]])
                    limit = float(bins.limits[found[useful[i]] - feature].imag)
                    split = (feature, limit, *left[:, i].tolist(), *right[:, i].tolist())
        types = (pa.int32(), pa.int32(), *[pa.float64()] * 5)
        return pa.table([pa.array([v], t) for v, t in zip((node["slot"][0].as_py(), *split), types)], names=["slot", "feature", "threshold", "l0", "l1", "r0", "r1"])

    return best


def grow_trees(train: DataFrame, n_trees: int = 1, max_depth: int = 10, max_bins: int = MAX_BINS, all_features: bool = True,
               seed: int = 42, features: str = "features", label: str = "label") -> list[dict[int, dict]]:
    """Trees by Gini impurity for labels 0 and 1; rows with another label or without features take no part.

    Several trees each learn from a bootstrap sample. Without ``all_features``,
    every node chooses among as many random features as the square root of their number.

    A tree maps node ids to the node's `feature` and `threshold` (missing in
    leaves) and to how many training rows of each label came by. The children of
    node i are 2 i and 2 i + 1, the root is 1.
    """
    rows = train.where(train[label].isin(0, 1) & train[features].isNotNull()).select(F.col(label).cast("double").alias("label"), F.col(features).alias("features"))
    trees: list[dict[int, dict]] = [{1: {"negative": 0.0, "positive": 0.0}} for _ in range(n_trees)]
    first = rows.first()
    if first is None:
        return trees
    n_features = len(first["features"])
    bins = _Bins(_limits(rows, rows.count(), max_bins), n_features)
    n_chosen = n_features if all_features else math.ceil(math.sqrt(n_features))
    blocks = rows.mapInArrow(_blocks(bins), "part int, number int, labels binary, rows binary, bins binary").persist(StorageLevel.MEMORY_AND_DISK)
    open_nodes = [(tree, 1) for tree in range(n_trees)]
    try:
        for _ in range(max_depth):
            slots = {key: slot for slot, key in enumerate(open_nodes)}
            counts = blocks.mapInArrow(_count_entries(trees, slots, bins, n_chosen, seed), "slot int, bin int, negative long, positive long")
            counts = counts.groupBy("slot", "bin").agg(F.sum("negative").alias("negative"), F.sum("positive").alias("positive"))
            splits = counts.groupBy("slot").applyInArrow(_best_split(bins), SPLIT).collect()  # one for each open node
            keys, open_nodes = open_nodes, []
            for s in sorted(splits):
                tree, node = keys[s["slot"]]
                trees[tree][node] = {"negative": s["l0"] + s["r0"], "positive": s["l1"] + s["r1"]}
                if s["feature"] is not None:
                    trees[tree][node] |= {"feature": s["feature"], "threshold": s["threshold"]}
                    for child, negative, positive in ((2 * node, s["l0"], s["l1"]), (2 * node + 1, s["r0"], s["r1"])):
                        trees[tree][child] = {"negative": negative, "positive": positive}
                        if negative and positive:
                            open_nodes.append((tree, child))
            if not open_nodes:
                break
    finally:
        blocks.unpersist()
    return trees


def grow_tree(train: DataFrame, max_depth: int = 10, max_bins: int = MAX_BINS, features: str = "features", label: str = "label") -> dict[int, dict]:
    """One tree on all rows and features, as ``grow_trees`` describes it."""
    return grow_trees(train, 1, max_depth, max_bins, features=features, label=label)[0]


def join_leaves(tree: dict[int, dict]) -> dict[int, dict]:
    """The tree without splits between leaves that predict the same; predictions stay as they are."""
    out = {i: dict(node) for i, node in tree.items()}
    for i in sorted(tree, reverse=True):
        below = [out.get(2 * i), out.get(2 * i + 1)]
        if all(below) and not any("feature" in node for node in below) and len({node["positive"] > node["negative"] for node in below}) == 1:
            out[i] = {c: out[i][c] for c in ("negative", "positive")}
            del out[2 * i], out[2 * i + 1]
    return out


def _leaves(trees: list[dict[int, dict]], shares: bool):
    """A column function from vectors to the label counts of their leaves, added up over the trees, or to the labels' shares."""

    @F.arrow_udf("struct<negative: double, positive: double>")
    def leaves(vectors: pa.Array) -> pa.Array:
        rows, features, values = _entries(vectors)
        order = np.argsort(features, kind="stable")
        rows, features, values = rows[order], features[order], values[order]
        raw = np.zeros((2, len(vectors)))
        for tree in trees:
            nodes, split, limits = _split_table(tree)
            begins, ends = np.searchsorted(features, split), np.searchsorted(features, split, side="right")
            at = _place(len(vectors), rows, values, list(zip(nodes, begins, ends, limits, limits < 0)))
            counts = np.zeros((2, max(tree) + 1))
            counts[:, list(tree)] = [[n[c] for n in tree.values()] for c in ("negative", "positive")]
            raw += (counts / np.maximum(counts.sum(axis=0), 1) if shares else counts)[:, at]
        return pa.StructArray.from_arrays([pa.array(raw[0]), pa.array(raw[1])], names=["negative", "positive"])

    return leaves


def tree_scores(nodes: dict[int, dict] | list[dict[int, dict]], rows: DataFrame, features: str = "features") -> DataFrame:
    """Add `raw_negative`, `raw_positive` and the `prediction`: 1 if the second is higher.

    They are the label counts of a row's leaf or, for a list of trees, the labels' shares there, added up.
    """
    trees = nodes if isinstance(nodes, list) else [nodes]
    found = rows.withColumn("_leaf", _leaves(trees, isinstance(nodes, list))(F.col(features)))
    scored = found.withColumns({"raw_negative": F.col("_leaf.negative"), "raw_positive": F.col("_leaf.positive")})
    return scored.withColumn("prediction", (F.col("raw_positive") > F.col("raw_negative")).cast("double")).drop("_leaf")


@dataclass
class TreesModel:
    """Grown trees, which score rows like a Spark ML model."""

    trees: dict[int, dict] | list[dict[int, dict]]

    def transform(self, rows: DataFrame) -> DataFrame:
        raw = F.array("raw_negative", "raw_positive")
        both = F.greatest(F.col("raw_negative") + F.col("raw_positive"), F.lit(1.0))
        scored = tree_scores(self.trees, rows)
        return scored.withColumns({"rawPrediction": array_to_vector(raw), "probability": array_to_vector(F.transform(raw, lambda x: x / both))}).drop("raw_negative", "raw_positive")


@dataclass
class DecisionTree:
    """A tree on all features; ``fit`` takes any number of rows."""

    max_depth: int = 10

    def fit(self, train: DataFrame) -> TreesModel:
        return TreesModel(join_leaves(grow_tree(train, self.max_depth)))


@dataclass
class RandomForest:
    """Trees on bootstrap samples and the square root of the features per split; ``fit`` takes any number of rows."""

    n_trees: int = 50
    max_depth: int = 5
    seed: int = 42

    def fit(self, train: DataFrame) -> TreesModel:
        trees = grow_trees(train, self.n_trees, self.max_depth, all_features=False, seed=self.seed)
        return TreesModel([join_leaves(tree) for tree in trees])
