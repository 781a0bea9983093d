"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are rounded down to a grid of whole numbers, so sums over any number of
vectors are exact. The scatter around the centre, as large as one vector's
length squared, is gathered from all tasks and split into a triangular factor
by Cholesky with pivoting. Rotations of pairs of its columns, until all are
orthogonal, give the components: a column's length is the deviation, its
direction the component. No product of the factor is formed, so small
eigenvalues stay accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.batches import task

#: Grid steps in a unit of an embedding's entries, and the largest number of steps from 0.
GRID, MOST = 64, 1 << 53


def cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to a positive semidefinite matrix: triangular up to the order of its rows, with a column for each rank."""
    left, columns = scatter.astype(np.float64), []
    least = len(left) * np.finfo(np.float64).eps * left.diagonal().max(initial=0)
    while len(columns) < len(left):
        pivot = int(left.diagonal().argmax())
        if not left[pivot, pivot] > least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left = left - np.outer(column, column)
        left[pivot], left[:, pivot] = 0, 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(scatter)).T


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The squared lengths of the factor's columns, falling, and their directions, once rotations have made them orthogonal.

    All columns are paired in each step, as in a round-robin tournament, and all pairs turn at once.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    n, rounding = len(columns), max(4, columns.shape[1]) * np.finfo(np.float64).eps
    seats, turned = np.arange(n), n > 0
    while turned:
        turned = False
        for _ in range(n - 1):
            i, j = seats[: n // 2], seats[: n // 2 - 1 : -1]
            a, b = columns[i], columns[j]
            aa, bb, ab = (np.einsum("kd,kd->k", x, y) for x, y in ((a, a), (b, b), (a, b)))
            far = np.abs(ab) > rounding * np.sqrt(aa * bb)
            if far.any():
                turned = True
                i, j, a, b, aa, bb, ab = (x[far] for x in (i, j, a, b, aa, bb, ab))
                z = (bb - aa) / (2 * ab)
                t = np.where(z < 0, -1.0, 1.0) / (np.abs(z) + np.hypot(1, z))
                cos = (1 / np.hypot(1, t))[:, None]
                sin = cos * t[:, None]
                columns[i], columns[j] = cos * a - sin * b, sin * a + cos * b
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
    size = np.einsum("kd,kd->k", columns, columns)
    order = np.argsort(-size, kind="stable")[: factor.shape[1]]
    return size[order], (columns[order] / np.sqrt(size[order])[:, None]).T


def _on_grid(batch: pa.RecordBatch, grid: int, dims: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The numbers of the usable rows and their vectors in grid steps, for each length of vector, or for `dims` alone."""
    vectors = batch.column("vector")
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for n in np.unique(sizes).tolist() if dims is None else [dims]:
        if not n:
            continue
        rows = np.flatnonzero(sizes == n)
        entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
        steps = np.floor(grid * pc.fill_null(entries, np.nan).to_numpy(zero_copy_only=False)).reshape(-1, n)
        usable = (np.abs(steps) <= MOST).all(axis=1)
        yield rows[usable], steps[usable].astype(np.int64)


def _summed(rows: DataFrame, measure: Callable[[Iterable[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum, over all tasks, of the matrices that `measure` makes of their rows; it must be small."""

    @task
    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = measure(batches)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(matrix))), pa.array(list(matrix), pa.list_(pa.float64()))], names=["row", "entries"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.array(x) for x in group.column("entries").to_pylist())
        return pa.table({"row": group.column("row")[:1], "entries": pa.array([total], pa.list_(pa.float64()))})

    kind = "row long, entries array<double>"
    return np.array([r["entries"] for r in rows.mapInArrow(parts, kind).groupBy("row").applyInArrow(add, kind).orderBy("row").collect()])


def _sums(rows: DataFrame, grid: int) -> tuple[int, list[int]]:
    """How many usable vectors there are of the commonest length, the longer one in a tie, and the sum of each entry."""

    @task
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, steps in _on_grid(batch, grid):
                if len(at):  # two halves, so that no sum leaves 64 bits
                    high, low = (steps >> 32).sum(axis=0), (steps & 0xFFFFFFFF).sum(axis=0)
                    columns = [np.full(steps.shape[1], x) for x in (steps.shape[1], len(at))]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*columns, np.arange(steps.shape[1]), high, low)], names=["dims", "n", "entry", "high", "low"])

    found = rows.mapInArrow(add, "dims long, n long, entry long, high long, low long")
    wide = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    found = found.groupBy("dims", "entry").agg(F.sum("n").alias("n"), wide("high"), wide("low"))
    rows = found.orderBy(F.col("n").desc(), F.col("dims").desc(), "entry").collect()
    rows = [r for r in rows if r["dims"] == rows[0]["dims"]]
    return (rows[0]["n"] if rows else 0), [(int(r["high"]) << 32) + int(r["low"]) for r in rows]


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding", grid: int = GRID) -> DataFrame:
    """Each usable vector in terms of the `components` principal components of all of them, each scaled to variance 1.

    vec_id; `whitened`, array<double>; `deviation`, the sum over its entries of
    (n * x - S)^2, where x is the entry in grid steps and S the sum of all n
    vectors' x, exact, or null beyond 64 bits. The same in every row: n;
    `explained`, the components' shares of the total variance, falling; and
    `identity_error`, the largest entry of the whitened vectors' covariance less
    the identity, as measured.

    Vectors that are null, hold a null, NaN or infinite entry, or one too large
    for exact sums, are left out, as are those of another length than most.
    Repeated rows count each time. Where the vectors span fewer dimensions than
    `components`, there are only so many; equal vectors have none.
    """
    rows = vectors.select(vectors[id_col].alias("vec_id"), vectors[vector_col].alias("vector"))
    n, sums = _sums(rows.select("vector"), grid)
    dims = len(sums)
    centre = np.array([round(s / n) if n else 0 for s in sums], np.int64)
    rest = np.array([s - n * c for s, c in zip(sums, centre.tolist())], np.int64)  # what the centre leaves of the sums
    shift = rest / max(n, 1)

    def scatter(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((dims, dims))
        for batch in batches:
            for _, steps in _on_grid(batch, grid, dims):
                near = (steps - centre).astype(np.float64)
                total += near.T @ near
        return total

    covariance = _summed(rows.select("vector"), scatter).reshape(dims, dims) / max(n, 1) - np.outer(shift, shift)
    values, directions = jacobi(cholesky(covariance))
    values, directions = values[:components], directions[:, :components]
    explained = (values / covariance.trace()).tolist() if len(values) else []
    scaled = directions / np.sqrt(values)

    def covary(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((len(values), len(values)))
        for batch in batches:
            for _, steps in _on_grid(batch, grid, dims):
                white = (steps - centre - shift) @ scaled
                total += white.T @ white
        return total

    error = float(np.abs(_summed(rows.select("vector"), covary) / n - np.eye(len(values))).max()) if len(values) else 0.0

    @task
    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, steps in _on_grid(batch, grid, dims):
                near = steps - centre
                if dims * (n * (int(np.abs(near).max(initial=0)) + 1)) ** 2 < 1 << 63:
                    deviation = ((n * near - rest) ** 2).sum(axis=1).tolist()
                else:
                    deviation = [sum((n * x - r) ** 2 for x, r in zip(row, rest.tolist())) for row in near.tolist()]
                white = (near - shift) @ scaled
                flat = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(values)), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(at)), flat, pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64())], names=["vec_id", "whitened", "deviation"])

    key = rows.schema["vec_id"].dataType.simpleString()
    same = [F.lit(n).cast("long").alias("n"), F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error")]
    return rows.mapInArrow(project, f"vec_id {key}, whitened array<double>, deviation long").select("*", *same)
