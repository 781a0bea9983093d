"""Ranked lexical search: the best documents for each of a set of query texts, exactly.

A document is a sparse vector of term impacts, a query one of term weights, and
the score is their inner product in whole numbers. Each task arranges its
documents in a ball tree. No document in a ball can score more for a query than
the ball's centre plus the query's length times the ball's radius, so subtrees
are visited from the highest bound down, and the search for a query ends when no
bound reaches the score that its k-th best document has by then.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.llm.batches import spans, steps, task, text_rows
from tonality.operators.lineage import freeze

#: Bytes of query texts that are searched for at once, and documents in a leaf.
BLOCK_BYTES, LEAF = 1 << 16, 32
#: By how much bounds are raised, so that rounding never hides a document.
SLACK = 1 + 1e-9

#: Bytes of terms: ASCII letters, in lower case, digits and all of other characters; the rest are blanks.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_TERM_BYTES).split()


class BallTree:
    """Documents of one task in nested balls, with an upper bound of every query's scores in each.

    Row i has the `terms` and `impacts` (whole numbers) from first[i] on, size[i]
    of them, one at least. `weights` has a row of whole numbers for each query.
    """

    def __init__(self, first: np.ndarray, size: np.ndarray, terms: np.ndarray, impacts: np.ndarray, weights: np.ndarray, scale: np.ndarray) -> None:
        """scale: for each term, what its impacts are multiplied and its weights divided by; it only tightens the bounds."""
        self.first, self.size, self.terms, self.impacts, self.weights = first, size, terms, impacts, weights
        self.scaled, self.queries = impacts * scale[terms], weights / scale
        self.reach = np.sqrt((self.queries**2).sum(axis=1))
        self.norms = np.add.reduceat(self.scaled**2, first)
        self.bounds, self.children, self.leaves = [], [], {}
        open_nodes = [(self._node(np.arange(len(first))), np.arange(len(first)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if len(rows) > LEAF:
                halves = self._halves(rows)
                self.children[node] = [self._node(half) for half in halves]
                open_nodes += zip(self.children[node], halves)
            else:
                at = spans(first[rows], size[rows])
                self.leaves[node] = rows, terms[at], impacts[at], np.cumsum(size[rows]) - size[rows]

    def _along(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """The inner product of each row with a vector."""
        at = spans(self.first[rows], self.size[rows])
        return np.add.reduceat(self.scaled[at] * vector[self.terms[at]], np.cumsum(self.size[rows]) - self.size[rows])

    def _centre(self, rows: np.ndarray) -> np.ndarray:
        at = spans(self.first[rows], self.size[rows])
        return np.bincount(self.terms[at], self.scaled[at], self.weights.shape[1]) / len(rows)

    def _node(self, rows: np.ndarray) -> int:
        centre = self._centre(rows)
        norms, middle = self.norms[rows], centre @ centre
        # Differences of large squares: their rounding is added to the radius.
        radius = math.sqrt((norms - 2 * self._along(rows, centre) + middle + 1e-12 * (norms + middle)).max())
        self.bounds.append((self.queries @ centre + self.reach * radius) * SLACK + 1)
        self.children.append([])
        return len(self.bounds) - 1

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows on either side of the middle between two that lie far apart."""
        far = []
        vector = self._centre(rows)
        for _ in range(2):
            far.append(self._centre(rows[[np.argmax(self.norms[rows] - 2 * self._along(rows, vector))]]))
            vector = far[-1]
        order = np.argpartition(self._along(rows, far[0] - far[1]), len(rows) // 2)
        return rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]

    def search(self, query: int, keys: list, best: list[tuple], k: int) -> list[tuple]:
        """Up to k entries (-score, whether the key is null, key), lowest first: the best of `best` and of the rows, whose keys are `keys`."""
        weights, heap = self.weights[query], [(-self.bounds[0][query], 0)]
        while heap:
            least = -best[-1][0] if len(best) == k else 1
            bound, node = heapq.heappop(heap)
            if -bound < least:
                break
            for child in self.children[node]:
                if self.bounds[child][query] >= least:
                    heapq.heappush(heap, (-self.bounds[child][query], child))
            if node in self.leaves:
                rows, terms, impacts, starts = self.leaves[node]
                scores = np.add.reduceat(weights[terms] * impacts, starts)
                found = np.flatnonzero(scores >= least)
                if len(found):
                    new = [(-s, keys[r] is None, keys[r]) for s, r in zip(scores[found].tolist(), rows[found].tolist())]
                    best = heapq.nsmallest(k, best + new)
        return best


def _counted(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms of the text), and the numbers and frequencies of those terms that have one, for texts with a term."""

    @task
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            rows, n, terms, counts = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found = terms_of(text)
                if found:
                    own, times = np.unique(np.fromiter((t for t in map(number.get, found) if t is not None), np.int32), return_counts=True)
                    rows.append(row)
                    n.append(len(found))
                    terms.append(own)
                    counts.append(times.astype(np.int32))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(n, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, counts array<int>")


def _document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each of the queries' terms."""

    @task
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(zero_copy_only=False), minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_terms)), pa.array(total)], names=["term", "df"])

    rows = counted.select("terms").mapInArrow(add, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect()
    out = np.zeros(n_terms, np.int64)
    out[[r["term"] for r in rows]] = [r["df"] for r in rows]
    return out


def _search(docs: DataFrame, items: pa.Table, item_type: str, k: int) -> DataFrame:
    """The k best documents for each of a few items."""
    queries = [terms_of(t) for t in items.column("text").to_pylist()]
    number = {t: i for i, t in enumerate(sorted(set().union(*queries)))}
    counted = freeze(_counted(docs, number))
    n_docs, n_all = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in _document_frequencies(counted, len(number)).tolist()], np.int64)
    weights = np.zeros((len(queries), len(number)), np.int64)
    for row, terms in zip(weights, queries):
        np.add.at(row, [number[t] for t in terms], 1)
    weights *= weight

    @task
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, kind = [[] for _ in queries], None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            size = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            terms, counts = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
            rows = np.flatnonzero(size)
            if len(rows):
                length = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_all
                impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, size))
                tree = BallTree((np.cumsum(size) - size)[rows], size[rows], terms, impacts, weights, np.sqrt(np.maximum(weight, 1)))
                keys = batch.column("doc_id").take(pa.array(rows)).to_pylist()
                best = [tree.search(q, keys, found, k) for q, found in enumerate(best)]
        item = [q for q, found in enumerate(best) for _ in found]
        if item:
            keys, scores = [x[2] for found in best for x in found], [-x[0] for found in best for x in found]
            ids = items.column("item_id").combine_chunks().take(pa.array(item))
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), ids, pa.array(keys, kind), pa.array(scores, pa.int64())], names=["item", "item_id", "doc_id", "score"])

    found = counted.mapInArrow(search, f"item int, item_id {item_type}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last()))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k documents that match each item's text best.

    A term adds its weight, about 1000 times the logarithm of how rare it is
    among documents, times its impact, which grows with its frequency in the
    document and falls with the document's length; repeated terms of an item add
    again. Only scores above 0 count. Equal scores rank by doc_id, rows without
    one last. Null and empty texts match nothing; repeated documents rank apart,
    repeated rows of `items` are one item. Items are taken in blocks of
    `BLOCK_BYTES`, each searched for in all documents.
    """
    rows = text_rows(docs, id_col, text_col)
    items = items.select(items[item_col].alias("item_id"), items[item_text_col].alias("text")).where("text != ''").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    kind = items.schema["item_id"].dataType.simpleString()
    return reduce(DataFrame.unionAll, (_search(rows, items.where(block == b).toArrow(), kind, k) for b in range(blocks)))
