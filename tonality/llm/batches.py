"""Helpers for the Arrow functions that Spark runs over text columns."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one step works on at once; a longer text is a step of its own.
STEP_BYTES = 2 << 20

#: Rows of keys or numbers that a join may send to every executor.
BROADCAST_ROWS = 2_000_000

#: Bytes of text that are hashed at a time.
HASHED_BYTES = 1 << 18

#: The base of rolling hashes, and its inverse in 64-bit arithmetic.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_MASK = (1 << 64) - 1


def text_rows(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> DataFrame:
    """The key and text of every row as `doc_id` and `text`, null texts as empty, and nothing else of `df`."""
    return df.select(df[id_col].alias("doc_id"), F.coalesce(df[text_col], F.lit("")).alias("text"), *more)


def sized(df: DataFrame, max_rows: int = BROADCAST_ROWS, entries: Column | None = None) -> DataFrame:
    """`df` marked for a broadcast if it has `max_rows` at most; a larger one is shuffled.

    Rows must be narrow, or `entries` tell for how many narrow ones each counts.
    """
    few = df.limit(max_rows + 1)
    n = few.count() if entries is None else few.agg(F.sum(1 + entries)).first()[0] or 0
    return F.broadcast(df) if n <= max_rows else df


def steps(batches: Iterable[pa.RecordBatch], limit: int = STEP_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `limit` bytes of text at most, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread integers over all 64 bits; different inputs stay different."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Memo:
    """Results for strings that recur, such as words, worked out in bulk.

    `compute` takes a list of new strings and returns one result for each, not
    None. Strings asked for lately stay known: beyond `limit` new ones, those
    that weren't asked for since the time before are forgotten, which bounds a
    worker's memory.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 120_000) -> None:
        self.compute, self.limit, self.recent, self.older = compute, limit, {}, {}

    def of(self, strings: set[str]) -> dict:
        """A mapping that holds a result for each of `strings`."""
        found = dict(zip(strings, map(self.recent.get, strings)))
        missing = [s for s, r in found.items() if r is None]
        again = {s: self.older[s] for s in missing if s in self.older}
        new = [s for s in missing if s not in again] if again else missing
        again.update(zip(new, self.compute(new) if new else (), strict=True))
        found.update(again)
        if len(self.recent) + len(again) > self.limit:
            self.recent, self.older = {}, self.recent
        if len(again) <= self.limit:
            self.recent.update(again)
        return found


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) in 64-bit arithmetic."""
    out = np.full(n, base & _MASK, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places starts[0], starts[0] + 1 ... of each span, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of true values begin and end."""
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


_BYTES = mix(np.arange(1, 257))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, worked out for about `HASHED_BYTES` bytes at a time."""
    out = np.zeros(len(starts), np.uint64)
    if not len(starts):
        return out
    parts = np.searchsorted(starts, np.arange(0, len(data) + HASHED_BYTES, HASHED_BYTES)).tolist()
    parts = [(a, b, starts[a], ends[b - 1]) for a, b in zip(parts, parts[1:]) if a < b]
    most = max(int(last - first) for _, _, first, last in parts)
    up, back = powers(BASE, most), powers(INVERSE, most)
    for a, b, first, last in parts:
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTES[data[first:last]] * up[: last - first], out=total[1:])
        out[a:b] = (total[ends[a:b] - first] - total[starts[a:b] - first]) * back[starts[a:b] - first]
    return mix(out)


def release() -> None:
    """Give free memory back to the system, as Spark keeps a worker's process for later tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def task(work: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """An Arrow function that releases its memory when a task ends."""

    @wraps(work)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release()

    return run
