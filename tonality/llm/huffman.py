"""Token files: ids under a canonical Huffman code, in documents' order.

A token file set is a folder with two Parquet tables. `code` has the length of
each id's code word in bits; the words follow from the lengths. `blocks` has
runs of documents: their keys and numbers of ids, the bits of all their ids, and
the bit at which every 256th id begins. Any block can be read by itself, and the
stretches between those bits are decoded side by side.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.batches import task
from tonality.llm.tokens import encode_texts, id_kind, unpack
from tonality.operators.lineage import run_folder

#: Bits of the longest code word; more are allowed where the number of ids needs them.
MAX_BITS = 18
#: Ids in a block, about, and from one noted bit to the next.
BLOCK_IDS, STRETCH = 1 << 20, 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The lengths of an optimal prefix code none of whose words is longer than `max_bits`, for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    max_bits = max(max_bits, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves, packages, levels = counts[order].astype(np.float64), np.zeros(0), []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        merged = np.argsort(weights, kind="stable")
        levels.append(np.cumsum(merged < n))
        weights = weights[merged][: len(merged) // 2 * 2]
        packages = weights[::2] + weights[1::2]
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(levels):
        if not taken:
            break
        own = level[taken - 1]
        lengths[:own] += 1
        taken = 2 * (taken - own)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code with the given word lengths: words ascend by length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.bits = int(lengths.max(initial=1))
        span = np.left_shift(1, self.bits - lengths)
        self.words, self.lengths = np.zeros((2, int(ids.max(initial=0)) + 1), np.int64)
        self.words[ids] = (np.cumsum(span) - span) >> (self.bits - lengths)
        self.lengths[ids] = lengths
        self.id_at = np.repeat(ids, span).astype(np.uint32)
        self.length_at = np.repeat(lengths, span).astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of the ids, and the first bit of every `STRETCH`-th one."""
        lengths = self.lengths[ids]
        start = np.cumsum(lengths) - lengths
        shift = 64 - (start & 63) - lengths
        word, value = start >> 6, self.words[ids].astype(np.uint64)
        over = shift < 0
        own = np.where(over, value >> np.maximum(0, -shift).astype(np.uint64), value << np.maximum(0, shift).astype(np.uint64))
        out = np.zeros(word[-1] + 3, np.uint64)  # one spare for the last id, one for the reader's look ahead
        out[: word[-1] + 1] = np.bitwise_or.reduceat(own, np.flatnonzero(np.diff(word, prepend=-1)))
        out[word[over] + 1] |= value[over] << (64 + shift[over]).astype(np.uint64)
        return out.astype(">u8").tobytes(), start[::STRETCH]

    def decode(self, data: bytes, starts: np.ndarray, n: int) -> np.ndarray:
        """The `n` ids behind the bits, each stretch read from its own start."""
        words, at = np.frombuffer(data, ">u8").astype(np.uint64), starts.astype(np.int64)
        out = np.zeros((STRETCH, len(at)), np.uint32)
        for k in range(min(n, STRETCH)):
            if k == n - STRETCH * (len(at) - 1):
                at = at[:-1]  # the last stretch is shorter
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            seen = words[word] << bit | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - bit)
            seen = (seen >> np.uint64(64 - self.bits)).astype(np.int64)
            out[k, : len(at)] = self.id_at[seen]
            at = at + self.length_at[seen]
        return out.T.ravel()[:n]


def _count_ids(tokens: DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and how often: at most the vocabulary reaches the driver."""

    @task
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in unpack(batch.column("ids").to_pylist(), kind):
                n = np.bincount(ids, minlength=len(total))
                n[: len(total)] += total
                total = n
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").collect()
    return np.array([r["id"] for r in rows], np.int64), np.array([r["n"] for r in rows], np.int64)


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, put `end_id` after it, and write the ids in ascending order of `id_col` to a new `folder`.

    `definition` is the content of a tokenizer's JSON file. Null keys come first
    and rows with the same key next to each other; null texts count as empty.
    """
    spark, kind = docs.sparkSession, id_kind(definition)
    stored = run_folder(spark, "token-ids")
    encode_texts(docs, definition, end_id, id_col, text_col).write.parquet(stored)
    tokens = spark.read.parquet(stored)
    ids, counts = _count_ids(tokens, kind)
    lengths = code_lengths(counts)
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, length long").coalesce(1).write.parquet(os.path.join(folder, "code"))

    @task
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, shard, before = Code(ids, lengths), TaskContext.get().partitionId(), 0
        keys, parts, size = [], [], 0

        def block() -> pa.RecordBatch:
            data, starts = code.encode(np.concatenate(parts))
            columns = {"shard": [shard], "first": [before], "keys": [pa.concat_arrays(keys)], "sizes": [[len(p) for p in parts]], "bits": [data], "starts": [starts.astype("<u8").tobytes()]}
            return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([before], pa.int64()), pa.ListArray.from_arrays([0, len(parts)], columns["keys"][0]), pa.array(columns["sizes"], pa.list_(pa.int64())), pa.array(columns["bits"], pa.binary()), pa.array(columns["starts"], pa.binary())], names=list(columns))

        for batch in batches:
            for i, x in enumerate(unpack(batch.column("ids").to_pylist(), kind)):
                keys.append(batch.column("doc_id").slice(i, 1))
                parts.append(x)
                size += len(x)
                if size >= BLOCK_IDS:
                    yield block()
                    keys, parts, size, before = [], [], 0, before + size
        if parts:
            yield block()

    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(counts.sum()) // (64 * BLOCK_IDS))
    in_order = tokens.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    kind_of_key = tokens.schema["doc_id"].dataType.simpleString()
    in_order.mapInArrow(pack, f"shard int, first long, keys array<{kind_of_key}>, sizes array<long>, bits binary, starts binary").write.parquet(os.path.join(folder, "blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, `start` (the number of ids before it) and `ids` (little-endian unsigned 32-bit integers) of every document in a folder of token files."""
    code = np.array([tuple(r) for r in spark.read.parquet(os.path.join(folder, "code")).collect()], np.int64).reshape(-1, 2).T
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    before, total = {}, 0
    for r in blocks.groupBy("shard").agg(F.max(F.col("first") + size).alias("n")).orderBy("shard").collect():
        before[r["shard"]], total = total, total + r["n"]

    @task
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Code(*code)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                sizes = np.array(row["sizes"].as_py(), np.int64)
                ids = own.decode(row["bits"].as_py(), np.frombuffer(row["starts"].as_py(), "<u8"), int(sizes.sum())).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                starts = (ends - sizes).tolist()
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, pa.array(ends - sizes + row["first"].as_py() + before[row["shard"].as_py()]), pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends.tolist())], pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    key = blocks.schema["keys"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"doc_id {key}, start long, ids binary")
