"""Documents packed into training sequences of a fixed length, by best fit in rounds.

Documents longer than a sequence are cut; what is shorter than one is an item.
Items are dealt to groups of bounded size, and each group packs its own, longest
first, each into the fullest sequence that has room. Sequences that are nearly
full are done. The others are the items of the next round, dealt to fewer
groups, until one group is left or a round joins next to none of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.batches import sized, steps, task, text_rows
from tonality.llm.tokens import WordTokenizer, id_kind, unpack
from tonality.operators.lineage import freeze, run_folder

#: Items that one task packs, about.
GROUP = 16_384
#: A sequence is done when this share of it is filled; rounds go on while they join this share of the open sequences.
FULL, GAIN = 0.99, 0.01


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each item: the number of the item that opened its bin, its place there, and what its bin holds in the end.

    Items of 1 to `size` go longest first into the bin with the least room that is enough.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, places, room = np.zeros((3, len(lengths)), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        enough = rooms >> n
        if enough:
            left = n + (enough & -enough).bit_length() - 1
            opener = with_room[left].pop()
            if not with_room[left]:
                rooms ^= 1 << left
        else:
            left, opener = size, i
        bins[i], places[i], room[opener] = opener, size - left, left - n
        if left > n:
            with_room[left - n].append(opener)
            rooms |= 1 << (left - n)
    return bins, places, size - room[bins]


def pack_items(items: DataFrame, size: int) -> DataFrame:
    """item, bin, offset: a bin for each of `items` (item long, unique; length int, 1 to `size`), and its place there.

    A bin is named by the item at its start. Items in a bin leave no gaps.
    """

    def pack(rows: pa.Table) -> pa.Table:
        names = rows.column("item").to_numpy()
        bins, places, held = best_fit(rows.column("length").to_numpy(), size)
        return pa.table({"item": names, "bin": names[bins], "offset": pa.array(places, pa.int64()), "held": pa.array(held, pa.int32())})

    def packed(items: DataFrame, n: int, turn: int) -> DataFrame:
        groups = F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(-(-n // GROUP)))
        return freeze(items.groupBy(groups.alias("group")).applyInArrow(pack, "item long, bin long, offset long, held int"))

    n = items.count()
    found = packed(items, max(n, 1), 0)
    placed, turn = found.select("item", "bin", "offset"), 0
    while n > GROUP or not turn:
        open_bins = found.where((F.col("offset") == 0) & (F.col("held") < FULL * size)).select("item", F.col("held").alias("length"))
        n, turn = open_bins.count(), turn + 1
        if n < 2:
            break
        found = packed(open_bins, n, turn)
        moved = sized(found.where("offset > 0").select(F.col("item").alias("bin"), F.col("bin").alias("into"), F.col("offset").alias("after")))
        placed = placed.join(moved, "bin", "left").select(
            "item", F.coalesce("into", "bin").alias("bin"), (F.col("offset") + F.coalesce("after", F.lit(0))).alias("offset")
        )
        if found.where("offset > 0").count() < GAIN * n:
            break
    return placed


def pack_documents(docs: DataFrame, definition: str, end_id: int, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's ids, `end_id` last, into pieces of `size` and pack these into sequences of `size` ids at most.

    One row for each piece: doc_id, piece (from 0), start (the document's ids
    before it), ids (little-endian unsigned 32-bit integers), sequence_id (not
    consecutive) and offset (its place in the sequence; pieces leave no gaps).
    `definition` is the content of a tokenizer's JSON file. Only documents longer
    than `size` have several pieces. Null and empty texts are `end_id` alone. Rows
    with the same key, or none, are documents of their own.
    """
    spark, kind = docs.sparkSession, id_kind(definition)

    @task
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer, item = WordTokenizer(definition), zstandard.ZstdCompressor(level=1), TaskContext.get().partitionId() << 40
        end, width = np.array([end_id], tokenizer.kind).tobytes(), tokenizer.kind.itemsize
        for batch in steps(batches):
            ids, n = tokenizer.encode(batch.column("text").to_pylist())
            flat, ends = ids.tobytes(), (np.cumsum(n) * width).tolist()
            rows, piece, start, length, packed = [], [], [], [], []
            for row, (a, b) in enumerate(zip([0, *ends], ends)):
                own = flat[a:b] + end
                for k, at in enumerate(range(0, len(own), size * width)):
                    part = own[at : at + size * width]
                    rows.append(row)
                    piece.append(k)
                    start.append(k * size)
                    length.append(len(part) // width)
                    packed.append(packer.compress(part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(item, item + len(rows))), batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int32()), pa.array(packed, pa.binary())],
                names=["item", "doc_id", "piece", "start", "length", "packed"],
            )
            item += len(rows)

    @task
    def widen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, column="packed"):
            ids = pa.array([x.astype("<u4").tobytes() for x in unpack(batch.column("packed").to_pylist(), kind)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), ids], names=[*names, "ids"])

    rows = text_rows(docs, id_col, text_col)
    key = rows.schema["doc_id"].dataType.simpleString()
    folder = run_folder(spark, "sequence-pieces")
    rows.mapInArrow(cut, f"item long, doc_id {key}, piece int, start long, length int, packed binary").write.parquet(folder)
    pieces = spark.read.parquet(folder)
    whole = pieces.where(F.col("length") == size).select("*", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < size)
    placed = pack_items(rest.select("item", "length"), size).select("item", F.col("bin").alias("sequence_id"), "offset")
    names = ["doc_id", "piece", "start", "sequence_id", "offset"]
    return whole.unionByName(rest.join(placed, "item")).select(*names, "packed").mapInArrow(
        widen, f"doc_id {key}, piece int, start long, sequence_id long, offset long, ids binary"
    )
