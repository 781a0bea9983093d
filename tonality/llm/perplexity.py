"""Perplexity under a character n-gram model with interpolated modified Kneser-Ney smoothing.

The model is a set of tables, one for each length of n-gram, and is never held
in one place. Documents are packed into blocks of some megabytes. The distinct
n-grams of each block are joined with the tables, and only their probabilities
come back to the block, where its documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.llm.batches import mix, release, sized, steps, task, text_rows
from tonality.operators.lineage import freeze

#: Characters in the longest n-grams.
ORDER = 4
#: Bytes of text in a block, and in what is counted together.
BLOCK_BYTES, PART_BYTES = 16 << 20, 2 << 20
#: Characters that are hashed at a time; each takes some 70 bytes of memory meanwhile.
HASHED_CHARS = 1 << 18
#: A language's limit is so many times this quantile of its trusted texts' perplexities.
SLACK, QUANTILE = 2.0, 0.99
#: Characters before a text's first one.
START = "\n"


@dataclass(frozen=True)
class NgramModel:
    """`counts[k]` has the n-grams of k characters with their (continuation) counts, `discounts[k]` what is taken from counts of 1, 2 and more."""

    order: int
    counts: dict[int, DataFrame]
    discounts: dict[int, tuple[float, float, float]]
    letters: int


def _hashes(chars: np.ndarray, order: int) -> np.ndarray:
    """A hash of the `order` characters that begin at each place, as long as there are so many."""
    out = np.zeros(max(0, len(chars) - order + 1), np.uint64)
    for j in range(order):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += chars[j : j + len(out)]
    return out


def _ngrams(texts: list[str], order: int) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts in one string, each after its start; where the n-gram that ends in each of their characters begins; its hash."""
    joined = "".join([START * (order - 1) + t for t in texts])
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.arange(size.sum()) + np.repeat(np.arange(len(texts)) * (order - 1), size)
    chars = mix(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
    return joined, begin, _hashes(chars, order)[begin] if len(begin) else np.zeros(0, np.uint64)


def _distinct(texts: list[str], order: int) -> tuple[list[str], np.ndarray]:
    """The distinct n-grams of the texts, and how often each occurs."""
    part = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))) // HASHED_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    grams, found, counts = [], [], []
    for a, b in zip(cuts, cuts[1:]):
        joined, begin, hashes = _ngrams(texts[a:b], order)
        hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
        grams += [joined[i : i + order] for i in begin[first].tolist()]
        found.append(hashes)
        counts.append(n)
    _, first, which = np.unique(np.concatenate(found), return_index=True, return_inverse=True)
    return [grams[i] for i in first.tolist()], np.bincount(which, weights=np.concatenate(counts)).astype(np.int64)


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    n = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    y = n.get(1, 0) / max(1, n.get(1, 0) + 2 * n.get(2, 0))
    # Few n-grams may give no estimate for a count; half a count is taken then.
    return tuple(min(k, max(0.1, k - (k + 1) * y * n[k + 1] / n[k])) if n.get(k) and n.get(k + 1) else 0.5 for k in (1, 2, 3))


def count_ngrams(texts: DataFrame, text_col: str = "text", order: int = ORDER) -> DataFrame:
    """gram, n: every run of `order` characters in the texts, those across a text's start included; null and empty texts have none."""

    @task
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, PART_BYTES):
            grams, n = _distinct(batch.column("text").to_pylist(), order)
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(n, pa.int64())], names=["gram", "n"])

    rows = texts.select(texts[text_col].alias("text")).where("text != ''")
    return rows.mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def fit_ngrams(texts: DataFrame, text_col: str = "text", order: int = ORDER) -> NgramModel:
    """A model of all the texts."""
    counts = {order: freeze(count_ngrams(texts, text_col, order))}
    for k in range(order - 1, 0, -1):
        counts[k] = freeze(counts[k + 1].groupBy(F.substring("gram", 2, k).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    return NgramModel(order, counts, {k: _discounts(c) for k, c in counts.items()}, counts[1].count())


def _by_count(values: tuple[float, float, float]) -> Column:
    return F.when(F.col("n") == 1, values[0]).when(F.col("n") == 2, values[1]).otherwise(values[2])


def probabilities(grams: DataFrame, model: NgramModel, k: int | None = None) -> DataFrame:
    """gram, p: the probability of the last character of each distinct n-gram in `grams` after the others."""
    k = model.order if k is None else k
    if not k:
        return grams.withColumn("p", F.lit(1 / (model.letters + 1)))
    rest = _by_count(model.discounts[k])
    seen = model.counts[k].withColumn("head", F.substring("gram", 1, k - 1))
    heads = seen.groupBy("head").agg(F.sum("n").alias("total"), F.sum(rest).alias("rest"))
    grams = grams.select("gram", F.substring("gram", 1, k - 1).alias("head"), F.substring("gram", 2, k - 1).alias("tail"))
    lower = probabilities(grams.select(F.col("tail").alias("gram")).distinct(), model, k - 1).select(F.col("gram").alias("tail"), F.col("p").alias("lower"))
    found = grams.join(seen.select("gram", "n"), "gram", "left").join(heads, "head", "left").join(lower, "tail")
    own = F.coalesce((F.col("n") - rest) / F.col("total"), F.lit(0.0))
    return found.select("gram", (own + F.coalesce(F.col("rest") / F.col("total"), F.lit(1.0)) * F.col("lower")).alias("p"))


def score_perplexity(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """doc_id, lang, n_chars and `perplexity` per character for each row of `docs`; null for null and empty texts."""
    order = model.order

    @task
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(steps(batches, BLOCK_BYTES)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield pa.RecordBatch.from_pydict({"block": [(TaskContext.get().partitionId() << 32) + i], "content": [sink.getvalue().to_pybytes()]})

    def parts(content: bytes, limit: int) -> Iterator[pa.RecordBatch]:
        with pa.ipc.open_stream(content) as rows:
            yield from steps(rows, limit)

    @task
    def needed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, content in zip(batch.column("block").to_pylist(), batch.column("content")):
                grams: set[str] = set()
                for part in parts(content.as_py(), PART_BYTES):
                    grams.update(_distinct(part.column("text").to_pylist(), order)[0])
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(grams), pa.int64()), pa.array(list(grams), pa.string())], names=["block", "gram"])

    key = docs.schema[id_col].dataType.simpleString()

    def score(blocks: pa.Table, known: pa.Table) -> pa.Table:
        grams = "".join(known.column("gram").to_pylist())
        hashes = _hashes(mix(np.frombuffer(grams.encode("utf-32-le"), "<u4")), order)[::order]
        by_hash = np.argsort(hashes)
        hashes, logs = hashes[by_hash], np.log(known.column("p").to_numpy())[by_hash]
        out = []
        for content in blocks.column("content"):
            for part in parts(content.as_py(), HASHED_CHARS):
                texts = part.column("text").to_pylist()
                n = np.fromiter(map(len, texts), np.int64, len(texts))
                each = logs[np.searchsorted(hashes, _ngrams(texts, order)[2])] if n.any() else np.zeros(0)
                sums = np.bincount(np.repeat(np.arange(len(texts)), n), weights=each, minlength=len(texts))
                result = pa.array(np.exp(-sums / np.maximum(1, n)), mask=n == 0)
                out.append(pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), pa.array(n), result], names=["doc_id", "lang", "n_chars", "perplexity"]))
        release()
        return pa.Table.from_batches(out)

    chances = freeze(probabilities(freeze(count_ngrams(docs, text_col, order).select("gram")), model))
    # Both uses read the same shuffled blocks.
    packed = text_rows(docs, id_col, text_col, docs[lang_col].cast("string").alias("lang")).mapInArrow(pack, "block long, content binary").repartition("block")
    known = packed.mapInArrow(needed, "block long, gram string").join(chances, "gram")
    return packed.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, f"doc_id {key}, lang string, n_chars long, perplexity double")


def judge_perplexity(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The scores of `score_perplexity` with `highest`, the language's limit, and `kept`.

    `trusted` has the `id_col` of texts known to be good. The model learns from
    four fifths of them. The others set the limits: `SLACK` times the `QUANTILE`
    of their perplexities, by language; a language without any, null included,
    takes the quantile of all. A text that can't be judged (null, empty, or
    nothing is trusted) is kept.
    """
    trusted_key = trusted[id_col]
    columns = [docs[c].alias(name) for c, name in ((id_col, "doc_id"), (text_col, "text"), (lang_col, "lang"))]
    docs, id_col, text_col, lang_col = docs.select(*columns), "doc_id", "text", "lang"
    trusted = sized(trusted.select(trusted_key.alias("trusted_id")).where("trusted_id is not null").distinct())
    known = docs.join(trusted, docs[id_col] == F.col("trusted_id"), "left_semi")
    model = fit_ngrams(known.where(F.crc32(known[id_col].cast("string")) % 5 != 0), text_col)
    scores = freeze(score_perplexity(docs, model, id_col, text_col, lang_col))
    held_out = scores.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).join(trusted, F.col("doc_id") == F.col("trusted_id"), "left_semi")
    limit = F.percentile_approx("perplexity", QUANTILE, 10_000) * SLACK
    overall = held_out.agg(limit.alias("highest")).first()["highest"]
    by_lang = held_out.groupBy(F.col("lang").alias("of")).agg(limit.alias("highest"))
    highest = F.coalesce("highest", F.lit(overall).cast("double"))
    return scores.join(sized(by_lang), F.col("lang") == F.col("of"), "left").select(
        *scores.columns, highest.alias("highest"), F.coalesce(F.col("perplexity") <= highest, F.lit(True)).alias("kept")
    )
