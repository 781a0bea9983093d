"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled documents: one of ordinary
text, one that also holds the fragments which set toxic documents apart. Each
word of a text, with the blanks around it, is a window. How many bytes shorter
a window gets under the toxic dictionary is its margin, and the largest margin
of a text is turned into a probability by a curve fitted on the labels. Word
stems are enough for a match, so inflected forms that no training document has
are found too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.batches import Memo, steps, task, text_rows
from tonality.llm.compression import WORD, Sizer
from tonality.operators.lineage import freeze

#: Labelled documents that a model is fitted on, about; of more, a hash of the text picks so many.
FIT_ROWS = 20_000
#: A fragment is toxic if it is in so many toxic documents at least, and so many times as often there as in others.
MIN_DOCS, MIN_RATIO = 5, 15
FRAGMENTS = (4, 5, 6)
#: Most entries taken from the word statistics: ordinary words, toxic words.
ORDINARY_WORDS, TOXIC_WORDS = 2_000, 20_000
TOXIC_BYTES = 4_000

LEVEL, MAX_MARGIN = 3, 40


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, and the probability of the toxic label for margins 0, 1, 2 ..."""

    ordinary: bytes
    toxic: bytes
    curve: tuple[float, ...]


def _margins(ordinary: bytes, toxic: bytes) -> Memo:
    sizers = [Sizer(d, LEVEL, 32) for d in (ordinary, toxic)]

    def compute(words: list[str]) -> list[int]:
        windows = [f" {w} ".encode() for w in words]
        plain, toxic_sizes = (s.sizes(windows) for s in sizers)
        return (plain - toxic_sizes).clip(0, MAX_MARGIN).tolist()

    return Memo(compute)


def _largest_margins(docs: DataFrame, ordinary: bytes, toxic: bytes) -> DataFrame:
    """`docs` has doc_id, text and maybe more columns; these come back without the text, with `margin`."""
    names = [c for c in docs.columns if c != "text"]

    @task
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins = _margins(ordinary, toxic)
        for batch in steps(batches):
            words = [set(WORD.findall(t.lower())) for t in batch.column("text").to_pylist()]
            known = margins.of(set().union(*words))
            found = pa.array([max(map(known.__getitem__, w), default=0) for w in words], pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), found], names=[*names, "margin"])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names]
    return docs.mapInArrow(measure, ", ".join([*kinds, "margin int"]))


def _documents_by_word(docs: DataFrame) -> DataFrame:
    """word, toxic, ordinary: in how many documents of either label each word is."""

    @task
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            seen = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update(set(WORD.findall(text.lower())))
            words = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict({"word": words, "toxic": [seen[1][w] for w in words], "ordinary": [seen[0][w] for w in words]})

    return docs.mapInArrow(count, "word string, toxic long, ordinary long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _fragments(word: str) -> set[str]:
    w = f" {word[:64]} "
    return {w[i : i + n] for n in FRAGMENTS for i in range(len(w) - n + 1)}


def _documents_by_fragment(words: DataFrame) -> DataFrame:
    @task
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for word, toxic, ordinary in zip(*(batch.column(c).to_pylist() for c in ("word", "toxic", "ordinary"))):
                for f in _fragments(word):
                    seen[0][f] += ordinary
                    seen[1][f] += toxic
            found = list(seen[0])
            yield pa.RecordBatch.from_pydict({"fragment": found, "toxic": [seen[1][f] for f in found], "ordinary": [seen[0][f] for f in found]})

    return words.mapInArrow(count, "fragment string, toxic long, ordinary long").groupBy("fragment").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _toxic_parts(word: str, toxic: set[str]) -> list[str]:
    """The stretches of a word, blanks around it included, that toxic fragments cover."""
    w = f" {word[:64]} "
    marked = [False] * len(w)
    for n in FRAGMENTS:
        for i in range(len(w) - n + 1):
            if w[i : i + n] in toxic:
                marked[i : i + n] = [True] * n
    return "".join(c if m else "\0" for c, m in zip(w, marked)).replace("\0", "\0\0").strip("\0").split("\0\0") if any(marked) else []


def _rising(counts: dict[int, list[int]]) -> tuple[float, ...]:
    """The share of toxic documents by margin, made to rise with it: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for m in range(MAX_MARGIN + 1):
        ordinary, toxic = counts.get(m, (0, 0))
        pools.append([toxic, toxic + ordinary, 1])
        while len(pools) > 1 and (not pools[-1][1] or not pools[-2][1] or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return tuple((toxic + 0.1) / (n + 1) for toxic, n, width in pools for _ in range(width))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on the rows of `labelled` whose label is 0 or 1; others are left out.

    About `max_rows` of them are used, picked by a hash of the text. Without a
    toxic fragment (few rows, or one label only) every text gets the same score.
    """
    rows = labelled.where(labelled[label_col].isin(0, 1)).select(F.coalesce(labelled[text_col], F.lit("")).alias("text"), labelled[label_col].cast("int").alias("toxic"))
    share = max_rows / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = freeze(rows)
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_ordinary = totals.get(1, 0), totals.get(0, 0)

    words = freeze(_documents_by_word(rows))
    often = F.col("toxic") * max(1, n_ordinary) > MIN_RATIO * (F.col("ordinary") + 0.5) * max(1, n_toxic)
    fragments = _documents_by_fragment(words).where((F.col("toxic") >= MIN_DOCS) & often)
    toxic = {r["fragment"] for r in fragments.orderBy(F.desc("toxic"), "fragment").limit(TOXIC_WORDS).collect()}
    parts: Counter = Counter()
    for r in words.where("toxic > 0").orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).collect() if toxic else []:
        for part in _toxic_parts(r["word"], toxic):
            parts[part] += r["toxic"]
    common = [r["word"] for r in words.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS).collect()]

    # The most frequent stand last, where zstandard refers to them at the least cost.
    ordinary = (" " + " ".join(common[::-1]) + " ").encode()
    added = "".join(p for p, _ in sorted(parts.items(), key=lambda x: (x[1], x[0]))).encode()[-TOXIC_BYTES:]
    counts: dict[int, list[int]] = {}
    for r in _largest_margins(rows, ordinary, ordinary + added).groupBy("margin", "toxic").count().collect():
        counts.setdefault(r["margin"], [0, 0])[r["toxic"]] = r["count"]
    return ToxicityModel(ordinary, ordinary + added, _rising(counts))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """doc_id, `margin` (bytes), `score` (probability of the toxic label) and `predicted` (1 from `threshold` on), a row for each row.

    Null and empty texts, and those without a letter, have margin 0.
    """
    found = _largest_margins(text_rows(docs, id_col, text_col), model.ordinary, model.toxic)
    score = F.element_at(F.array(*map(F.lit, model.curve)), F.col("margin") + 1)
    return found.withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
