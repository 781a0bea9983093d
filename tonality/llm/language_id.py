"""Language identification by compression.

Each language has a raw-content zstandard dictionary: some of its training
texts. A text is cut into windows, the windows are compressed with every
dictionary, and the language with the smallest sum of sizes is taken. Windows
keep a long text from becoming its own dictionary, so all of it counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.llm.batches import steps, task, text_rows
from tonality.llm.compression import WORD, Sizer

#: Texts that a language's dictionary is made of, at most.
FIT_ROWS = 40
WINDOW_BYTES = 1_000
LEVEL = 5
#: The second-best size over the best, less 1, from which a choice is certain; below `MIN_MARGIN` it is rejected.
SURE_MARGIN, MIN_MARGIN = 0.10, 0.01


def plain(text: str) -> bytes:
    """The words of a text in lower case, without digits and symbols."""
    words = (w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in WORD.findall(text.lower()))
    return " ".join(filter(None, words)).encode()


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = FIT_ROWS) -> dict[str, bytes]:
    """A dictionary for each non-null value of `lang_col`: whole texts, up to `max_rows` of each language.

    A hash of the text picks them. Languages whose texts hold no letter get none.
    """
    rows = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].cast("string").alias("lang")).where("text is not null and lang is not null")
    by_hash = Window.partitionBy("lang").orderBy("h")
    hashes = rows.select("lang", F.xxhash64("text").alias("h")).distinct().withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= max_rows)
    picked = rows.withColumn("h", F.xxhash64("text")).join(F.broadcast(hashes), ["lang", "h"]).dropDuplicates(["lang", "h"])
    found: dict[str, list[bytes]] = {}
    for r in sorted(picked.collect(), key=lambda r: (r["lang"], r["n"])):
        if words := plain(r["text"]):
            found.setdefault(r["lang"], []).append(words)
    return {lang: b" ".join(words) for lang, words in found.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, `lang_pred`, `score` (0 to 1) and `rejected` for each row of `docs`.

    `lang_pred` is `und`, with score 0, for texts without a letter (null, empty)
    and if there are no dictionaries; of equal sizes the first language in
    alphabetical order wins. `rejected` marks choices whose margin is below
    `MIN_MARGIN`, `und` among them.
    """
    langs = sorted(dictionaries)

    @task
    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizers = [Sizer(dictionaries[x], LEVEL, WINDOW_BYTES) for x in langs]
        for batch in steps(batches):
            words = [plain(t) for t in batch.column("text").to_pylist()]
            n = np.array([-(-len(w) // WINDOW_BYTES) for w in words])
            windows = [w[i : i + WINDOW_BYTES] for w in words for i in range(0, len(w), WINDOW_BYTES)]
            owner = np.repeat(np.arange(len(words)), n)
            sums = np.array([np.bincount(owner, weights=s.sizes(windows), minlength=len(words)) for s in sizers]).reshape(len(langs), -1)
            best, margin = ["und"] * len(words), np.zeros(len(words))
            for i in np.flatnonzero(n) if langs else ():
                order = np.argsort(sums[:, i], kind="stable")
                best[i] = langs[order[0]]
                margin[i] = sums[order[1], i] / sums[order[0], i] - 1 if len(langs) > 1 else SURE_MARGIN
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(best, pa.string()), pa.array(np.minimum(1.0, margin / SURE_MARGIN)), pa.array(margin < MIN_MARGIN)],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(identify, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")
