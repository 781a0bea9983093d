"""Quality rules on repetition: how much of a text lies in duplicated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.batches import BASE, INVERSE, mix, powers, run_hashes, runs, steps, task, text_rows

#: Largest share of a text's word characters in repeated n-grams (words per n-gram: share), first occurrences not counted.
MAX_NGRAM_SHARE = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
#: Largest share of a text's characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.25

BLANK = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

_BLANK, _SYMBOL = np.zeros((2, 256), bool)
_BLANK[list(BLANK.encode())] = True
_SYMBOL[list(SYMBOLS.encode())] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars", "dup_line_chars")
SCHEMA = "doc_id {id}, " + ", ".join(f"{c} long" for c in COUNTS) + ", ngram_chars array<long>"


class RollingHashes:
    """Hashes of all runs of n words, for any n, from one running sum over the words of many texts."""

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        """words: a number or hash for each word; text: the number of the text that it belongs to, ascending."""
        self.total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words + 1) * powers(BASE, len(words)), out=self.total[1:])
        self.back = powers(INVERSE, len(words))
        self.text, self.salt = text, mix(text + 0x5151)

    def repeated(self, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of `starts` whose n words occur at several starts in their text, and which of them aren't the first."""
        starts = starts[starts + n <= len(self.text)]
        starts = starts[self.text[starts] == self.text[starts + n - 1]]
        key = (self.total[starts + n] - self.total[starts]) * self.back[starts] ^ self.salt[starts]
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        later, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
        later[order[1:]] = same
        shared[order[1:]] |= same
        shared[order[:-1]] |= same
        return starts[shared], later[shared]


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks each of `size` words that lies in a run of n words beginning at one of `starts`."""
    edge = np.bincount(starts, minlength=size + 1) - np.bincount(starts + n, minlength=size + 1)
    return np.cumsum(edge[:size]) > 0


def _measure(texts: list[str], lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    starts, ends = runs(~_BLANK[data])
    n_flat, edges = len(starts), np.cumsum([0, *(len(p) + 1 for p in parts)])
    n_words = np.diff(np.searchsorted(starts, edges))
    before = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # characters, not bytes
    chars, text = before[ends] - before[starts], np.repeat(np.arange(len(texts)), n_words)
    of = lambda marked: np.bincount(text[marked], weights=chars[marked], minlength=len(texts)).astype(np.int64)
    out = {"n_words": n_words, "word_chars": of(np.ones(n_flat, bool))}
    out["n_symbols"] = np.diff(np.append(0, np.cumsum(_SYMBOL[data]))[edges])

    lines = []
    for t in texts:
        full, seen, n_dup, dup = [x for x in t.split("\n") if x.strip(BLANK)], set(), 0, 0
        for x in full:
            if x in seen:
                n_dup, dup = n_dup + 1, dup + len(x)
            seen.add(x)
        lines.append((n_dup, sum(map(len, full)), dup))
    out["n_dup_lines"], out["line_chars"], out["dup_line_chars"] = np.array(lines, np.int64).reshape(-1, 3).T

    hashes = RollingHashes(run_hashes(data, starts, ends), text)
    starts, _ = hashes.repeated(np.arange(n_flat), WINDOW)
    out["n_repeat_words"] = np.bincount(text[covered(starts, WINDOW, n_flat)], minlength=len(texts))
    shares = []
    for n in lengths:  # ascending: a run can only repeat where its first words do
        starts, later = hashes.repeated(starts, n)
        shares.append(of(covered(starts[later], n, n_flat)))
    out["ngram_chars"] = np.array(shares, np.int64).T if shares else np.zeros((len(texts), 0), np.int64)
    return out


def repetition_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lengths: Iterable[int] = tuple(MAX_NGRAM_SHARE)) -> DataFrame:
    """What repeats within each text: one row per row of `docs`, with its `id_col` as doc_id.

    Words are runs of non-blank characters; lines count if they hold a word.
    `n_words`, `word_chars` (characters in words), `n_symbols`, `line_chars`;
    `n_dup_lines` and `dup_line_chars`: lines equal to an earlier one;
    `n_repeat_words`: words in 3-word windows that the text holds twice or more;
    `ngram_chars`: for each of `lengths` (3 or more), word characters in n-grams that an earlier one equals.

    Nulls count as empty texts, all of whose counts are 0. Repeated rows are
    measured apart; other columns of `docs` are ignored. Each task keeps about
    2 MB of text, or one longer text, at a time. Nothing is shuffled.
    """
    lengths = tuple(sorted(lengths))

    @task
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = _measure(batch.column("text").to_pylist(), lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in COUNTS), pa.array(found["ngram_chars"].tolist(), pa.list_(pa.int64()))],
                names=["doc_id", *COUNTS, "ngram_chars"],
            )

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(measure, SCHEMA.format(id=rows.schema["doc_id"].dataType.simpleString()))


def judge_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts of `repetition_counts` with two verdicts.

    `base_failed`: fewer than 50 words, or over half of them in repeated 3-word windows.
    `kept`: not so, and no share in repeated n-grams or lines is above its limit
    (`MAX_NGRAM_SHARE`, `MAX_LINE_SHARE`).
    """
    counts = repetition_counts(docs, id_col, text_col)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.col("dup_line_chars") <= MAX_LINE_SHARE * F.col("line_chars")
    for i, n in enumerate(sorted(MAX_NGRAM_SHARE)):
        within &= F.col("ngram_chars")[i] <= MAX_NGRAM_SHARE[n] * F.col("word_chars")
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & within)
