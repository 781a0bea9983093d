"""SentencePiece encoding and decoding for vocabularies that are merged pair by pair.

The encoder keeps an agenda of neighbouring symbols whose union is a piece and
merges the one with the best score, the leftmost of equals, until none is left.
Short words take their steps together, in numpy; long or unusual ones have a
heap of their own. Words recur, so each is merged once in a while and looked up
from then on. Every new word is also given to the sentencepiece library, in
bulk; should they ever differ, the library's ids are used and the difference is
counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tonality.llm.batches import Memo, steps, task, text_rows

BLANK = "▁"
#: Symbols of the longest words that are merged together.
SHORT = 48
#: Bytes of text that a task works on at once, and distinct chunks that it remembers from before.
AT_ONCE, REMEMBERED = 1 << 19, 120_000
#: Chunks merged together, few enough for the processor's cache.
TOGETHER = 8_000
_NEVER = np.iinfo(np.int64).max
_CHUNK = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class PieceEncoder:
    """Encodes chunks of normalised text, in which `BLANK` stands for a blank."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor) -> None:
        size = range(library.get_piece_size())
        pieces = {library.id_to_piece(i): i for i in size if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i))}
        if any(library.is_unused(i) for i in size) or not any(library.is_byte(i) for i in size):
            raise ValueError("the vocabulary needs byte pieces and no unused ones")
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces):
            raise ValueError("a piece reaches over the end of a word")
        self.ids = pieces
        self.cost = {p: -library.get_score(i) for p, i in pieces.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._tabulate(len(size))

    def _tabulate(self, n: int) -> None:
        """Number the symbols (pieces by id, then other characters that pieces hold) and list the pairs that merge."""
        symbols = dict(self.ids)
        for c in sorted(set("".join(self.ids)) - symbols.keys()):
            symbols[c] = n = n + 1
        self.base = n + 1
        self.letters = np.full(0x110000, -1, np.int64)
        for s, i in symbols.items():
            if len(s) == 1:
                self.letters[ord(s)] = i
        order = {c: i for i, c in enumerate(sorted(set(self.cost.values())))}
        pairs = [(symbols[p[:k]] * self.base + symbols[p[k:]], order[self.cost[p]] * self.base + i) for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
        self.pairs, self.merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of symbols, the place of their union in the order of scores and its number, as one integer."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], _NEVER)

    def encode_all(self, chunks: list[str]) -> list[bytes]:
        """The packed ids of each chunk."""
        return [ids for i in range(0, len(chunks), TOGETHER) for ids in self._encode_some(chunks[i : i + TOGETHER])]

    def _encode_some(self, chunks: list[str]) -> list[bytes]:
        letters = self.letters[np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")]
        size = np.fromiter(map(len, chunks), np.int64, len(chunks))
        starts = np.cumsum(size) - size
        odd = (size > SHORT) | (np.minimum.reduceat(letters, starts) < 0)
        word = np.repeat(np.arange(len(chunks)), size)
        usual = ~odd[word]
        word, symbol = word[usual], letters[usual]
        done = []
        best = np.full(len(word), _NEVER)
        inner = np.flatnonzero(word[1:] == word[:-1])
        best[inner] = self._merges(symbol[inner], symbol[inner + 1])
        while len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            top = np.minimum.reduceat(best, first)
            n = np.diff(first, append=len(word))
            ended = np.repeat(top == _NEVER, n)
            done.append((word[ended], symbol[ended]))
            at = np.flatnonzero((best == np.repeat(top, n)) & ~ended)
            at = at[np.diff(word[at], prepend=-1) > 0]  # the leftmost of equals
            symbol[at] = best[at] % self.base
            left = ~ended
            left[at + 1] = False
            at = (np.cumsum(left) - 1)[at]
            word, symbol, best = word[left], symbol[left], best[left]
            for i in (at, at - 1):
                i = i[i >= 0]
                best[i] = _NEVER
                i = i[i + 1 < len(word)]
                i = i[word[i] == word[i + 1]]
                best[i] = self._merges(symbol[i], symbol[i + 1])
        word, symbol = (np.concatenate([d[k] for d in done] or [np.zeros(0, np.int64)]) for k in (0, 1))
        flat = symbol[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(chunks)))).tolist()
        out = [flat[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.flatnonzero(odd):
            out[i] = np.array(self.encode(chunks[i]), "<u4").tobytes()
        return out

    def encode(self, chunk: str) -> list[int]:
        symbols, cost = list(chunk), self.cost
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [(cost[pair], i, i + 1, pair) for i, pair in enumerate(map("".join, zip(symbols, symbols[1:]))) if pair in cost]
        heapify(agenda)
        while agenda:
            _, left, right, piece = heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != piece:
                continue  # a neighbour was merged with another one meanwhile
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            after[right] = -1
            if following < len(symbols):
                before[following] = left
                if (pair := piece + symbols[following]) in cost:
                    heappush(agenda, (cost[pair], left, following, pair))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + piece) in cost:
                heappush(agenda, (cost[pair], previous, left, pair))
        out = []
        for s in symbols:
            if s in self.ids:
                out.append(self.ids[s])
            elif s:
                out += [self.bytes[b] for b in s.encode()]
        return out


def _chunks(text: str) -> list[str]:
    """Keys of the words of a normalised text: a word after one blank stands for itself, any other chunk follows a `BLANK`."""
    if not text:
        return []
    if BLANK * 2 in text or text.endswith(BLANK):
        return [BLANK + c for c in _CHUNK.findall(text)]
    first, *rest = text.split(BLANK)
    return [BLANK + first, *rest] if first else rest


def _ids_of_chunks(library: sentencepiece.SentencePieceProcessor, corrected: set[str]) -> Memo:
    """The packed ids for each key of `_chunks`; keys for which the library had others go to `corrected`."""
    own = PieceEncoder(library)
    # The library puts a blank before whatever it is given, if the model says so.
    prefix = library.normalize("a").removesuffix("a")

    def compute(keys: list[str]) -> list[bytes]:
        chunks = [k[1:] if k.startswith(BLANK) else BLANK + k for k in keys]
        found = own.encode_all(chunks)
        expected = library.encode([c.removeprefix(prefix) for c in chunks], num_threads=1)
        flat = np.fromiter(chain.from_iterable(expected), "<u4").tobytes()
        ends = np.cumsum([4 * len(ids) for ids in expected]).tolist()
        for i, (start, end) in enumerate(zip([0, *ends], ends)):
            if found[i] != flat[start:end] and chunks[i] != prefix:  # the blank alone can't be asked for
                found[i] = flat[start:end]
                corrected.add(keys[i])
        return found

    return Memo(compute, REMEMBERED)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, with begin and end ids, and decode it again: a row for each row of `docs`.

    `model` is the content of a model file. `ids` holds the ids as little-endian
    unsigned 32-bit integers, `decoded` the text that they stand for, and
    `n_corrected` the number of words whose ids were taken from the library.
    Null texts count as empty and give the begin and end ids alone.
    """

    @task
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ends = [np.array([i], "<u4").tobytes() for i in (library.bos_id(), library.eos_id())]
        corrected: set[str] = set()
        memo = _ids_of_chunks(library, corrected)
        for batch in steps(batches, AT_ONCE):
            texts = [_chunks(t) for t in library.normalize(batch.column("text").to_pylist())]
            known = memo.of(set().union(*texts))
            packed = [ends[0] + b"".join(map(known.__getitem__, chunks)) + ends[1] for chunks in texts]
            decoded = library.decode([np.frombuffer(p, "<u4").tolist() for p in packed], num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(packed, pa.binary()), pa.array(decoded, pa.string()), pa.array([sum(map(corrected.__contains__, chunks)) if corrected else 0 for chunks in texts], pa.int64())],
                names=["doc_id", "ids", "decoded", "n_corrected"],
            )
            del texts, known, packed, decoded

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string, n_corrected long")
