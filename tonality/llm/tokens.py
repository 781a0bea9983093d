"""Token ids of texts from a tokenizer file, word by word where the tokenizer allows it."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tokenizers
import zstandard
from pyspark.sql import DataFrame

from tonality.llm.batches import run_hashes, runs, spans, steps, task, text_rows

#: Words encoded as one text, with a blank or special token between them, and texts encoded in one call.
TOGETHER, TEXTS = 500, 16
#: Words that a task remembers with their ids, about 30 bytes each.
KNOWN = 1_000_000

_UPPER, _LETTER = np.zeros((2, 256), bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True


def _letters(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of A-Z, a-z and the letters from À to ÿ."""
    found = _LETTER[data]
    pair = np.flatnonzero(data[:-1] == 0xC3)
    pair = pair[(data[pair + 1] != 0x97) & (data[pair + 1] != 0xB7)]  # × and ÷
    found[pair] = found[pair + 1] = True
    return found


class WordTokenizer:
    """Encodes texts as the library does without special tokens added, each distinct word once.

    Words are looked up by a 64-bit hash where blanks give no ids of their own
    and only part words; with other tokenizers, texts are encoded whole. Where
    the vocabulary marks the ends of words, letters are looked up apart from the
    signs behind them, and in lower case if case makes no difference.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        self.library = tokenizers.Tokenizer.from_str(definition)
        parts = [self._alone([w])[0] for w in ("a", "b", "'s", "1")]
        self.by_word = self._alone([" a b \n's  1 "])[0] == [i for p in parts for i in p]
        self.mark = next((str(t) for t in self.library.get_added_tokens_decoder().values() if t.special and self._alone([str(t)])[0] == [self.library.token_to_id(str(t))]), None)
        self.kind = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        suffix, apart = json.loads(definition)["model"].get("end_of_word_suffix"), self._alone(["ab,'s", "ab", ",'s"])
        self.by_part = bool(self.by_word and self.mark and suffix and apart[0] == apart[1] + apart[2])
        self.any_case = self.by_part and self._alone(["AbÉ", "BA"]) == self._alone(["abÉ"]) + [[t.id for t in self.library.model.tokenize("ba")]]
        if self.by_part:
            self.last = np.zeros(self.library.get_vocab_size(), bool)
            self.last[[i for token, i in self.library.get_vocab().items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.kind)

    def _alone(self, texts: list[str]) -> list[list[int]]:
        # In parts, as the library holds far more than the ids until a call's results are dropped.
        parts = (texts[i : i + TEXTS] for i in range(0, len(texts), TEXTS))
        return [e.ids for part in parts for e in self.library.encode_batch_fast(part, add_special_tokens=False)]

    def _together(self, words: list[str], between: str) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in one array, and how many each has."""
        flat, sizes = [], []
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        for group, ids in zip(groups, self._alone([between.join(g) for g in groups])):
            ids = np.array(ids, self.kind)
            if between == " ":
                size = np.diff(np.flatnonzero(self.last[ids]), prepend=-1)
            else:
                mark = ids == self.library.token_to_id(between)
                size = np.diff([-1, *np.flatnonzero(mark), len(ids)]) - 1
                ids = ids[~mark]
            if len(size) != len(group):  # a word holds the mark itself
                each = self._alone(group)
                ids, size = np.array([i for x in each for i in x], self.kind), np.array(list(map(len, each)))
            flat.append(ids)
            sizes.append(size)
        return np.concatenate(flat), np.concatenate(sizes)

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As `_together`, for words of a-z alone: nothing precedes the merging of their letters."""
        each = [[t.id for t in self.library.model.tokenize(w)] for w in words]
        return np.array([i for x in each for i in x], self.kind), np.array(list(map(len, each)))

    def _learn(self, keys: np.ndarray, words: list[str], letters: np.ndarray) -> None:
        """Encode new words, of which `letters` marks those of letters alone, and remember their ids."""
        plain = letters & np.array([self.any_case and w.isascii() for w in words])
        for which, between in ((plain, ""), (letters & ~plain, " "), (~letters, self.mark)):
            at = np.flatnonzero(which)
            if len(at):
                own = [words[i] for i in at.tolist()]
                ids, size = self._together(own, between) if between else self._plain(own)
                first = len(self.ids) + np.cumsum(size) - size
                place = np.searchsorted(self.keys, keys[at])
                self.keys, self.first, self.size = (np.insert(old, place, new) for old, new in ((self.keys, keys[at]), (self.first, first), (self.size, size)))
                self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, integers of `kind`, and how many each text has."""
        if not (self.by_word and self.mark):
            each = self._alone(texts)
            return np.array([i for x in each for i in x], self.kind), np.array(list(map(len, each)), np.int64)
        parts = [t.encode() for t in texts]
        raw = b"\n".join([*parts, b""])
        data = np.frombuffer(raw, np.uint8)
        starts, ends = runs((data != 32) & (data != 10))
        if not len(starts):
            return np.zeros(0, self.kind), np.zeros(len(texts), np.int64)
        letters = np.zeros(len(starts), bool)
        if self.by_part:
            word_ends = ends
            other = np.flatnonzero(~_letters(data))  # the last byte is a line feed
            cut = other[np.searchsorted(other, starts)]
            letters = (cut > starts) & (data[cut] < 128)
            parts_of = 1 + (letters & (cut < ends))  # signs behind letters are a part of their own
            first = np.cumsum(parts_of) - parts_of
            behind = np.flatnonzero(parts_of == 2)
            cut = np.where(letters, cut, ends)
            starts, ends, letters = (np.repeat(x, parts_of) for x in (starts, cut, letters))
            own = first[behind] + 1
            starts[own], ends[own], letters[own] = cut[behind], word_ends[behind], False
            if self.any_case:
                capital = np.flatnonzero(_UPPER[data])
                at = np.searchsorted(starts, capital, "right") - 1
                data = data.copy()
                data[capital[letters[at]]] += 32
                raw = data.tobytes()
        keys, sample, word = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > KNOWN:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[place] != keys if len(self.keys) else np.ones(len(keys), bool))
        new = np.union1d(new, np.flatnonzero(place == len(self.keys)))
        if len(new):
            own = sample[new]
            self._learn(keys[new], [raw[a:b].decode() for a, b in zip(starts[own].tolist(), ends[own].tolist())], letters[own])
            place = np.searchsorted(self.keys, keys)
        size = self.size[place][word]
        ids = self.ids[spans(self.first[place][word], size)]
        begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
        before = np.append(0, np.cumsum(size))[np.searchsorted(starts, begins)]
        return ids, np.diff(before)


def encode_texts(docs: DataFrame, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and `ids`, its token ids with `end_id` last, packed and compressed (see `unpack`), for each row of `docs`.

    `definition` is the content of a tokenizer's JSON file. Null and empty texts give `end_id` alone.
    """

    @task
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = WordTokenizer(definition), zstandard.ZstdCompressor(level=1)
        end, width = np.array([end_id], tokenizer.kind).tobytes(), tokenizer.kind.itemsize
        for batch in steps(batches):
            ids, n = tokenizer.encode(batch.column("text").to_pylist())
            flat, cuts = ids.tobytes(), (np.append(0, np.cumsum(n)) * width).tolist()
            packed = [packer.compress(flat[a:b] + end) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "ids"])

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def id_kind(definition: str) -> str:
    """The numpy type of the integers that `encode_texts` packs."""
    return WordTokenizer(definition).kind.str


def unpack(ids: list[bytes], kind: str) -> list[np.ndarray]:
    """The token ids in values of `encode_texts`."""
    unpacker = zstandard.ZstdDecompressor()
    return [np.frombuffer(unpacker.decompress(x), kind) for x in ids]
