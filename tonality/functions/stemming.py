"""Stemming as Arrow UDFs.

Stems depend on the token alone, so each Python worker process keeps a memo
of the tokens it has stemmed, across the tasks it runs: a corpus's
vocabulary is small next to its token count. Each batch looks up its distinct
tokens once, and Arrow puts the stems in the tokens' places.
"""

from __future__ import annotations

import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tonality.functions.columns import as_col
from tonality.functions import porter
from tonality.functions.porter import stem

# Ship the stemmer with the UDF itself, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(porter)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bound on the per-worker memo; a vocabulary past this is stemmed without memo.
_MEMO_LIMIT = 2_000_000
# Name under which a worker process keeps its memo between tasks (workers are reused).
_MEMO_HOLDER = "_tonality_stem_memo"


def _worker_memo() -> dict:
    holder = sys.modules.get(_MEMO_HOLDER)
    if holder is None:
        holder = types.ModuleType(_MEMO_HOLDER)
        holder.memo = {}
        sys.modules[_MEMO_HOLDER] = holder
    return holder.memo


def _stemmer(memo: dict):
    def one(token: str) -> str:
        s = memo.get(token)
        if s is None:
            s = stem(token)
            if len(memo) < _MEMO_LIMIT:
                memo[token] = s
        return s
    return one


def _stems(tokens: pa.Array) -> pa.Array:
    """The stem of every token; null stays null."""
    one = _stemmer(_worker_memo())
    coded = tokens.dictionary_encode()
    return pa.array([one(t) for t in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


@F.arrow_udf(ArrayType(StringType()))
def _stem_arrays(tokens: pa.Array) -> pa.Array:
    sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), _stems(tokens.flatten()))


@F.arrow_udf(StringType())
def _stem_strings(tokens: pa.Array) -> pa.Array:
    return _stems(tokens)


def stem_tokens(c) -> Column:
    """Porter stem of every token of an array, same length and order; null becomes []."""
    return _stem_arrays(as_col(c))


def stem_token(c) -> Column:
    """Porter stem of one token (null stays null)."""
    return _stem_strings(as_col(c))
