"""The corpus pipeline's stages on small made-up tables with odd rows."""

import os

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.texts import odd_rows, prose

PASSAGE = prose(777, 30)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Good documents, near copies, one with a benchmark passage, one that repeats itself, one in odd signs, and odd rows."""
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [(100 + i, prose(i, 120)) for i in range(200)]
    rows += [(400, prose(5, 120)), (401, prose(5, 119) + " other"), (402, prose(900, 60) + " " + PASSAGE), (403, "ka ro mi " * 60), (404, "!? ".join(prose(901, 120).upper().split()))]
    docs = spark.createDataFrame([(i, t, "xx", 1, "p", 1.0) for i, t in rows], odd_rows(spark).schema).union(odd_rows(spark))
    docs.write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(100 + i, 1) for i in range(200)] + [(404, 0), (None, 1)], "doc_id long, quality int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([("q", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def ids(df):
    return sorted(r["doc_id"] for r in df.collect() if r["doc_id"] is not None)


@pytest.mark.parametrize("stage, gone, kept", [
    ("quality classifier", {3, 404}, {1, 2, 100, 400, 401, 402, 403}),
    ("quality rules", {1, 2, 3, 4, 403}, {100, 400, 401, 402, 404}),
    ("near-duplicates", {400, 401}, {1, 2, 3, 105, 402, 403, 404}),
    ("benchmark decontamination", {402}, {1, 2, 3, 100, 400, 401, 403, 404}),
])
def test_filters_drop_what_they_reject(spark, root, stage, gone, kept):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, root)
    assert found.columns == docs.columns
    left = ids(found)
    assert not gone & set(left) and kept <= set(left)


@pytest.mark.parametrize("stage", range(5))
def test_stages_take_empty_tables(spark, root, stage):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    assert corpus_pipeline.STAGES[stage][1](spark, docs, root).collect() == []


def test_what_is_left_is_encoded(spark, root):
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(range(100, 300)) <= set(found) and not {1, 2, 3, 400, 401, 402, 403, 404} & set(found)
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = library.encode(prose(7, 120), add_bos=True, add_eos=True)
    assert np.frombuffer(found[107]["ids"], "<u4").tolist() == expected and found[107]["n_tokens"] == len(expected)
