"""Every operator gives each row a defined result, whatever the row holds, and takes empty tables."""

import os

import pytest

from tests.llm.texts import odd_rows, prose
from tonality.llm import decontaminate, huffman, language_id, near_duplicates, perplexity, pieces, repetition, token_lengths, toxicity


def tokenizer(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_files(docs, tmp):
    folder = os.path.join(tmp, "files")
    huffman.write_token_files(docs, tokenizer("word_bpe_49k.json").decode(), 1, folder)
    return huffman.read_token_files(docs.sparkSession, folder)


def benchmark(docs):
    return docs.sparkSession.createDataFrame([("a", "some text"), ("b", None), (None, "one")], "item_id string, text string")


def trusted(docs):
    return docs.sparkSession.createDataFrame([(5,), (6,), (None,)], "doc_id long")


OPERATORS = {
    "toxicity": lambda d, _: toxicity.score_toxicity(d, toxicity.fit_toxicity(d.withColumn("toxic", (d.doc_id % 2).cast("int")))),
    "language": lambda d, _: language_id.identify_language(d, language_id.fit_languages(d)),
    "repetition": lambda d, _: repetition.judge_repetition(d),
    "near-duplicates": lambda d, _: near_duplicates.near_duplicates(d),
    "perplexity": lambda d, _: perplexity.judge_perplexity(d, trusted(d)),
    "pieces": lambda d, _: pieces.encode_pieces(d, tokenizer("piece_bpe_32k.model")),
    "benchmark": lambda d, _: decontaminate.find_benchmark_passages(d, benchmark(d)),
    "token files": token_files,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(spark, tmp_path, name):
    docs = odd_rows(spark)
    found = OPERATORS[name](docs, str(tmp_path)).collect()
    ids = lambda rows: sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in rows)
    assert ids(found) == ids(docs.collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(spark, tmp_path, name):
    assert OPERATORS[name](odd_rows(spark).limit(0), str(tmp_path)).collect() == []


def test_token_lengths_of_odd_rows(spark):
    docs = odd_rows(spark)
    sums = token_lengths.with_suffix_sums(token_lengths.length_histogram(docs, tokenizer("word_bpe_49k.json").decode())).cache()
    lengths = [r["n_tokens"] for r in sums.collect() for _ in range(r["n_docs"])]
    assert len(lengths) == docs.count()
    for limit in (0, 1, 5, 1000, 10**9):
        assert token_lengths.tokens_within(sums, limit) == sum(min(n, limit) for n in lengths)
    for r in token_lengths.at_every_length(sums).collect():
        assert r["tokens_within"] == sum(min(n, r["n_tokens"]) for n in lengths)
        assert r["share_fitting"] == pytest.approx(sum(n <= r["n_tokens"] for n in lengths) / len(lengths))


def test_texts_without_words_belong_to_no_group(spark):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(odd_rows(spark)).collect()}
    assert [found[i]["n_shingles"] for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert [found[i]["component_id"] for i in (1, 2, 3, 5, 6)] == [1, 2, 3, 5, 5]


def test_language_is_undetermined_without_letters(spark):
    docs = odd_rows(spark).select("doc_id", "text").union(spark.createDataFrame([(20, "² ½ ① 5")], "doc_id long, text string"))
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(docs, {"xx": prose(1, 50).encode()}).collect()}
    assert [found[i] for i in (1, 2, 3, 8, 20)] == ["und"] * 5 and found[5] == "xx"
