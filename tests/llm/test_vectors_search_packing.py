"""Whitening, ranked search and packing against plain versions; all rows are made up."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers

from tests.llm.texts import odd_rows, prose
from tonality.llm import lexical_search, packing, queries, whitening

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


@pytest.mark.parametrize("dims, rank", [(1, 1), (6, 6), (7, 3), (40, 40), (3, 0)])
def test_components_match_an_eigensolver(dims, rank):
    r = np.random.default_rng(dims)
    rows = r.normal(size=(200, rank)) @ (r.normal(size=(rank, dims)) * 10.0 ** r.integers(-3, 3, (rank, 1)))
    scatter = rows.T @ rows
    values, directions = whitening.jacobi(whitening.cholesky(scatter))
    assert values.shape == (rank,) and list(values) == sorted(values, reverse=True)
    assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-9)
    assert np.allclose(directions * values @ directions.T, scatter, atol=1e-12 * max(1, scatter.max()))


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1.0) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, whitened string, n double")


def test_whitened_vectors_are_uncorrelated(spark):
    r = np.random.default_rng(5)
    good = (r.normal(size=(300, 5)) @ r.normal(size=(5, 5)) + 3).astype(np.float32).tolist()
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] + [0.0] * 4, [1e30] * 5, [1.0, 2.0]]
    found = {x["vec_id"]: x for x in whitening.whiten(vectors(spark, good + bad + good[:2]).repartition(7), components=3).collect()}
    used = good + good[:2]
    assert sorted(found) == [*range(300), 307, 308] and found[0]["whitened"] == found[307]["whitened"]
    x = np.floor(64 * np.array(used, np.float64)).astype(np.int64) + 1_000_000
    white = np.array([found[i]["whitened"] for i in sorted(found)])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-9) and found[0]["identity_error"] < 1e-9
    assert [found[i]["deviation"] for i in sorted(found)] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    spread = np.linalg.eigvalsh(np.cov(x.T.astype(float), bias=True))[::-1]
    assert np.allclose(found[0]["explained"], (spread / spread.sum())[:3]) and found[0]["n"] == 302


def test_equal_or_no_vectors_have_no_components(spark):
    same = whitening.whiten(vectors(spark, [[1.0, 2.0]] * 4)).collect()
    assert [(r["whitened"], r["explained"], r["deviation"]) for r in same] == [([], [], 0)] * 4
    assert whitening.whiten(vectors(spark, [None, [math.nan]])).collect() == []
    assert whitening.whiten(vectors(spark, [[1.0]]).limit(0)).collect() == []


def ranked(docs, items, k):
    """The contents of `rank_documents` by scoring every document."""
    terms = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    terms = {i: c for i, c in terms.items() if c}
    df, total, out = Counter(t for c in terms.values() for t in c), sum(c.total() for c in terms.values()), []
    for item, text in items:
        wanted, scores = TERM.findall((text or "").translate(LOWER)), []
        for i, c in terms.items():
            m = 75 + 25 * c.total() * len(terms) // total
            score = sum(math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in wanted if t in c)
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 16, 200])
def test_search_matches_scoring_every_document(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    texts = [prose(i % 90, 5 + i % 40) for i in range(200)] + ["", None, " ., ", "É÷x Éx", "KA " * 500, prose(3, 5000)]
    items = [(f"i{i}", prose(i, 8)) for i in range(30)] + [("none", None), ("signs", "?!"), ("strange", "éx"), ("twice", "ka ka ro")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, score int, item_id string")
    found = lexical_search.rank_documents(docs.repartition(3), spark.createDataFrame(items + items[:2], "item_id string, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == ranked(enumerate(texts), items, 7)


def test_search_takes_odd_rows_and_empty_tables(spark):
    docs, items = odd_rows(spark), spark.createDataFrame([("a", "some one"), (None, "text")], "item_id string, text string")
    found = {(r["item_id"], r["rank"]): r["doc_id"] for r in lexical_search.rank_documents(docs, items).collect()}
    assert found == {("a", 1): 4, ("a", 2): None, (None, 1): None}
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []


def test_best_fit_takes_the_fullest_bin_with_room():
    lengths = np.array([5, 7, 3, 3, 10, 2])
    bins, places, held = packing.best_fit(lengths, 10)
    assert bins.tolist() == [0, 1, 1, 0, 4, 0] and places.tolist() == [0, 0, 7, 5, 0, 8] and held.tolist() == [10, 10, 10, 10, 10, 10]


@pytest.mark.parametrize("group", [20, 1000])
def test_bins_are_whole_and_few(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP", group)
    lengths = [1 + i * i * 7919 % 97 for i in range(400)]
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length int")
    bins = {}
    for r in packing.pack_items(items, 100).collect():
        bins.setdefault(r["bin"], []).append((r["offset"], lengths[r["item"]]))
    assert sum(map(len, bins.values())) == 400
    for places in map(sorted, bins.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 100
    assert len(bins) <= math.ceil(sum(lengths) / 100) * (1.15 if group == 20 else 1.02)


def test_packed_documents_hold_the_ids_of_the_library(spark, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        definition = f.read()
    docs, library, size = odd_rows(spark), tokenizers.Tokenizer.from_str(definition), 50
    found, expected = {}, {}
    sequences: dict[int, list] = {}
    for r in packing.pack_documents(docs, definition, 0, size).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        found.setdefault((r["doc_id"], r["piece"], r["start"]), []).append(ids)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(ids)))
    for r in docs.collect():
        ids = [*library.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), size):
            expected.setdefault((r["doc_id"], k // size, k), []).append(ids[k : k + size])
    assert found == expected
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= size
    assert packing.pack_documents(docs.limit(0), definition, 0).collect() == []


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with small tables of made-up documents, items and vectors."""
    root = str(tmp_path_factory.mktemp("tables"))
    r = np.random.default_rng(2)
    docs = [(i, prose(i, 30 + 90 * i) + f" only{i}") for i in range(40)] + [(40, None), (41, "")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q", prose(3, 20) + " only3")], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, v) for i, v in enumerate(r.normal(size=(90, 40)).tolist())], "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    return root


def test_corpus_jobs_return_their_columns(spark, tables):
    white = queries.whitened_embeddings(spark, tables)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = white.collect()
    assert len(rows) == 90 * 32 and {r["component"] for r in rows} == set(range(1, 33)) and max(r["identity_error"] for r in rows) < 1e-9
    hits = queries.documents_for_benchmark_items(spark, tables).collect()
    assert [r["rank"] for r in sorted(hits, key=lambda r: r["rank"])] == list(range(1, 21)) and min(hits, key=lambda r: r["rank"])["doc_id"] == 3
    pieces = queries.packed_documents(spark, tables).collect()
    assert {r["doc_id"] for r in pieces} == set(range(42)) and all(r["length"] <= 2048 for r in pieces)
    assert [r["ids_crc32"] for r in pieces if r["doc_id"] == 40] == [zlib.crc32(bytes(4))]
