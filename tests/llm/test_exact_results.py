"""Operators with exact results, against plain versions over small made-up rows."""

import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tests.llm.texts import prose
from tonality.llm import components, decontaminate, huffman, near_duplicates, perplexity, pieces, repetition, tokens

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def frame(spark, texts, names="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), names)


def edited(text: str, n: int, seed: int) -> str:
    r, words = random.Random(seed), text.split()
    for i in r.sample(range(len(words)), n):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def smallest_reachable(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_match_all_pairs(spark):
    texts = [edited(prose(s, 120), n, s * 100 + n) for s in range(4) for n in (0, 0, 1, 2, 3, 4, 5, 6, 9, 15)]
    texts += ["two words", "Two  WORDS", "one", prose(50, 4), "", prose(51, 400), prose(51, 400) + " more"]
    sets = [frozenset(zip(*(w[k:] for k in range(min(3, len(w)))))) for w in (t.translate(LOWER).split() for t in texts)]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = smallest_reachable(len(texts), links)
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(frame(spark, texts), words=3, percent=85).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_groups_larger_than_a_block_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    texts = [edited(prose(1, 200), 2, s) for s in range(40)]
    found = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r["component_id"] for r in found} == {0} and sum(r["kept"] for r in found) == 1


def test_links_of_a_large_group_grow_with_its_members(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    n = 60
    docs = frame(spark, [edited(prose(1, 200), 2, s) for s in range(n)])
    signed = near_duplicates._signed(docs, 3)
    found = near_duplicates._links(signed, near_duplicates._groups(signed, 80), docs, 3, 80)
    nodes = components.connected_components(found).collect()
    assert len(nodes) == n and {r["component"] for r in nodes} == {0}
    blocks = n // 5
    assert found.count() < n + blocks * blocks


def test_phrases_in_common_by_chance_form_no_groups(spark):
    words = prose(70, 1_000).split()
    texts = [" ".join(f"{w}{k}" for k, w in enumerate(words[i : i + 12], i)) for i in range(0, 900, 6)]
    signed = near_duplicates._signed(frame(spark, texts), 3)
    assert near_duplicates._groups(signed, 85).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 130)}, 300: 300, 301: 300}


def test_benchmark_windows_match_a_scan(spark):
    items = [prose(1, 40), prose(2, 13), prose(3, 5), "Ka RO", None, prose(1, 40)]
    texts = [prose(7, 50) + " " + prose(1, 40)[i * 7 :] + " " + prose(8, 30) for i in range(5)]
    texts += [prose(2, 13).upper(), prose(2, 12), prose(3, 5) + "! " + prose(3, 5), "", None, " ".join(prose(1, 40).split()[5:18]), "ka-ro, ka"]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = [word.findall((t or "").translate(LOWER)) for t in texts]
    found = {r["doc_id"]: r for r in decontaminate.find_benchmark_passages(frame(spark, texts), frame(spark, items, "item_id long, text string")).collect()}
    for i, words in enumerate(split):
        hit, of = set(), set()
        for j, item in enumerate(word.findall((t or "").translate(LOWER)) for t in items):
            n = min(13, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    of.add(str(j))
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(words), len(hit), sorted(of))


def test_passages_in_long_runs_of_one_word(spark):
    docs = frame(spark, ["ka " * 100_000, "ka " * 39 + "ro", "ka ro " * 3000])
    items = spark.createDataFrame([("a", "ka " * 40), ("b", "ka ka ro"), ("c", "ro")], "item_id string, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.find_benchmark_passages(docs, items).collect()}
    assert found == {0: (100_000, 100_000, ["a"]), 1: (40, 40, ["a", "b", "c"]), 2: (6000, 3000, ["c"])}


def test_repetition_counts_match_a_scan(spark):
    line = prose(1, 12)
    texts = [prose(2, 80), "\n".join([line, prose(3, 60), line, " ", "", line]), "a b " * 40, "a b c a b c d", "x # y $$ |"]
    for r in repetition.repetition_counts(frame(spark, texts), lengths=(3, 5)).collect():
        text = texts[r["doc_id"]]
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        runs = lambda n: [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        repeated = {i + k for i, w in enumerate(runs(3)) if runs(3).count(w) > 1 for k in range(3)}
        later = [{i + k for i, w in enumerate(runs(n)) if w in runs(n)[:i] for k in range(n)} for n in (3, 5)]
        assert r["n_repeat_words"] == len(repeated) and r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["word_chars"] == sum(map(len, words)) and r["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert r["ngram_chars"] == [sum(len(words[i]) for i in places) for places in later]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_match_the_library(spark, library):
    r = random.Random(3)
    texts = ["".join(r.choice(" ▁abth<s>é\n\t0日") for _ in range(r.randint(0, 80))) for _ in range(400)] + [prose(4, 3000), "ab" * 3000, "  a  b ", " "]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        found = pieces.encode_pieces(frame(spark, texts), f.read()).collect()
    for row in found:
        expected = library.encode(texts[row["doc_id"]], add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected and row["decoded"] == library.decode(expected)
    assert not any(row["n_corrected"] for row in found)


def test_both_ways_of_merging_agree(library):
    encoder = pieces.PieceEncoder(library)
    chunks = ["▁" + w for w in set(prose(5, 500).split())] + ["▁▁▁▁▁", "▁the\nthe", "a", "▁日本"]
    assert encoder.encode_all(chunks) == [np.array(encoder.encode(c), "<u4").tobytes() for c in chunks]


@pytest.mark.parametrize("n", [1, 2, 3, 300, 5000])
def test_huffman_code_is_complete_and_reads_back(n):
    r = np.random.default_rng(n)
    counts = 1 + (r.pareto(0.4, n) * 5).astype(np.int64) % 10**12
    lengths = huffman.code_lengths(counts, 13)
    assert lengths.max() <= 13 and (n == 1 or (0.5**lengths).sum() == 1)
    code = huffman.Code(np.arange(n) * 2, lengths)
    for size in (1, 255, 256, 257, 5000):
        ids = r.choice(n, size) * 2
        assert (code.decode(*code.encode(ids), size) == ids).all()


def test_token_files_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(huffman, "BLOCK_IDS", 500)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        definition = f.read()
    texts = [prose(i, i * 20) + " It's 12,5 <|endoftext|>x \t é" for i in range(40)] + ["", "<|endoftext|>"]
    huffman.write_token_files(frame(spark, texts).repartition(5), definition, 1, str(tmp_path / "f"))
    library, start = tokenizers.Tokenizer.from_str(definition), 0
    for r in sorted(huffman.read_token_files(spark, str(tmp_path / "f")).collect(), key=lambda r: r["doc_id"]):
        ids = [*library.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 1]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_tokenizers_that_keep_blanks_get_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        own = tokens.WordTokenizer(f.read())
    text = " two  words\nand more "
    assert not own.by_word and own.encode([text])[0].tolist() == own.library.encode(text, add_special_tokens=False).ids


def test_words_are_encoded_as_the_library_does(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        own = tokens.WordTokenizer(f.read())
    r = random.Random(8)
    texts = ["".join(r.choice("abABéÉß×÷'st\u0301 \n\t1,日") for _ in range(r.randint(0, 60))) for _ in range(300)]
    texts += ["", " ", "<|ENDOFTEXT|> x<|endoftext|>Y", "It's IT'S", "a" * 3000, prose(4, 400)]
    for known in (tokens.KNOWN, 10):  # words are forgotten beyond so many
        monkeypatch.setattr(tokens, "KNOWN", known)
        for part in (texts[:150], texts[150:], texts[:3], []):
            ids, n = own.encode(part)
            expected = [own.library.encode(t, add_special_tokens=False).ids for t in part]
            assert n.tolist() == list(map(len, expected)) and ids.tolist() == [i for e in expected for i in e]


def test_probabilities_after_a_context_sum_to_one(spark):
    model = perplexity.fit_ngrams(frame(spark, [prose(i, 200) for i in range(5)]), order=3)
    letters = [r["gram"] for r in model.counts[1].collect()]
    for context in ("ka", "zz", " k"):
        grams = spark.createDataFrame([(context + c,) for c in letters], "gram string")
        total = sum(r["p"] for r in perplexity.probabilities(grams, model).collect())
        assert 0.98 < total <= 1 + 1e-9  # the rest is for characters never seen


def test_counting_ngrams_takes_little_memory():
    texts = [prose(i, 200) for i in range(1500)]
    expected = Counter(padded[i : i + 4] for t in texts for padded in ("\n\n\n" + t,) for i in range(len(t)))
    tracemalloc.start()
    grams, n = perplexity._distinct(texts, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dict(zip(grams, n.tolist())) == expected and len(grams) == len(expected)
    assert peak < 30 * sum(map(len, texts))
