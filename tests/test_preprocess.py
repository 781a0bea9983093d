import collections

from tests import brute
from tonality.functions.porter import stem
from tonality.plans import preprocess as P


def test_porter_examples():
    # Worked examples of the 1980 paper's rules.
    cases = {
        "caresses": "caress", "ponies": "poni", "cats": "cat", "plastered": "plaster",
        "motoring": "motor", "sing": "sing", "hopping": "hop", "filing": "file", "happy": "happi",
        "connected": "connect", "connecting": "connect", "connections": "connect",
        "generalizations": "gener", "oscillators": "oscil", "relational": "relat",
        "conditional": "condit", "rational": "ration", "triplicate": "triplic", "formative": "form",
        "adoption": "adopt", "replacement": "replac", "controll": "control", "roll": "roll",
        "agreed": "agre", "feed": "feed", "sky": "sky", "is": "is", "a": "a",
    }
    assert {w: stem(w) for w in cases} == cases


def test_long_y_run_does_not_recurse():
    assert stem("y" * 5000).startswith("yyy")


def test_stem_review_tokens_matches_python(spark, medium):
    got = P.stem_review_tokens(spark, medium).collect()
    stops = set(brute.load(medium, "stop_words").word)
    r = brute.load(medium, "reviews")
    exp = collections.Counter(
        (int(i), tuple(stem(t) for t in (brute.kept(a, stops) or [])),
         tuple(stem(t) for t in (brute.kept(b, stops) or [])))
        for i, a, b in zip(r.review_id, r.title.where(r.title.notna(), None), r.body.where(r.body.notna(), None)))
    assert collections.Counter((g.review_id, tuple(g.title_stems), tuple(g.body_stems)) for g in got) == exp


def test_build_model_table_matches_python(spark, medium):
    got = P.build_model_table(spark, medium).collect()
    stops = set(brute.load(medium, "stop_words").word)
    r = brute.complete(brute.load(medium, "reviews"))
    exp = collections.Counter()
    for row in r.itertuples():
        s = int(row.sentiment)
        name = "Positive" if s == 2 else "Negative" if s == 1 else None
        exp[(int(row.review_id), brute.model_text(row.title, row.body, stops), int(s == 2), s, name)] += 1
    assert collections.Counter(tuple(g) for g in got) == exp


def test_vocabulary_and_top_stems(spark, medium):
    stops = set(brute.load(medium, "stop_words").word)
    r = brute.complete(brute.load(medium, "reviews"))
    vocab = collections.Counter()
    per_class = collections.Counter()
    for row in r.itertuples():
        toks = (brute.kept(row.title, stops) or []) + (brute.kept(row.body, stops) or [])
        vocab.update(toks)
        name = "Positive" if row.sentiment == 2 else "Negative" if row.sentiment == 1 else None
        if name:
            for t in toks:
                for s in brute.words([stem(t)]):
                    per_class[(name, s)] += 1
    got = {r.token: (r.stem, r.n) for r in P.vocabulary_stem_map(spark, medium).collect()}
    assert got == {t: (stem(t), n) for t, n in vocab.items()}
    top = P.top_stems_by_sentiment(spark, medium).collect()
    for name in ("Positive", "Negative"):
        ranked = sorted(((-n, s) for (c, s), n in per_class.items() if c == name))[:10]
        assert [(t.stem, t.n) for t in sorted((t for t in top if t.class_name == name), key=lambda t: t.rank)] == \
            [(s, -n) for n, s in ranked]
