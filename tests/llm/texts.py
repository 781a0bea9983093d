"""Small made-up documents for the tests of the text operators."""

import random

SYLLABLES = {"xx": ["ka", "ro", "mi", "tu", "sel", "dan", "vor"], "yy": ["öb", "ül", "schn", "eft", "grau", "iht", "zwe"]}


def prose(seed: int, n: int, lang: str = "xx") -> str:
    """n invented words of one to three syllables."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(n))


def odd_rows(spark):
    """Null, empty, blank, long and repeated texts, a null key, and extra columns named like those that operators use."""
    long = prose(9, 30_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, long), (6, long), (7, "日本語 \x00 😀 ▁ <s>"), (8, "1234 %% ##"), (None, "some text"), (9, "x" * 30_000)]
    rows = [(i, t, None if i == 4 else "xx", i, "p", 1.0) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, margin string, component double")
