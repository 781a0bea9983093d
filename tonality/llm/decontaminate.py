"""Benchmark passages in training documents, found by winnowing.

Every run of `GRAM` words has a hash, and of each `SPAN` neighbouring runs the
one with the least hash is a fingerprint. So any passage of `WINDOW` words that
a document and a benchmark item share gives both a common fingerprint. Hits are
extended to the whole windows around them, which count where an item has them too.
Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.llm.batches import sized
from tonality.operators.lineage import freeze

#: Words of an item that must occur in a row; a shorter item must occur as a whole.
WINDOW = 13
GRAM = 6
SPAN = WINDOW - GRAM + 1
#: Bits of a fingerprint that hold the place of its first word.
PLACE_BITS = 28

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _fingerprints(gram: int, span: int) -> Column:
    """The fingerprints of the column `words`: a hash, and in the last bits the place; none if there are too few words."""

    def mark(i: Column) -> Column:
        run = F.xxhash64(F.lit(gram), *(F.get("words", i + k) for k in range(gram)))
        return F.shiftleft(F.shiftright(run, PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long"))

    n = F.size("words")
    marks = F.when(n >= gram + span - 1, F.transform(F.sequence(F.lit(0), n - gram), mark))
    if span > 1:
        lowest = lambda m: F.transform(F.sequence(F.lit(0), F.size(m) - span), lambda i: F.least(*(F.get(m, i + k) for k in range(span))))
        marks = F.array_distinct(F.element_at(F.transform(F.array(marks), lambda m: F.when(m.isNotNull(), lowest(m))), 1))
    return F.coalesce(marks, F.array().cast("array<long>"))


def _hash_of(value: Column) -> Column:
    """128 bits that tell different values apart."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def _windows(starts: Column, window: Column) -> Column:
    """Of the column `words`: each window that begins at one of `starts`, as its start, size and hash."""
    return F.transform(starts, lambda i: F.struct(i.alias("start"), window.alias("window"), _hash_of(F.slice("words", i + 1, window)).alias("hash")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For each row of `docs`: doc_id, n_words, n_hit (its words inside benchmark windows) and `items`, the keys of the items hit, sorted as strings.

    A window is 13 words of an item in a row, or all words of a shorter one.
    Null and empty texts have no words and hit nothing; items without a key
    count as hits, but aren't in `items`. Hits belong to texts, so repeated rows,
    and rows without a key, have their own text's. The work grows with the
    length of the texts, also where one word is repeated throughout.
    """
    items = benchmark.select(benchmark[item_col].cast("string").alias("item_id"), words_of(benchmark[item_text_col]).alias("words"))
    items = freeze(items.where(F.size("words") > 0))
    n = F.size("words")
    short = sorted(r["n"] for r in items.select(n.alias("n")).where(F.col("n") < WINDOW).distinct().collect())
    kinds = [(GRAM, SPAN, WINDOW, n >= WINDOW), *((k, 1, k, n == k) for k in short)]
    marks = reduce(DataFrame.union, (items.where(which).select(F.explode(_fingerprints(gram, span)).alias("m")) for gram, span, _, which in kinds))
    marks = sized(freeze(marks.select(F.shiftright("m", PLACE_BITS).alias("mark")).distinct()))
    of_items = F.explode(_windows(F.sequence(F.lit(0), n - F.least(n, F.lit(WINDOW))), F.least(n, F.lit(WINDOW)))).alias("w")
    of_items = sized(freeze(items.select("item_id", of_items).select("item_id", "w.window", "w.hash").distinct()))

    texts = docs.select(docs[id_col].alias("doc_id"), _hash_of(F.coalesce(docs[text_col], F.lit(""))).alias("of"), words_of(docs[text_col]).alias("words"))
    found = F.concat(*(F.transform(_fingerprints(gram, span), lambda m: F.struct(F.lit(window).alias("window"), m.alias("m"))) for gram, span, window, _ in kinds))
    marked = freeze(texts.select("doc_id", "of", n.alias("n_words"), found.alias("fingerprints")))
    places = marked.select("of", F.explode("fingerprints").alias("f")).select(
        "of", "f.window", F.shiftright("f.m", PLACE_BITS).alias("mark"), F.col("f.m").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int").alias("at")
    )
    near = places.join(marks, "mark", "left_semi").groupBy("of", "window").agg(F.collect_set("at").alias("places"))
    near = near.groupBy("of").agg(F.collect_list(F.struct("window", "places")).alias("near"), F.sum(F.size("places")).alias("n"))
    near = sized(freeze(near), entries=F.col("n")).drop("n")

    # Every window of an item that a text holds has one of the text's marks in it, so it begins at the mark or shortly before.
    def around(found: Column) -> Column:
        window = found["window"]
        before = F.when(window == WINDOW, SPAN - 1).otherwise(0)
        first = lambda at: F.sequence(F.greatest(F.lit(0), at - before), F.least(at, n - window))
        return _windows(F.array_distinct(F.flatten(F.transform(F.filter(found["places"], lambda at: F.greatest(F.lit(0), at - before) <= n - window), first))), window)

    windows = texts.select("of", "words").join(near, "of").select("of", F.explode(F.flatten(F.transform("near", around))).alias("w"))
    extended = windows.select("of", "w.start", "w.window", "w.hash").join(of_items, ["window", "hash"])
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("start", "window")), lambda w: F.sequence(w["start"], w["start"] + w["window"] - 1))))
    hits = extended.groupBy("of").agg(F.size(covered).alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    return marked.drop("fingerprints").join(sized(freeze(hits), entries=F.size("items")), "of", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def is_contaminated(percent: int = 5) -> Column:
    """Whether hits make up `percent` % of a document's words at least, over the columns of `find_benchmark_passages`."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
