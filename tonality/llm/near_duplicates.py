"""Near-duplicate documents by an inverted join of MinHash coordinates.

Documents with equal sets of shingles are one class. Each class has a signature
of 64 coordinates, and is posted under the values of its 32 bands of two. Two
similar classes agree in at least `MIN_MATCHES` coordinates, thus in `MIN_BANDS`
whole bands, so they must share one of the `32 - MIN_BANDS + 1` rarest of either:
only those are posted, and bands that no other class has are skipped. Under each
posting, the sizes of the sets and a byte of every coordinate tell which classes
can be similar at all, so that texts with a phrase in common by chance do not grow
into one large group.
Classes that remain connected are compared in blocks: matching coordinates are
counted, and pairs with enough of them are confirmed on their full sets. Each block
is compared with itself first, so that two blocks only report links between what is
not connected within either: a large group has few links more than members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.llm.batches import mix, run_hashes, runs, sized, steps, task, text_rows
from tonality.llm.components import connected_components
from tonality.operators.lineage import freeze

COORDINATES = 64
#: Two sets with similarity 0.8 agree in 51 coordinates on average, with a deviation of 3.2.
MIN_MATCHES = 35
#: Each coordinate that differs spoils one band at most.
BANDS = COORDINATES // 2
MIN_BANDS = MIN_MATCHES - BANDS
#: Classes in a block, and shingles looked at together when blocks are compared.
BLOCK, COLUMNS = 250, 8192
#: Classes under one posting that are looked at together.
POSTED = 2000

_FACTORS = mix(np.arange(1, COORDINATES + 1)) | np.uint64(1)
_PLACES = np.arange(COORDINATES, dtype=np.uint64)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of `words` words; of fewer words, the hash of all.

    A-Z count as lower case; words are what blanks part.
    """
    parts = [t.encode().lower() for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    starts, ends = runs((data != 32) & ((data < 9) | (data > 13)))
    hashes = run_hashes(data, starts, ends)
    cuts = np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in parts)])).tolist()
    out = []
    for a, b in zip(cuts, cuts[1:]):
        own = hashes[a:b]
        n = min(words, len(own))
        shingles = np.zeros(max(0, len(own) - n + 1) if n else 0, np.uint64)
        for j in range(n):
            shingles = mix(shingles + own[j : j + len(shingles)])
        out.append(np.unique(shingles))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's hash over a set, with the coordinate's number in its last bits."""
    least = np.full(COORDINATES, ~np.uint64(0))
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * _FACTORS).min(axis=0))
    return (least & ~np.uint64(63) | _PLACES).view(np.int64)


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two digests of the set, the signature, and a byte of each of its coordinates."""

    @task
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            sets = shingle_sets(batch.column("text").to_pylist(), words)
            digests = np.array([(s.sum(), np.bitwise_xor.reduce(mix(s + np.uint64(1)))) for s in sets], np.uint64).view(np.int64)
            found = [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1])]
            signatures = [signature(s) if len(s) else None for s in sets]
            found.append(pa.array(signatures, pa.list_(pa.int64())))
            found.append(pa.array([None if s is None else (s >> 8).astype(np.uint8).tobytes() for s in signatures], pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], names=["doc_id", "n_shingles", "d1", "d2", "signature", "sketch"])

    return docs.mapInArrow(sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, d1 long, d2 long, signature array<long>, sketch binary")


def _connect(ids: list, sketches: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple]:
    """Pairs of ids that connect all sets with `MIN_MATCHES` equal bytes and sizes that allow the similarity, directly or through others."""
    group = np.arange(len(ids))
    for i, sketch in enumerate(sketches):
        alike = (100 * sizes >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes)
        found = np.unique(group[alike & ((sketches == sketch).sum(axis=1) >= MIN_MATCHES)])
        if len(found) > 1:
            yield from ((ids[found[0]], ids[k]) for k in found[1:])
            group[np.isin(group, found)] = found[0]
        if not group.any():
            return


def _groups(classes: DataFrame, percent: int) -> DataFrame:
    """node, component: classes that can be similar, directly or through others."""
    key = classes.schema["doc_id"].dataType.simpleString()
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(F.get("signature", 2 * i), F.get("signature", 2 * i + 1)))
    bands = classes.select("doc_id", F.explode(band).alias("band"))
    shared = sized(bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    by_class = bands.join(shared, "band").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "band"))).alias("bands"))
    # Unshared bands are the rarest: they take their places among the posted ones without being posted.
    posted = F.greatest(F.size("bands") - (MIN_BANDS - 1), F.lit(0))
    postings = by_class.join(classes.select("doc_id", "sketch", "n_shingles"), "doc_id").select("doc_id", "sketch", "n_shingles", F.explode(F.slice("bands", F.lit(1), posted)).alias("p"))
    blocks = F.ceil(F.col("p.n") / POSTED).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    together = (
        postings.select("p.band", F.struct("doc_id", "sketch", "n_shingles").alias("member"), own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .groupBy("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.sort_array(F.collect_list("member")).alias("members"))  # smallest key first: a class is tied to the same one under many postings
        .where(F.size("members") > 1)
    )

    @task
    def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = np.cumsum([0, *batch.column("members").value_lengths().to_pylist()]).tolist()
            columns = batch.column("members").flatten().flatten()
            kind, (ids, sketches, sizes) = columns[0].type, (c.to_pylist() for c in columns)
            sketches, sizes = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, COORDINATES), np.array(sizes, np.int64)
            pairs = [pair for a, b in zip(cuts, cuts[1:]) for pair in _connect(ids[a:b], sketches[a:b], sizes[a:b], percent)]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], kind) for k in (0, 1)], names=["a", "b"])

    return connected_components(together.select("members").mapInArrow(connect, f"a {key}, b {key}"))


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """The number of common shingles of each set in `a` with each in `b`."""
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    out = np.zeros((len(a), len(b)), np.float32)
    for i in range(0, len(shared), COLUMNS):
        columns = shared[i : i + COLUMNS]
        sides = []
        for sets in (a, b):
            side = np.zeros((len(sets), len(columns)), np.float32)
            for k, s in enumerate(sets):
                inside = s[np.searchsorted(s, columns[0]) : np.searchsorted(s, columns[-1], "right")]
                at = np.searchsorted(columns, inside)
                side[k, at[columns[at] == inside]] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out


def _links(classes: DataFrame, groups: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """a, b: links that connect all similar classes; those that others already connect within a block, or between two, are left out."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = sized(groups.join(sized(sizes), "component").select(F.col("node").alias("doc_id"), "component", "blocks"))
    key = docs.schema["doc_id"].dataType.simpleString()
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    kept = ["component", "blocks", "own", "root"]

    @task
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            sets = shingle_sets(batch.column("text").to_pylist(), words)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array([s.tobytes() for s in sets], pa.binary())], names=[*kept, "shingles"])

    def compare(rows: pa.Table) -> pa.Table:
        own = rows.column("own").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        signatures = np.array([signature(s) for s in sets])
        sides = [np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())]
        matches = np.zeros((len(sides[0]), len(sides[1])), np.int16)
        for c in range(COORDINATES):
            matches += signatures[sides[0], c][:, None] == signatures[sides[1], c]
        enough = matches >= MIN_MATCHES
        sides = [side[enough.any(axis=1 - k)] for k, side in enumerate(sides)]
        first: dict = {}
        roots = rows.column("root").to_pylist()
        parent = [first.setdefault(r, k) for k, r in enumerate(roots)]

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        if len(sides[0]) and len(sides[1]):
            size = np.array(list(map(len, sets)))
            both = _overlaps([sets[i] for i in sides[0]], [sets[i] for i in sides[1]]).astype(np.int64)
            similar = 100 * both >= percent * (size[sides[0]][:, None] + size[sides[1]] - both)
            for i, j in zip(*np.nonzero(similar)):
                parent[root(sides[0][i])] = root(sides[1][j])
        found = [(r, roots[root(k)]) for r, k in first.items() if root(k) != k]
        kind = rows.schema.field("root").type
        return pa.table({name: pa.array([pair[k] for pair in found], kind) for k, name in enumerate("ab")})

    def linked(rows: DataFrame, other: Column) -> DataFrame:
        """Every root in a pair of blocks, as a, that is similar to others, with the one root b for all of them."""
        texts = docs.join(rows, "doc_id").select("text", *kept)
        sets = texts.mapInArrow(measure, f"component {key}, blocks int, own int, root {key}, shingles binary").withColumn("other", other)
        pairs = sets.select("component", "shingles", "own", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        return pairs.groupBy("component", "i", "j").applyInArrow(compare, f"a {key}, b {key}")

    within = freeze(linked(members.withColumn("own", own).withColumn("root", F.col("doc_id")), F.col("own")))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return within
    roots = large.join(within.select(F.col("a").alias("doc_id"), F.col("b").alias("root")), "doc_id", "left")
    others = F.explode(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    return within.union(linked(sized(roots.withColumn("own", own).withColumn("root", F.coalesce("root", "doc_id"))), others))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of `words`-word shingles are similar, directly or through others.

    Two documents are linked if their common shingles are `percent` % of all
    theirs at least (80 or more). One row for each row of `docs`: doc_id,
    n_shingles, component_id (the smallest key in the group) and kept (true for
    the row with that key). A text without words is linked with nothing. Rows
    with a null key are kept and take no part; rows that share a key are one
    document to the groups.
    """
    if percent < 80:
        raise ValueError("signatures find similarities of 80 % and more")
    rows = text_rows(docs, id_col, text_col)
    signed = freeze(_signed(rows, words))
    classes = freeze(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("d1", "d2", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch"))
    )
    groups = freeze(_groups(classes, percent))
    linked = connected_components(_links(classes, groups, rows, words, percent))
    by_class = classes.join(linked, classes["doc_id"] == linked["node"], "left").select("d1", "d2", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "d1", "d2").join(by_class, ["d1", "d2", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
