"""Raw CSV review exports: ``Sentiment,Title,Text`` files with a header line.

A field opening with a double quote runs to its closing quote and may hold
commas and line breaks, and a doubled quote inside it is one quote. Fields bind
by position; further ones are dropped and missing ones are null. A carriage
return that ends a line belongs to the line break, but stays in a quoted value.
The sentiment field is an optionally signed decimal integer within int range;
anything else (``' 2'``, ``'2.0'``, ``'pos'``) is null. Empty fields, quoted or
not, are null. Values are otherwise kept untrimmed.

A quoted line break hides where records begin, so Spark's CSV source reads such
a file in one task. Here a file's blocks are read in parallel, in two passes.
The first finds for each block whether it would end inside a quoted field, had
it begun outside or inside one. Running over these answers gives each block's
true beginning, from which the second pass parses it. Only records that lie
across blocks are put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonality.functions.columns import all_present, let
from tonality.operators.lineage import freeze

INT_PATTERN = r"^[+-]?[0-9]+\z"

#: What a quoted field holds, any whole field, and from where a line ends inside a quoted field: a record's start, or inside one.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|)'
_OPEN = {
    False: re.compile(rf'(?:{_FIELD},)*+"{_QUOTED}\Z'),
    True: re.compile(rf'{_QUOTED}(?:\Z|"[^,]*+,(?:{_FIELD},)*+"{_QUOTED}\Z)'),
}
_VALUE = re.compile(rf'"({_QUOTED})"?([^,]*+)|([^,]*+)')


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted field, when it begins inside one or at a record's start."""
    return bool(_OPEN[inside].match(line)) if '"' in line else inside


def record_fields(record: str) -> list[str | None]:
    """The first three fields of a record, its last line break taken off; missing ones are None."""
    out: list[str | None] = []
    at = 0
    while len(out) < 3 and at <= len(record):
        m = _VALUE.match(record, at)
        plain, at = m[3] if m[1] is None else m[2], m.end() + 1
        if at > len(record) and plain.endswith("\r"):
            plain = plain[:-1]
        out.append(plain if m[1] is None else m[1].replace('""', '"') + plain)
    return out + [None] * (3 - len(out))


def _lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line with its export's name and the block it was read from; a block's lines come in order in one task."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(_export_name(lines).alias("file_name"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def _export_name(df: DataFrame) -> Column:
    """The export's name: from its folder if exports lie in folders ``file_name=...``, else the file's own."""
    return F.col("file_name").cast("string") if "file_name" in df.columns else F.col("_metadata.file_name")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _ends_of_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"file": pa.string(), "start": pa.int64(), "outside": pa.bool_(), "inside": pa.bool_()})
    found: list[tuple] = []
    block, outside, inside = None, False, True
    for file, start, line in _rows(batches):
        if (file, start) != block:
            if block:
                found.append((*block, outside, inside))
            block, outside, inside = (file, start), False, True
        if '"' in line:
            outside, inside = ends_inside(line, outside), ends_inside(line, inside)
    yield _batch([*found, (*block, outside, inside)] if block else [], schema)


def quoted_blocks(lines: DataFrame) -> DataFrame:
    """file, start, begun, ended: the blocks that begin or end inside a quoted field.

    A block either sets the state, keeps it or turns it over. So the state at a
    block's start is that after the last block which set it, turned over as many
    times as blocks have done since.
    """
    ends = lines.select("file", "start", "value").mapInArrow(_ends_of_blocks, "file string, start long, outside boolean, inside boolean")
    order = Window.partitionBy("file").orderBy("start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(order)
    states = ends.withColumn("turns", turns).withColumn("set", F.when(F.col("outside") == F.col("inside"), F.struct("outside", "turns")))
    last, so_far = F.last("set", ignorenulls=True).over(before), F.coalesce(F.max("turns").over(before), F.lit(0))
    begun = (F.coalesce(last["outside"].cast("int"), F.lit(0)) + so_far - F.coalesce(last["turns"], F.lit(0))) % 2 == 1
    states = states.withColumn("begun", begun).withColumn("ended", F.when(F.col("begun"), F.col("inside")).otherwise(F.col("outside")))
    return states.where("begun or ended").select("file", "start", "begun", "ended")


_PARSED = pa.schema({
    "file_name": pa.string(), "sentiment": pa.string(), "title": pa.string(), "text": pa.string(),
    "file": pa.string(), "start": pa.int64(), "place": pa.int32(), "part": pa.string(), "opens": pa.bool_(),
})


def _parse_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records that lie in one block, and the parts of others: `part` is a part's text, `opens` whether the record begins with it."""
    out: list[tuple] = []
    lines: list[str] = []
    block, name, inside, opens, header = None, None, False, True, False
    for file_name, file, start, line, begun in _rows(batches):
        if (file, start) != block:
            if lines:
                out.append((name, None, None, None, *block, 1, "\n".join(lines), opens))
            block, name, inside, opens, header, lines = (file, start), file_name, bool(begun), not begun, start == 0, []
        lines.append(line)
        inside = ends_inside(line, inside)
        if not inside:
            if not opens:
                out.append((name, None, None, None, *block, 0, "\n".join(lines), opens))
            elif not header and lines not in ([""], ["\r"]):
                out.append((name, *record_fields("\n".join(lines)), None, None, None, None, None))
            lines, opens, header = [], True, False
        if len(out) >= 5000:
            yield _batch(out, _PARSED)
            out = []
    if lines:
        out.append((name, None, None, None, *block, 1, "\n".join(lines), opens))
    yield _batch(out, _PARSED)


def _parse_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in map(_rows, ([b] for b in batches)):
        yield _batch([(name, *record_fields(record)) for name, record in rows], pa.schema(list(_PARSED)[:4]))


def read_raw(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """file_name, sentiment, title, text: every record of the export files, as text."""
    lines = _lines(spark, path)
    blocks = freeze(quoted_blocks(lines))
    kinds = {"string": "string", "int64": "long", "int32": "int", "bool": "boolean"}
    schema = lambda fields: ", ".join(f"{f.name} {kinds[str(f.type)]}" for f in fields)
    # There is one row for each block at most; a broadcast join leaves the lines in their tasks and in order.
    begun = F.broadcast(blocks.select("file", "start", "begun"))
    parsed = lines.join(begun, ["file", "start"], "left").select("file_name", "file", "start", "value", "begun").mapInArrow(_parse_blocks, schema(_PARSED))
    records = parsed.where("part is null").select("file_name", "sentiment", "title", "text")
    if blocks.isEmpty():
        return records
    of_record = F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file").orderBy("start", "place"))
    parts = parsed.where("part is not null").withColumn("record", of_record)
    joined = parts.groupBy("file_name", "file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "place", "part"))).alias("parts"))
    across = joined.select("file_name", F.array_join(F.col("parts.part"), "\n").alias("record"))
    return records.unionAll(across.mapInArrow(_parse_records, schema(list(_PARSED)[:4])))


def _null_if_empty(c: Column) -> Column:
    return let(c, lambda v: F.when(v != "", v))


def _int_or_null(c: Column) -> Column:
    return let(c, lambda v: F.when(v.rlike(INT_PATTERN), v.try_cast("int")))


def read_review_csv(spark: SparkSession, path: str | list[str], with_file: bool = False) -> DataFrame:
    """Every record of the export files as sentiment int, title, text; nothing is dropped."""
    keep = ("file_name",) if with_file else ()
    return read_raw(spark, path).select(*keep, _int_or_null(F.col("sentiment")).alias("sentiment"), _null_if_empty(F.col("title")).alias("title"), _null_if_empty(F.col("text")).alias("text"))


def complete_records(df: DataFrame) -> DataFrame:
    """Records with sentiment, title and text all present."""
    return df.where(all_present("sentiment", "title", "text"))


def line_counts(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines (line-feed separated) per export file."""
    return _lines(spark, path).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
