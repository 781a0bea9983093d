import collections
import os
import random
import tempfile

import pytest

from tests.csv_rules import parse_export
from tonality.plans import ingest
from tonality.sources.csv_reviews import complete_records, line_counts, read_review_csv

# Made-up export files with awkward records: quoted commas, doubled quotes,
# quoted line breaks, CR line ends, blank lines, extra and missing fields.
FILES = {
    "reviews_export_000000.csv": "\n".join([
        '"Sentiment","Title","Text"',
        '"2","ok","x, y"',
        '"1","say ""hi"", then","body ""q"", tail"',
        '"2","multi","line one\r',
        'line two"\r',
        '',
        '"1","","empty title"',
    ]),
    "reviews_export_000001.csv": "\n".join([
        "Sentiment,Title,Text",
        "z,bad,int",
        "1,short",
        "2,extra,col,more",
        "1, ,blank title",
        "+1,signed,value\r",
        " 2,padded,value",
        "2.0,decimal,value",
        "3,odd,label",
        ",,",
        "\r",
        '2,"quoted","ends with a return\r"',
        '2,a "word" quoted,say "so" and "so',
        '1,"closed" and more,"x"\r',
        "2,last,line\r",
    ]),
}


def _land(tmp):
    for name, text in FILES.items():
        with open(os.path.join(tmp, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_reader_follows_export_rules(spark):
    tmp = tempfile.mkdtemp(prefix="csv-")
    _land(tmp)
    expected = collections.Counter()
    for text in FILES.values():
        expected.update(parse_export(text))
    got = collections.Counter(tuple(r) for r in read_review_csv(spark, tmp).collect())
    assert got == expected
    assert (2, "multi", "line one\r\nline two") in got
    assert (2, "quoted", "ends with a return\r") in got
    assert (1, "short", None) in got and (None, "padded", "value") in got and (1, "signed", "value") in got


def test_complete_records_and_line_counts(spark):
    tmp = tempfile.mkdtemp(prefix="csv-")
    _land(tmp)
    df = read_review_csv(spark, tmp)
    assert complete_records(df).count() == sum(
        1 for t in FILES.values() for r in parse_export(t) if None not in r)
    counts = {r.file_name: r.n_lines for r in line_counts(spark, tmp).collect()}
    assert counts == {k: v.count("\n") + 1 for k, v in FILES.items()}


def test_the_newest_ingest_is_found_again(spark):
    tmp = tempfile.mkdtemp(prefix="csv-")
    assert ingest.ingested_reviews(spark, tmp) is None
    _land(tmp)
    first = ingest.ingest_exports(spark, tmp).count()
    with open(os.path.join(tmp, "more.csv"), "w", encoding="utf-8") as f:
        f.write("Sentiment,Title,Text\n2,one,more\n")
    ingest.ingest_exports(spark, tmp)
    assert ingest.ingested_reviews(spark, tmp).count() == first + 1


@pytest.mark.parametrize("block", ["40b", "333b"])
def test_blocks_of_one_file_are_read_apart(spark, block):
    """Made-up records of random signs, read in many blocks, equal a reading from the start."""
    r, texts, tmp = random.Random(4), [], tempfile.mkdtemp(prefix="csv-")

    def value():
        v = "".join(r.choice('ab ,"\n\r') for _ in range(r.randint(0, 30)))
        plain = v.replace(",", "").replace("\n", "").replace("\r", "").lstrip('"')
        return plain if r.random() < 0.4 else '"' + v.replace('"', '""') + '"'

    for i in range(3):
        text = "Sentiment,Title,Text\n" + "".join(f"{r.randint(1, 2)},{value()},{value()}{r.choice(['', chr(13)])}\n" for _ in range(120))
        with open(os.path.join(tmp, f"export_{i}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
        texts.append(text)
    size = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in size:
            spark.conf.set(k, block)
        found = read_review_csv(spark, tmp)
        assert found.rdd.getNumPartitions() > 20
        got = collections.Counter(map(tuple, found.collect()))
    finally:
        for k, v in size.items():
            spark.conf.set(k, v)
    assert got == sum((collections.Counter(parse_export(t)) for t in texts), collections.Counter())
