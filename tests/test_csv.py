"""CSV corpus records: parsing, field counts, writing and reading back."""

from pyspark.sql import functions as F

from textsieve.sources import csv_corpus as C

LINES = [
    (1, 'a,"say ""hi"", ok"', "a", 'say "hi", ok', 2),
    (2, "b,", "b", None, 2),
    (3, "c", "c", None, 1),
    (4, "d,x,y", "d", "x", 3),
    (5, '"e", "one, two",', "e", ' "one', 4),
    (6, 'f,"p,q\\"', "f", "p,q\\", 2),
    (7, 'g,"never closed, at all', "g", "never closed, at all", 2),
    (8, '"",x', "", "x", 2),
]


def _lines(spark):
    rows = [(n, line) for n, line, *_ in LINES] + [(9, ""), (10, "   ")]
    return spark.createDataFrame(rows, "line_no long, line string")


def test_parse_permissive(spark):
    got = {r.line_no: (r.label, r.text) for r in C.parse_corpus_lines(_lines(spark)).collect()}
    assert got == {n: (label, text) for n, _, label, text, _ in LINES}


def test_field_counts_and_malformed(spark):
    got = {r.line_no: r.n_fields for r in C.malformed_lines(_lines(spark)).collect()}
    assert got == {n: k for n, _, _, _, k in LINES if k != 2}
    kept = {r.line_no for r in C.parse_corpus_lines(_lines(spark), drop_malformed=True).collect()}
    assert kept == {n for n, _, _, _, k in LINES if k == 2}


def test_write_and_read_back(spark, scratch):
    # Made-up corpus rows with quotes, commas, line breaks and edge spaces.
    rows = [("spam", 'say "hi", ok'), ("not_spam", " lead and trail "), ("spam", "two\nlines"),
            ("promo", None), (None, "no label"), ("spam", "back\\slash")]
    df = spark.createDataFrame(rows, "label string, text string")
    out = f"{scratch}/csv"
    C.write_corpus_csv(df, out, mode="append")
    back = sorted(C.read_corpus_csv(spark, out).collect(), key=lambda r: str(r))
    assert sorted(rows, key=lambda r: str(r)) == [tuple(r) for r in back]
    C.write_corpus_csv(df, out, mode="append")
    assert C.read_corpus_csv(spark, out).count() == 2 * len(rows)
    C.write_corpus_csv(df, out, mode="overwrite")
    assert C.read_corpus_csv(spark, out).count() == len(rows)


def test_reader_modes(spark, scratch):
    path = f"{scratch}/lines.csv"
    with open(path, "w") as fh:
        fh.write("\n".join(line for _, line, *_ in LINES[:6]) + "\n")
    permissive = C.read_corpus_csv(spark, path).collect()
    assert len(permissive) == 6
    dropped = C.read_corpus_csv(spark, path, mode="DROPMALFORMED").collect()
    assert sorted(r.label for r in dropped) == ["a", "b", "f"]
    assert permissive[0].text == 'say "hi", ok'
    assert F is not None
