"""Property checks with generated text (Hypothesis), each run as one Spark job."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from textsieve.functions import text as T
from textsieve.operators import features as feat
from textsieve.sources import csv_corpus as C

ALPHABET = ["a", "b", "é", " ", "  ", "\t", "\n", "\r", "\r\n", "\x0b", "\x0c", "\x1c", "\x1f",
            "\x85", "\u00a0", "\u2028", "\u3000", ",", '"', "<", ">", "&amp;"]
texts = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join),
                 min_size=50, max_size=200)


def _one_line(text):
    """Walk the text and decide for each run of white space what becomes of it."""
    out, run = [], ""
    for char in text + "\0":
        if char.isspace():
            run += char
            continue
        breaks = "  " in run or any(c in "\n\v\f\r\x1c\x1d\x1e\x85\u2028\u2029" for c in run)
        at_end = not out or char == "\0"
        out.append("" if at_end else " " if breaks else run)
        out.append(char)
        run = ""
    return "".join(out)[:-1]


@settings(max_examples=4, deadline=None)
@given(texts)
def test_flatten_decides_per_run(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.o for r in df.select("i", T.flatten_whitespace("t").alias("o")).collect()}
    assert got == {i: _one_line(v) for i, v in enumerate(values)}


@settings(max_examples=3, deadline=None)
@given(texts)
def test_csv_round_trip(spark, values):
    import tempfile
    rows = [(v[:3] or None, v) for v in values]
    df = spark.createDataFrame(rows, "label string, text string")
    out = os.path.join(tempfile.mkdtemp(prefix="textsieve-prop-"), "csv")
    C.write_corpus_csv(df, out, mode="append")
    back = C.read_corpus_csv(spark, out).collect()
    norm = sorted(((r[0], r[1] if r[1] else None) for r in rows), key=repr)
    assert sorted(((r.label, r.text if r.text else None) for r in back), key=repr) == norm


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**15), min_size=20, max_size=200, unique=True))
def test_split_ignores_partitioning(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    a = {r.k: r.split for r in feat.split_corpus(df, "k").collect()}
    b = {r.k: r.split for r in feat.split_corpus(df.repartition(5), "k").collect()}
    assert a == b and set(a.values()) <= {"train", "test"} and len(a) == len(keys)


PIECES = ["www.", "shop", ".com", ".co.uk", "https://", "ann", ".", "@", "x.de", ":-)", ":D", "8)",
          "=]", "$", "€", "£", "&amp;", "&euro;", "&nbsp;", "12", "3.5", "!", "'", "_", "-", " ",
          "  ", "\t", "\n", "\r", "color", "width", "table", "www", "john", "smith", "aaa", "it",
          "é", "İ", "Σ", "\\", "\"", "ß"]
mixes = st.lists(st.lists(st.sampled_from(PIECES), max_size=15).map("".join), min_size=50,
                 max_size=150)


@settings(max_examples=4, deadline=None)
@given(mixes)
def test_sql_form_equals_column_form(spark, values):
    from textsieve.functions.normalize import normalize_column, normalize_sql
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", normalize_column("t").alias("c"),
                     F.expr(normalize_sql("t")).alias("s")).collect()
    assert all(r.c == r.s for r in rows)


ADDRESS_PIECES = ["ab", "a", "@", ".com", ".co", ".uk", "edu.au", ".au", ".de", "x", ".", "-",
                  " ", "é", "😀", "\n", "\r", " ", "_", "cd", "1"]
addresses = st.lists(st.lists(st.sampled_from(ADDRESS_PIECES), max_size=25).map("".join),
                     min_size=100, max_size=300)


@settings(max_examples=5, deadline=None)
@given(addresses)
def test_line_by_line_address_masking_equals_regex(spark, values):
    from textsieve.functions import normalize as N
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select(
        F.regexp_replace("t", F.lit(N.EMAIL_PATTERN), F.lit(N.EMAIL_TOKEN)).alias("regex"),
        N.MASK_EMAILS.column(F.col("t")).alias("column"),
        F.expr(N.MASK_EMAILS.sql("t")).alias("sql")).collect()
    assert all(r.regex == r.column == r.sql for r in rows)


def test_many_failing_addresses_stay_fast(spark):
    import time

    from textsieve.functions.normalize import mask_emails
    # Made-up worst cases: tens of thousands of 'name@' with no suffix after them.
    df = spark.createDataFrame([(("ab@" * 30000) + "x",), ("x.com " + "ab@ " * 30000,)], "t string")
    start = time.time()
    out = [r[0] for r in df.select(mask_emails("t")).collect()]
    assert time.time() - start < 10
    assert out[0] == ("ab@" * 30000) + "x"
    assert out[1] == "x.com " + "ab@ " * 30000
