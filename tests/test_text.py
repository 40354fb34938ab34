"""HTML to text, white-space flattening and tokenising."""

import html

import pytest
from pyspark.sql import functions as F

from textsieve.functions import text as T

HTML = [
    ("<p>a</p><p>b</p>", "ab"),
    ("<style>p{}</style>x<script>t=\"</p>\"</script>y", "xy"),
    ("<!DOCTYPE html><title>T</title><!-- c -->z", "Tz"),
    ("R&amp;D &amp;lt; &euro;5", "R&D &lt; €5"),
    ("Ann <ann@x.com> 1 < 2", "Ann  1 < 2"),
    ("<a title=\"a>b\" href=\"u\">go</a>", "go"),
    ("a<script>never closed", "a"),
    ("a<b", "a<b"),
    ("<title>a&amp</title>b", "a&b"),
    ("&#8364; &#x20AC;", "€ €"),
    ("&#128; &#0; &#xD800; &#x110000;", "€ � � �"),
    ("&notit; &ampx &zz; &copy2", "¬it; &x &zz; ©2"),
    ("<SCRIPT>x</SCRIPT>ok<!-- open", "ok<!-- open"),
    ("ok <!-- open > tail text", "ok  tail text"),
    ("a<b>c</b>d<script>e<b>f", "acd"),
]


@pytest.mark.parametrize("source,expected", HTML)
def test_html_to_text(spark, source, expected):
    df = spark.createDataFrame([(source,)], "t string")
    assert df.select(T.html_to_text("t")).first()[0] == expected


def test_charrefs_match_python_unescape(spark):
    # Valid references decode as the standard library decodes them.
    refs = ["&amp;", "&lt;", "&gt", "&copy", "&middot;", "&quot;", "&nbsp;", "&eacute;", "&Eacute",
            "&frac34;", "&frac34", "&NotNestedGreaterGreater;", "&#65;", "&#x41;", "&#X1F600;",
            "&amplt;", "&unknown;", "& amp;", "&#;", "&#x;"]
    text = " | ".join(refs)
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.decode_charrefs(F.col("t"))).first()[0] == html.unescape(text)


WS = [
    ("  a \r\n\n b   c ", "a b c"),
    ("a\tb\u00a0c", "a\tb\u00a0c"),
    ("\u00a0a\t  b\u2028c\t", "a b c"),
    (" \n ", ""),
    ("a \t b", "a \t b"),
    ("a\x1cb", "a b"),
]


@pytest.mark.parametrize("source,expected", WS)
def test_flatten_whitespace(spark, source, expected):
    df = spark.createDataFrame([(source,)], "t string")
    assert df.select(T.flatten_whitespace("t")).first()[0] == expected


def test_null_html_and_whitespace(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(T.html_to_text("t"), T.flatten_whitespace("t"), T.visible_text("t")).first()
    assert tuple(row) == (None, None, None)


def test_tokenizers(spark):
    from pyspark.ml.feature import Tokenizer
    rows = [(" A  b ",), ("",), ("  ",), ("x\ty\n",), ("\u00a0a b",)]
    df = spark.createDataFrame(rows, "t string")
    mine = [r[0] for r in df.select(T.tokens_keep_empty("t")).collect()]
    theirs = [r[0] for r in Tokenizer(inputCol="t", outputCol="o").transform(df).select("o").collect()]
    assert mine == theirs
    assert mine[0] == ["", "a", "", "b"] and mine[1] == [""] and mine[2] == []
    dropped = [r[0] for r in df.select(T.tokens_drop_empty("t")).collect()]
    assert dropped[:3] == [["a", "b"], [], []]
