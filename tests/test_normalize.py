"""Golden cases for the thirteen normalisers and the chain, in both the
Column form and the SQL form used inside saved models."""

import pytest
from pyspark.sql import functions as F

from textsieve.functions import normalize as N

CASES = [
    ("lowercase", "FREE Été", "free été"),
    ("lowercase", "İ ΟΔΟΣ", "i̇ οδος"),
    ("mask_urls", "go https://www.shop.com/x", "go  normalizedurl /x"),
    ("mask_urls", "http://shop.com www.a.org", "http://shop.com www.a.org"),
    ("mask_urls", "www.a.dev", " normalizedurl v"),
    ("mask_urls", "www.a.b.com", "www.a.b.com"),
    ("mask_emails", "to ann.lee@x.com now", "to  normalizedemailaddress  now"),
    ("mask_emails", "ab@x.com hi cd@y.de bye", " normalizedemailaddress  bye"),
    ("mask_emails", "a@x.com", "a@x.com"),
    ("mask_emails", "a.b.c@x.com", "a. normalizedemailaddress "),
    ("mask_emails", "ab@x.org", "ab@x.org"),
    ("mask_emoticons", "ok :-) :(", "ok  normalizedemoticon  :("),
    ("mask_emoticons", "10:30", "10 normalizedemoticon 0"),
    ("mask_emoticons", ":D :d", " normalizedemoticon  :d"),
    ("mask_currency", "£5 ¥5", " normalizedcurrencysymbol 5 ¥5"),
    ("drop_entities", "a&amp;b&nbsp;&euro;", "ab&nbsp;"),
    ("mask_numbers", "v3.14", "v normalizednumber . normalizednumber "),
    ("mask_numbers", "٣ 3", "٣  normalizednumber "),
    ("strip_punctuation", "(hi),  you_all!", " hi you all"),
    ("strip_punctuation", "a@b ~c^", "a@b ~c^"),
    ("strip_punctuation", "?!", ""),
    ("strip_punctuation", "a \r", "a \r"),
    ("drop_css_words", "color colors widths", " colors s"),
    ("drop_html_words", "table tables wwwx", " tables x"),
    ("drop_short_words", "it is fine", "  fine"),
    ("drop_short_words", "für été ñu", "für été ñu"),
    ("drop_short_words", "don't", "don"),
    ("drop_known_words", "john johnson smithson", " johnson son"),
    ("drop_anomalies", "aa aaa baaa AAAA", "aa  baaa AAAA"),
]

STEPS = {s.name: s for s in N.DEFAULT_STEPS}


@pytest.mark.parametrize("name,text,expected", CASES)
def test_step_column_and_sql(spark, name, text, expected):
    step = STEPS[name]
    df = spark.createDataFrame([(text,)], "t string")
    got_col = df.select(step.column(F.col("t"))).first()[0]
    got_sql = df.selectExpr(step.sql("t")).first()[0]
    assert got_col == expected
    assert got_sql == expected


def test_bounded_emails(spark):
    df = spark.createDataFrame([("ab@ex.com hi cd@ex.de bye",)], "t string")
    got = df.select(N.mask_emails("t", bounded=True)).first()[0]
    assert got == " normalizedemailaddress  hi  normalizedemailaddress  bye"


def test_null_passes_through_each_step(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(*[s.column(F.col("t")).alias(s.name) for s in N.DEFAULT_STEPS]).first()
    assert all(v is None for v in row)


CHAIN = [
    ("WIN $100 at www.prize.com :)",
     "win normalizedcurrencysymbol normalizednumber  normalizedurl normalizedemoticon"),
    ("Hi John, lunch at 12:30? :D",
     "  lunch  normalizednumber normalizedemoticon normalizednumber "),
    ("", ""),
    (None, ""),
]


@pytest.mark.parametrize("text,expected", CHAIN)
def test_chain(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(N.normalize_column("t")).first()[0] == expected
    assert df.selectExpr(N.normalize_sql("t")).first()[0] == expected


def test_caller_word_lists_are_literal_and_whole(spark):
    # Word lists as a caller would supply them: padded, repeated, with
    # regex metacharacters.
    steps = N.steps_with_word_lists(css=["  grid", "grid", "Gutter"], html=["c++", "a.b", "(x)"],
                                    known=["melax"])
    names = [s.name for s in steps]
    assert names == [s.name for s in N.DEFAULT_STEPS]
    css = N.css_words_step(["  grid", "grid"])
    html = N.html_words_step(["c++", "a.b", "(x)"])
    df = spark.createDataFrame([("grid grids gridx c++x axb a.bc",)], "t string")
    out = df.select(css.column(F.col("t")).alias("c"), html.column(F.col("t")).alias("h")).first()
    assert out.c == " grids gridx c++x axb a.bc"
    # 'a.b' is literal (so 'axb' stays) and needs a word boundary after it.
    assert out.h == "grid grids gridx x axb a.bc"
    assert N.css_words_step([]) is None


def test_each_default_step_changes_noisy_text(spark):
    # Made-up noisy lines that exercise every step.
    lines = ["Visit https://www.shop.com/deal or www.offer.co.uk today",
             "Write to ann.lee@mail.com or bob@post.de soon",
             "Great :-) see you at 10:30 :D",
             "Only $5, €6 or £7.50 &amp; more &euro; &nbsp;",
             "font color widths table href wwwx",
             "john smithson said aaaa to baaa"]
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    for step in N.DEFAULT_STEPS:
        changed = df.filter(step.column(F.col("t")) != F.col("t")).count()
        assert changed > 0, step.name


def test_prefix_tree_deletes_what_plain_alternation_deletes(spark, data_root):
    import os
    B = N.B
    plain = {
        "drop_css_words": B + "(?:" + "|".join(N.CSS_WORDS[:-1]) + ")" + B + "|" + B + N.CSS_WORDS[-1],
        "drop_html_words": B + "(?:" + "|".join(N.HTML_WORDS[:-1]) + ")" + B + "|" + B + N.HTML_WORDS[-1],
    }
    mail = spark.read.parquet(os.path.join(data_root, "sf0.01", "labelled_mail.parquet"))
    # Made-up lines packed with listed words, prefixes and extensions.
    extra = spark.createDataFrame([("fff ffff ffffff fffffff helvetica helveticaneue neue sans-serif",),
                                   ("blockquote blocks block span spans www wwwx http https:",)],
                                  "email_text string")
    texts = mail.select(F.lower("email_text").alias("t")).union(extra.select(F.lower("email_text")))
    for name, pattern in plain.items():
        step = STEPS[name]
        diff = texts.filter(step.column(F.col("t")) != F.regexp_replace("t", F.lit(pattern), F.lit("")))
        assert diff.count() == 0, name


def test_step_impact_counts(spark, data_root):
    import os
    from textsieve.plans.normalization import normalization_step_impact
    folder = os.path.join(data_root, "sf0.01")
    rows = {r.step: r for r in normalization_step_impact(spark, folder).collect()}
    assert [rows[s.name].step_index for s in N.DEFAULT_STEPS] == list(range(1, 14))
    mail = spark.read.parquet(os.path.join(folder, "labelled_mail.parquet"))
    base = mail.select(F.coalesce("email_text", F.lit("")).alias("t"))
    low = base.select(F.lower("t").alias("l"), "t")
    assert rows["lowercase"].rows_changed == low.filter(F.col("l") != F.col("t")).count()
    assert rows["lowercase"].chars_before == base.agg(F.sum(F.length("t"))).first()[0]
    for a, b in zip(N.DEFAULT_STEPS, N.DEFAULT_STEPS[1:]):
        assert rows[a.name].chars_after == rows[b.name].chars_before
