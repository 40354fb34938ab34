"""Normalisation jobs over ``labelled_mail``: each step alone and the chain.

Each single-step job returns ``(mail_id, text)`` with the step applied to
``email_text`` (null stays null); the chain returns the normalised text
beside the original.  All are one scan and one projection: no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import normalize as N
from textsieve.session import read_table



def _step(spark: SparkSession, data_dir: str, fn: Callable[[Column], Column]) -> DataFrame:
    mail = read_table(spark, data_dir, "labelled_mail")
    return mail.select("mail_id", fn(F.col("email_text")).alias("text"))


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.lowercase)


def mask_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.mask_urls)


def mask_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.mask_emails)


def mask_emails_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, lambda c: N.mask_emails(c, bounded=True))


def mask_emoticons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.mask_emoticons)


def mask_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.mask_currency)


def drop_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.drop_entities)


def mask_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.mask_numbers)


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.strip_punctuation)


def drop_css_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.drop_css_words)


def drop_html_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.drop_html_words)


def drop_short_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.drop_short_words)


def drop_known_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.drop_known_words)


def drop_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, N.drop_anomalies)


def normalize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mail_id, email_text, normalized_text)`` with the thirteen default steps."""
    mail = read_table(spark, data_dir, "labelled_mail")
    return N.normalize_text(mail.select("mail_id", "email_text"), "email_text", "normalized_text")


def word_lists(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """The caller's word lists by name, read from the ``word_lists`` table.

    Only the lists that the steps use are read; they are configuration and
    become regex alternations.
    """
    table = read_table(spark, data_dir, "word_lists").where(
        F.col("list_name").isin("css_words", "html_words", "known_nouns"))
    out: dict[str, list[str]] = {}
    for row in table.select("list_name", "word").collect():
        out.setdefault(row.list_name, []).append(row.word)
    return out


def normalize_with_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mail_id, normalized_text)`` with the caller's CSS, HTML and name lists
    in place of the defaults; each listed word is deleted whole and literally."""
    lists = word_lists(spark, data_dir)
    steps = N.steps_with_word_lists(css=lists.get("css_words", []),
                                    html=lists.get("html_words", []),
                                    known=lists.get("known_nouns", []))
    mail = read_table(spark, data_dir, "labelled_mail")
    return mail.select("mail_id", N.normalize_column("email_text", steps).alias("normalized_text"))


def normalization_step_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(step_index, step, rows_changed, chars_before, chars_after)``: how
    much each of the thirteen default steps changes the corpus, applied in
    order to ``coalesce(email_text, '')``.

    One scan: the intermediate texts are columns of one projection and all
    counters come from a single aggregation, then one row per step.
    """
    mail = read_table(spark, data_dir, "labelled_mail")
    texts = mail.select(F.coalesce(F.col("email_text"), F.lit("")).alias("t0"))
    for i, step in enumerate(N.DEFAULT_STEPS, 1):
        texts = texts.withColumn(f"t{i}", step.column(F.col(f"t{i - 1}")))
    counters = []
    for i in range(1, len(N.DEFAULT_STEPS) + 1):
        counters += [F.count_if(F.col(f"t{i}") != F.col(f"t{i - 1}")).alias(f"c{i}"),
                     F.sum(F.length(f"t{i - 1}")).cast("bigint").alias(f"b{i}"),
                     F.sum(F.length(f"t{i}")).cast("bigint").alias(f"a{i}")]
    totals = texts.agg(*counters)
    rows = F.array(*[F.struct(F.lit(i).alias("step_index"), F.lit(step.name).alias("step"),
                              F.col(f"c{i}").alias("rows_changed"),
                              F.col(f"b{i}").alias("chars_before"),
                              F.col(f"a{i}").alias("chars_after"))
                     for i, step in enumerate(N.DEFAULT_STEPS, 1)])
    return totals.select(F.inline(rows))


# SQL over the ``labelled_mail`` table stating what some single steps return,
# for checking the jobs against another engine (DuckDB; RE2 patterns, where
# ``(^|[^\w])`` stands in for the look-behind).
MASK_URLS_SQL = r"""
SELECT mail_id, regexp_replace(email_text, '(https?://)?www\.\w+\.(de|com|co.uk)',
                               ' normalizedurl ', 'g') AS text
FROM labelled_mail
"""
MASK_EMAILS_SQL = r"""
SELECT mail_id, regexp_replace(email_text,
    '(^|[^\w])(\w+[.-]+\w+|\w{2,})@[^\n\r\x{85}\x{2028}\x{2029}]*\.(com|de|uk|edu.au|au|co)',
    '\1 normalizedemailaddress ', 'g') AS text
FROM labelled_mail
"""
MASK_EMAILS_BOUNDED_SQL = r"""
SELECT mail_id, regexp_replace(email_text,
    '(^|[^\w])(\w+[.-]+\w+|\w{2,})@[\w.-]*\.(com|de|uk|edu.au|au|co)',
    '\1 normalizedemailaddress ', 'g') AS text
FROM labelled_mail
"""
MASK_EMOTICONS_SQL = r"""
SELECT mail_id, regexp_replace(email_text, ':[-oc]?\)|:[D\]3>]|=\]|8\)', ' normalizedemoticon ', 'g')
       AS text
FROM labelled_mail
"""
MASK_CURRENCY_SQL = r"""
SELECT mail_id, regexp_replace(email_text, '[$€£]', ' normalizedcurrencysymbol ', 'g') AS text
FROM labelled_mail
"""
DROP_ENTITIES_SQL = r"""
SELECT mail_id, regexp_replace(email_text, '&(amp|cent|copy|euro|gt|lt|pound|reg|yen);', '', 'g')
       AS text
FROM labelled_mail
"""
MASK_NUMBERS_SQL = r"""
SELECT mail_id, regexp_replace(email_text, '[0-9]+', ' normalizednumber ', 'g') AS text
FROM labelled_mail
"""
STRIP_PUNCTUATION_SQL = r"""
SELECT mail_id,
       rtrim(regexp_replace(email_text, '[!"#%&''()*+,\-./:;<=>?\[\]_`{|}\t\n ]+', ' ', 'g'), ' ')
       AS text
FROM labelled_mail
"""
