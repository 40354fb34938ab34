"""Line-first cleaning of documents.

Every line is judged by itself: navigation, symbol noise, shouting, endless
repetition, missing sentence marks and web boilerplate. Failing lines are
removed, and a document that loses too much of its text is rejected as a
whole. Counts over the full text add two rules of their own: too few words,
and too many words in repeated three-word windows.

Everything is a column expression, so the work stays in the scan's stage and
no row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.columns import BLANKS, let, words
from textsieve.session import read_table

SYMBOLS = "#*$%&|<>"
# Phrases of page furniture; a short line that holds one isn't prose.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|privacy policy|cookie policy|terms of (?:use|service)"
               r"|enable javascript|accept (?:all )?cookies|subscribe to our newsletter|skip to (?:main )?content)\b")
# Punctuation of any script, but none of the signs that stand in codes and addresses.
SENTENCE_MARK = r"""[\p{Po}&&[^"#%&'*/@\\]]"""


def repeated_words(tokens: Column, window: int = 3) -> Column:
    """Words lying in a ``window``-word sequence that occurs at least twice.

    ``tokens`` is an array of words. Each position counts once, however many
    repeated sequences cover it.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(found: Column) -> Column:
        """Positions of the sequences that equal a neighbour in sorted order."""
        same = F.filter(found, lambda x, i: (x["h"] == F.get(found, i - 1)["h"])
                        | (x["h"] == F.get(found, i + 1)["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def count(grams: Column) -> Column:
        located = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(
            let(located, lambda found: let(repeats(found), covered)))

    def grams(w: Column) -> Column:
        return F.when(F.size(w) < window, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(w) - window),
                        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])))

    return let(tokens, lambda w: let(grams(w), count))


def line_fails(line: Column) -> Column:
    """Whether a line with words is page furniture or noise, not prose.

    A line fails when it is split up by bars, when symbols make up a
    twentieth of it, when exclamation marks end many of its words, when fewer
    than a quarter of its (20 or more) words are distinct, when 20 or more
    words hold no sentence mark at all, or when it is short and holds a
    phrase of web boilerplate.
    """
    size = F.length(line)

    def judge(w: Column) -> Column:
        n = F.size(w)
        return ((F.regexp_count(line, F.lit(r"\|")) * 6 > n)
                | (F.regexp_count(line, F.lit(r"[#*$%&|<>]")) * 20 > size)
                | (F.regexp_count(line, F.lit("!!")) * 4 > n)
                | ((n >= 20) & (F.size(F.array_distinct(w)) * 4 < n))
                | ((n >= 20) & ~line.rlike(SENTENCE_MARK))
                | ((n < 30) & line.rlike(BOILERPLATE)))

    return let(words(line), lambda w: (F.size(w) > 0) & judge(w))


def clean_lines(docs: DataFrame, text_col: str = "text", min_words: int = 50,
                max_repeat_pct: int = 50, max_lost_pct: int = 50) -> DataFrame:
    """Add the cleaned text, the counts and the verdict to each document.

    Adds ``clean_text``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``; columns
    of these names are replaced. A null text counts as empty: no words, so
    ``base_failed``. Rows are never merged or dropped, so repeated rows give
    repeated results. ``kept`` is false below ``min_words`` words, above
    ``max_repeat_pct`` percent of words in repeated windows, and when failing
    lines hold more than ``max_lost_pct`` percent of the words' characters.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n", -1)

    def chars(value: Column) -> Column:
        return F.length(F.regexp_replace(value, r"[\x20\x09-\x0D]+", ""))

    filled = F.filter(lines, lambda x: F.trim(x, F.lit(BLANKS)) != "")
    counted = docs.withColumns({
        "clean_text": F.array_join(F.filter(lines, lambda x: ~line_fails(x)), "\n"),
        "word_chars": chars(text).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_dup_lines": let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "_counts": let(words(F.col(text_col)), lambda w: F.struct(
            F.size(w).alias("n"), repeated_words(w).alias("repeated"))),
    })
    n, repeated = F.col("_counts.n").cast("long"), F.col("_counts.repeated").cast("long")
    failed = (n < min_words) | (repeated * 100 > n * max_repeat_pct)
    lost = F.col("word_chars") - chars(F.col("clean_text"))
    return counted.withColumns({
        "n_words": n, "n_repeat_words": repeated, "base_failed": failed,
        "kept": ~failed & (lost * 100 <= F.col("word_chars") * max_lost_pct),
    }).drop("_counts")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line-first cleaner for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
