"""Finding licence names and notices in texts by diagonal voting.

Every pair of neighbouring words in a text is hashed and joined with the word
pairs of a few templates. A match votes for the diagonal ``text position -
template position``: the words of a copied template vote for the same
diagonal, and an inserted or lost word shifts the rest to a neighbouring one.
Matches on neighbouring diagonals are then chained in the order of both text
and template, and a chain counts when it covers enough of its template.

The templates are a short, fixed list and are broadcast, so only matching
word pairs and one row per text ever move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.columns import let
from textsieve.session import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names that must stand word for word.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)
# Wording of common notices, which may be reflowed or slightly changed.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files the software to deal in the software "
            "without restriction"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a "
               "copy of the license at http www apache org licenses license 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms "
            "of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("cc", "this work is licensed under a creative commons attribution"),
    ("cc", "licensed under cc by"),
)


def word_list(text: Column) -> Column:
    """Lower-case runs of digits, letters and non-ASCII characters."""
    # lower() also changes letters outside ASCII, which moves no word border.
    cleaned = F.lower(F.coalesce(text, F.lit("")))
    whole = F.split(cleaned, SEPARATORS)
    return F.filter(whole, lambda w: w != "")


def template_pairs(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per word pair of each template: its hash, place and template."""
    rows = []
    for exact, listed in ((True, phrases), (False, notices)):
        for label, text in listed:
            words = text.split()
            rows += [(len(rows), label, exact, text, len(words) - 1, i, *words[i:i + 2])
                     for i in range(len(words) - 1)]
    table = spark.createDataFrame(
        rows, "row int, label string, exact boolean, template string, size int, place int, first string, second string")
    return table.select("label", "exact", "template", "size", "place",
                        F.xxhash64("first", "second").alias("pair"))


def longest_chain(matches: Column, size: Column, slack: int) -> Column:
    """The most places of a template that ``matches`` cover in order.

    ``matches`` holds (pos, place) sorted by pos. From one link of a chain to the
    next both grow, by amounts that differ by at most ``slack``. So a link's
    predecessor is less than ``size + slack`` words back, and only so many
    matches are kept in view.
    """
    link = "struct<pos:int,place:int,covered:int>"
    start = F.struct(F.array().cast(f"array<{link}>").alias("near"), F.lit(0).alias("most"))

    def step(acc: Column, m: Column) -> Column:
        near = F.filter(acc["near"], lambda x: m["pos"] - x["pos"] < size + slack)
        before = F.filter(near, lambda x: (x["pos"] < m["pos"]) & (x["place"] < m["place"]) & (
            F.abs(m["pos"] - x["pos"] - m["place"] + x["place"]) <= slack))
        covered = F.coalesce(F.array_max(F.transform(before, lambda x: x["covered"])), F.lit(0)) + 1
        return let(covered, lambda n: F.struct(
            F.concat(near, F.array(F.struct(m["pos"].alias("pos"), m["place"].alias("place"), n.alias("covered")))
                     ).cast(f"array<{link}>").alias("near"),
            F.greatest(acc["most"], n).alias("most")))

    return F.aggregate(matches, start, step, lambda acc: acc["most"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases=PHRASES, notices=NOTICES, slack: int = 3,
                  min_share: float = 0.6) -> DataFrame:
    """One row per document with the licences that its text names or quotes.

    Returns ``id_col``, ``n_words``, ``n_base`` (places where a phrase stands
    word for word), ``first_word`` and ``last_word`` (smallest and largest
    start of those, null without any), ``base_labels``, ``labels`` (those of
    notices too; both distinct, sorted and comma-joined) and ``score`` (the
    largest share of a template that a chain of matches covers, 0 without one).

    A notice counts from ``min_share`` of its word pairs, each counted once and
    in the notice's order, with at most ``slack`` words more or fewer between
    one match and the next. A null text is
    empty: no words, no places, score 0. Repeated rows each give a result, as
    rows are told apart by their place in the input, not by ``id_col``.
    """
    listed = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                         word_list(F.col(text_col)).alias("words"))
    pairs = listed.select("row", "id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(
        F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("b"))))
    templates = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    # Each text keeps the row of its first pair, so texts without a match stay.
    votes = (pairs.select("row", "id", "n_words", "pos", F.xxhash64("col.a", "col.b").alias("pair"))
             .join(templates, "pair", "left")
             .where(F.col("template").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0)))
    # A phrase must lie on one diagonal; all matches of a notice are looked at together.
    diagonal = F.when(F.col("exact"), F.col("pos") - F.col("place"))
    spans = (votes.groupBy("row", "id", "n_words", "template", "label", "exact", "size", diagonal.alias("diagonal"))
             .agg(F.sort_array(F.collect_list(F.struct("pos", "place"))).alias("matches")))
    share = F.col("share")
    spans = spans.withColumn("share", F.when(F.col("exact"), F.size("matches")).when(
        F.size("matches") >= min_share * F.col("size"), longest_chain(F.col("matches"), F.col("size"), slack),
    ) / F.col("size"))
    holds = F.when(F.col("exact"), share == 1).when(~F.col("exact"), share >= min_share)
    place = F.when(holds & F.col("exact"), F.col("diagonal").cast("long"))

    def joined(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    return spans.groupBy("row", "id").agg(
        F.first("n_words").alias("n_words"), F.count(place).alias("n_base"),
        F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        joined(F.when(holds & F.col("exact"), F.col("label"))).alias("base_labels"),
        joined(F.when(holds, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(holds, share)), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
