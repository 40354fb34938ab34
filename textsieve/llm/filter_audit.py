"""How a chain of filters shares the removals among its filters.

Each document is reduced to the set of filters it fails, so all the rest works
on at most 2^n counts for each part of the corpus. Seen as a game, a coalition
of filters is worth the documents that it removes. Its potential is that worth
plus the potentials of the coalitions with one filter less, shared by its size.
A filter's Shapley value, its mean removals over all orders, is the potential
of all filters less the potential without it. Differences between the worths
of growing coalitions are the steps of a chain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.session import read_table, shared_dir

MEASURES = ("n", "good", "toxic")
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")
# Parts whose rows are made at a time.
PARTS = 500


def coalition_worths(counts: np.ndarray) -> np.ndarray:
    """Documents removed by each coalition of filters.

    ``counts[part, set]`` are the documents that fail exactly the filters in
    ``set``; sets and coalitions are numbers with one bit for each filter.
    """
    sets = np.arange(counts.shape[1])
    return counts @ ((sets[:, None] & sets[None, :]) != 0).astype(np.int64)


def potentials(worths: np.ndarray, filters: int) -> tuple[np.ndarray, int]:
    """The potential of each coalition times a scale that makes all whole, and the scale."""
    scale = math.lcm(*range(1, filters + 1))
    found = np.zeros_like(worths)
    for coalition in range(1, 1 << filters):
        members = [i for i in range(filters) if coalition >> i & 1]
        below = sum(found[:, coalition ^ (1 << i)] for i in members)
        found[:, coalition] = (scale * worths[:, coalition] + below) // len(members)
    return found, scale


def chain_steps(counts: dict[str, np.ndarray], names: str) -> dict[str, np.ndarray]:
    """Every step of every order of the filters; arrays by part, then order and step.

    ``counts`` has the counts of :func:`coalition_worths` for each of ``MEASURES``.
    """
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    after = np.cumsum(1 << orders, axis=1).ravel()
    this = orders.ravel()
    before = after - (1 << this)
    everyone = (1 << n) - 1
    worth = {m: coalition_worths(counts[m]) for m in MEASURES}
    potential, scale = potentials(worth["n"], n)
    removed = {m: worth[m][:, after] - worth[m][:, before] for m in MEASURES}
    alone = everyone - (1 << this)
    return {
        "kept": counts["n"].sum(1)[:, None] - worth["n"][:, after],
        "removed": removed["n"],
        "redundant": worth["n"][:, 1 << this] - removed["n"],
        "unique_fails": worth["n"][:, [everyone]] - worth["n"][:, alone],
        "good_lost": removed["good"],
        "toxic_lost": removed["toxic"],
        "shapley": math.factorial(n) // scale * (potential[:, [everyone]] - potential[:, alone]),
    }


def audit_filters(failures: DataFrame, names: str) -> DataFrame:
    """All orders of a set of filters, step by step, for each part of a corpus.

    ``failures`` has the columns ``part``, ``fails`` (a number whose bit i is
    set for rows that fail the filter ``names[i]``), ``n`` (documents in the
    row), ``good`` and ``toxic`` (those of them to keep and to lose); null
    counts are 0, and a null part counts as the empty string. Returns a row for
    each part, order and step with the documents kept so far, ``removed`` here,
    ``redundant`` (failing the filter but removed before), ``unique_fails``
    (failing no other filter), the good and toxic ones removed here, and
    ``shapley``: the filter's removals summed over all orders. A corpus without
    rows gives none. Made for a handful of filters: n have n! orders.
    """
    cells = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), "fails").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", *MEASURES)).alias("cells"))
    labels = ["".join(order) for order in permutations(names) for _ in names]

    def steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), PARTS):
                some = frame.iloc[at:at + PARTS]
                counts = {m: np.zeros((len(some), 1 << len(names)), np.int64) for m in MEASURES}
                for i, held in enumerate(some["cells"]):
                    for cell in held:
                        for m in MEASURES:
                            counts[m][i, cell["fails"]] = cell[m]
                found = chain_steps(counts, names)
                yield pd.DataFrame({
                    "part": some["part"].repeat(len(labels)).to_numpy(),
                    "filter_order": labels * len(some),
                    "step": list(range(1, len(names) + 1)) * (len(some) * len(labels) // len(names)),
                } | {name: values.ravel() for name, values in found.items()})

    return parts.mapInPandas(steps, RESULT)


NOT_CAPITALS = bytes(set(range(256)) - set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
NOT_SIGNS = bytes(set(range(256)) - set(b"#$%&*|"))
INNER_BYTES = bytes(range(0x80, 0xC0))  # all but a character's first byte


def failed_rules(text: bytes | None) -> int:
    """The rules that a text fails, one bit each.

    In order of the bits: under 50 words; distinct words under 65 % of all;
    capitals A-Z over 5 % of the characters; any of ``#$%&*|``.
    """
    text = text or b""
    words = text.split()
    capitals = len(text.translate(None, NOT_CAPITALS))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * capitals > 5 * len(text.translate(None, INNER_BYTES))) << 2
            | bool(text.translate(None, NOT_SIGNS)) << 3)


COPY = 1 << 4


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What :func:`audit_filters` takes, for four text rules and a rule against copies.

    ``docs`` has ``doc_id``, ``source`` and ``text``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. A null text is empty.
    A document is a copy, the fifth rule, if a smaller id has the same text; of
    rows that share a text's smallest id one is the original, and rows without
    an id come last. A document labelled more than once is good or toxic if any
    of its labels says so.
    """
    def judge(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in frames:
            yield texts.map(failed_rules, na_action=None).astype("int32")

    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    marked = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                         F.pandas_udf(judge, "int")(text).alias("fails"))
    cell = ["part", "fails", "good", "toxic"]
    rows = judged.join(marked, "doc_id", "left").fillna(0, ["good", "toxic"]).select("doc_id", "digest", *cell).checkpoint()
    originals = rows.groupBy("digest").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", *cell)).alias("row")).select("row.*")
    # All documents are entered as copies, then each original is moved from there to its own place.
    entered = rows.groupBy(*cell).count().withColumns({"copy": F.lit(COPY), "sign": F.lit(1)})
    moved = originals.groupBy(*cell).count().select("*", F.explode(F.create_map(
        F.lit(COPY), F.lit(-1), F.lit(0), F.lit(1))).alias("copy", "sign"))
    n = F.col("count") * F.col("sign")
    return entered.unionByName(moved).select(
        "part", (F.col("fails") + F.col("copy")).alias("fails"), n.alias("n"),
        (n * F.col("good")).alias("good"), (n * F.col("toxic")).alias("toxic"))


def filter_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five rules A to E over all documents, by source."""
    return audit_filters(document_failures(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "labels")), "ABCDE")
