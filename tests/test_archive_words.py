"""Words typical of one archive, and intervals for rates."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from textsieve.operators import archive_words as aw
from textsieve.operators import evaluate as ev
from textsieve.operators.archive_words import archive_words, word_list


def test_planted_names_rank_first(spark):
    rng = random.Random(1)
    rows = []
    for label in ("spam", "ham"):
        for archive in ("a", "b", "c"):
            for _ in range(40):
                words = rng.choices("offer meeting now report the of and".split(), k=20)
                rows.append((label, f"{label}-{archive}", words + ([f"name{archive}"] if rng.random() < 0.5 else [])))
    rows += [("alone", "x", ["only", "words"]), ("same", "y", ["w"] * 3), ("same", "z", ["w"]), ("same", "empty", [])]
    table = spark.createDataFrame(rows, "label string, archive_path string, tokens array<string>")
    words = archive_words(table)
    got = {(r.label, r.archive_path, r.token): r for r in words.collect()}
    count = Counter((label, archive, t) for label, archive, tokens in rows for t in tokens)
    assert set(got) == {k for k in count if k[0] != "alone"}
    for (label, archive, token), r in got.items():
        mine = {k: n for k, n in count.items() if k[0] == label}
        n = count[label, archive, token]
        others = sum(v for k, v in mine.items() if k[2] == token) - n
        assert (r.n_archive, r.n_others) == (n, others)
        if label == "same":
            assert r.z == 0
            continue
        a = sum(v for k, v in mine.items() if k[1] == archive)
        b = sum(mine.values()) - a
        m = 1000 * (n + others) / (a + b)
        z = math.log((n + m) / (a + 1000 - n - m)) - math.log((others + m) / (b + 1000 - others - m))
        assert abs(r.z - z / math.sqrt(1 / (n + m) + 1 / (others + m))) < 1e-9
    for archive in "abc":
        best = max((r for k, r in got.items() if k[1] == f"spam-{archive}"), key=lambda r: r.z)
        assert best.token == f"name{archive}"
    assert {r.word for r in word_list(words, 2.0).collect()} == {"namea", "nameb", "namec"}


def test_counted_words_stay_in_place(spark, monkeypatch):
    rows = [("ham", "a", ["x", "y", None, "x"]), ("ham", "b", ["y", None]), ("ham", None, ["x"] * 3), (None, "a", ["x"]),
            (None, "b", ["x"]), ("ham", "c", None), ("one", "a", ["w", None]), ("one", "b", ["w"])]
    table = spark.createDataFrame(rows, "label string, archive_path string, tokens array<string>")
    words = archive_words(table)
    assert "hashpartitioning" not in words._jdf.queryExecution().executedPlan().toString()
    got = {(r.label, r.archive_path, r.token): (r.n_archive, r.n_others, r.z) for r in words.collect()}
    # Rows without a label, archive or word are counted, but aren't listed.
    assert {k: v[:2] for k, v in got.items()} == {
        ("ham", "a", "x"): (2, 3), ("ham", "a", "y"): (1, 1), ("ham", "b", "y"): (1, 1), ("one", "a", "w"): (1, 1), ("one", "b", "w"): (1, 1)}
    m = 1000 * 5 / 9
    z = math.log((2 + m) / (4 + 1000 - 2 - m)) - math.log((3 + m) / (5 + 1000 - 3 - m))
    assert abs(got["ham", "a", "x"][2] - z / math.sqrt(1 / (2 + m) + 1 / (3 + m))) < 1e-9
    assert got["one", "a", "w"][2] != 0
    monkeypatch.setattr(aw, "MAX_BROADCAST_ARCHIVES", 0)
    assert sorted(archive_words(table).collect()) == sorted(words.collect())


def test_intervals(spark):
    rows = [("spam", "spam")] * 90 + [("spam", "ham")] * 10 + [("ham", "ham")] * 50
    table = spark.createDataFrame(rows, "label string, predicted_label string")
    got = {r.rate: r for r in ev.rate_intervals(table).collect()}
    assert set(got) == set(ev.RATE_COLUMNS)
    assert (got["specificity_pct"].low_pct, got["specificity_pct"].high_pct) == (100, 100)
    # Rows weighted one by one give the same ends.
    rng = np.random.default_rng(3)
    weights = rng.poisson(1, (4000, 100))
    low, high = np.percentile(100 * weights[:, :90].sum(1) / weights.sum(1), [2.5, 97.5])
    assert abs(got["recall_pct"].low_pct - low) < 0.8 and abs(got["recall_pct"].high_pct - high) < 0.8
    assert got["recall_pct"].value_pct == 90
    assert ev.rate_intervals(table).collect() == ev.rate_intervals(table.orderBy(F.rand())).collect()
    empty = ev.rate_intervals(table.limit(0)).collect()
    assert len(empty) == 5 and all(r.low_pct is None and r.value_pct is None for r in empty)
