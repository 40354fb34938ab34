"""Column-expression operators against plain restatements of their rules.

All texts, addresses and secrets below are made up for the tests.
"""

import collections
import random
import re

from pyspark.sql import functions as F

from textsieve.llm import licenses, quality, secret_scan, url_reputation

TEXTS = [
    None, "", " \n\t ", "one", "a b c a b c a b c", "x\nx\n x\nx", "# $ | <p>", "é 日本 😀 é 日本 😀 é 日本 😀",
    "MIT License mit license", "The Apache  License, the GNU General Public License!", "mit\nlicense-apache",
    "license " * 2000, "word " * 30_000 + "end",
]


def docs(spark, texts=TEXTS):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "repeated")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def test_quality_counts(spark):
    for row in quality.clean_lines(docs(spark)).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or len(covered) * 2 > len(words))


def test_quality_cleans_lines(spark):
    prose = "\n".join(f"No. {i}: ship{i} left port{i * 7} for isle{i}, and came home{i}." for i in range(12))
    menu = "home | news | shop | about | help | login"
    rows = quality.clean_lines(docs(spark, [prose + "\n" + menu, (menu + "\n") * 5 + "It was " + prose[:40]])).collect()
    assert rows[0].kept and rows[0].clean_text == prose
    assert not rows[1].kept


def test_license_places(spark):
    found = licenses.scan_licenses(docs(spark)).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (TEXTS[row.doc_id] or "").lower())
        places = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
        assert 0 <= row.score <= 1


def test_changed_notice_is_found(spark):
    notice = ("Permission is hereby granted, free of charge, to any happy person obtaining a copy of this "
              "software and its associated documentation files, to deal in the software without restriction")
    row = licenses.scan_licenses(docs(spark, [notice])).first()
    assert (row.labels, row.base_labels) == ("mit", "") and 0.6 <= row.score < 1


def test_repeated_words_are_no_notice(spark):
    texts = ["Licensed under MIT. Licensed under Apache.", "licensed under x " * 50, "cc by us, licensed under it",
             "Licensed under the CC BY", "Licensed under CC BY 4.0"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.scan_licenses(table).orderBy("doc_id").collect()
    assert [(r.labels, round(r.score, 2)) for r in rows] == [("", 0)] * 3 + [("cc", 0.67), ("cc", 1)]


def test_secrets(spark):
    key = "AKIA" + "ABCDEFGH12345678"
    texts = [None, "", f"é😀 token = 'abc123' {key} " + "0a" * 12, "secret: token : abcdefgh", "password=short",
             "PassWord:\"x1y2z3\" and 0a0a", "key Zx81kQpLw93vTrYb72mNcE end, getUserNameFromRequestHeader_value"]
    ordinary = [(w, False) for _, text in licenses.NOTICES for w in text.split()]
    samples = spark.createDataFrame(
        [*ordinary, ("a8Kd03jLmQ2xWz7TtP4r", True), ("q9ZpX27bVn4LsD81yHtK", True), ("internationalization", False),
         ("get_user_name_from_request", False), ("straightforwardly", False), (None, True), ("x", None)],
        "token string, is_secret boolean")
    model = secret_scan.train_random_string_model(samples)
    found = secret_scan.scan_secrets(docs(spark, texts), model)
    got = {r.doc_id: r.s for r in found.select("doc_id", secret_scan.render(F.col("secrets")).alias("s")).collect()}
    start = texts[2].index(key)
    assert got == {0: "", 1: "", 2: f"assign:3:18,access:{start}:{start + 20},hex:{start + 21}:{start + 45}",
                   3: "", 4: "", 5: "assign:0:16", 6: "random:4:26"} | {4: got[4]}
    masked = {r.doc_id: r.text for r in secret_scan.redact(found).collect()}
    assert masked[2] == "é😀 [secret]' [secret] [secret]" and masked[0] is None
    assert masked[6].startswith("key [secret] end, getUser")


def test_secrets_behind_paths(spark):
    # All tokens are made up for the test.
    path = "/services/incoming/deployment/customer/documents/internal/download/archive/reports/"
    tokens = ["Zx81kQpLw93vTrYb72mNcEd4", "q7x0k2vz9w4j8h3d6p1zt5b0", "Xk9Qz7LpW2vRt/8Yb4mNcJd6Hs1"]
    texts = [path + t for t in tokens] + [path + tokens[0] + path + tokens[1] + path, path * 3, path + "0a" * 12 + "/" + tokens[0]]
    words = [(w, False) for w in path.strip("/").split("/")]
    words += [(w, False) for _, text in licenses.NOTICES for w in text.split()]
    model = secret_scan.train_random_string_model(spark.createDataFrame(words * 20, "token string, is_secret boolean"))
    found = secret_scan.redact(secret_scan.scan_secrets(docs(spark, texts), model)).orderBy("doc_id").collect()[1:]
    mask = path + "[secret]"
    assert [r.text for r in found] == [mask, mask, mask, mask * 2 + path, path * 3, mask + "/[secret]"]


def test_url_rules_and_reputation(spark):
    urls = [None, "", "no-scheme.org/x", "HTTP://A.Example.ORG/es/x?y#z", "http://example.org/en/12", "http://x.net",
            "http://b.com/de", "http://b.com/de/", "http://org/", "http://notexample.org?q=/es/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.filter_urls(pages).collect()}
    assert got[3] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert got[4][2:] == ("example.org/en/1", "block") and got[7][2:] == ("com/de/", "block")
    assert got[0] == got[1] == got[2] == ("", "", None, "allow")
    assert got[5][:3] == ("x.net", "", None) and got[6][2] is None and got[8][2:] == ("org/", "allow")
    assert got[9][:3] == ("notexample.org", "", None)  # no path, so no rule fits


def test_bad_hosts_are_blocked(spark):
    rows = [(f"http://{h}.test/{i}", None if i % 10 == 0 else h == "bad") for h in ("bad", "good") for i in range(200)]
    rows += [("http://new.test/", None)]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    verdicts = url_reputation.filter_urls(pages, rules=(), bad_col="bad").groupBy("host", "verdict").count().collect()
    assert {(r.host, r.verdict) for r in verdicts} == {("bad.test", "block"), ("good.test", "allow"), ("new.test", "allow")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, url string")
    assert quality.clean_lines(none).count() == licenses.scan_licenses(none).count() == 0
    model = secret_scan.train_random_string_model(secret_scan.labelled_strings(none))
    assert secret_scan.scan_secrets(none, model).count() == url_reputation.filter_urls(none).count() == 0


def test_prose_of_any_script_is_kept(spark):
    """Made-up prose of distinct words, with the sentence marks of its script."""
    rows = []
    for mark, first in (("۔", 0x0627), ("።", 0x1200), ("։", 0x0561), ("။", 0x1000), (".", 0x61)):
        words = [chr(first + i % 20) + chr(first + i // 20) for i in range(150)]
        rows.append((mark, " ".join(w + (mark if i % 15 == 14 else "") for i, w in enumerate(words))))
    rows.append(("", rows[-1][1].replace(".", "")))
    kept = {r.mark: r.kept for r in quality.clean_lines(spark.createDataFrame(rows, "mark string, text string")).collect()}
    assert not kept.pop("") and all(kept.values())


def test_many_hex_samples_hide_no_token(spark):
    """Random tokens made up for the test are found however many hex strings the model has seen."""
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    tokens = spark.createDataFrame([("x " + "".join(rng.choices(letters, k=24)) + " y",) for _ in range(200)], "text string")
    for n in (10, 20_000):
        samples = spark.createDataFrame(
            [("".join(rng.choices("0123456789abcdef", k=32)), True) for _ in range(n)]
            + [(w, False) for w in "getElementById some_function_name international configuration".split()] * 50,
            "token string, is_secret boolean")
        found = secret_scan.scan_secrets(tokens, secret_scan.train_random_string_model(samples))
        assert found.where("size(secrets) > 0").count() >= 190
