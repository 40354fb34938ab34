"""Comparing archives with a table, and a corpus that grows by their new messages."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from textsieve.operators.corpus import compare_archives, without_envelope


def _archive(root, name, *bodies):
    """A made-up archive with one message for each body."""
    with open(os.path.join(root, name), "wb") as file:
        file.writelines(b"From me\nSubject: x\n\n%s\n\n" % body for body in bodies)


def _texts(rows):
    return Counter((r.archive_path, r.label, r.text) for r in rows.collect())


def test_messages_are_matched_one_to_one(spark):
    scanned = [("a", b"1"), ("a", b"1"), ("a", b"2"), ("b", b"1"), ("b", b"\xff")]
    stored = [("a", b"1"), ("a", b"3"), ("c", b"1"), ("b", b"\xff"), ("b", b"\xff"), ("b", b"1")]
    tables = [spark.createDataFrame(rows, "archive_path string, message binary") for rows in (scanned, stored)]
    names = spark.createDataFrame([("a",), ("b",), ("empty",)], "archive_path string")
    assert {tuple(r) for r in compare_archives(names, *tables).collect()} == {
        ("a", 3, 2, 1, 2, 1), ("b", 2, 3, 2, 0, 1), ("c", 0, 1, 0, 0, 1), ("empty", 0, 0, 0, 0, 0)}


def test_message_without_its_envelope(spark):
    cases = {b"From a\nx\ny": b"x\ny", b"From \xff\xe9\n\xffx": b"\xffx", b"From a": b"", b"From a\n": b"", b"": b""}
    table = spark.createDataFrame([(k,) for k in cases], "raw binary").select("raw", without_envelope().alias("m"))
    assert {bytes(r.raw): bytes(r.m) for r in table.where(F.col("m").isNotNull()).collect()} == cases
