"""Inputs made up to break a job: each must give its defined result."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from textsieve.functions.text import html_to_text
from textsieve.operators.corpus import mime_structure_profile
from textsieve.plans import common
from textsieve.sources import csv_corpus, mbox
from textsieve.streaming import jobs


def test_long_reference_keeps_its_text(spark):
    text = "&amp" + "x" * 1_500_000
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(html_to_text("t").alias("o")).first().o == "&" + text[4:]


def test_unclosed_tags_stay_fast(spark):
    df = spark.createDataFrame([("<a " * 70_000,), ("<b>x</b>" + "<a " * 70_000,)], "t string")
    start = time.time()
    out = [r.o for r in df.select(html_to_text("t").alias("o")).collect()]
    assert time.time() - start < 10
    assert out == ["<a " * 70_000, "x" + "<a " * 70_000]


def test_record_with_very_many_fields(spark):
    lines = spark.createDataFrame([(1, "spam,hello" + "," * 30_000)], "line_no long, line string")
    row = csv_corpus.parse_corpus_lines(lines).first()
    assert (row.label, row.text) == ("spam", "hello")


def test_header_scan_without_an_empty_line(spark):
    raw = b"From x\nContent-Type: text/HTML;\n charset=a\n" + b"X-Line: 1\n" * 100_000
    rows = [(raw,), (b"From x\n\nContent-Type: text/plain\n",), (b"From x",),
            (b"From x\r\nContent-Type: text/plain\r\n\r\nContent-Transfer-Encoding: 8bit\r\n",)]
    got = {(r.content_type, r.transfer_encoding): r.n_messages
           for r in mime_structure_profile(spark.createDataFrame(rows, "raw binary")).collect()}
    assert got == {("text/html", None): 1, (None, None): 2, ("text/plain", None): 1}


def test_archive_names_have_no_special_characters(spark, scratch):
    names = ["[Gmail].mbox", "a{1}.mbox", "b*.mbox", "c?.mbox", "plain.mbox", "_x.mbox", ".y.mbox", "100% #1+é.mbox"]
    for i, name in enumerate(names):
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(b"From x\nSubject: %d\n\nbody\n" % i)
    manifest = spark.createDataFrame([(n,) for n in names], "path string")
    found = mbox.scan_archives(spark, manifest, scratch)
    assert {r.archive_path: bytes(r.message)[9:10] for r in found.collect()} == {
        n: b"%d" % i for i, n in enumerate(names)}


def test_changed_table_gets_a_new_classifier(spark, scratch):
    def write(spam: str) -> str:
        rows = [(i, spam if i % 2 else "other", "buy now" if i % 2 else "see you") for i in range(60)]
        spark.createDataFrame(rows, "mail_id long, label string, email_text string").write.mode(
            "overwrite").parquet(f"{scratch}/labelled_mail.parquet")
        spark.catalog.clearCache()
        return common.model_path(spark, scratch)

    first = write("spam")
    assert common.model_path(spark, scratch) == first
    assert write("junk") != first
    labels = common.spam_model(spark, scratch).stages[-1].getLabels()
    assert set(labels) == {"junk", "other"}


def test_storage_error_is_not_taken_for_a_missing_model(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, "a", "b")], "mail_id long, label string, email_text string").write.parquet(
        f"{scratch}/labelled_mail.parquet")

    def broken(path):
        raise OSError("connection reset")

    monkeypatch.setattr(common, "load_model", broken)
    monkeypatch.setattr(common, "fit_spam_model", lambda *a, **k: pytest.fail("the model was fitted again"))
    with pytest.raises(OSError):
        common.spam_model(spark, scratch)


def test_files_in_any_order_lose_no_delivery(spark, scratch):
    """Rows far older than all before are kept, whether their file comes in the same run or later."""
    for i, hours in enumerate([300, 0, 150, 20]):
        spark.range(i * 10, i * 10 + 12).select("id", F.expr(
            f"timestamp '2026-01-01' + make_interval(0,0,0,0,{hours}) + make_interval(0,0,0,0,0,0,id)").alias("at")
        ).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if i:
            stream = spark.readStream.schema("id long, at timestamp").parquet(f"{scratch}/in")
            write = jobs.first_rows_writer(f"{scratch}/out", "id", "at", retention_hours=1000)
            jobs.run_to_end(jobs.start_batches(stream, write, f"{scratch}/state"))
    out = spark.read.parquet(f"{scratch}/out/batch-*")
    assert out.count() == out.select("id").distinct().count() == 42


def test_comments_that_never_close(spark):
    texts = ["<!-- >" * 40_000, "a<!-- > b" * 3 + "<!-- x", "a<!-- b --> c <!-- > d", "<!-->" * 40_000 + "x"]
    start = time.time()
    got = [r[0] for r in spark.createDataFrame(list(enumerate(texts)), "i int, t string").coalesce(1).orderBy("i").select(
        html_to_text("t")).collect()]
    assert got == ["", "a ba ba b<!-- x", "a c  d", "x"]
    assert time.time() - start < 10
