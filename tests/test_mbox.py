"""The mbox scan against a plain-Python split of the same files."""

import hashlib
import io
import os
import random

import pytest

from textsieve.sources import mbox
from textsieve.sources.mbox import scan_archives

# Made-up archives: CRLF lines, a preamble, escaped and unescaped 'From '
# body lines, bytes that are not UTF-8, and an empty archive.
FILES = {
    "junk-a.mbox": b"From x@y Mon\nSubject: one\n\nbody one\n>From here\n\n"
                   b"From z@y Tue\nSubject: two\n\nbody two\n\n",
    "my inbox.mbox": b"preamble line\nFrom a Mon\r\nSubject: crlf\r\n\r\nhello\r\n\r\n"
                     b"From b Tue\n\n\xff\xfe not utf-8\nFrom here starts a message\nx\n",
    "Ünicode/old.MBOX": b"From c Wed\n\nlast message without final newline",
    "empty.mbox": b"",
}


def _split_by_hand(data: bytes) -> list[bytes]:
    starts = []
    pos = 0
    while True:
        i = data.find(b"From ", pos)
        if i < 0:
            break
        if i == 0 or data[i - 1:i] == b"\n":
            starts.append(i)
        pos = i + 1
    out = []
    for k, s in enumerate(starts):
        end = starts[k + 1] if k + 1 < len(starts) else len(data)
        nl = data.find(b"\n", s, end)
        out.append(b"" if nl < 0 else data[nl + 1:end])
    return out


@pytest.fixture()
def archives(spark, scratch):
    for name, data in FILES.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return scratch


def _expected():
    return sorted((name, hashlib.sha256(m).hexdigest()) for name, data in FILES.items()
                  for m in _split_by_hand(data))


@pytest.mark.parametrize("split_bytes", [None, "64", "17"])
def test_scan_matches_hand_split(spark, archives, split_bytes):
    manifest = spark.createDataFrame([(n, "x") for n in FILES] + [("junk-a.mbox", "y")],
                                     "path string, label string")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if split_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        rows = scan_archives(spark, manifest, archives).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = sorted((r.archive_path, hashlib.sha256(r.message).hexdigest()) for r in rows)
    assert got == _expected()
    assert len(got) == 6


def test_missing_archive_raises(spark, archives):
    manifest = spark.createDataFrame([("nope.mbox", "x")], "path string, label string")
    with pytest.raises(Exception):
        scan_archives(spark, manifest, archives).collect()


def test_corpus_from_files(spark, archives):
    from textsieve.operators.corpus import build_corpus_from_files
    manifest = spark.createDataFrame(
        [("junk-a.mbox", "spam", 1), ("my inbox.mbox", "not_spam", 2), ("empty.mbox", "spam", 3),
         ("junk-a.mbox", "spam", 4)], "path string, label string, list_position int")
    rows = build_corpus_from_files(spark, manifest, archives).collect()
    got = sorted((r.list_position, r.text) for r in rows)
    assert got == sorted([(1, "body one >From here"), (1, "body two"), (4, "body one >From here"),
                          (4, "body two"), (2, "hello"), (2, "ÿþ not utf-8"),
                          (2, "")])
    missing = spark.createDataFrame([("gone.mbox", "spam", 1)],
                                    "path string, label string, list_position int")
    with pytest.raises(Exception):
        build_corpus_from_files(spark, missing, archives).collect()


def test_ranges_share_out_all_messages(monkeypatch):
    rng = random.Random(1)
    for _ in range(300):
        monkeypatch.setattr(mbox, "CHUNK", rng.randint(1, 30))
        data = b"".join(rng.choice([b"From ", b"\n", b"From a\n", b"xy", b"Fro", b"\nFrom b\n", b"\r\n"])
                        for _ in range(rng.randint(0, 25)))
        cuts = sorted({0, len(data), *(rng.randint(0, len(data)) for _ in range(rng.randint(0, 6)))})
        found = [m for a, b in zip(cuts, cuts[1:]) for m in mbox.read_messages(io.BytesIO(data), a, b)]
        assert found == _split_by_hand(data), (data, cuts)
