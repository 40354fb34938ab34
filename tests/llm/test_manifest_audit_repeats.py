"""Merkle manifests, filter audits and repeated strings against plain versions."""

import hashlib
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsieve.llm import filter_audit, merkle, repeats


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves):
    """Root and paths of a list of digests, level by level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, k in enumerate(at):
            run = level[k // 8 * 8:k // 8 * 8 + 8]
            paths[i].append(("".join(run[:k % 8]), "".join(run[k % 8 + 1:])))
        at = [k // 8 for k in at]
        level = [_hash("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], paths


@pytest.fixture()
def many_partitions(spark):
    """Keys stay apart, as in large tables; otherwise small tables end up in one partition."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


def test_manifest_equals_a_plain_tree(spark, many_partitions):
    rng = random.Random(1)
    # A null group, an empty name, a lone leaf, a group over several blocks, null and repeated order keys.
    sizes = {None: 9, "": 8, "a": 1, "é": 65, "z": 2 * merkle.BLOCK + 1}
    rows = [(g, rng.choice([i, i, i, None, 7]), _hash(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows.append(rows[3])
    table = spark.createDataFrame(rows, "root string, n long, digest string").select(
        "*", F.lit("kept").alias("place"))
    got = merkle.build_manifest(table.withColumnRenamed("root", "lang"), "lang", "n", "digest")
    assert got.columns == ["lang", "n", "digest", "place", "before", "after", "subroot", "root"]
    groups = {}
    for g, n, digest in rows:
        groups.setdefault(g, []).append((n is not None, n or 0, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([d for *_, d in sorted(groups[g])]) for g in names}
    root, tops = _tree([trees[g][0] for g in names])
    expected = Counter((g, leaf[2], trees[g][0], root, tuple(path + top)) for g, top in zip(names, tops, strict=True)
                       for leaf, path in zip(sorted(groups[g]), trees[g][1], strict=True))
    assert Counter((r.lang, r.digest, r.subroot, r.root, tuple(zip(r.before, r.after, strict=True)))
                   for r in got.collect()) == expected
    folded = merkle.folded_root(F.col("digest"), F.col("before"), F.col("after"))
    assert got.where(folded != F.col("root")).count() == 0
    assert got.where(merkle.folded_root(F.sha2("digest", 256), F.col("before"), F.col("after")) == F.col("root")).count() == 0


def test_manifest_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, doc_id long, leaf string")
    assert merkle.build_manifest(empty, "lang", "doc_id", "leaf").count() == 0


def test_row_digest_tells_values_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, "", "é")], "a long, b string, c string")
    got = [r[0] for r in rows.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [_hash("1:12:é-"), _hash("1:10:2:é")]


def _audit(rows, names):
    """The audit by running all chains over (part, failed filters, good, toxic)."""
    found, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in permutations(names):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                shapley[part, name] += len(gone)
                found[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in r[1] for r in mine) - len(gone),
                    sum(r[1] == {name} for r in mine), sum(r[2] for r in gone), sum(r[3] for r in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_audit_equals_running_every_chain(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["", "web", "b'q"]), {c for c in "WXYZ" if rng.random() < 0.3}, rng.random() < 0.5, rng.random() < 0.2)
            for _ in range(500)]
    table = spark.createDataFrame(
        [(p or None, sum(1 << "WXYZ".index(c) for c in f), 1, int(g), int(t) or None) for p, f, g, t in rows],
        "part string, fails int, n long, good long, toxic long")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(table, "WXYZ").collect()}
    assert got == _audit(rows, "WXYZ")
    assert filter_audit.audit_filters(table.limit(0), "WXYZ").count() == 0


def test_document_rules(spark):
    plain = " ".join(f"w{i}" for i in range(60))
    docs = [(1, "a", plain, 0), (2, None, plain, 0), (3, "a", plain.replace("w", "W"), 0), (4, "a", "w " * 60, 0),
            (5, "a", None, 0), (6, "", "", 0), (7, "a", plain + " &", 0), (None, "a", plain, 0)]
    labels = [(1, 1, 0), (2, 1, None), (2, None, 1), (99, 1, 1)]
    found = filter_audit.document_failures(
        spark.createDataFrame(docs, "doc_id long, source string, text string, fails int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    cells = found.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]).where("n > 0")
    bits = {c: 1 << i for i, c in enumerate("ABCDE")}
    assert {tuple(r) for r in cells.collect()} == {
        ("a", 0, 1, 1, 0), ("", bits["E"], 1, 1, 1), ("a", bits["C"], 1, 0, 0), ("a", bits["B"], 1, 0, 0),
        ("a", bits["A"], 1, 0, 0), ("", bits["A"] + bits["E"], 1, 0, 0), ("a", bits["D"], 1, 0, 0), ("a", bits["E"], 1, 0, 0)}


def _without_repeats(texts, length):
    """Each text's removed runs, and what is left of it, by counting all its windows."""
    seen = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for p in range(len(text) - length + 1):
            if seen[text[p:p + length]] > 1:
                gone[p + 1:p + length + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        yield (list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)),
               bytes(b for b, g in zip(text, gone[1:-1], strict=True) if not g))


@pytest.mark.parametrize(("piece", "broadcast"), [(repeats.PIECE, repeats.BROADCAST_PLACES), (37, 0)])
def test_repeats_equal_counting_all_windows(spark, scratch, monkeypatch, many_partitions, piece, broadcast):
    monkeypatch.setattr(repeats, "PIECE", piece)
    monkeypatch.setattr(repeats, "BROADCAST_PLACES", broadcast)
    rng = random.Random(3)

    def prose(n):
        return "".join(rng.choices("abcdé ", k=n))

    passages = [prose(rng.randint(15, 120)) for _ in range(12)]
    texts = [None, "", "short", "a" * 300, "ab" * 45, prose(40) * 3, *["the same text in many rows " * 2] * 30]
    for _ in range(150):
        texts.append("".join(rng.choice([prose(rng.randint(1, 90)), rng.choice(passages), rng.choice(passages)[5:60]])
                             for _ in range(rng.randint(1, 6))))
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, first long").repartition(5)
    got = repeats.remove_repeats(docs, f"{scratch}/{piece}", length=40).collect()
    data = [(t or "").encode() for t in texts]
    expected = Counter((i if i % 9 else None, len(t), tuple(spans), kept) for i, (t, (spans, kept)) in enumerate(
        zip(data, _without_repeats(data, 40), strict=True)))
    assert Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in got) == expected


def test_repeats_of_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(empty, f"{scratch}/none").count() == 0


def test_arrays_merge_when_equal_in_size(spark, scratch):
    arrays = repeats.SuffixArrays(scratch)
    sizes = []
    for batch in ([1, 2, 2], [3, 4], [5, 1], [6], [4, 7]):
        arrays.add(spark.createDataFrame([(s,) for s in batch], "seed long"))
        sizes.append([size for size, _ in arrays.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert sorted(r.seed for r in arrays.repeated().collect()) == [1, 2, 4]
