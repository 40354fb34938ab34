"""Packing, joins, archives, languages, pieces and neighbours, on rows built here."""

import base64
import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from textsieve.llm import jaccard_join, language_id, neighbours, packing, pieces, warc
from textsieve.llm.components import connected_components


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_packing_loses_no_token(spark, tokenizers):
    random.seed(1)
    texts = [None, "", "a", "<|endoftext|> é 😀", "long " * 9000] + [
        "some words " * random.randint(1, 700) for _ in range(300)] + ["same"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    found = packing.pack_documents(docs, file, open_windows=8).collect()
    whole = packing.ByteEncoder(file).whole
    for i, text in enumerate(texts):
        parts = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in parts]).tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
    padding = 0
    for number in {r.sequence_id for r in found}:
        window = sorted((r for r in found if r.sequence_id == number), key=lambda r: r.offset)
        assert [r.offset for r in window] == [sum(q.length for q in window[:k]) for k in range(len(window))]
        used = sum(r.length for r in window)
        assert used <= 2048
        padding += 2048 - used if used & (used - 1) else 0
    assert padding < 0.02 * sum(r.length for r in found)


def test_components(spark):
    random.seed(2)
    edges = [(i, i + 1) for i in range(60)] + [(random.randint(100, 400), random.randint(100, 400)) for _ in range(150)]
    parent = {x: x for e in edges for x in e}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    linked = {x for a, b in edges if a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((x, root(x)) for x in linked)


def test_similar_documents_equal_brute_force(spark, scratch):
    random.seed(3)
    words = [f"w{i}" for i in range(400)]
    base = [random.choices(words, k=random.randint(5, 80)) for _ in range(25)]
    shared = random.choices(words, k=30)  # a passage that many documents quote
    texts = [None, "", " ", "a", "A", "a b", "a  B"]
    for _ in range(260):
        text = list(random.choice(base))
        for _ in range(random.randint(0, 3)):
            text[random.randrange(len(text))] = random.choice(words)
        texts.append(" ".join(text + (shared if random.random() < 0.3 else [])))
    spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").write.parquet(
        f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    sets = {}
    for i, text in enumerate(texts):
        found = (text or "").lower().split()
        sets[i * 3] = {tuple(found[k:k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in (b for b in sets if b < a and sets[a] and sets[b]):
            both = len(sets[a] & sets[b])
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = jaccard_join.similar_documents(docs, size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = jaccard_join.drop_similar(docs, size=4, percent=85)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_archive_round_trip(spark, scratch):
    pages = [(3, "http://a/1", "<p>é</p>"), (1, "http://a/2", "<p>é</p>"), (2, None, None), (5, "http://a\r\nX: y", ""),
             (9, "http://b", "x" * 100_000)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 3
    got = {r.page: r for r in warc.read_archive(spark, f"{scratch}/a").collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert bytes(got[page].payload) == data and got[page].payload_bytes == len(data)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        head, _, body = bytes(got[page].record).partition(b"\r\n\r\n")
        assert b"\r\nX: y" not in head and b"\r\nWARC-Date: 20" in head
        assert body == (b"" if got[page].record_type == "revisit" else data) + b"\r\n\r\n"
    assert {p: (r.record_type, r.refers_to) for p, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 9: ("response", None)}


def test_damaged_archives_are_noticed(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "<p>"), (2, "u", "<p>")], "page_id long, url string, html string")
    for i, (table, column, value) in enumerate([
            ("payloads", "payload", F.lit(b"<q>")), ("records", "refers_to", F.lit(7).cast("long")),
            ("records", "header", F.expr("cast(replace(cast(header as string), 'Length: 3', 'Length: 2') as binary)"))]):
        path = f"{scratch}/{i}"
        warc.write_archive(pages, path)
        damaged = spark.read.parquet(f"{path}/{table}").withColumn(column, value).checkpoint()
        damaged.write.mode("overwrite").parquet(f"{path}/{table}")
        with pytest.raises(Exception, match="doesn't"):
            warc.read_archive(spark, path).collect()


def test_similar_documents_when_the_cores_change(spark, scratch):
    """Files are split otherwise halfway, as when executors come and go."""
    words = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(words[i // 2 * 9:i // 2 * 9 + 30])) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    numbers = []
    for size in ("1k", "100m"):
        spark.conf.set("spark.sql.files.openCostInBytes", size)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m" if size == "1k" else "4k")
        numbers.append({r.doc_id: r.row for r in jaccard_join.numbered(docs, "row").collect()})
    for key in ("openCostInBytes", "maxPartitionBytes"):
        spark.conf.unset(f"spark.sql.files.{key}")
    assert numbers[0] == numbers[1] and len(set(numbers[0].values())) == 600
    assert jaccard_join.drop_similar(docs.withColumn("row", F.lit(1))).agg(F.sum("row"), F.count("*")).first() == (300, 300)


def test_languages_are_told_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    train, test = docs.where("doc_id % 3 > 0"), docs.where("doc_id % 3 = 0")
    found = language_id.identify_language(test, language_id.train_dictionaries(train)).where("n_chars > 100")
    assert found.where("lang_pred = lang").count() > 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r)[1:] for r in language_id.identify_language(
        odd, {"en": b"the and of"}).collect()} == {("und", 0.0, True)}
    assert language_id.train_dictionaries(docs.limit(0)) == {}


def test_pieces(spark, tokenizers):
    import sentencepiece

    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = ["", " a  b   c ", "Internationally acclaimed, 日本語 😀\n\t\0", "x" * 5000, "ﬁ ½"]
    plain = pieces.PieceCoder(file)
    assert [plain.encode(t) for t in texts] == model.encode(texts)
    docs = spark.createDataFrame([(t,) for t in [*texts, None, "a▁b ▁"]], "text string")
    runs = []
    for seed in (1, 1, 2):
        coded = pieces.encode_pieces(docs, file, dropout=0.3, seed=seed)
        rows = pieces.decode_pieces(coded, file).collect()
        assert all(r.decoded == (r.text or "") for r in rows)
        runs.append([r.pieces for r in rows])
    assert runs[0] == runs[1] != runs[2]


def test_each_place_has_its_own_skips(spark, tokenizers):
    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, "international " * 500) for i in range(4)], "doc_id long, text string").coalesce(1)
    rows = [tuple(r.pieces) for r in pieces.encode_pieces(docs, file, id_col="doc_id").collect()]
    assert len(set(rows)) == 4  # copies of a text differ
    coder = pieces.PieceCoder(file, dropout=0.1)
    ways = {tuple(coder.encode("international", key)) for key in range(500)}
    assert len(ways) > 10
    whole = pieces.PieceCoder(file).encode("a")  # a single merge, of the space and the letter
    assert abs(sum(coder.encode("a", key) == whole for key in range(20_000)) / 20_000 - 0.9) < 0.01
    # What a coder has seen before changes nothing.
    assert [tuple(pieces.PieceCoder(file, dropout=0.1).encode("international " * 9, k)) for k in range(20)] == [
        tuple(coder.encode("international " * 9, k)) for k in range(20)]


def test_long_words_merge_like_short_ones(tokenizers, monkeypatch):
    rng = random.Random(5)
    words = [" " + "".join(rng.choices("aeinrst", k=rng.randint(1, 90))) for _ in range(300)]
    found = []
    for short in (0, 1000):
        monkeypatch.setattr(pieces, "SHORT", short)
        coder = pieces.PieceCoder(os.path.join(tokenizers, "piece_bpe_32k.model"), dropout=0.2, seed=-3)
        found.append([coder.encode(w) for w in words])
    assert found[0] == found[1]


def test_skips_depend_on_their_place_only(tokenizers, monkeypatch):
    coder = pieces.PieceCoder(os.path.join(tokenizers, "piece_bpe_32k.model"), dropout=0.2, seed=3)
    texts = [first + " international understanding" * 300 for first in ("considerations", "xqzjvkwpxqzjvk")]
    one, other = (coder.encode(text, 8) for text in texts)
    assert one != other and one[-1500:] == other[-1500:]  # another first word leaves the rest as it was
    together = [ids.tolist() for ids in coder.encode_all([None, *texts, "", texts[0]], [0, 8, 8, 8, 9])]
    assert together[:4] == [[], one, other, []] and together[4] != one
    monkeypatch.setattr(pieces, "TOGETHER", 1000)  # long texts are encoded in parts
    monkeypatch.setattr(pieces, "SIDE_BY_SIDE", 100)
    assert coder.encode(texts[0], 8) == one


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 16))
    vectors = (centres[rng.integers(0, 20, 1500)] + 0.3 * rng.standard_normal((1500, 16))).astype(np.float32)
    vectors[700:760] = vectors[50]  # copies: ties go to the smaller id
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0],
           [], [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [-float("inf")] + [1.0] * 15, [0.0, -0.0] * 8, [0.0] * 15 + [None]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + 50 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), cell_rows=300).collect()
    exact = vectors.astype(float)
    unit = exact / np.sqrt((exact ** 2).sum(1))[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        scores = (unit @ unit[q]).round(12)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:5]
        got = [r for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in got)
        hits += len({r.vec_id for r in got} & set(best))
        if q == 50:
            assert [r.vec_id for r in got] == [700, 701, 702, 703, 704]
    assert len(found) == 150 and hits >= 0.9 * 150
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
    # A search that never stops early reaches every other cell and misses nothing.
    whole = neighbours.nearest_neighbours(table, table.where("vec_id IN (0, 50, 1450)"), cell_rows=300, confidence=1.0).collect()
    for q in (0, 50, 1450):
        scores = (unit @ unit[q]).round(12)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:5]
        assert [r.vec_id for r in sorted(whole, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_neighbours_in_a_cell():
    rng = np.random.default_rng(5)
    vectors = (rng.integers(0, 30, (2000, 1)) + rng.standard_normal((2000, 12))).astype(np.float32)
    vectors[100:110] = vectors[7] * 2  # the same direction: ties go to the smaller id
    ids = np.arange(2000)
    ids[1999] = 1998  # a repeated id
    items = [v.tobytes() for v in vectors]
    cell = pd.DataFrame({"items": items, "ids": [np.array([i]) for i in ids]})
    exact = vectors.astype(float)
    norms = np.sqrt((exact ** 2).sum(1))
    asked = list(range(0, 140, 7))
    best = {}
    for q in asked:
        scores = (exact * exact[q]).sum(1) / (norms * norms[q])
        best[q] = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True) if i != q)[:5]
    assert [i for _, i in best[7]] == [100, 101, 102, 103, 104]

    def search(worst, confidence):
        queries = pd.DataFrame({"query": asked, "items": [items[q] for q in asked], "worst": worst})
        found = {q: [] for q in asked}
        for q, i, score in neighbours._search(cell, queries, rng.standard_normal((12, 8)), 5, confidence):
            found[q].append((-score, i))
        return found

    assert search(-1.0, 1.0) == best
    # Vectors below the worst score from elsewhere can't count any more.
    assert search([-best[q][2][0] for q in asked], 1.0) == {q: [x for x in best[q] if x[0] <= best[q][2][0]] for q in asked}
    assert neighbours.chance_below(neighbours.farthest(8, 0.95), 8) <= 0.95 < neighbours.chance_below(neighbours.farthest(8, 0.95) + 1e-9, 8)


def test_copies_of_vectors(spark):
    rows = [(i, b"often") for i in range(500, 100, -1)] + [(7, b"twice"), (3, b"twice"), (5, b"same id"), (5, b"same id"), (-1, b"")]
    table = spark.createDataFrame(rows, "id long, items binary").repartition(6)
    distinct = neighbours.distinct_vectors(table, 4)
    assert {bytes(r["items"]): r.ids for r in distinct.collect()} == {
        b"often": [101, 102, 103, 104], b"twice": [3, 7], b"same id": [5, 5], b"": [-1]}
    assert distinct.count() == 4
    # Surplus copies go before the shuffle, without Python.
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan[plan.index("hashpartitioning(items"):] and "InPandas" not in plan
