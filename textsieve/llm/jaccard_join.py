"""Joining documents whose word n-gram sets are similar.

A document is the set of its word shingles. If two sets are similar enough,
they share an element among the first few of each set, whatever order the
elements are sorted by. That gives a filter for each order: rare shingles
first, and equally rare ones by a hash that differs from order to order. Pairs
come from an index over the first order's prefixes, must also share prefix
elements under the other orders, and are then compared exactly. Before full
sets are fetched, pairs whose small histograms already rule them out are dropped.

Groups of copies never turn into all of their pairs. Equal sets are joined
first. Then each index entry links its documents to one of them, and only
documents of an entry that are still in different components are paired with
each other. So no link between components is lost, and the work follows the
number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.llm.components import connected_components
from textsieve.llm.steps import freed_shuffles
from textsieve.session import read_table, shared_dir

# One odd multiplier for each word of a shingle, and one for each order.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x94D049BB133111EB], np.uint64)
ORDERS = 3
# At most so many shingles can hold a share of 1 / FREQUENT of all or more.
FREQUENT = 1 << 22
# Shingles counted at a time in a task.
CHUNK = 1 << 21
# Rows of ids (16 MB) that are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct ``size``-word shingles.

    A-Z are lower-cased, words end at ASCII white space. Fewer words than
    ``size`` make one shingle, no words make none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    last = len(words) - size + 1
    mixed = np.full(last, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:i + last]) * MIX[i % len(MIX)]
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]


def histogram(items: np.ndarray) -> bytes:
    """How many elements fall into each of 256 bins; 255 stands for any larger count."""
    return np.minimum(np.bincount((items & np.uint64(255)).astype(np.int64), minlength=256), 255).astype(
        np.uint8).tobytes()


def most_shared(left: pd.Series, right: pd.Series) -> np.ndarray:
    """For two columns of histograms, how many elements the sets can share at most."""
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, 256) for x in (left, right))
    least = np.minimum(a, b).astype(np.int64)
    return np.where((least == 255).any(1), np.iinfo(np.int64).max >> 10, least.sum(1))


class GlobalOrders:
    """Several orders of all shingles, each with frequent ones last.

    ``frequent`` is a broadcast of the frequent shingles, sorted, and their counts.
    """

    def __init__(self, frequent: Broadcast, percent: int):
        self.frequent, self.percent = frequent, percent

    def prefix(self, items: np.ndarray, order: int) -> np.ndarray:
        """The elements of which a similar set must share one, in order."""
        shingles, counts = self.frequent.value
        count = np.zeros(len(items), np.int64)
        if len(shingles):
            at = np.minimum(np.searchsorted(shingles, items), len(shingles) - 1)
            count = np.where(shingles[at] == items, counts[at], 0)
        turned = items * MIX[order]
        least = -(-self.percent * len(items) // 100)
        return items[np.lexsort((turned ^ (turned >> np.uint64(29)), count))][:len(items) - least + 1]

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether two sets pass all later orders' filters and then the exact test."""
        for order in range(1, ORDERS):
            if not np.intersect1d(self.prefix(a, order), self.prefix(b, order), assume_unique=True).size:
                return False
        both = np.intersect1d(a, b, assume_unique=True).size
        return 100 * both >= self.percent * (len(a) + len(b) - both)


def frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that hold at least 1 / ``FREQUENT`` of all, and their counts.

    ``docs`` has a column ``text``. Counts leave out a shingle that occurs once
    within a task's chunk; they only decide the orders, not what is similar.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = [], 0

        def counted() -> pd.DataFrame:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"shingle": np.append(found[n > 1].view(np.int64), 0),
                                 "n": np.append(n[n > 1], 0), "total": np.append(np.zeros((n > 1).sum(), int), n.sum())})

        for frame in frames:
            for text in frame["text"]:
                held.append(shingle_set(text, size))
                total += len(held[-1])
                if total >= CHUNK:
                    yield counted()
                    held, total = [], 0
        if held:
            yield counted()

    counts = docs.select("text").mapInPandas(count, "shingle long, n long, total long").groupBy("shingle").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).checkpoint()
    total = counts.agg(F.sum("total")).first()[0] or 0
    rows = counts.where(F.col("n") >= max(8, total // FREQUENT)).select("shingle", "n").toPandas()
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["n"].to_numpy(np.int64)[order]


def _may_be_similar(percent: int, n_a: Column, place_a: Column, n_b: Column, place_b: Column) -> Column:
    """Whether two sets whose first shared element has these places can be similar."""
    most = F.least(n_a - place_a, n_b - place_b)
    return most * (100 + percent) >= (n_a + n_b) * percent


def _similar_pairs(pairs: DataFrame, found: DataFrame, texts: DataFrame,
                   orders: GlobalOrders, size: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar.

    ``found`` has each row's set size and histogram, ``texts`` its text.
    """
    percent = orders.percent

    def possible(frames: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for n_a, n_b, left, right in frames:
            both = np.minimum(most_shared(left, right), np.minimum(n_a, n_b))
            yield both * (100 + percent) >= (n_a + n_b) * percent

    def side(name: str) -> DataFrame:
        return found.select(F.col("row").alias(name), F.col("n").alias(f"n_{name}"),
                            F.col("histogram").alias(f"histogram_{name}"))

    pairs = pairs.join(side("a"), "a").join(side("b"), "b").where(F.pandas_udf(possible, "boolean")(
        "n_a", "n_b", "histogram_a", "histogram_b")).select("a", "b").checkpoint()
    needed = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct().checkpoint()
    if needed.count() <= BROADCAST_ROWS:
        needed = F.broadcast(needed)

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"row": frame["row"], "items": [
                shingle_set(t, size).tobytes() for t in frame["text"]]})

    def check(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in frames:
            yield pd.Series([orders.similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
                             for a, b in zip(left, right, strict=True)], dtype=bool)

    items = texts.join(needed, "row").mapInPandas(sets, "row long, items binary")
    return (pairs.join(items.select(F.col("row").alias("a"), F.col("items").alias("items_a")), "a")
            .join(items.select(F.col("row").alias("b"), F.col("items").alias("items_b")), "b")
            .where(F.pandas_udf(check, "boolean")("items_a", "items_b")).select("a", "b").checkpoint())


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number for each row, the same whenever they are read.

    Rows of Parquet files are numbered by file and place in it, so the number
    doesn't depend on how files are split among the cores there are. Checkpoints
    keep their partitions, so there the number in the partition serves.
    """
    if not docs.inputFiles():
        return docs.withColumn(name, F.monotonically_increasing_id())
    files = docs.select(F.col("_metadata.file_path").alias("__file")).distinct().select(
        "__file", F.row_number().over(Window.orderBy("__file")).cast("long").alias("__number")).checkpoint()
    if files.count() <= BROADCAST_ROWS:
        files = F.broadcast(files)
    places = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place"))
    return places.join(files, "__file").withColumn(name, F.shiftleft("__number", 40) + F.col("__place")).drop(
        "__file", "__number", "__place")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Two documents are linked when their sets' Jaccard similarity is at least
    ``percent`` / 100. Returns one row per row of ``docs``: ``id_col``,
    ``n_shingles`` (size of its set), ``component_id`` (the smallest id that is
    reachable by links, its own included) and ``first_copy`` (true for one row
    of each component, one with the smallest id) and ``row``, the row's number by
    :func:`numbered`. As ``docs`` is read several times, it must be a stored
    Parquet table or a checkpoint. A document without words has
    an empty set, is linked with nothing and is its own first copy. Repeated
    rows are copies like any others. A null id counts only if its component
    has no other.
    """
    with freed_shuffles(docs.sparkSession):
        return _similar_documents(docs, id_col, text_col, size, percent)


def _similar_documents(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """What :func:`similar_documents` returns. Each step ends in a checkpoint."""
    spark = docs.sparkSession
    shared_dir(spark)
    texts = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "row")
    orders = GlobalOrders(spark.sparkContext.broadcast(frequent_shingles(texts, size)), percent)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shingle_set(t, size) for t in frame["text"]]
            yield pd.DataFrame({
                "row": frame["row"], "n": [len(s) for s in found],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in found],
                "histogram": [histogram(s) for s in found],
                "prefix": [orders.prefix(s, 0).view(np.int64) if len(s) else [] for s in found]})

    found = texts.select("row", "text").mapInPandas(
        features, "row long, n long, digest binary, histogram binary, prefix array<long>").checkpoint()
    # Equal sets: one row of each stands for all of them from here on.
    equal = found.where("n > 0").groupBy("digest").agg(F.min("row").alias("first")).checkpoint()

    index = found.join(equal.select(F.col("first").alias("row")), "row", "left_semi").select(
        "row", "n", F.posexplode("prefix").alias("place", "shingle"))
    # The hub of an entry is the document with the fewest rarer shingles.
    rank = F.shiftleft(F.col("place").cast("long"), 40) + F.xxhash64("row").bitwiseAND((1 << 40) - 1)
    hubs = index.groupBy("shingle").agg(
        F.count("*").alias("held"), F.min(rank).alias("rank"), F.min_by("row", rank).alias("hub"),
        F.min_by("n", rank).alias("hub_n")).where("held > 1").checkpoint()
    shared = index.join(hubs.select("shingle", "hub", "hub_n", F.shiftright("rank", 40).alias("hub_place")),
                        "shingle").checkpoint()

    near = _may_be_similar(percent, F.col("n"), F.col("place"), F.col("hub_n"), F.col("hub_place"))
    to_hubs = shared.where((F.col("row") != F.col("hub")) & near).select(
        F.least("row", "hub").alias("a"), F.greatest("row", "hub").alias("b")).distinct().checkpoint()
    links = _similar_pairs(to_hubs, found, texts, orders, size)

    # What an entry's documents still have to be compared with: other components.
    known = connected_components(links)
    placed = (shared.select("shingle", "row", "n", "place")
              .join(known.withColumnRenamed("node", "row"), "row", "left")
              .withColumn("component", F.coalesce("component", "row")))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_entries = placed.join(mixed.where("low < high").select("shingle"), "shingle").checkpoint()
    left, right = open_entries.alias("l"), open_entries.alias("r")
    between = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.row") < F.col("r.row"))
                        & (F.col("l.component") != F.col("r.component"))
                        & _may_be_similar(percent, F.col("l.n"), F.col("l.place"), F.col("r.n"), F.col("r.place")))
    rest = between.select(F.col("l.row").alias("a"), F.col("r.row").alias("b")).distinct().join(
        to_hubs, ["a", "b"], "left_anti").checkpoint()
    links = links.unionByName(_similar_pairs(rest, found, texts, orders, size))

    groups = connected_components(links).withColumnRenamed("node", "first")
    member = (found.select("row", "n", "digest").join(equal, "digest", "left").join(groups, "first", "left")
              .select("row", "n", F.coalesce("component", "first", "row").alias("component")))
    named = texts.select("row", "id").join(member, "row").checkpoint()
    heads = named.groupBy("component").agg(F.min("id").alias("head"), F.min_by("row", F.struct(
        F.col("id").isNull(), "id", "row")).alias("head_row")).checkpoint()
    return named.join(heads, "component").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("head").alias("component_id"),
        (F.col("row") == F.col("head_row")).alias("first_copy"), "row")


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones: its first copy.

    Takes what :func:`similar_documents` takes; all columns stay as they are.
    """
    groups = similar_documents(docs, id_col, text_col, size, percent)
    name = "row"
    while name in docs.columns:
        name += "_"
    dropped = groups.where(~F.col("first_copy")).select(F.col("row").alias(name)).checkpoint()
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return numbered(docs, name).join(dropped, name, "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with similar four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return similar_documents(docs, size=4, percent=85).drop("row")
