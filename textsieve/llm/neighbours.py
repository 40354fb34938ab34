"""Approximate nearest neighbours through a few stable projections.

Unit vectors are projected onto a handful of Gaussian directions. The squared
projected distance of two vectors, over their squared distance, follows a
chi-square distribution. So a search looks at vectors by growing projected
distance, compares each with the query exactly, and stops once a closer vector
that far away in the projection would be too unlikely.

A kd-tree over the projections orders the search. Its upper levels cut the
table into cells, one task each; its lower levels cut a cell into leaves. A
query visits its own cell first and then only those cells that the test can't
rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.session import read_table, shared_dir

LEAF = 128
# Queries near each other, compared with a leaf in one product of matrices.
TOGETHER = 32
# Queries that are unpacked, or sent on to further cells, at a time.
UNPACKED = 1024
# More than rounding changes a cosine.
SLACK = 1e-9
# Vectors drawn to place the borders of the cells.
TREE_SAMPLE = 50_000


def chance_below(ratio: np.ndarray, dims: int) -> np.ndarray:
    """Chi-square distribution function for an even number of dimensions."""
    half = np.minimum(ratio / 2, 700.0)
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, dims // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


def farthest(dims: int, confidence: float) -> float:
    """The largest ratio whose ``chance_below`` isn't above ``confidence``."""
    low, high = 0.0, 1400.0  # where chance_below levels off
    if chance_below(high, dims) <= confidence:
        return math.inf
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if chance_below(middle, dims) <= confidence else (low, middle)
    return low


def boxes_of(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers of ``points`` for each leaf of a kd-tree, cut at medians."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        found = points[rows]
        axis = int(np.argmax(found.max(0) - found.min(0)))
        half = len(rows) // 2
        order = np.argpartition(found[:, axis], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return leaves


class Cells:
    """The upper levels of the kd-tree: which cell a projected vector lies in."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.axis, self.cut = depth, [], []
        dims = sample.shape[1] if sample.size else 1
        low, high = np.full((1, dims), -np.inf), np.full((1, dims), np.inf)
        groups = [sample]
        for _ in range(depth):
            axis = [int(np.argmax(np.ptp(g, axis=0))) if len(g) else 0 for g in groups]
            cut = [float(np.median(g[:, a])) if len(g) else 0.0 for g, a in zip(groups, axis, strict=True)]
            self.axis.append(np.array(axis))
            self.cut.append(np.array(cut))
            groups = [part for g, a, c in zip(groups, axis, cut, strict=True)
                      for part in (g[g[:, a] < c], g[g[:, a] >= c])]
            low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
            for i, (a, c) in enumerate(zip(axis, cut, strict=True)):
                high[2 * i, a], low[2 * i + 1, a] = c, c
        self.low, self.high = low, high

    def of(self, points: np.ndarray) -> np.ndarray:
        cell = np.zeros(len(points), np.int64)
        for axis, cut in zip(self.axis, self.cut, strict=True):
            cell = 2 * cell + (points[np.arange(len(points)), axis[cell]] >= cut[cell])
        return cell


def gap(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(1)


def squared_distance(cosine: float) -> float:
    """Of two unit vectors; a little above zero for equal ones."""
    return max(2 - 2 * max(cosine, -1.0), 1e-12)


def _matrix(items: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(items), np.float32).reshape(len(items), -1).astype(np.float64)


class Leaves:
    """The vectors of a cell, leaf by leaf of a kd-tree over their projections."""

    def __init__(self, cell: pd.DataFrame, directions: np.ndarray):
        vectors = _matrix(cell["items"])
        norms = np.sqrt((vectors ** 2).sum(1))
        points = (vectors / norms[:, None]) @ directions
        leaves = boxes_of(points, LEAF)
        self.low = np.stack([points[x].min(0) for x in leaves])
        self.high = np.stack([points[x].max(0) for x in leaves])
        order = np.concatenate(leaves)
        self.vectors, self.norms, self.ids = vectors[order], norms[order], cell["ids"].to_numpy()[order]
        ends = np.cumsum([len(x) for x in leaves]).tolist()
        self.spans = [slice(start, end) for start, end in zip([0, *ends], ends, strict=False)]

    def cosines(self, leaf: int, queries: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Of each query and each vector of a leaf, but for rounding."""
        span = self.spans[leaf]
        return queries @ self.vectors[span].T / (sizes[:, None] * self.norms[span])

    def scores(self, rows: np.ndarray, query: np.ndarray, size: float) -> np.ndarray:
        """Exact cosines; summed in a fixed order, so that equal directions tie."""
        return (self.vectors[rows] * query).sum(1) / (self.norms[rows] * size)


def _search(cell: pd.DataFrame, queries: pd.DataFrame, directions: np.ndarray, k: int,
            confidence: float) -> Iterator[tuple]:
    """The best vectors of one cell for each query, as (query, id, score).

    Vectors below the query's ``worst`` score so far are left out.
    """
    leaves, reach = Leaves(cell, directions), farthest(directions.shape[1], confidence)
    for start in range(0, len(queries), UNPACKED):
        part = queries.iloc[start:start + UNPACKED]
        vectors = _matrix(part["items"])
        sizes = np.sqrt((vectors ** 2).sum(1))
        points = (vectors / sizes[:, None]) @ directions
        for group in boxes_of(points, TOGETHER):
            # Cosines of the group with a leaf, made when its first query gets there, and the highest for each query.
            cosines: dict[int, tuple[np.ndarray, list[float]]] = {}
            for n, (row, query, worst) in enumerate(zip(
                    group, part["query"].to_numpy()[group], part["worst"].to_numpy()[group], strict=True)):
                bounds = gap(leaves.low, leaves.high, points[row])
                nearest = np.argsort(bounds)
                # The score that a vector must reach: the k-th best so far, here or in the query's own cell.
                floor = float(worst) if worst > -1 else -math.inf
                limit = squared_distance(floor)
                best: list[tuple[float, int]] = []
                for leaf, bound in zip(nearest.tolist(), bounds[nearest].tolist(), strict=True):
                    if bound / limit > reach:
                        break
                    if leaf not in cosines:
                        found = leaves.cosines(leaf, vectors[group], sizes[group])
                        cosines[leaf] = found, found.max(1).tolist()
                    found, highest = cosines[leaf]
                    if highest[n] < floor - SLACK:
                        continue
                    close = leaves.spans[leaf].start + np.flatnonzero(found[n] >= floor - SLACK)
                    scores = leaves.scores(close, vectors[row], sizes[row]).tolist()
                    best += [(-s, i) for r, s in zip(close, scores, strict=True) if s >= floor
                             for i in leaves.ids[r] if i != query]
                    best = sorted(best)[:k]
                    if len(best) == k:
                        floor = max(floor, -best[-1][0])
                        limit = squared_distance(floor)
                yield from ((query, i, -s) for s, i in best)


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """Each distinct vector (``items``) with its ``keep`` smallest ids.

    Copies beyond those can't be among a query's nearest, as ties go to the
    smaller id. Spark drops them before the shuffle too.
    """
    by_id = Window.partitionBy("items").orderBy("id")
    kept = rows.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= keep)
    return kept.withColumn("ids", F.collect_list("id").over(by_id.rowsBetween(0, keep - 1))).where(
        "n = 1").select("items", "ids")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = 5, dims: int = 8,
                       confidence: float = 0.95, cell_rows: int = 20_000, seed: int = 11) -> DataFrame:
    """The ``k`` vectors with the largest cosine found for each query.

    ``queries`` has the columns of ``vectors``; a query's own id is no
    candidate. Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``,
    with ties going to the smaller id. A query gets fewer rows only if there are
    fewer candidates. Vectors that are null, zero, of another length than most
    or with null or non-finite components take no part. Ids must be whole
    numbers; rows without one are left out.

    ``dims``, an even number, is how many projections are used; ``confidence``
    is the chance at which a search may stop. Every vector is indexed; only the
    borders of the cells come from a sample of about ``TREE_SAMPLE`` vectors.
    """
    spark = vectors.sparkSession
    shared_dir(spark)

    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v")).where(
            F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
            & F.exists("v", lambda x: x != 0))

    lengths = usable(vectors).groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    out = f"query_id long, rank int, {id_col} long, score double"
    if lengths is None:
        return spark.createDataFrame([], out)
    directions = np.random.default_rng(seed).standard_normal((lengths.n, dims))

    def packed(rows: DataFrame) -> DataFrame:
        def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield pd.DataFrame({"id": frame["id"], "items": [
                    np.asarray(v, np.float32).tobytes() for v in frame["v"]]})

        return usable(rows).where(F.size("v") == lengths.n).mapInPandas(pack, "id long, items binary")

    def project(items: pd.Series) -> np.ndarray:
        found = _matrix(items)
        return (found / np.sqrt((found ** 2).sum(1))[:, None]) @ directions

    stored = distinct_vectors(packed(vectors), k + 1).checkpoint()
    total = stored.count()
    sample = stored.sample(min(1.0, TREE_SAMPLE / total), seed).select("items").toPandas()["items"]
    depth = max(0, math.ceil(math.log2(total / cell_rows))) if len(sample) else 0
    cells = Cells(project(sample) if len(sample) else np.zeros((0, dims)), depth)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(cell=cells.of(project(frame["items"])))

    indexed = stored.mapInPandas(place, "items binary, ids array<long>, cell long").checkpoint()
    asked = packed(queries).withColumnRenamed("id", "query").dropDuplicates(["query"])
    at_home = asked.mapInPandas(place, "query long, items binary, cell long").withColumn("worst", F.lit(-1.0))

    def search(cell: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = _search(cell, wanted, directions, k, confidence) if len(cell) and len(wanted) else ()
        return pd.DataFrame(found, columns=["query", "id", "score"])

    def visit(wanted: DataFrame) -> DataFrame:
        return wanted.groupBy("cell").cogroup(indexed.groupBy("cell")).applyInPandas(
            lambda asked, cell: search(cell, asked), "query long, id long, score double")

    near = visit(at_home).checkpoint()
    worst = near.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(-1.0).alias("worst"))

    def others(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each further cell that may hold a closer vector."""
        for frame in frames:
            for start in range(0, len(frame), TOGETHER):
                some = frame.iloc[start:start + TOGETHER]
                gaps = np.stack([gap(cells.low, cells.high, point) for point in project(some["items"])])
                limits = np.array([squared_distance(x) for x in some["worst"]])
                likely = chance_below(gaps / limits[:, None], dims) <= confidence
                likely[np.arange(len(some)), some["cell"]] = False  # its own
                query, cell = np.nonzero(likely)
                for i in range(0, len(query), UNPACKED):
                    yield some.iloc[query[i:i + UNPACKED]].assign(cell=cell[i:i + UNPACKED])

    further = at_home.drop("worst").join(worst, "query", "left").fillna(-1.0, ["worst"]).mapInPandas(
        others, "query long, items binary, cell long, worst double")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return near.unionByName(visit(further)).withColumn("rank", F.row_number().over(first)).where(
        F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 50 == 0))
