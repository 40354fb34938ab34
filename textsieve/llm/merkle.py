"""A Merkle tree over the rows of a table, with a proof for each row.

The rows of each group, such as a language, are the leaves of a tree with eight
children a node; the groups' roots are the leaves of one more tree. So one
digest stands for the whole table, and a row's proof, the digests beside its
path, is enough to check that the table holds it.

Trees are built by time-forward processing. Nodes are labelled so that parents
come after their children, and a priority queue ordered by label brings child
digests to their parents. A sweep in reverse brings the proofs from the root
down to the leaves. Spark's shuffle is the external part of the queue: it sorts
digests by tree and block of leaves, and a task sweeps one block at a time.
Block roots are the leaves of the next layer.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from textsieve.session import read_table, shared_dir

CHILDREN = 8
# Levels of a tree that are built in one layer, so a block has 8^4 leaves.
LAYER_LEVELS = 4
BLOCK = CHILDREN ** LAYER_LEVELS


def joint_digest(digests: list[str]) -> str:
    """The digest of a node from its children's digests."""
    return sha256("".join(digests).encode()).hexdigest()


def levels_above(leaves: int) -> int:
    """How many levels stand above so many leaves; none above a single one."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // CHILDREN), levels + 1
    return levels


def sweep_up(leaves: list[str], levels: int) -> list[list[str]]:
    """The digests of a block's nodes, by level, leaves first.

    A node's label is its last leaf and its level. The queue holds digests on
    their way to a parent, at most a few for each level.
    """
    nodes: list[list[str]] = [[] for _ in range(levels + 1)]
    queue: list[tuple[int, int, int, str]] = []

    def finish(level: int, digest: str) -> None:
        index = len(nodes[level])
        nodes[level].append(digest)
        if level < levels:
            last = min((index // CHILDREN + 1) * CHILDREN ** (level + 1), len(leaves)) - 1
            heapq.heappush(queue, (last, level + 1, index, digest))

    for leaf, digest in enumerate(leaves):
        finish(0, digest)
        while queue and queue[0][0] == leaf:
            level, received = queue[0][1], []
            while queue and queue[0][:2] == (leaf, level):
                received.append(heapq.heappop(queue)[3])
            finish(level, joint_digest(received))
    return nodes


def sweep_down(nodes: list[list[str]], before: list[str], after: list[str]) -> list[tuple[list[str], list[str]]]:
    """Each leaf's proof, given the proof of the block's root.

    A proof has two strings for each level, from the leaf up: the joined
    digests of the siblings before and after the path.
    """
    count = len(nodes[0])
    proofs: list[tuple[list[str], list[str]]] = [([], [])] * count
    queue = [(1 - count, 1 - len(nodes), before, after)]
    while queue:
        last, level, before, after = heapq.heappop(queue)
        last, level = -last, -level
        if not level:
            proofs[last] = (before, after)
            continue
        first = last // CHILDREN ** level * CHILDREN
        family = nodes[level - 1][first:first + CHILDREN]
        for i in range(len(family)):
            end = min((first + i + 1) * CHILDREN ** (level - 1), count) - 1
            heapq.heappush(queue, (-end, 1 - level, ["".join(family[:i]), *before], ["".join(family[i + 1:]), *after]))
    return proofs


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, key, digest and others) with each one's ``place`` in its tree and the tree's ``size``.

    No task sees a whole tree: rows are sorted by ranges, numbered within each
    range, and moved up by what the ranges before hold of their tree.
    """
    number = F.monotonically_increasing_id()
    # Stored first, so that sorting doesn't compute the rows again to find its ranges.
    ranged = rows.checkpoint().repartitionByRange("tree", "key", "digest").sortWithinPartitions(
        "tree", "key", "digest").withColumn("number", number).withColumn("range", F.shiftright("number", 33)).checkpoint()
    runs = ranged.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("held").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "range", (earlier - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("size"))
    return ranged.join(runs, ["tree", "range"]).withColumn("place", F.col("number") + F.col("shift")).drop(
        "number", "range", "shift")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The next layer: the root of each block of ``nodes`` (tree, place, size, digest)."""
    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        root = sweep_up(block["digest"].to_pylist(), min(LAYER_LEVELS, levels_above(size)))[-1][0]
        return pa.table({"tree": block["tree"][:1], "place": [block["place"][0].as_py() // BLOCK],
                         "size": [-(-size // BLOCK)], "digest": [root]})

    return nodes.select("tree", "place", "size", "digest", F.floor(F.col("place") / BLOCK).alias("block")).groupBy(
        "tree", "block").applyInArrow(build, "tree string, place long, size long, digest string").checkpoint()


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the layers above them (one at least), up to a single node for each tree."""
    layers = [nodes, _block_roots(nodes)]
    while (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        layers.append(_block_roots(layers[-1]))
    return layers


def _with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their proofs (``before``, ``after``) and their tree's ``subroot`` and ``root``.

    ``above`` has the same of the blocks' roots, which it knows by ``tree`` and ``place``.
    """
    def deliver(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        top = root.to_pylist()[0]
        levels = min(LAYER_LEVELS, levels_above(block["size"][0].as_py()))
        proofs = sweep_down(sweep_up(block["digest"].to_pylist(), levels), top["before"], top["after"])
        found = block.drop_columns("block")
        for i, name in enumerate(("before", "after")):
            found = found.append_column(name, pa.array([p[i] for p in proofs], pa.list_(pa.string())))
        for name in ("subroot", "root"):
            found = found.append_column(name, pa.array([top[name]] * len(proofs), pa.string()))
        return found

    strings = ArrayType(StringType())
    schema = StructType([*nodes.schema, *[StructField(*f) for f in (
        ("before", strings), ("after", strings), ("subroot", StringType()), ("root", StringType()))]])
    left = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")
    right = above.select("tree", F.col("place").alias("block"), "before", "after", "subroot", "root").groupBy("tree", "block")
    return left.cogroup(right).applyInArrow(deliver, schema)


def _proved(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest of ``layers`` with proofs; ``tops`` has those of the trees' roots."""
    for layer in reversed(layers[:-1]):
        tops = _with_proofs(layer, tops)
    return tops


def build_manifest(rows: DataFrame, group_col: str, order_col: str, digest_col: str) -> DataFrame:
    """``rows`` with the proof that the table's root digest holds them.

    ``digest_col`` has each row's digest as lower-case hex; leaves stand in the
    order of ``order_col`` within ``group_col``, nulls first, and rows that
    repeat both in the order of their digests. The groups' roots are ordered by
    group. Adds ``subroot`` (the group's root), ``root``, and the proof:
    ``before`` and ``after`` hold for each level the joined digests of the
    siblings on either side, the lowest level first. Columns of these names are
    replaced. A table without rows gives none. Select narrow columns first:
    they are sorted and shuffled three times.
    """
    shared_dir(rows.sparkSession)
    # A mark in front tells a null group from an empty name and sorts it first.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group_col).cast("string")), F.lit("0"))
    leaves = _layers(_placed(rows.select(
        tree.alias("tree"), F.col(order_col).alias("key"), F.col(digest_col).alias("digest"),
        F.struct(*[c for c in rows.columns if c not in ("before", "after", "subroot", "root")]).alias("row"))))
    groups = _layers(_placed(leaves[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")))
    nothing = F.array().cast("array<string>")
    top = groups[-1].withColumns({"before": nothing, "after": nothing, "subroot": F.lit(""), "root": F.col("digest")})
    subroots = _proved(groups, top).select(
        F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", F.col("digest").alias("subroot"), "root")
    return _proved(leaves, subroots).select("row.*", "before", "after", "subroot", "root")


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in front; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(digest: Column, before: Column, after: Column) -> Column:
    """The root digest that a leaf's digest and its proof lead to."""
    levels = F.zip_with(before, after, lambda b, a: F.struct(b.alias("before"), a.alias("after")))
    return F.aggregate(levels, digest, lambda found, level: F.sha2(F.concat(level.before, found, level.after), 256))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents by language, tried on texts that were tampered with.

    A third of the documents, told by their ids, are checked with their text in
    lower case. The check must fail for those that this changes.
    """
    docs = read_table(spark, data_dir, "documents")
    known = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = row_digest(*known, F.col("text"))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"),
                         F.when(tampered, row_digest(*known, lowered)).alias("tampered_leaf"))
    proved = build_manifest(leaves, "lang", "doc_id", "leaf")
    siblings = F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), "")
    folded = folded_root(F.coalesce("tampered_leaf", "leaf"), F.col("before"), F.col("after"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
