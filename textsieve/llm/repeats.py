"""Removing long strings that occur more than once in a corpus.

Suffixes are kept in a family of arrays whose sizes grow geometrically. A new
batch of documents gets an array of its own, which is merge-scanned against the
arrays that exist, so that each long match is found once. Then arrays of equal
size are merged, and a suffix moves only a logarithmic number of times.

Two economies make this fit for large tables. Arrays order suffixes by a
fingerprint of their first bytes, not by alphabet: equal beginnings still stand
together. And only some suffixes are kept. Each window as long as the shortest
match chooses one that starts in it, by its content alone, so two equal windows
choose the same one.

Matches are then narrowed down to the exact bytes. All windows that chose a
suffix are first compared as one string, then in short stretches, and one by one
only where an end of a match lies. Each time, one place of each distinct string
goes on, so the work follows the corpus and not the number of its copies.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from textsieve.llm.steps import freed_shuffles
from textsieve.session import read_table, work_path

# Bytes of a text that are searched at a time.
PIECE = 1 << 18
# Windows compared together around the ends of a match.
STRETCH = 16
# Documents of the job come in so many batches.
BATCHES = 4
# Places (some 50 bytes each) that are broadcast; more are joined by a shuffle.
BROADCAST_PLACES = 1_000_000
MASK = (1 << 64) - 1
PLACE = "id", "text_hash", "first", "last"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of strings from those of their two halves."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _doubled(values: np.ndarray, have: int, want: int, join) -> np.ndarray:
    """Values of all runs of ``want`` elements from those of ``have``, by doubling."""
    while have < want:
        step = min(have, want - have)
        values = join(values[:-step], values[step:])
        have += step
    return values


def chosen_suffixes(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes that a text's windows of ``length`` bytes choose.

    Each window chooses, of the suffixes that start in its first half, the one
    with the smallest fingerprint. Returns where each suffix starts, the first
    and last window that chose it, and the fingerprint of its first
    ``length // 2`` bytes. ``length`` must be at least 16.
    """
    seed = length // 2
    found = []
    for at in range(0, len(text) - length + 1, PIECE):
        piece = text[at:at + PIECE + length - 1]
        eights = np.ndarray((len(piece) - 7,), "<u8", piece, 0, (1,))
        prints = _doubled(eights, 8, seed, _joined)
        # The place in the lower half makes the first of equal ones the smallest.
        order = prints & np.uint64(0xFFFFFFFF00000000) | np.arange(len(prints), dtype=np.uint64)
        chosen = (_doubled(order, 1, length - seed + 1, np.minimum) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        found.append((chosen[first] + at, first + at, prints[chosen[first]]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    start, first, prints = map(np.concatenate, zip(*found, strict=True))
    new = np.append(True, start[1:] != start[:-1])  # a suffix can be chosen on both sides of a cut
    start, first, prints = start[new], first[new], prints[new]
    return start, first, np.append(first[1:] - 1, len(text) - length), prints.view(np.int64)


def signed(fingerprints: list[int]) -> np.ndarray:
    """64-bit fingerprints as Spark's longs."""
    return np.array(fingerprints, np.uint64).view(np.int64)


def suffix_rows(texts: DataFrame, length: int) -> DataFrame:
    """The chosen suffixes of ``texts`` (id, text_hash, text in bytes).

    ``seed`` stands for a suffix's first bytes, ``span`` for the string that
    all windows from ``first`` to ``last``, which chose it, cover together.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, spans = [], []
            for value in batch["text"]:  # one text at a time is copied from the batch
                text = value.as_py()
                found.append(chosen_suffixes(text, length))
                spans += [xxh3_64_intdigest(text[a:b + length]) for a, b in zip(
                    found[-1][1].tolist(), found[-1][2].tolist(), strict=True)]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows)), batch["text_hash"].take(pa.array(rows)),
                 *map(pa.array, columns), pa.array(signed(spans))],
                names=["id", "text_hash", "start", "first", "last", "seed", "span"])

    return texts.where(F.octet_length("text") >= length).mapInArrow(
        choose, f"id {texts.schema['id'].dataType.simpleString()}, text_hash long, "
                "start long, first long, last long, seed long, span long")


class SuffixArrays:
    """A family of suffix arrays below the folder ``path``, and the matches found so far.

    An array is a table of distinct seeds, sorted. ``levels`` has the number of
    batches in each array and its table, larger ones first.
    """

    def __init__(self, path: str):
        self.path = path
        self.levels: list[tuple[int, DataFrame]] = []
        self.matches: list[DataFrame] = []

    def _sorted(self, seeds: DataFrame) -> DataFrame:
        return _stored(seeds.sortWithinPartitions("seed"), self.path)

    def add(self, suffixes: DataFrame) -> None:
        """Add a batch: note the seeds that it repeats or shares with earlier ones, then merge."""
        counted = self._sorted(suffixes.groupBy("seed").agg((F.count("*") > 1).alias("repeated")))
        array = counted.select("seed")
        found = [counted.where("repeated").select("seed")]
        found += [array.join(level, "seed", "left_semi") for _, level in self.levels]
        matches = found[0]
        for more in found[1:]:
            matches = matches.unionByName(more)
        self.matches.append(self._sorted(matches))
        size = 1
        while self.levels and self.levels[-1][0] == size:
            array = array.unionByName(self.levels.pop()[1])
            size *= 2
        self.levels.append((size, self._sorted(array.distinct()) if size > 1 else array))

    def repeated(self) -> DataFrame:
        """The seeds that occur at more than one place in all batches."""
        seeds = self.matches[0]
        for more in self.matches[1:]:
            seeds = seeds.unionByName(more)
        return seeds.distinct()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written below ``path`` and read again."""
    folder = f"{path}/{uuid.uuid4().hex}"
    with freed_shuffles(rows.sparkSession):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _compared(rows: DataFrame, part: str, whole: str, path: str, parts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Compare strings that share a part, one of ``parts`` if given.

    Returns the rows whose ``whole`` string occurs more than once, and one row
    for each distinct string whose ``part`` also lies in another string.
    """
    kinds = rows.groupBy(part, whole).agg((F.count("*") > 1).alias("again"))
    if parts is not None:
        kinds = kinds.join(parts, part, "left_semi")
    kinds = _stored(kinds, path)
    mixed = kinds.groupBy(part).agg((F.count("*") > 1).alias("mixed"))
    found = _stored(rows.join(kinds.join(mixed, part).where("again OR mixed"), [part, whole]), path)
    return found.where("again"), _stored(found.where("mixed").dropDuplicates([part, whole]), path)


def _with_places(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``texts`` with an array column for each further column of ``places`` (id, text_hash, ...)."""
    fields = [c for c in places.columns if c not in ("id", "text_hash")]
    held = places.groupBy("id", "text_hash").agg(F.collect_list(F.struct(*fields)).alias("places")).select(
        F.col("id").alias("of"), F.col("text_hash").alias("of_hash"), *[F.col(f"places.{c}").alias(c) for c in fields])
    if places.count() <= BROADCAST_PLACES:
        held = F.broadcast(held)
    return texts.join(held, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), how).drop(
        "of", "of_hash")


def _stretches(texts: DataFrame, suffixes: DataFrame, length: int) -> DataFrame:
    """The windows of ``suffixes`` in stretches, aligned to the suffix that they chose.

    ``core`` stands for the bytes that all windows of a stretch share and for how
    they lie to the suffix, so that a place is never compared with itself as part
    of another suffix's stretch. ``full`` stands for all bytes that the windows
    cover, ``windows`` for each one by itself.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, mark, text, *places in frame[[
                    "id", "text_hash", "text", "start", "first", "last", "seed"]].itertuples(index=False):
                for start, first, last, seed in zip(*(p.tolist() for p in places), strict=True):
                    for high in range(start - (start - last) // STRETCH * STRETCH, first - 1, -STRETCH):
                        low = high - STRETCH + 1
                        outside = max(0, -low) * STRETCH + max(0, high + length - len(text))
                        windows = range(max(low, first), min(high, last) + 1)
                        rows.append((key, mark, windows[0], windows[-1],
                                     xxh3_64_intdigest(text[high:low + length], seed + start - high & MASK),
                                     xxh3_64_intdigest(text[max(0, low):high + length], outside),
                                     signed([xxh3_64_intdigest(text[w:w + length]) for w in windows])))
            found = pd.DataFrame(rows, columns=[*PLACE, "core", "full", "windows"])
            yield found.assign(core=signed(found["core"]), full=signed(found["full"]))

    return _with_places(texts, suffixes.select("id", "text_hash", "start", "first", "last", "seed"), "inner").mapInPandas(
        cut, f"id {texts.schema['id'].dataType.simpleString()}, text_hash long, first long, last long, "
             "core long, full long, windows array<long>")


def repeated_windows(texts: DataFrame, path: str, length: int, batches: int = BATCHES) -> DataFrame:
    """Runs of windows, ``first`` to ``last``, whose ``length`` bytes also start elsewhere.

    ``texts`` has the columns ``id``, ``text_hash`` and ``text`` (in bytes).
    Runs can overlap. Tables are stored below the new folder ``path``.
    """
    suffixes = _stored(suffix_rows(texts, length), path)
    arrays = SuffixArrays(path)
    for batch in range(batches):
        arrays.add(suffixes.where(F.pmod("text_hash", F.lit(batches)) == batch))

    whole, open_suffixes = _compared(suffixes, "seed", "span", path, arrays.repeated())
    stretches = _stored(_stretches(texts, open_suffixes, length), path)
    also, open_stretches = _compared(stretches, "core", "full", path)
    single = open_stretches.select("id", "text_hash", "core", "first", F.posexplode("windows").alias("at", "window"))
    again = single.groupBy("core", "window").count().where("count > 1").select("core", "window")
    place = F.col("first") + F.col("at")
    ends = single.join(again, ["core", "window"], "left_semi").select(
        "id", "text_hash", place.alias("first"), place.alias("last"))
    return _stored(whole.select(*PLACE).unionByName(also.select(*PLACE)).unionByName(ends), path)


def remove_repeats(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 400) -> DataFrame:
    """Remove each byte of a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8. The other place can be in the same document and
    can overlap; all places of a repeated string go, and strings are judged on
    the texts as given. Returns one row per row of ``docs``: ``id_col``,
    ``n_bytes``, ``spans`` (the removed runs, start and end) and ``kept`` (the
    other bytes, joined; a cut can split a character). A null text is empty;
    texts shorter than ``length`` stay whole; repeated rows are copies of each
    other. Other columns are ignored. Tables are stored below ``path``, which
    must be a new folder that all executors can reach.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    runs = repeated_windows(texts, path, length)

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans, kept = [], []
            for text, first, last in zip(frame["text"], frame["first"], frame["last"], strict=True):
                removed = [] if first is None else joined_runs(np.asarray(first), np.asarray(last) + length)
                edges = [0, *[edge for run in removed for edge in run], len(text)]
                spans.append([{"start": a, "end": b} for a, b in removed])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pd.DataFrame({"id": frame["id"], "n_bytes": frame["text"].map(len), "spans": spans, "kept": kept})

    return _with_places(texts, runs, "left").mapInPandas(
        remove, f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, "
                "spans array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_col)


def joined_runs(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Runs (start, end) as the fewest that cover the same; those that touch are joined."""
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    return list(zip(start[new].tolist(), end[np.append(new[1:] - 1, len(end) - 1)].tolist(), strict=True))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur again."""
    found = remove_repeats(read_table(spark, data_dir, "documents"), work_path(spark, "repeats", uuid.uuid4().hex))
    removed: Column = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
