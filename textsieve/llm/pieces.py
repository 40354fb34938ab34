"""Splitting text into word pieces, with merges left out at random.

A merge-type piece model joins neighbouring symbols, best-scored pair first.
Here each candidate merge may be skipped when its turn comes. A hash of the
seed, the row's key, the merge and its place in the text decides that, so a
seed always gives the same pieces and another seed gives others. All of them
decode to the same text.

No merge crosses the border between two characters that no piece has side by
side. The words between such borders don't depend on each other, so the next
merge of every word in many texts is made in one step on arrays.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.session import read_table

SPACE = "▁"  # how piece models write a space
# Longer words are merged one by one with a queue, whose time grows little faster than the word.
SHORT = 48
# Characters whose words are merged side by side, and characters of texts that are prepared together.
SIDE_BY_SIDE = 1 << 17
TOGETHER = 1 << 20
MASK = (1 << 64) - 1


def mixed(row, left, right, merge):
    """A 64-bit hash of whole numbers, or of arrays of them (uint64)."""
    value = row + left * 0x9E3779B97F4A7C15 + right * 0xC2B2AE3D27D4EB4F + merge * 0x165667B19E3779F9 & MASK
    value = (value ^ value >> 32) * 0xD6E8FEB86659FD93 & MASK
    value = (value ^ value >> 32) * 0xD6E8FEB86659FD93 & MASK
    return value ^ value >> 32


class PairTable:
    """Numbers by pairs of symbols, looked up for whole arrays; ``none`` for other pairs."""

    def __init__(self, pairs: dict[tuple[int, int], int], none: int):
        self.none, bits = none, max(4, (4 * len(pairs)).bit_length())
        self.shift, self.last = 64 - bits, (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, none, np.int32)
        left, right = np.array(list(pairs), np.int64).reshape(-1, 2).T
        keys, values = left << 32 | right, np.array(list(pairs.values()), np.int32)
        slots = self._slots(keys)
        while len(keys):  # a taken slot sends a pair on to the next one
            free = np.flatnonzero(self.keys[slots] < 0)
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            rest = np.delete(np.arange(len(keys)), placed)
            keys, values, slots = keys[rest], values[rest], slots[rest] + 1 & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(self.shift)).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        there = self.keys[slots]
        found = self.values[slots]
        other = np.flatnonzero(there != keys)
        found[other] = self.none
        other = other[there[other] >= 0]
        while len(other):
            slots[other] = slots[other] + 1 & self.last
            there = self.keys[slots[other]]
            same = there == keys[other]
            found[other[same]] = self.values[slots[other[same]]]
            other = other[~same & (there >= 0)]
        return found


class PieceCoder:
    """Encodes with seeded merge-dropout and decodes."""

    def __init__(self, model_file: str, dropout: float = 0.0, seed: int = 0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.dropout, self.seed = dropout, seed % 2 ** 64
        self.text: list[bytes] = []
        self.bytes = np.zeros(256, np.int32)
        self.ranks: dict[str, float] = {}
        self.symbols: dict[str, int] = {}  # numbered when something is encoded
        self.pieces: dict[str, int] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.text.append(bytes([int(piece[3:-1], 16)]))
                self.bytes[self.text[-1][0]] = i
            elif model.is_control(i) or model.is_unknown(i):
                self.text.append(b"")
            else:
                piece = piece.replace(SPACE, " ")
                self.text.append(piece.encode())
                self.pieces[piece], self.ranks[piece] = i, -model.get_score(i)

    def _number_symbols(self) -> None:
        """Number the symbols: pieces, their characters, and last one for all other characters."""
        ids = self.pieces
        self.symbols = {s: i for i, s in enumerate(dict.fromkeys([*ids, *"".join(ids)]))}
        number = self.symbols.get
        none = len(self.symbols)
        self.ids = np.array([ids.get(s, -1) for s in self.symbols] + [-1], np.int32)
        # When a merge into this symbol has its turn, in the upper half of the number.
        turns = np.unique([self.ranks.get(s, np.inf) for s in self.symbols] + [np.inf], return_inverse=True)[1]
        self.turns = turns.astype(np.int64) << 32
        self.characters = np.full(0x110000, none, np.int32)
        for s, i in self.symbols.items():
            if len(s) == 1:
                self.characters[ord(s)] = i
        self.merges = PairTable({
            (left, right): number(s) for s in ids for cut in range(1, len(s))
            if (left := number(s[:cut])) is not None and (right := number(s[cut:])) is not None}, none)
        self.neighbours = PairTable(
            {(number(a), number(b)): 1 for a, b in {pair for s in ids for pair in zip(s, s[1:])}}, 0)

    def _merge(self, symbols: np.ndarray, first: np.ndarray, place: np.ndarray,
               row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words. Returns the new symbols and which places still have one.

        ``first`` tells where words start, ``place`` where a character stands in
        its text, and ``row`` has the hash of the text's key.
        """
        left, none = np.ones(len(symbols), bool), self.merges.none
        at = np.arange(len(symbols))
        out, held, pairs = symbols.copy(), symbols.copy(), np.full(len(symbols), none, np.int32)
        inner = np.flatnonzero(~first[1:])
        pairs[inner] = self.merges.find(symbols[inner], symbols[inner + 1])
        while len(at):
            starts = np.flatnonzero(first)
            best = np.minimum.reduceat(self.turns[pairs] | np.arange(len(at)), starts)
            goes_on = best < self.turns[none]
            i = best[goes_on] & 0xFFFFFFFF
            merged = pairs[i]
            pairs[i] = none
            if self.dropout:
                a, b = at[i], at[i + 1]
                made = mixed(row[a], place[a], place[b], merged.astype(np.uint64)) >> 11 >= self.dropout * 2 ** 53
                i, merged = i[made], merged[made]
            held[i] = out[at[i]] = merged
            left[at[i + 1]] = False
            more = np.flatnonzero(~first[i])
            pairs[i[more] - 1] = self.merges.find(held[i[more] - 1], merged[more])
            after = np.minimum(i + 2, len(at) - 1)
            more = np.flatnonzero((after == i + 2) & ~first[after])
            pairs[i[more]] = self.merges.find(merged[more], held[after[more]])
            keep = np.repeat(goes_on, np.diff(starts, append=len(at)))
            keep[i + 1] = False
            keep = np.flatnonzero(keep)
            at, held, pairs, first = at[keep], held[keep], pairs[keep], first[keep]
        return out, left

    def _merge_long(self, word: str, place: int, row: int) -> list[str]:
        """The symbols of one word after merging, empty where one went into another."""
        rank, symbols, size = self.ranks.get, list(word), len(word)
        after = list(range(1, size + 1))  # where the next symbol starts
        before = list(range(-1, size))
        agenda = [(r, i) for i in range(size - 1) if (r := rank(word[i:i + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            best, left = heapq.heappop(agenda)
            right = after[left]
            if right == size or not symbols[left] or rank(merged := symbols[left] + symbols[right]) != best:
                continue  # one of the two has been merged meanwhile
            if self.dropout and (mixed(row, place + left, place + right, self.symbols[merged]) >> 11
                                 < self.dropout * 2 ** 53):
                continue
            symbols[left], symbols[right] = merged, ""
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < size and (r := rank(symbols[a] + symbols[b])) is not None:
                    heapq.heappush(agenda, (r, a))
        return symbols

    def _parts(self, text: str) -> Iterator[tuple[int, str]]:
        """A text in parts that no merge connects, and where they start. Only long texts have several."""
        start, end = 0, TOGETHER
        while end < len(text):
            near = self.characters[[ord(c) for c in text[end - 1:end + 1000]]]
            borders = np.flatnonzero(self.neighbours.find(near[:-1], near[1:]) == 0)
            if len(borders):
                yield start, text[start:end + int(borders[0])]
                start = end + int(borders[0])
                end = start + TOGETHER
            else:
                end += len(near) - 1
        yield start, text[start:]

    def _encode(self, parts: list[str], offsets: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """Piece ids of parts of texts, given where they start in their text and the hash of its key."""
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(part) for part in parts])
        begins = np.append(0, ends[:-1])
        symbols = self.characters[codes]
        first = np.append(True, self.neighbours.find(symbols[:-1], symbols[1:]) == 0)
        first[begins] = True
        left = np.ones(len(codes), bool)
        starts = np.flatnonzero(first)
        lengths = np.diff(starts, append=len(codes))

        long = lengths > SHORT
        for start, length in zip(starts[long].tolist(), lengths[long].tolist(), strict=True):
            part = np.searchsorted(ends, start, "right")
            found = self._merge_long(codes[start:start + length].tobytes().decode("utf-32-le"),
                                     int(start - begins[part] + offsets[part]), int(rows[part]))
            left[start:start + length] = [s != "" for s in found]
            symbols[start:start + length] = [self.symbols.get(s, self.merges.none) for s in found]

        short = (lengths > 1) & ~long
        starts, lengths = starts[short], lengths[short]
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // SIDE_BY_SIDE, prepend=-1)).tolist()
        for low, high in pairwise([*cuts, len(starts)]):
            size = lengths[low:high]
            at = np.repeat(starts[low:high] - np.cumsum(size) + size, size) + np.arange(size.sum())
            part = np.searchsorted(ends, at, "right")
            symbols[at], left[at] = self._merge(
                symbols[at], first[at], (at + (offsets - begins)[part]).astype(np.uint64), rows[part])
        return np.split(*self._ids(symbols[left], codes[left], np.cumsum(left)[ends - 1]))[:-1]

    def _ids(self, symbols: np.ndarray, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols, and where the texts that ended at ``ends`` end now.

        Characters without a piece are written as bytes.
        """
        ids = self.ids[symbols]
        bare = ids < 0
        if bare.any():
            width = np.where(bare, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), 1)
            ids, ends = np.repeat(ids, width), np.cumsum(width)[ends - 1]
            ids[ids < 0] = self.bytes[np.frombuffer(codes[bare].tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, ends

    def encode_all(self, texts: Sequence[str | None], keys: Sequence[int]) -> list[np.ndarray]:
        """Piece ids of each text; null and empty texts have none.

        Texts with different keys have merges skipped independently. The space
        sign itself is written as bytes, so that it isn't read back as a space.
        """
        if not self.symbols:
            self._number_symbols()
        rows = mixed(np.array([key % 2 ** 64 for key in keys], np.uint64), *np.array([[self.seed], [1], [0]], np.uint64))
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int32)] for _ in texts]
        held: list[tuple[int, int, str]] = []

        def encode_held() -> None:
            if held:
                which, offsets, parts = zip(*held, strict=True)
                for i, ids in zip(which, self._encode(parts, np.array(offsets), rows[list(which)]), strict=True):
                    found[i].append(ids)
                held.clear()

        size = 0
        for i, text in enumerate(texts):
            for start, part in self._parts(" " + text) if text else ():
                if size + len(part) > TOGETHER:
                    encode_held()
                    size = 0
                held.append((i, start, part))
                size += len(part)
        encode_held()
        return [np.concatenate(parts) for parts in found]

    def encode(self, text: str | None, key: int = 0) -> list[int]:
        """What ``encode_all`` gives for a single text."""
        return self.encode_all([text], [key])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for, without the space put before it."""
        return b"".join(map(self.text.__getitem__, ids)).decode(errors="replace")[1:]


def in_chunks(batches: Iterator[pd.Series], rows: int = 256) -> Iterator[pd.Series]:
    """The batches in short parts, so that few results are held at a time."""
    for batch in batches:
        yield from (batch.iloc[at:at + rows] for at in range(0, len(batch), rows))


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", dropout: float = 0.1,
                  seed: int = 0, id_col: str | None = None) -> DataFrame:
    """Add ``pieces``, the ids of each text's pieces.

    Each candidate merge is skipped with probability ``dropout``, independently
    for each place of a word in each text; 0 gives the model's own segmentation.
    Copies of a text are split in different ways if ``id_col`` tells them apart,
    else alike. Null and empty texts have no pieces. Rows are neither dropped
    nor merged. ``model_file`` is read on the executors, at the same path.
    """
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        coder = PieceCoder(model_file, dropout, seed)
        for texts, keys in batches:
            for part in in_chunks(iter([texts])):
                yield pd.Series(coder.encode_all(part.tolist(), keys.loc[part.index].tolist()), dtype=object)

    key = F.xxhash64(*[F.col(c) for c in (id_col, text_col) if c])
    return docs.withColumn("pieces", F.pandas_udf(encode, "array<int>")(F.col(text_col), key))


def decode_pieces(docs: DataFrame, model_file: str, pieces_col: str = "pieces") -> DataFrame:
    """Add ``decoded``, the text of each row's pieces; null without pieces to decode."""
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = PieceCoder(model_file)
        for rows in in_chunks(batches):
            yield pd.Series([None if ids is None else coder.decode(ids) for ids in rows], dtype=object)

    return docs.withColumn("decoded", F.pandas_udf(decode, "string")(F.col(pieces_col)))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Varied word pieces of every document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), model,
                          id_col="doc_id")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decode_pieces(coded, model).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", same.alias("lossless"))
