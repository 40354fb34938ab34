"""Packing token sequences of fixed length from documents.

Each partition keeps a fixed number of open windows. A document is cut into
full windows, and its rest goes into the open window that it fills best. When
no window has room, the fullest one is emitted, topped up by the beginning of
the rest if its gap is worth a cut. What stays open at the end of the
partition is merged into full windows, and the remainder is cut into windows
whose lengths are powers of two, which need no padding.

No row is shuffled: documents are read, tokenized and packed in one pass, and
memory holds the open windows and one batch of documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsieve.session import read_table

# Documents handled at a time, so that a batch's tokens stay small.
TEXTS_PER_CALL = 64
# How byte-level BPE cuts a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteEncoder:
    """Ids of a byte-level BPE tokenizer file.

    Merging runs in ``tiktoken``, several times faster than in ``tokenizers``
    and with the same ids. A text that its word search gives up on, such as
    one with a run of a million spaces, goes to ``tokenizers``.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(tokenizer_file)
        special = {t.content: i for i, t in self.whole.get_added_tokens_decoder().items()}
        # The file writes each byte as a printable character.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
        byte = {chr(b): b for b in shown} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(byte[c] for c in token): i for token, i in self.whole.get_vocab().items()
                 if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except (ValueError, RuntimeError):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)


class OpenWindows:
    """A bounded set of partly filled windows.

    Pieces are tuples (document, start, length); ``emit`` gets the pieces of
    each finished window in their order.
    """

    def __init__(self, size: int, count: int, min_piece: int, emit):
        self.size, self.count, self.min_piece, self.emit = size, count, min_piece, emit
        self.windows: list[list[tuple]] = []
        self.room = np.zeros(0, np.int64)

    def _close(self, at: int) -> None:
        self.emit(self.windows.pop(at))
        self.room = np.delete(self.room, at)

    def add(self, doc, start: int, length: int) -> None:
        while length >= self.size:
            self.emit([(doc, start, self.size)])
            start, length = start + self.size, length - self.size
        while length:
            fits = np.where(self.room >= length, self.room, self.size + 1)
            if len(fits) and fits.min() <= self.size:
                at = int(fits.argmin())
            elif len(self.windows) < self.count:
                self.windows.append([])
                self.room = np.append(self.room, self.size)
                at = len(self.windows) - 1
            else:
                at = int(self.room.argmin())
                gap = int(self.room[at])
                if self.min_piece <= gap:
                    self.windows[at].append((doc, start, gap))
                    start, length = start + gap, length - gap
                self._close(at)
                continue
            self.windows[at].append((doc, start, length))
            self.room[at] -= length
            length = 0
            if not self.room[at]:
                self._close(at)

    def merge(self) -> None:
        """Emit all open windows, joined into full ones and powers of two."""
        rest = [piece for window in self.windows for piece in window]
        left = sum(length for _, _, length in rest)
        self.windows, self.room = [], np.zeros(0, np.int64)
        rest.reverse()
        while left:
            size = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            window, need = [], size
            while need:
                doc, start, length = rest.pop()
                take = min(length, need)
                window.append((doc, start, take))
                if take < length:
                    rest.append((doc, start + take, length - take))
                need -= take
            self.emit(window)
            left -= size


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                   text_col: str = "text", size: int = 2048, end_id: int = 1,
                   open_windows: int = 128, min_piece: int = 32) -> DataFrame:
    """Cut documents into pieces and place each in a sequence of ``size`` tokens.

    Returns one row per piece: ``id_col``, ``start`` (the document's tokens
    before it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A
    document's tokens are those of its text and ``end_id``; a null or empty
    text gives ``end_id`` alone. Repeated rows are packed like any others. A
    gap of fewer than ``min_piece`` tokens is left to padding instead of
    cutting a document for it. Every row of ``docs`` is used; an empty table
    gives no rows.

    ``tokenizer_file`` is read on the executors, at the same path.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("tokens", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_file)
        # Sequences of a partition are numbered within their own range.
        done, number = [], TaskContext.get().partitionId() << 32

        def emit(window: list[tuple]) -> None:
            nonlocal number
            offset = 0
            for (doc, ids), start, length in window:
                done.append((doc, start, length, ids[start:start + length].tobytes(), len(ids), number, offset))
                offset += length
            number += 1

        def rows() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [()] * 7
            done.clear()
            names = [id_col, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
            types = [id_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        id_type, packer = pa.int64(), OpenWindows(size, open_windows, min_piece, emit)
        for batch in batches:
            id_type = batch.column(0).type
            for at in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(at, TEXTS_PER_CALL)
                for doc, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    ids = np.append(encoder.encode(text or ""), end_id).astype("<u4")
                    packer.add((doc, ids), 0, len(ids))
                if len(done) >= TEXTS_PER_CALL:
                    yield rows()
        packer.merge()
        if done:
            yield rows()

    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces packed with the byte-level tokenizer of ``TOKENIZER_DIR``, tokens as a checksum."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents"))
