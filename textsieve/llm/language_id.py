"""Telling a text's language by how well it compresses.

For each language a dictionary of sample text is kept. A text is cut into
short blocks, each block is compressed once with each dictionary, and the
language whose dictionary gives the fewest bytes in all wins. Blocks keep the
dictionary in reach of the compressor, also within long texts. A text whose
second-best language is almost as good is marked as rejected.

Only the dictionaries travel, ``TOTAL_BYTES`` at most. Classification runs where the text is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.session import read_table

NO_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
# All dictionaries together; the more languages there are, the smaller each is.
TOTAL_BYTES = 1 << 24


def letters(text: str | None) -> bytes:
    """A text's lower-case words with single spaces between them, in UTF-8; empty without a letter."""
    found = NO_LETTERS.sub(" ", text or "").strip().lower()
    # Signs such as superscript digits count as word characters, but are no letters.
    return found.encode() if any(map(str.isalpha, found)) else b""


def train_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       dictionary_bytes: int = 1 << 16, samples: int = 200,
                       pieces: int = 8) -> dict[str, bytes]:
    """One raw-content dictionary per language, from labelled texts.

    The fit is bounded: a language's dictionary holds at most
    ``dictionary_bytes``, taken in ``pieces`` short pieces from each of about
    ``samples`` documents drawn at random over the whole table. Pieces are short
    so that a passage which documents of many languages quote can't match for
    long. Every label is learned. Rows without a label or a text are ignored; without any labelled row
    nothing is learned.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & (F.col(text_col) != "")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    dictionary_bytes = min(dictionary_bytes, TOTAL_BYTES // max(1, len(counts)))
    chosen = labelled.sampleBy("lang", {r.lang: min(1.0, samples / r["count"]) for r in counts}, seed=7)
    size = max(1, dictionary_bytes // (samples * pieces))
    step = F.greatest(F.floor(F.length("text") / pieces), F.lit(size)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substr("text", i * step + 1, F.lit(size)))
    out: dict[str, dict[bytes, None]] = {r.lang: {} for r in counts}
    for row in chosen.select("lang", cut.alias("cut")).collect():
        out[row.lang].update(dict.fromkeys(filter(None, map(letters, row.cut))))
    return {lang: b" ".join(found)[:dictionary_bytes] for lang, found in out.items()}


class CompressionClassifier:
    """Compresses texts with one dictionary per language and compares the sizes."""

    def __init__(self, dictionaries: dict[str, bytes], block: int = 4096, level: int = 6):
        self.block, self.compressors = block, {}
        for lang, text in dictionaries.items():
            prepared = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            prepared.precompute_compress(level=level)
            self.compressors[lang] = zstandard.ZstdCompressor(
                level=level, dict_data=prepared, write_content_size=False)

    def sizes(self, data: bytes) -> dict[str, int]:
        """Compressed bytes of the whole text for each language."""
        blocks = [data[i:i + self.block] for i in range(0, len(data), self.block)]
        return {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in self.compressors.items()}

    def classify(self, text: str | None) -> tuple[str, float, int]:
        """The best language, the share of bytes it saves over the second best, and the text's size."""
        data = letters(text)
        if not data or not self.compressors:
            return UNKNOWN, 0.0, len(data)
        ranked = sorted(self.sizes(data).items(), key=lambda x: x[1])  # ties: the more frequent language
        if len(ranked) == 1:
            return ranked[0][0], 1.0, len(data)
        (lang, best), (_, second) = ranked[:2]
        return lang, 1 - best / second, len(data)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                      min_margin: float = 0.01, min_bytes: int = 200) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to each document.

    ``lang_pred`` is ``und`` for a text that is null or has no letter, or if
    there are no dictionaries; such a document is rejected. ``lang_score``, from
    0 to 1, is the share of bytes that the best language saves over the second
    best; below ``min_margin`` the document is rejected, unless its letters take
    fewer than ``min_bytes`` bytes, which is too short to tell. A tie goes to the
    language with more labelled texts. Rows are neither dropped nor merged;
    columns of these names are replaced.
    """
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame([classifier.classify(t) for t in texts], columns=["lang", "score", "size"])

    guess = F.pandas_udf(predict, "lang string, score double, size long")
    found = docs.withColumn("_guess", guess(F.col(text_col)))
    return found.withColumns({
        "lang_pred": F.col("_guess.lang"), "lang_score": F.col("_guess.score"),
        "lang_rejected": (F.col("_guess.lang") == UNKNOWN) | (
            (F.col("_guess.score") < min_margin) & (F.col("_guess.size") >= min_bytes)),
    }).drop("_guess")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", held_out)
    found = identify_language(docs.drop("lang"), train_dictionaries(docs.where(~F.col("held_out"))))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")
