"""From labelled archives to a labelled, one-line text corpus.

The manifest lists ``(path, label)`` entries; an archive listed twice
contributes its messages twice, and messages of unlisted archives are
dropped.  The manifest is small configuration, so it is broadcast after its
size is checked; the message table is never shuffled on the way to text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions.text import visible_text
from textsieve.operators.mime import extract_bodies, header_value, top_level_headers

# The manifest is broadcast only up to this many entries.
MAX_BROADCAST_MANIFEST = 100_000


def _small(manifest: DataFrame) -> bool:
    return manifest.count() <= MAX_BROADCAST_MANIFEST


def _manifest_side(manifest: DataFrame) -> DataFrame:
    return F.broadcast(manifest) if _small(manifest) else manifest


def label_archives(manifest: DataFrame, messages: DataFrame,
                   path_col: str = "path", archive_col: str = "archive_path",
                   broadcast: bool | None = None) -> DataFrame:
    """Each message joined to every manifest entry naming its archive
    (byte-exact path); adds the entry's ``label`` and ``list_position``.

    The manifest is broadcast when ``broadcast`` is true, or (when None)
    after its size is checked."""
    entries = manifest.select(F.col(path_col).alias(archive_col), "label", "list_position")
    if broadcast is None:
        side = _manifest_side(entries)
    else:
        side = F.broadcast(entries) if broadcast else entries
    return messages.join(side, archive_col)


def archive_message_counts(manifest: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per manifest entry with its archive's message and byte counts
    (0 for an archive without messages).

    Messages are counted per archive first (partial aggregation absorbs a hot
    archive), then joined to the manifest.
    """
    per_archive = messages.groupBy("archive_path").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.length("raw")).cast("bigint").alias("n_bytes"))
    return (manifest.join(per_archive, manifest["path"] == per_archive["archive_path"], "left")
            .select("list_position", "path", "label",
                    F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
                    F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes")))


def message_id(raw: str = "raw") -> F.Column:
    """Lower-case hex SHA-256 of a message's whole stored bytes."""
    return F.sha2(F.col(raw), 256)


def without_envelope(raw: str = "raw") -> F.Column:
    """A stored message's bytes after its first line, the envelope line."""
    line = F.octet_length(F.substring_index(F.col(raw).cast("string"), "\n", 1))
    return F.substring(F.col(raw), line + 2, F.octet_length(raw))


def compare_archives(archives: DataFrame, scanned: DataFrame, stored: DataFrame) -> DataFrame:
    """How the messages scanned from archive files agree with those of a table.

    ``scanned`` and ``stored`` have ``archive_path`` and ``message``. Equal
    messages of an archive are matched one to one, whatever their order. One
    row for each path in ``stored`` or ``archives``: ``(archive_path, n_scanned,
    n_stored, n_matched, n_only_scanned, n_only_stored)``. Only digests are shuffled.
    """
    def counted(messages: DataFrame, side: str) -> DataFrame:
        return messages.select("archive_path", F.sha2("message", 256).alias("id"), *[
            F.lit(int(side == s)).alias(s) for s in ("n_scanned", "n_stored")])

    per_message = (counted(scanned, "n_scanned").unionByName(counted(stored, "n_stored"))
                   .groupBy("archive_path", "id").agg(F.sum("n_scanned").alias("n_scanned"), F.sum("n_stored").alias("n_stored"))
                   .withColumn("n_matched", F.least("n_scanned", "n_stored")).drop("id"))
    nothing = archives.select("archive_path", *[F.lit(0).cast("long").alias(c) for c in ("n_scanned", "n_stored", "n_matched")])
    sums = per_message.unionByName(nothing).groupBy("archive_path").agg(
        *[F.sum(c).alias(c) for c in ("n_scanned", "n_stored", "n_matched")])
    return sums.select("*", (F.col("n_scanned") - F.col("n_matched")).alias("n_only_scanned"),
                       (F.col("n_stored") - F.col("n_matched")).alias("n_only_stored"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Messages stored more than once: ``(message_id, n_rows, n_archives)``."""
    keyed = messages.select(message_id().alias("message_id"), "archive_path")
    return (keyed.groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("archive_path").alias("n_archives"))
            .filter(F.col("n_rows") >= 2))


def mime_structure_profile(messages: DataFrame) -> DataFrame:
    """Counts and bytes per top-level ``(content_type, transfer_encoding)``.

    Header scanning is native regex over the stored bytes; nulls group as
    values.
    """
    headers = top_level_headers(F.col("raw"))
    ctype = F.lower(F.regexp_replace(F.substring_index(header_value(headers, "content-type"), ";", 1),
                                     r"\A\s+|\s+\z", ""))
    cte = F.lower(header_value(headers, "content-transfer-encoding"))
    return (messages.select(ctype.alias("content_type"), cte.alias("transfer_encoding"),
                            F.length("raw").alias("n"))
            .groupBy("content_type", "transfer_encoding")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.sum("n").cast("bigint").alias("n_bytes")))


def corpus_text(bodies: DataFrame, body_col: str = "body", out_col: str = "text") -> DataFrame:
    """Add the one-line visible text of each body, as the corpus holds it.  Plain bodies
    are read as HTML too; the text is never null."""
    return bodies.withColumn(out_col, F.coalesce(visible_text(F.col(body_col)), F.lit("")))


def build_corpus(manifest: DataFrame, messages: DataFrame,
                 extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(list_position, archive_path, byte_offset, label, text, extra...)``:
    one row per manifest entry and message of its archive, even when the
    text is empty.

    Bodies are decoded once per stored message and joined to the (broadcast)
    manifest afterwards, so an archive listed twice is not decoded twice.
    """
    keys = ("archive_path", "byte_offset") + tuple(extra_cols)
    small = _small(manifest)  # one size check serves both joins
    paths = manifest.select(F.col("path").alias("archive_path")).distinct()
    listed = messages.join(F.broadcast(paths) if small else paths, "archive_path", "left_semi")
    bodies = corpus_text(extract_bodies(listed.select(*keys, "raw"), key_cols=keys))
    return (label_archives(manifest, bodies.select(*keys, "text"), broadcast=small)
            .select("list_position", "archive_path", "byte_offset", "label", "text", *extra_cols))


def build_corpus_from_files(spark, manifest: DataFrame, root: str) -> DataFrame:
    """``(list_position, archive_path, label, text)`` from mbox files below
    ``root``: every message of every listed archive (twice for an archive
    listed twice), even when its text is empty.  A listed archive without a
    file fails the job; an empty file contributes nothing.
    """
    from textsieve.sources.mbox import scan_archives

    messages = scan_archives(spark, manifest, root).withColumn("message_id", message_id("message"))
    bodies = corpus_text(extract_bodies(messages, raw_col="message",
                                        key_cols=("archive_path", "message_id"), envelope=False))
    return (label_archives(manifest, bodies.select("archive_path", "text"))
            .select("list_position", "archive_path", "label", "text"))
