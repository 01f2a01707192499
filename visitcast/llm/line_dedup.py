"""Line-level deduplication across documents, using only built-in DataFrame functions.

Lines are compared by hash only. The hashes are range-partitioned, sorted by document and position, and
passed through a window that finds each line's first occurrence. The result is one compressed keep
bitmap per document, which can be stored and applied to the texts later.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitcast.llm.columns import document_key, document_text
from visitcast.session import get_parallelism
from visitcast.sources.storage import materialize

MAX_HOT_LINES = 50_000
LINES_PER_SAMPLED_LINE = 100

_LINE_KEY = ("hash_high", "hash_low")

# All lines between stored bitmap words are kept, so those ranges are copied as whole slices.
_KEPT_LINES = """
    concat(
        flatten(transform(keep_bitmap, (word, i) -> concat(
            slice(lines, 64 * coalesce(get(keep_bitmap, i - 1).index + 1, 0) + 1,
                  64 * (word.index - coalesce(get(keep_bitmap, i - 1).index + 1, 0))),
            filter(slice(lines, 64 * word.index + 1, 64), (line, bit) -> getbit(word.bits, bit) = 1)))),
        slice(lines, 64 * (element_at(keep_bitmap, -1).index + 1) + 1, size(lines)))
"""


def keep_bitmaps(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = True
) -> DataFrame:
    """Return ``(key, keep_bitmap)`` for each document with at least one line to drop.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z; blank lines are always kept. A
    line found in at least ``min_documents`` documents is dropped everywhere. With ``keep_first``, its first
    occurrence in the document with the smallest id is kept (null ids sort first).

    The bitmap is a sorted list of ``(index, bits)``: line ``64 * index + b`` is kept if bit ``b`` is set. All-ones
    words are omitted. Rows with the same id and text count as one document. Empty input returns no rows.
    """
    occurrences = _with_line_totals(materialize(_line_hashes(documents)))
    keep_occurrence = (F.struct("key", "position") == F.col("first_place")) & F.lit(
        keep_first
    )
    dropped_lines = occurrences.filter(
        (F.col("n_documents") >= min_documents) & ~keep_occurrence
    )
    return (
        dropped_lines.groupBy("key", F.shiftright("position", 6).alias("index"))
        .agg(F.expr("~bit_or(shiftleft(1L, position & 63)) AS bits"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "bits"))).alias("keep_bitmap")
        )
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input row as a ``document`` struct with ``n_lines``, ``n_dropped`` and the filtered ``kept_text``.

    A null or empty text counts as one blank line and yields an empty ``kept_text``. Runtime is linear in the
    text length. All input columns stay nested in ``document``, so their names cannot collide.
    """
    keyed_documents = documents.select(document_key(), F.struct("*").alias("document"))
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    joined = keyed_documents.join(bitmaps, "key", "left").withColumn(
        "lines", F.split(text, "\n")
    )
    return joined.select(
        "document",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.expr(
            "coalesce(aggregate(keep_bitmap, 0L, (n, word) -> n + bit_count(~word.bits)), 0) AS n_dropped"
        ),
        F.when(F.col("keep_bitmap").isNull(), text)
        .otherwise(F.array_join(F.expr(_KEPT_LINES), "\n"))
        .alias("kept_text"),
    )


def _line_hashes(documents: DataFrame) -> DataFrame:
    keyed_texts = documents.select(document_key(), document_text())
    lines = keyed_texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn(
        "line", F.btrim("line", F.lit(string.whitespace))
    ).filter("line <> ''")
    normalized = trimmed.withColumn("line", _ascii_lower(F.col("line")))
    hash_cols = (
        F.xxhash64(F.lit(seed), "line").alias(name)
        for seed, name in enumerate(_LINE_KEY)
    )
    return normalized.select(*hash_cols, "key", "position")


def _ascii_lower(text: Column) -> Column:
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _with_line_totals(occurrences: DataFrame) -> DataFrame:
    """Add each line's document count (``n_documents``) and first occurrence (``first_place``).

    Hot lines are salted by document key to spread them across partitions. No task sees all occurrences of
    a hot line, so its totals come from :func:`_hot_line_totals`.
    """
    n_partitions = get_parallelism(occurrences.sparkSession)
    with_hot_totals = occurrences.join(
        F.broadcast(_hot_line_totals(occurrences)), list(_LINE_KEY), "left"
    )
    salt = F.when(F.col("hot_documents").isNull(), 0).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(n_partitions))
    )
    partitioned = with_hot_totals.withColumn("part", salt).repartitionByRange(
        n_partitions, *_LINE_KEY, "part"
    )

    ordered_window = Window.partitionBy(*_LINE_KEY, "part").orderBy("key", "position")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = partitioned.withColumn(
        "first_in_document", ~F.lag("key").over(ordered_window).eqNullSafe(F.col("key"))
    )
    return flagged.select(
        "key",
        "position",
        F.coalesce(
            "hot_documents", F.count_if("first_in_document").over(full_window)
        ).alias("n_documents"),
        F.coalesce(
            "hot_first_place", F.first(F.struct("key", "position")).over(full_window)
        ).alias("first_place"),
    )


def _hot_line_totals(occurrences: DataFrame) -> DataFrame:
    """Compute exact totals for up to ``MAX_HOT_LINES`` of the most frequent lines; sampling only selects them."""
    sampled = occurrences.filter(
        F.xxhash64("key", "position") % LINES_PER_SAMPLED_LINE == 0
    )
    hot_lines = (
        sampled.groupBy(*_LINE_KEY)
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), *_LINE_KEY)
    )
    return (
        occurrences.join(
            F.broadcast(hot_lines.limit(MAX_HOT_LINES)), list(_LINE_KEY), "semi"
        )
        .groupBy(*_LINE_KEY, "key")
        .agg(F.min("position").alias("position"))
        .groupBy(*_LINE_KEY)
        .agg(
            F.count("*").alias("hot_documents"),
            F.min(F.struct("key", "position")).alias("hot_first_place"),
        )
    )
