"""Exact substring deduplication using suffix arrays and longest previous factors.

A single suffix array would take eight times the corpus size and require a global sort. Only
suffixes with a common prefix of ``min_bytes`` bytes matter, so suffixes are partitioned into
buckets by a hash that such suffixes always share, and each bucket is sorted independently:

1. Adjacent suffixes usually share a bucket and are shuffled as one segment. Only the segment keys
   are shuffled at first, and segments that are alone in their bucket are dropped.
2. The remaining segments are joined to their bytes. Each task builds the suffix, common-prefix and
   longest-previous-factor arrays for its buckets. The actual bytes are compared, so hashing affects
   performance but never the result.
3. In buckets too large for one task, identical segments are deduplicated, keeping the first. The
   rest are repartitioned by a hash of more bytes, up to all ``min_bytes``, at which point no
   oversized bucket remains.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from auditloom.llm import arrays, suffix_array
from auditloom.llm.frames import (
    KeyedRows,
    Workspace,
    hint_hash_join,
    let,
    union,
    unique_column_name,
)
from auditloom.llm.text import SPANS_TYPE, complement_spans, merge_spans, span
from auditloom.operators.joins import skew_join, spread

MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 50
# Sorting a bucket takes about 3 * ``min_bytes`` bytes of memory per suffix.
MAX_BUCKET_SUFFIXES = 1 << 17


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    keep_first: bool = True,
    max_bucket_suffixes: int = MAX_BUCKET_SUFFIXES,
    min_words: int | None = None,
) -> DataFrame:
    """Add the maximal ``spans`` of repeated UTF-8 bytes in each ``text``, and its ``kept_bytes``.

    A byte is repeated if it is part of a substring of ``min_bytes`` bytes that also starts earlier,
    either in a document with a lower ``doc_id`` or in the same document, including overlaps. If
    ``keep_first`` is false, the first occurrence is marked too. Matches never cross documents.

    If ``min_words`` is set, passages of at least that many words are also marked regardless of byte
    length, but are not removed from ``kept_bytes``. ``repeated_words`` holds the spans of all their
    occurrences and ``copied_words`` those of all but the first, both as word offsets. Words are
    compared as in :func:`remove_repeats`.

    Null text is treated as empty and has no spans. Every row is a separate document, so a duplicate
    row counts as a later copy, and null ids sort last. Texts of any length are processed in
    fixed-size chunks. Output columns replace existing columns of the same name, and empty input
    produces empty output.
    """
    rows = KeyedRows(docs)
    repeats = _find_repeated_byte_spans(
        rows, min_bytes, keep_first, max_bucket_suffixes
    )
    if min_words is not None:
        passages = _find_repeated_passages(rows, min_words, max_bucket_suffixes)
        repeats = rows.keep(repeats.join(passages, "row", "full"))
    span_columns = {
        name: coalesce(name, array().cast(SPANS_TYPE))
        for name in repeats.drop("row").columns
    }
    marked = rows.attach(repeats).withColumns(span_columns)
    content = coalesce("text", lit("")).cast("binary")
    return marked.withColumn(
        "kept_bytes", let(content, partial(_remove_spans, spans=col("spans")))
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    keep_first: bool = True,
    min_words: int | None = None,
) -> DataFrame:
    """Return the input rows with the repeats found by :func:`mark_repeats` removed from ``text``.

    A character that is only partly repeated is preserved, and null text stays null.

    If ``min_words`` is set, repeats of at least that many words are also removed regardless of byte
    length. Words are compared by a 32-bit hash of their lowercase form, ignoring the whitespace
    between them. Both kinds of repeat are detected on the original input.
    """
    rows = KeyedRows(docs)
    spans_column = unique_column_name(docs, "spans")
    repeats = _find_repeated_byte_spans(
        rows, min_bytes, keep_first, MAX_BUCKET_SUFFIXES
    )
    if min_words is not None:
        passages = _find_repeated_word_spans(rows, min_words, keep_first)
        repeats = rows.keep(
            merge_spans(passages.unionByName(repeats.select("row", inline("spans"))))
        )

    def strip_repeats(content: Column) -> Column:
        def align_to_utf8(byte_span: Column) -> Column:
            start = _utf8_boundary(content, byte_span["start"], 1)
            return span(
                start, greatest(start, _utf8_boundary(content, byte_span["end"], -1))
            )

        return _remove_spans(content, transform(spans_column, align_to_utf8)).cast(
            "string"
        )

    text = col("text")
    cleaned = when(col(spans_column).isNull(), text).otherwise(
        let(text.cast("binary"), strip_repeats)
    )
    marked = rows.attach(repeats.withColumnRenamed("spans", spans_column))
    return marked.withColumn("text", cleaned).drop(spans_column)


def find_previous_factors(
    texts: DataFrame, min_bytes: int, max_bucket_suffixes: int, workspace: Workspace
) -> DataFrame:
    """Return repeated ranges of each ``row``'s binary ``text``, each with an earlier occurrence.

    Every substring of ``min_bytes`` bytes that also occurs earlier is contained in one of them.
    """
    texts = texts.withColumn("base", lit(0).cast("long"))
    sortable = []
    duplicate_factors = []
    for anchor_bytes in _anchor_lengths(min_bytes):
        segments = _find_shared_segments(texts, min_bytes, anchor_bytes, workspace)
        is_oversized = col("bucket_suffixes") > max_bucket_suffixes
        sortable.append(segments.filter(~is_oversized))
        if segments.filter(is_oversized).isEmpty():
            break
        texts, duplicates = _split_duplicate_segments(
            segments.filter(is_oversized), workspace
        )
        duplicate_factors.append(duplicates)
    else:
        sortable.append(texts)

    buckets = union(
        segments.select("key", "row", "base", "text") for segments in sortable
    )
    find_factors = partial(suffix_array.find_factors, depth=min_bytes)
    sorted_buckets = spread(buckets, "key").sortWithinPartitions("key")
    return union(
        [
            sorted_buckets.mapInArrow(find_factors, suffix_array.FACTOR_SCHEMA),
            *duplicate_factors,
        ]
    )


def _find_repeated_byte_spans(
    rows: KeyedRows, min_bytes: int, keep_first: bool, max_bucket_suffixes: int
) -> DataFrame:
    if min_bytes < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    texts = rows.texts().withColumn("text", col("text").cast("binary"))
    with rows.workspace() as workspace:
        return rows.keep(
            _factors_to_spans(
                find_previous_factors(texts, min_bytes, max_bucket_suffixes, workspace),
                keep_first,
            )
        )


def _find_repeated_word_spans(
    rows: KeyedRows, min_words: int, keep_first: bool
) -> DataFrame:
    """Return the byte ranges of repeats of at least ``min_words`` words."""
    with rows.workspace() as workspace:
        factors = _find_word_factors(rows, min_words, MAX_BUCKET_SUFFIXES, workspace)
        repeats = rows.keep(_factors_to_spans(factors, keep_first))
    locate_words = partial(suffix_array.locate_words, min_words=min_words)
    return (
        rows.texts()
        .join(hint_hash_join(repeats), "row")
        .mapInArrow(locate_words, suffix_array.RANGE_SCHEMA)
    )


def _find_repeated_passages(
    rows: KeyedRows, min_words: int, max_bucket_suffixes: int
) -> DataFrame:
    """Return ``repeated_words`` and ``copied_words`` for rows with a ``min_words``-word repeat."""
    word_spans = transform(
        "spans", lambda s: span(ceil(s["start"] / 4), floor(s["end"] / 4))
    )
    passages = F.filter(word_spans, lambda s: s["end"] - s["start"] >= min_words)
    with rows.workspace() as workspace:
        factors = workspace.table(
            _find_word_factors(rows, min_words, max_bucket_suffixes, workspace)
        )
        repeated = _factors_to_spans(factors, keep_first=False).select(
            "row", passages.alias("repeated_words")
        )
        copied = _factors_to_spans(factors, keep_first=True).select(
            "row", passages.alias("copied_words")
        )
        return rows.keep(repeated.join(copied, "row", "left"))


def _find_word_factors(
    rows: KeyedRows, min_words: int, max_bucket_suffixes: int, workspace: Workspace
) -> DataFrame:
    """Run :func:`find_previous_factors` for ``min_words`` words, encoded as four bytes per word."""
    if min_words < 1:
        raise ValueError("A repeat must be at least one word long.")
    codes = rows.texts().mapInArrow(arrays.with_word_codes, "row long, words binary")
    codes = workspace.table(codes.withColumnRenamed("words", "text"))
    return find_previous_factors(codes, 4 * min_words, max_bucket_suffixes, workspace)


def _factors_to_spans(factors: DataFrame, keep_first: bool) -> DataFrame:
    """Merge factors into maximal ``spans`` per row, including sources unless ``keep_first``."""
    sides = [("row", "start")] + (
        [] if keep_first else [("source_row", "source_start")]
    )
    locations = (
        struct(col(row).alias("row"), col(start).alias("start")) for row, start in sides
    )
    spans = factors.select("length", inline(array(*locations)))
    return merge_spans(spans.withColumn("end", col("start") + col("length")))


def _anchor_lengths(min_bytes: int) -> Iterator[int]:
    """Yield the number of bytes to hash in each round of suffix partitioning."""
    slack = min_bytes * 2 // 3
    while slack:
        yield min_bytes - slack
        slack //= 8
    yield min_bytes


def _find_shared_segments(
    texts: DataFrame, depth: int, anchor_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return the segments in buckets with multiple anchors, with their ``text`` and ``base``."""
    texts = texts.select("row", "base", "text")
    cut_segments = partial(
        suffix_array.cut_segments, depth=depth, anchor_bytes=anchor_bytes
    )
    segments = workspace.table(
        texts.mapInArrow(cut_segments, suffix_array.SEGMENT_SCHEMA)
    )
    shared_buckets = (
        segments.groupBy("key")
        .agg(
            F.sum("suffixes").alias("bucket_suffixes"),
            F.sum("anchors").alias("anchors"),
        )
        .filter(col("anchors") > 1)
        .drop("anchors")
    )
    segments_by_text = (
        skew_join(segments, shared_buckets, ["key"])
        .groupBy("row", "base")
        .agg(
            collect_list(struct("key", "bucket_suffixes", "first", "suffixes")).alias(
                "parts"
            )
        )
    )

    def extract_segment(content: Column, part: Column) -> Column:
        return struct(
            part["key"].alias("key"),
            part["bucket_suffixes"].alias("bucket_suffixes"),
            (col("base") + part["first"]).alias("base"),
            substring(content, part["first"] + 1, part["suffixes"] + depth - 1).alias(
                "text"
            ),
        )

    extracted = let(
        col("text"),
        lambda text: transform("parts", lambda part: extract_segment(text, part)),
    )
    with_bytes = texts.join(hint_hash_join(segments_by_text), ["row", "base"]).select(
        "row", inline(extracted)
    )
    return workspace.table(with_bytes, superseding=segments)


def _split_duplicate_segments(
    segments: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each segment, and its duplicates as factors pointing to it."""
    location = struct("row", "base")
    originals = workspace.table(
        segments.groupBy("key", "text").agg(F.min(location).alias("source"))
    )
    duplicates = skew_join(segments, originals, ["key", "text"]).filter(
        location != col("source")
    )
    return originals.select("key", "text", "source.*"), duplicates.select(
        "row",
        col("base").alias("start"),
        F.length("text").cast("long").alias("length"),
        col("source.row").alias("source_row"),
        col("source.base").alias("source_start"),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove ``spans`` from binary ``content``.

    Slices are cast to strings because only strings can be concatenated in one pass. The cast
    preserves the bytes.
    """

    def extract_gap(gap: Column) -> Column:
        start = (gap["start"] + 1).cast("int")
        length = (gap["end"] - gap["start"]).cast("int")
        return substring(content, start, length).cast("string")

    slices = transform(complement_spans(spans, F.length(content)), extract_gap)
    return array_join(slices, "").cast("binary")


def _utf8_boundary(content: Column, position: Column, direction: int) -> Column:
    """Return the nearest offset in ``direction`` that is not on a UTF-8 continuation byte."""

    def is_boundary(offset: Column) -> Column:
        return ~substring(content, (offset + 1).cast("int"), 1).between(
            b"\x80", b"\xbf"
        )

    return get(F.filter(sequence(position, position + 3 * direction), is_boundary), 0)
