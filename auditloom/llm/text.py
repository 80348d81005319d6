"""Column expressions for words and text spans.

A word is a run of characters other than ASCII whitespace. A span is a zero-based, half-open
interval stored as a struct of ``start`` and ``end``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from auditloom.llm.frames import let

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def extract_words(text: Column) -> Column:
    """Split text into words, returning an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null text."""
    return size(extract_words(text)).cast("long")


def span(start: Column, end: Column) -> Column:
    """Build a span struct from start and end offsets."""
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps around sorted, disjoint spans within ``[0, length)``. Gaps may be empty."""
    starts = concat(array(lit(0).cast("long")), spans["end"])
    return zip_with(starts, concat(spans["start"], array(length.cast("long"))), span)


def select_words(text: Column, spans: Column) -> Column:
    """Concatenate the words covered by the spans, preserving each word's trailing whitespace."""

    def join_selected(words: Column) -> Column:
        def slice_words(word_span: Column) -> Column:
            start = word_span["start"] + 1
            count = word_span["end"] - word_span["start"]
            return F.slice(words, start.cast("int"), count.cast("int"))

        return array_join(flatten(transform(spans, slice_words)), "")

    return let(
        regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        join_selected,
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` intervals into sorted ``spans`` per ``row``.

    Spans are deduplicated before partitioning by ``row``, so the text length bounds their number.
    """
    window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.select("row", "start", "end")
        .groupBy("row", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens_run", col("start") > prev_max_end)
        .withColumn("run", count_if("opens_run").over(cumulative_window))
        .groupBy("row", "run")
        .agg(span(F.min("start"), F.max("end")).alias("span"))
        .groupBy("row")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
