"""Text quality rules, with results stored in a ledger of metrics and failure bitmasks.

Scanning the texts is expensive, so it is done once: :func:`build_ledger` computes each text's
metrics and sets one bit per failed rule. A policy is just a pair of bitmasks, so changing it,
comparing two versions or ablating a rule only reads the stored bits, never the texts.

This module uses only built-in column expressions, and building the ledger requires no shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from auditloom.llm.frames import let, unique_column_name
from auditloom.llm.text import WORD_PATTERN, extract_words

# Each rule's failure condition, as a SQL predicate over the metrics. A rule's position is its bit
# index, so append new rules at the end to keep stored ledgers valid.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "unpunctuated": "100 * n_sentence_lines < 10 * n_lines",
}
_SYMBOL = r"[#*$%&|<>]"
_BULLET_START = r"^\s*[-*•‣◦▪]\s"
_ELLIPSES = ("...", "…")
_SENTENCE_ENDS = (".", "!", "?", '"', "”", "»", "。", "！", "？")


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    bits = {name: 1 << index for index, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects texts that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a text with the given failure bits passes this policy."""
        minor_failures = bit_count(
            failure_bits.bitwiseAND(rules_to_bitmask(self.minor))
        )
        passes_fatal_rules = failure_bits.bitwiseAND(rules_to_bitmask(self.fatal)) == 0
        return passes_fatal_rules & (minor_failures <= self.tolerated)


BASE_POLICY = Policy(1, fatal=("too_short", "repetitive"))
PROSE_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "shouting", "few_letters"),
    minor=(
        "repeated_lines",
        "odd_word_length",
        "bullet_list",
        "trailing_off",
        "unpunctuated",
    ),
    tolerated=1,
)
STRICT_POLICY = Policy(3, fatal=(*PROSE_POLICY.fatal, *PROSE_POLICY.minor))
POLICIES = (BASE_POLICY, PROSE_POLICY, STRICT_POLICY)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Add quality metrics and ``failure_bits``, computed over each row's full ``text``.

    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    Lines are split on line feeds and counted only if they contain a word. ``n_dup_lines`` counts
    the lines that duplicate an earlier one.

    Rows are evaluated independently, so duplicates are preserved and other columns may be null.
    Null text is treated as empty: all metrics are 0 and only ``too_short`` fails. A metric exactly
    at its threshold passes. The cost is O(n log n) for a text of n words. Existing columns with an
    output column's name are overwritten, and empty input returns an empty ledger.
    """
    # The generator stops Spark from recomputing the metrics in downstream filters and projections.
    metrics_column = unique_column_name(docs, "measured")
    text = coalesce("text", lit(""))
    ledger = docs.withColumn(
        metrics_column, explode(array(_compute_text_metrics(text)))
    )
    metric_names = ledger.schema[metrics_column].dataType.names
    ledger = ledger.withColumns(
        {name: col(metrics_column)[name] for name in metric_names}
    ).drop(metrics_column)
    bits = (
        when(expr(predicate), rules_to_bitmask([rule])).otherwise(0)
        for rule, predicate in RULES.items()
    )
    return ledger.withColumn("failure_bits", sum(bits).cast("long"))


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Evaluate a policy on each ledger row, adding a ``kept`` flag and the ``policy_version``."""
    is_kept = policy.keeps(col("failure_bits"))
    return ledger.withColumns({"kept": is_kept, "policy_version": lit(policy.version)})


def filter_documents(docs: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the rows that pass a policy, unchanged. See :func:`build_ledger` for edge cases."""
    ledger = build_ledger(docs.select("text", struct("*").alias("document")))
    return apply_policy(ledger, policy).filter("kept").select("document.*")


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Count each rule's failures and the documents and words recovered by disabling it, per policy.

    The ledger is first aggregated to one row per bitmask. An empty ledger returns no rows.
    """
    bits = col("failure_bits")
    ablations = (
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (bits.bitwiseAND(rules_to_bitmask([rule])) != 0).alias("fails"),
            policy.keeps(bits).alias("kept"),
            policy.keeps(bits.bitwiseAND(~rules_to_bitmask([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    )
    is_recovered = col("kept_without") & ~col("kept")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        ledger.groupBy("failure_bits")
        .agg(count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("docs", "words", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", col("kept")).alias("kept_docs"),
            sum_if("docs", col("fails")).alias("failing_docs"),
            sum_if("docs", is_recovered).alias("regained_docs"),
            sum_if("words", is_recovered).alias("regained_words"),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        def count_lines_ending_with(suffixes: Sequence[str]) -> Column:
            def has_suffix(line: Column) -> Column:
                return reduce(or_, (line.endswith(suffix) for suffix in suffixes))

            trimmed = transform(lines, lambda line: rtrim(line, lit(" \t\r")))
            return size(F.filter(trimmed, has_suffix))

        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_START))
            ),
            "n_ellipsis_lines": count_lines_ending_with(_ELLIPSES),
            "n_sentence_lines": count_lines_ending_with(_SENTENCE_ENDS),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent.

    Integers sort much faster than strings, so only trigrams that share a hash are sorted by text.
    """

    def pack_hash_and_position(start: Column) -> Column:
        return (
            shiftleft(xxhash64(words[start], words[start + 1], words[start + 2]), 32)
            + start
        )

    def to_trigram_struct(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("spelling"), start.alias("at"))

    hashes = transform(sequence(lit(0), size(words) - 3), pack_hash_and_position)
    candidates = _filter_duplicate_items(hashes, lambda x: shiftright(x, 32))
    starts = _filter_duplicate_items(
        transform(candidates, to_trigram_struct), lambda x: x["spelling"]
    )["at"]
    covered_positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array items with a duplicate key. Sorting the items must order them by that key."""

    def find_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate)

    return let(sort_array(items), find_duplicates)
