"""Tests for suffix arrays, longest previous factors and exact substring deduplication."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from auditloom.llm import jobs
from auditloom.llm.exact_repeats import mark_repeats, remove_repeats
from auditloom.llm.suffix_array import longest_previous_factors, sort_suffixes
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    random_words,
    collect_records,
    with_extra_columns,
    split_words,
)


def brute_force_byte_spans(texts, length, keep_first):
    """Yield the removed byte spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [hash(c[pos : pos + length]) for pos in range(len(c) - length + 1)]
        for c in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for content, doc_windows in zip(contents, windows):
        removed_mask = bytearray(len(content))
        for pos, window in enumerate(doc_windows):
            if counts[window] > 1:
                if window in seen or not keep_first:
                    removed_mask[pos : pos + length] = b"\1" * length
                seen.add(window)
        kept_bytes = b"".join(
            content[slice(*run.span())] for run in re.finditer(b"\0+", removed_mask)
        )
        yield [run.span() for run in re.finditer(b"\1+", removed_mask)], kept_bytes


def brute_force_word_spans(texts, length, keep_first):
    """Yield the word spans covered by repeated n-grams for each text."""
    contents = [tuple(word.lower() for word in split_words(text)) for text in texts]
    windows = [
        [c[pos : pos + length] for pos in range(len(c) - length + 1)] for c in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for content, doc_windows in zip(contents, windows):
        repeated_mask = bytearray(len(content))
        for pos, window in enumerate(doc_windows):
            if window in seen or (counts[window] > 1 and not keep_first):
                repeated_mask[pos : pos + length] = b"\1" * length
            seen.add(window)
        yield [run.span() for run in re.finditer(b"\1+", repeated_mask)]


def collect_marked_spans(spark, texts, *args):
    marked = collect_records(
        mark_repeats(documents(spark, enumerate(texts)), *args), "doc_id"
    )
    return [
        ([tuple(s.values()) for s in row["spans"]], row["kept_bytes"]) for row in marked
    ]


@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    content = text.encode() + bytes(range(len(text)))
    arrays = sort_suffixes(
        np.frombuffer(content, np.uint8), np.arange(len(text)), len(text)
    )
    assert list(arrays[0]) == sorted(range(len(text)), key=lambda pos: content[pos:])
    for pos, length, source in zip(arrays[0], *longest_previous_factors(*arrays)):
        match_lengths = [
            len(os.path.commonprefix([text[pos:], text[prev_pos:]]))
            for prev_pos in range(pos)
        ]
        assert length == max(match_lengths, default=0)
        assert match_lengths[source] == length if length else source == -1


@pytest.mark.parametrize(
    "keep_first, bucket_limit", [(True, 10**6), (False, 30), (True, 2)]
)
def test_byte_spans_match_brute_force(spark, keep_first, bucket_limit):
    rng = random.Random(bucket_limit)

    def make_noise(length_limit):
        return "".join(rng.choices("abcé😀\0", k=rng.randrange(length_limit)))

    shared = [make_noise(70) for _ in range(6)] + [
        "ab" * 40,
        "z" * 90,
        "0123456789" * 9,
    ]
    parts = (
        make_noise(25) + rng.choice(shared)[rng.randrange(9) :] for _ in range(240)
    )
    texts = [left + right for left, right in zip(parts, parts)]
    texts += [None, "", texts[3], "q" * 24, "r" * 25, "uvw" * 4, "uvw" * 4]
    expected = list(brute_force_byte_spans(texts, 24, keep_first))
    assert collect_marked_spans(spark, texts, 24, keep_first, bucket_limit) == expected


@pytest.mark.parametrize("bucket_limit", [10**6, 30])
def test_word_spans_match_brute_force(spark, bucket_limit):
    rng = random.Random(bucket_limit)
    shared = [random_words(-seed, 5 + seed) for seed in range(1, 9)] + [
        ["so"] * 14,
        ["to", "fro"] * 9,
    ]

    def make_text(seed):
        words = (
            random_words(seed, rng.randrange(3))
            + rng.choice(shared)[rng.randrange(4) :]
        )
        mixed_case_words = (rng.choice([word, word.capitalize()]) for word in words)
        return "".join(
            word + rng.choice([" ", "\n", " \t"]) for word in mixed_case_words
        )

    texts = [make_text(seed) + make_text(seed + 100) for seed in range(100, 160)] + [
        None,
        "",
        " ",
    ]
    docs = documents(spark, enumerate(texts))
    actual = collect_records(
        mark_repeats(docs, max_bucket_suffixes=bucket_limit, min_words=8), "doc_id"
    )
    for column, keep_first in [("repeated_words", False), ("copied_words", True)]:
        expected = list(brute_force_word_spans(texts, 8, keep_first))
        assert [[tuple(s.values()) for s in row[column]] for row in actual] == expected


def test_min_length_is_exact_even_for_long_texts(spark):
    digits = "".join(map(str, range(1000, 1300)))
    long_text = " ".join(random_words(1, 60_000))
    texts = [
        digits,
        f"<{digits[:399]}>{digits[500:900]}",
        long_text,
        f"<{long_text[9:-9]}>",
    ]
    spans = [spans for spans, _ in collect_marked_spans(spark, texts)]
    assert spans == [[], [(401, 801)], [], [(1, len(texts[3].encode()) - 1)]]


def test_removal_preserves_multibyte_characters_rows_and_columns(spark):
    # In UTF-8, the trailing accented letters share their first byte and the leading ones their last.
    rows = [
        (1, "é0123456789é"),
        (2, "ĩ0123456789è"),
        (3, "twice over"),
        (3, "twice over"),
    ]
    rows += [(4, None), (None, "> twice over")]
    docs = with_extra_columns(documents(spark, rows), "spans", "_spans", "base")
    cleaned = remove_repeats(docs, min_bytes=8)
    actual = collect_records(cleaned)
    assert cleaned.columns == docs.columns and extra_columns_preserved(actual)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        [rows[0], (2, "ĩè"), (3, "twice over"), (3, ""), (4, None), (None, "> ")]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_marked_spans(spark, []) == []


def test_job_removes_all_occurrences(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.001")
    texts = [
        row["text"]
        for row in collect_records(jobs.read_table(spark, data_dir), "doc_id")
    ]
    expected = [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force_byte_spans(texts, 400, keep_first=False)
        )
        for size in [len(text.encode())]
    ]
    for keep_first in (False, True):
        for i, spans in enumerate(brute_force_word_spans(texts, 50, keep_first)):
            expected[i] += (sum(end - start for start, end in spans),)
    actual = collect_records(jobs.repeated_bytes(spark, data_dir), "doc_id")
    assert [tuple(row.values())[1:] for row in actual] == expected


def test_job_counts_fifty_word_repeats_below_byte_threshold(spark, tmp_path):
    passage, other_passage = (
        " ".join(f"{letter}{n}" for n in range(50)) for letter in "ab"
    )
    rows = [
        (1, f"first {passage}"),
        (2, passage.upper().replace(" ", "\n") + " second"),
    ]
    rows += [
        (3, passage.removesuffix("a49")),
        (4, other_passage),
        (4, other_passage),
        (5, None),
        (None, passage),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_records(
        jobs.repeated_bytes(spark, str(tmp_path)), "doc_id", "n_copied_words"
    )
    assert [row["n_repeated_words"] for row in actual] == [50, 50, 0, 50, 50, 0, 50]
    assert [row["n_copied_words"] for row in actual] == [0, 50, 0, 0, 50, 0, 50]
    assert [tuple(row.values())[:5] for row in actual] == [
        (doc_id, len(content), 0, 0, hashlib.sha256(content).hexdigest())
        for doc_id, text in rows
        for content in [(text or "").encode()]
    ]
