"""Tests for collinear chaining, alignment extension and fuzzy passage deduplication."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from auditloom.llm import arrays, fuzzy_repeats
from auditloom.llm.alignment import extend
from auditloom.llm.chaining import PassageSearch, compute_chain_scores
from auditloom.llm.fuzzy_repeats import remove_passages
from auditloom.llm.rematching import AnchorRematcher
from auditloom.llm.text import span as text_span
from auditloom.operators.joins import skew_join
from tests.llm.corpus import (
    documents,
    edit_distance,
    apply_random_edits,
    extra_columns_preserved,
    random_words,
    collect_records,
    with_extra_columns,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=9)


def run_remove_passages(spark, texts):
    return collect_records(
        remove_passages(documents(spark, enumerate(map(" ".join, texts)))), "doc_id"
    )


def spans_of(row):
    return [(span["start"], span["end"]) for span in row["spans"]]


def substitute_words(words, positions, prefix):
    # The replacement words are synthetic test data.
    return [
        f"{prefix}-{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


@given(st.sets(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=30))
def test_fenwick_tree_chaining_matches_brute_force(points):
    points, expected = sorted(points, key=lambda point: (point[0], -point[1])), []
    for x, y in points:
        candidates = (
            s - (x - a) - (y - b)
            for s, (a, b) in zip(expected, points)
            if a < x and b < y
        )
        expected.append(15 + max([0, *candidates]))
    scores, predecessors = compute_chain_scores(
        [x for x, _ in points], [y for _, y in points], 15
    )
    assert scores == expected
    for point, prev in zip(points, predecessors):
        assert prev < 0 or (points[prev][0] < point[0] and points[prev][1] < point[1])


@given(SEQUENCES, SEQUENCES)
def test_extend_finds_optimal_prefix_alignment(first, second):
    result = extend(first, second, (0, 0), 1, 2.0, 100)
    assert result.edits == edit_distance(first[: result.first], second[: result.second])
    assert (result.first + result.second) / 2 - 2 * result.edits == max(
        (i + j) / 2 - 2 * edit_distance(first[:i], second[:j])
        for i in range(len(first) + 1)
        for j in range(len(second) + 1)
    )
    assert (
        extend(first[::-1], second[::-1], (len(first), len(second)), -1, 2.0, 100)
        == result
    )


def test_lookahead_pruning_does_not_change_extensions(monkeypatch):
    rng, cases = random.Random(0), []
    for vocab_size, costs in product((3, 30, 300) * 200, [(5.0, 40), (2.0, 12)]):
        first = rng.choices(range(vocab_size), k=70)
        pos = rng.randrange(20)
        inserted = rng.choices(range(vocab_size), k=rng.randrange(13))
        second = first[:pos] + inserted + first[pos + rng.randrange(13) :]
        cases.append((first, second, (0, 0), 1, *costs))
        cases.append((first[::-1], second[::-1], (len(first), len(second)), -1, *costs))
    pruned = [extend(*case) for case in cases]
    monkeypatch.setattr("auditloom.llm.alignment._may_gain", lambda *_: True)
    assert pruned == [extend(*case) for case in cases]


def test_removes_exact_repeats_at_fifty_word_threshold_and_keeps_first(spark):
    lengths = [49 + n % 2 for n in range(200)]
    texts = [
        random_words(1000 * copy + n, n % 30)
        + random_words(n, length)
        + random_words(1000 * copy + 500 + n, n % 7)
        for copy in (1, 2)
        for n, length in enumerate(lengths)
    ]
    duplicate_spans = [
        [(n % 30, n % 30 + 50)] if length == 50 else []
        for n, length in enumerate(lengths)
    ]
    result = run_remove_passages(spark, texts)
    assert list(map(spans_of, result)) == [[]] * 200 + duplicate_spans
    for words, row in zip(texts, result):
        start, end = (spans_of(row) or [(0, 0)])[0]
        assert row["text"].split() == words[:start] + words[end:]


def test_traces_edited_passage_to_source_across_many_documents(spark):
    passage = random_words(0, 200)
    copies = [
        random_words(n, 40)
        + apply_random_edits(passage, 8, n)
        + random_words(5000 + n, 40)
        for n in range(1, 400)
    ]
    texts = [passage, *copies]
    result = run_remove_passages(spark, texts)
    assert not result[0]["passages"]
    for words, row in zip(copies, result[1:]):
        ((start, end),) = spans_of(row)
        assert start >= 40 and end <= len(words) - 40 and end - start >= 170
    for words, row in zip(copies[:12], result[1:]):
        for match in row["passages"]:
            source = texts[match["source_doc_id"]][
                match["source_start"] : match["source_end"]
            ]
            assert (
                edit_distance(words[match["start"] : match["end"]], source)
                == match["edits"]
            )


@pytest.mark.parametrize("in_pieces", [False, True])
def test_detects_passage_despite_earlier_fragments(spark, monkeypatch, in_pieces):
    if in_pieces:
        for name, size in {
            "_PART_WORDS": 5000,
            "_BUCKET_WORDS": 500,
            "_TILE_SIDE": 7,
        }.items():
            monkeypatch.setattr(f"auditloom.llm.fuzzy_repeats.{name}", size)
    passage = random_words(0, 55)
    fragments = [passage[:45], passage[10:]] * 40
    result = run_remove_passages(
        spark, fragments + [[f"a{n}", *passage, f"z{n}"] for n in range(100)]
    )
    assert list(map(spans_of, result)) == [[]] * 81 + [[(1, 56)]] * 99
    assert {match["source_doc_id"] for row in result for match in row["passages"]} == {
        80
    }


def test_detects_edited_long_and_partially_matched_passages_despite_fragments(spark):
    short_passage = random_words(1, 60)
    long_passage = random_words(2, 600)
    partial = random_words(3, 80)
    texts = [
        words[pos : pos + 40]
        for words in (short_passage, long_passage)
        for pos in range(0, len(words), 10)
    ]
    texts += [partial[40:], partial[:60], short_passage, long_passage, partial]
    *earlier_spans, first_full_spans, edited_spans, long_spans, partial_spans = map(
        spans_of,
        run_remove_passages(
            spark,
            [
                *texts,
                substitute_words(short_passage, {20, 40}, "x"),
                long_passage,
                partial,
            ],
        ),
    )
    assert not any(earlier_spans) and first_full_spans == [(0, 60)]
    assert (edited_spans, long_spans, partial_spans) == (
        [(0, 60)],
        [(0, 600)],
        [(0, 80)],
    )


def test_removes_only_passages_meeting_minimum_identity(spark):
    rng = random.Random(0)
    sizes = [(50, 5), (50, 10), (60, 6), (60, 12), (100, 15), (100, 20)] * 20
    cases = [(size, rng.sample(range(2, size - 2, 3), edits)) for size, edits in sizes]
    cases += [(50, range(2, 50, 5)), (50, range(20, 30)), (50, range(4, 48, 4))]
    sources = [random_words(n, size) for n, (size, _) in enumerate(cases)]
    copies = [
        random_words(1000 + n, 30)
        + substitute_words(sources[n], positions, n)
        + random_words(2000 + n, 30)
        for n, (_, positions) in enumerate(cases)
    ]
    duplicate_spans = [
        [(30, 30 + size)] if 5 * len(positions) <= size else []
        for size, positions in cases
    ]
    assert (
        list(map(spans_of, run_remove_passages(spark, sources + copies)))
        == [[]] * len(cases) + duplicate_spans
    )


def test_few_edited_copies_of_frequent_line_do_not_cause_row_explosion():
    num_copies = 2000
    left_context = np.zeros(2000, np.int32)
    left_context[[3, 1990]] = 1, 2
    anchors = {
        "key": np.ones(num_copies, np.uint64),
        "row": np.arange(num_copies),
        "before": left_context,
    }
    anchors |= {
        "at": np.ones(num_copies, np.int32),
        "is_open": np.ones(num_copies, bool),
    }
    packed = {
        name: arrays.to_binary(values, np.array([0, num_copies]))
        for name, values in anchors.items()
    }
    rematcher = AnchorRematcher(
        PassageSearch(), part=0, parts=1, buckets=1, tile_side=20
    )
    tiles = pa.Table.from_batches(
        rematcher.tiles([pa.record_batch({"bucket": [0], **packed})])
    )
    assert len(tiles) < 3 * num_copies

    tiles = tiles.to_pandas()
    pairs = tiles[tiles.asks].merge(tiles[~tiles.asks], on="tile")
    pairs = pairs[(pairs.row_x > pairs.row_y) & (pairs.before_x != pairs.before_y)]
    expected = np.nonzero(np.tril(left_context[:, None] != left_context))
    assert sorted(zip(pairs.row_x, pairs.row_y)) == sorted(zip(*expected))


def test_each_tile_join_for_frequent_line_is_bounded_by_corpus_size(spark, monkeypatch):
    row_counts = []

    def counting_join(left, *args):
        if "tile" in left.columns:
            row_counts.append(left.count())
        return skew_join(left, *args)

    for name, value in {"_PARTS": 1, "_PART_WORDS": 1, "_TILE_SIDE": 10}.items():
        monkeypatch.setattr(fuzzy_repeats, name, value)
    monkeypatch.setattr(fuzzy_repeats, "skew_join", counting_join)
    texts = [
        [f"a{n}-{pos}" for pos in range(200)]
        + random_words(0, 45)
        + [f"z{n}-{pos}" for pos in range(200)]
        for n in range(60)
    ]
    assert not any(map(spans_of, run_remove_passages(spark, texts)))
    assert 204 * max(row_counts) < 2 * sum(map(len, texts)) < 204 * sum(row_counts)


def test_short_repeats_in_unrelated_text_produce_no_candidate_pairs(spark, monkeypatch):
    def join_asserting_no_tiles(left, *args):
        assert "tile" not in left.columns or left.isEmpty()
        return skew_join(left, *args)

    monkeypatch.setattr(fuzzy_repeats, "skew_join", join_asserting_no_tiles)
    texts = [
        random_words(n, 60) + random_words(0, 13) + random_words(1000 + n, 60)
        for n in range(1, 500)
    ]
    assert not any(map(spans_of, run_remove_passages(spark, texts)))


def test_prefilter_does_not_change_results(spark, monkeypatch):
    def select_full_text_spans(words_df, *_):
        full_spans = array(text_span(lit(0), F.length("words") / 4))
        return words_df.select("row", full_spans.alias("suspects"))

    rng, line, texts = random.Random(1), random_words(0, 20), []
    # Exact-match run lengths for passages with the maximum allowed edits, one between adjacent runs.
    run_patterns = [
        [4, 3] * 4 + [4] * 3,
        [6, 1] * 5 + [5],
        [20] + [2] * 10,
        [13, *[2] * 11, 13],
    ]
    run_patterns += [[3] * 5 + [10] + [3] * 5, [20, *[0] * 9, 20]]
    for n, run_lengths in enumerate(run_patterns * 30, 1):
        pair = [random_words(1000 + n, n % 3 * 70), random_words(2000 + n, n % 2 * 120)]
        for i, size in enumerate(run_lengths):
            edit = (
                rng.choice([(1, 1), (1, 1), (0, 1), (1, 0)][: 2 + n % 5])
                if i
                else (0, 0)
            )
            shared_words = (
                line[:size]
                if size >= 10 and i == 0
                else random_words(10_000 * n + i, size)
            )
            for side, words in enumerate(pair):
                words += [f"{n}-{i}-{side}"] * edit[side] + shared_words
        texts += pair
    texts += [
        texts[n] + random_words(3000 + n, 3) + texts[n + 1] for n in range(0, 60, 3)
    ]

    monkeypatch.setattr(fuzzy_repeats, "_SLICE_WORDS", 5000)
    monkeypatch.setattr(fuzzy_repeats, "_PART_WORDS", 30_000)
    monkeypatch.setattr(fuzzy_repeats, "_wave_count", lambda *_: 2)
    prefiltered = run_remove_passages(spark, texts)
    monkeypatch.undo()
    monkeypatch.setattr(fuzzy_repeats, "_suspects", select_full_text_spans)
    assert prefiltered == run_remove_passages(spark, texts)
    # Deletions can shorten a passage below fifty words, so check every fifth copy, which has none.
    assert all(row["spans"] for row in prefiltered[9:360:10])


def test_handles_reordered_periodic_and_very_long_text(spark):
    first = random_words(1, 80)
    second = random_words(2, 80)
    long_text = random_words(3, 60_000)
    texts = [
        first + second,
        second + random_words(4, 150) + first,
        long_text,
        ["new", *long_text[:-1], "end"],
    ]
    texts += [
        random_words(5, 60) + random_words(6, 200) + random_words(5, 60),
        ["la"] * 500,
    ]
    texts.append([word for word in random_words(7, 4) for _ in range(40)] * 2)
    *spans, periodic_spans, repeated_word_spans = map(
        spans_of, run_remove_passages(spark, texts)
    )
    assert spans == [[], [(0, 80), (230, 310)], [], [(1, 60_000)], [(260, 320)]]
    assert (periodic_spans, repeated_word_spans) == ([(16, 500)], [(160, 320)])


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = " ".join(random_words(1, 60)).replace("ß", "s")
    rows = [(1, f" {text}\n")] * 2 + [
        (2, None),
        (3, ""),
        (None, f"a\n{text.upper()} z"),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "spans", "passages", "at", "words"
    )
    result = collect_records(remove_passages(docs), "doc_id")
    assert sorted(row["text"] for row in result[:2]) == ["", f" {text}\n"]
    assert [row["text"] for row in result[2:]] == [None, "", "a\nz"]
    assert result[-1]["passages"][0]["source_doc_id"] == 1 and extra_columns_preserved(
        result
    )


def test_handles_empty_input(spark):
    assert run_remove_passages(spark, []) == []
