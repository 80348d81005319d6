"""Tests for Order MinHash sketches, banded alignment and near-duplicate clustering."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from auditloom.llm.alignment import banded_distance
from auditloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from auditloom.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    connected_components,
    documents,
    edit_distance,
    apply_random_edits,
    extra_columns_preserved,
    random_words,
    collect_records,
    with_extra_columns,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def compute_sketch_keys(minhash, *texts):
    batch = pa.record_batch(
        {"row": range(len(texts)), "text": [" ".join(t) for t in texts]}
    )
    return np.array(next(minhash.sketch([batch]))["keys"].to_pylist())


def brute_force_clusters(texts):
    shingles = [list(map(hash, zip(*(words[n:] for n in range(5))))) for words in texts]

    def is_near_duplicate(left, right):
        max_edits = max(len(left), len(right)) // 5
        return (
            len(set(left) - set(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if is_near_duplicate(shingles[a], shingles[b])]
    return connected_components(range(len(texts)), edges)


def collect_clusters(spark, texts, minhash=OrderMinHash()):
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = collect_records(group_near_duplicates(docs, minhash))
    assert all(row["kept"] == (row["doc_id"] == row["cluster_id"]) for row in result)
    return {row["doc_id"]: row["cluster_id"] for row in result}


@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_banded_distance_matches_edit_distance_within_band(first, second, band):
    distance = edit_distance(first, second)
    expected = distance if distance <= band else None
    assert banded_distance(np.array(first), np.array(second), band) == expected


def test_sketches_are_sensitive_to_order_and_repetition():
    prefix = random_words(1, 400)
    suffix = random_words(2, 400)
    original, swapped, doubled, unrelated = compute_sketch_keys(
        OrderMinHash(sketches=2000),
        prefix + suffix,
        suffix + prefix,
        (prefix + suffix) * 2,
        random_words(3, 800),
    )
    # The three sampled shingles keep their order only if all are in the same half (swapped)
    # or in the first copy (doubled).
    assert 0.20 < np.mean(original == swapped) < 0.29
    assert 0.09 < np.mean(original == doubled) < 0.16
    assert not np.any(original == unrelated)


def test_pairs_at_threshold_become_candidates():
    def modify_every_25th_word(words):
        return [
            word + "x" if pos % 25 == 12 else word for pos, word in enumerate(words)
        ]

    originals = [random_words(seed, 204) for seed in range(500)]
    copies = map(modify_every_25th_word, originals)
    key_matches = compute_sketch_keys(
        OrderMinHash(), *originals
    ) == compute_sketch_keys(OrderMinHash(), *copies)
    assert key_matches.any(axis=1).mean() > 0.99


def test_clusters_match_brute_force_alignment(spark, monkeypatch):
    monkeypatch.setattr("auditloom.llm.near_duplicates.TILE_TEXTS", 4)
    texts = [
        apply_random_edits(random_words(seed % 5, 80), seed % 4 + 1, seed)
        for seed in range(60)
    ]
    edit_chain = [random_words(10, 80)]
    for seed in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, seed))
    boilerplate = [
        random_words(11, 60) + random_words(100 + seed, 25) for seed in range(20)
    ]
    swapped = [
        random_words(12, 60) + random_words(13, 60),
        random_words(13, 60) + random_words(12, 60),
    ]
    texts += edit_chain + boilerplate + swapped + texts[:5]
    random.Random(0).shuffle(texts)
    assert collect_clusters(spark, texts) == brute_force_clusters(texts)


def test_finds_matches_between_non_pivot_documents(spark, monkeypatch):
    monkeypatch.setattr("auditloom.llm.near_duplicates.TILE_TEXTS", 3)
    minhash = OrderMinHash(picks=1, sketches=1)
    shared = random_words(1, 60)
    texts = [shared + random_words(10 + n // 2, 40) + [f"end{n}"] for n in range(24)]
    in_same_bucket = (
        compute_sketch_keys(minhash, *texts)[:, 0]
        == compute_sketch_keys(minhash, shared)[0, 0]
    )
    texts = [text for text, is_member in zip(texts, in_same_bucket) if is_member]
    expected = brute_force_clusters(texts)
    assert len(set(expected.values())) > 3
    assert collect_clusters(spark, texts, minhash) == expected


def test_handles_large_cluster_and_very_long_texts(spark):
    large_cluster = [
        apply_random_edits(random_words(1, 200), 1, seed) for seed in range(1500)
    ]
    long_text = random_words(2, 60_000)
    texts = [
        *large_cluster,
        long_text,
        apply_random_edits(long_text, 300, 0),
        long_text[:40_000] + random_words(3, 20_000),
    ]
    expected = dict.fromkeys(range(1500), 0) | {1500: 1500, 1501: 1500, 1502: 1502}
    assert collect_clusters(spark, texts) == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (-5, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one  TWO"),
        (6, "one two three"),
    ]
    rows += [(7, "again"), (7, "again"), (None, "again")]
    docs = with_extra_columns(
        documents(spark, rows), "kept", "keeper", "words", "digest"
    )
    result = collect_records(group_near_duplicates(docs), "doc_id", "kept")
    assert [row["cluster_id"] for row in result] == [-5, -5, -5, 4, 4, 6, 7, 7, 7]
    assert [row["kept"] for row in result] == [1, 0, 0, 1, 0, 1, 0, 1, 0]

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and extra_columns_preserved(result)
    assert [row["doc_id"] for row in collect_records(deduplicated_df, "doc_id")] == [
        -5,
        4,
        6,
        7,
    ]


def test_handles_empty_input(spark):
    assert collect_clusters(spark, []) == {}
