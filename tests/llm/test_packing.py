"""Tests for tokenization, swap-based bin packing and sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, count, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from auditloom.llm import bins, jobs
from auditloom.llm.packing import assemble_sequences, pack_pieces
from auditloom.llm.tokens import DEFAULT_TOKENIZER, ID_TYPE, Encoder, tokenize_documents
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    create_df,
    random_words,
    collect_records,
    with_extra_columns,
)

EDGE_CASE_STRINGS = [
    *"aJsé'ΣİßǅÅK가ᅡ1.,!😀 \n\x0b\x1c\x85\xa0̌\0",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def load_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = load_tokenizer(request.param)
    return tokenizer, Encoder(tokenizer.to_str())


def assert_gapless(packed, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoder_ids_match_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 30), max_size=25))
def test_swap_search_stops_at_lower_bound_or_local_optimum(sizes):
    packed = bins.pack_bins(sizes, 30)
    assert sorted(item for items in packed for item in items) == list(range(len(sizes)))
    assert len(packed) <= len(bins.best_fit_decreasing(sizes, 30))
    contents = [[sizes[item] for item in items] for items in packed]
    assert all(sum(content) <= 30 for content in contents)
    if len(packed) > -(-sum(sizes) // 30):
        for receiver, donor in permutations(contents, 2):
            for num_out, num_in in [(0, 1), (1, 1), (1, 2), (2, 1)]:
                for size_out in map(sum, combinations(receiver, num_out)):
                    for size_in in map(sum, combinations(donor, num_in)):
                        assert not (
                            size_out < size_in
                            and sum(donor) < sum(receiver) - size_out + size_in <= 30
                        )


def test_swap_search_uses_fewer_bins_than_best_fit():
    assert len(bins.best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert len(bins.pack_bins([4, 4, 3, 3, 3, 3], 10)) == 2
    rng = random.Random(0)
    sizes = [rng.randint(520, 850) for _ in range(900)]
    assert len(bins.pack_bins(sizes, 2048)) < 0.95 * len(
        bins.best_fit_decreasing(sizes, 2048)
    )


@given(st.lists(st.lists(st.integers(1, 10), min_size=1, max_size=3), max_size=8))
def test_repacking_never_increases_bin_count(contents):
    full_bins = [[*content, 31 - sum(content)] for content in contents]
    sizes, item_ids = sum(full_bins, []), count()
    initial_bins = [[next(item_ids) for _ in content] for content in full_bins]
    assert len(bins.pack_bins(sizes, 31, initial_bins)) == len(full_bins)


def test_packing_shares_free_space_across_groups(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 40) for _ in range(8000)]
    pieces_df = create_df(
        spark, enumerate(lengths), number=pa.int64(), length=pa.int64()
    )
    packed = collect_records(pack_pieces(pieces_df, 256, group_pieces=200), "number")
    assert [row["length"] for row in packed] == lengths
    # Packed independently, each of the 40 groups would waste about half a sequence.
    assert assert_gapless(packed, 256) <= -(-sum(lengths) // 256) + 1


def test_packed_sequences_round_trip_all_documents(spark):
    rows = [(n, " ".join(random_words(n, n % 40))) for n in range(200)]
    rows += [
        rows[7],
        (None, "no id"),
        (200, None),
        (201, "a " * 63),
        (202, "a " * 20_000),
    ]
    pieces_df = tokenize_documents(
        with_extra_columns(documents(spark, rows), "ids", "length"), 64
    )
    packed_df = pack_pieces(pieces_df, 64, group_pieces=100)
    assert_gapless(collect_records(packed_df), 64)

    piece_counts = Counter()
    tokenizer = load_tokenizer(DEFAULT_TOKENIZER)
    for sequence in collect_records(assemble_sequences(packed_df)):
        ids = np.frombuffer(sequence["ids"], ID_TYPE).tolist()
        for piece in sequence["pieces"]:
            piece_counts[
                piece["doc_id"],
                piece["piece"],
                *ids[piece["offset"] :][: piece["length"]],
            ] += 1
    assert piece_counts == Counter(
        (doc_id, start // 64, *ids[start : start + 64])
        for doc_id, text in rows
        for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids + [0]]
        for start in range(0, len(ids), 64)
    )


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    pieces_df = create_df(spark, [(5,)] * 40, length=pa.int64())
    packed = collect_records(
        pack_pieces(with_extra_columns(pieces_df, "offset", "_serial", "_group"), 10)
    )
    assert assert_gapless(packed, 10) == 20 and extra_columns_preserved(packed)
    assert pack_pieces(tokenize_documents(documents(spark, []), 64)).isEmpty()


@pytest.mark.parametrize("size", [0, 11])
def test_rejects_out_of_range_item_size(size):
    with pytest.raises(ValueError):
        bins.pack_bins([size], 10)


def test_job_packs_sample_data_near_lower_bound(spark, sample_dir):
    packed = collect_records(jobs.packed_pieces(spark, sample_dir))
    tokenizer = load_tokenizer(DEFAULT_TOKENIZER)
    token_ids = {
        row["doc_id"]: tokenizer.encode(row["text"], add_special_tokens=False).ids + [0]
        for row in collect_records(jobs.read_table(spark, sample_dir))
    }
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row["length"] for row in packed) == total_tokens
    assert assert_gapless(packed, 2048) <= total_tokens // 2048 + 2
    for row in packed:
        piece = np.array(token_ids[row["doc_id"]][row["start"] :][:2048], ID_TYPE)
        assert (row["length"], row["ids_crc32"]) == (len(piece), zlib.crc32(piece))
