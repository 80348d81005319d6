"""Task-level functions for suffix-array deduplication: bucket suffixes and sort each bucket."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from auditloom.llm import arrays

SEGMENT_SCHEMA = "row long, base long, key long, first int, suffixes int, anchors int"
FACTOR_SCHEMA = "row long, start long, length long, source_row long, source_start long"
RANGE_SCHEMA = "row long, start long, end long"

# Number of suffixes to bucket and to sort per chunk, sized to fit in the CPU cache.
_SLAB_SUFFIXES = 1 << 16
_SORTED_SUFFIXES = 1 << 13


def cut_segments(
    batches: Iterable[pa.RecordBatch], depth: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each ``text`` into segments of consecutive suffixes that share a bucket.

    The bucket ``key`` is the minimum hash over all ``anchor_bytes``-byte windows in a suffix's
    first ``depth`` bytes, so suffixes with the same ``depth``-byte prefix always share a bucket.
    Suffixes shorter than ``depth`` are skipped.
    """
    width = depth - anchor_bytes + 1
    for batch in arrays.rebatch_by_bytes(batches):
        data, offsets = arrays.from_binary(batch["text"])
        slab_starts = range(0, len(data) - depth + 1, _SLAB_SUFFIXES)
        if not slab_starts:
            continue
        segments = (
            _slab_segments(data, offsets, start, depth, width) for start in slab_starts
        )
        text_idx, key, start, suffix_counts, anchor_counts = map(
            np.concatenate, zip(*segments)
        )
        yield pa.record_batch(
            {
                "row": batch["row"].take(text_idx),
                "base": batch["base"].take(text_idx),
                "key": key.view(np.int64),
                "first": (start - offsets[text_idx]).astype(np.int32),
                "suffixes": suffix_counts.astype(np.int32),
                "anchors": anchor_counts.astype(np.int32),
            }
        )


def _slab_segments(
    data: np.ndarray, offsets: np.ndarray, start: int, depth: int, width: int
) -> tuple[np.ndarray, ...]:
    slab = data[start : start + _SLAB_SUFFIXES + depth - 1]
    hashes = arrays.window_hashes(slab, depth - width + 1)
    anchor_idx = arrays.minimizers(hashes, width)
    keys = hashes[anchor_idx]

    slab_offsets = (
        offsets[slice(*np.searchsorted(offsets, [start, start + len(slab) + 1]))]
        - start
    )
    text_bounds = np.concatenate([slab_offsets, slab_offsets - depth + 1]).clip(
        0, len(keys)
    )
    bounds = np.union1d(arrays.run_offsets(keys), text_bounds)
    # In periodic text, a run of equal keys can extend past any single anchor, so split long runs.
    segment_counts = -(-np.diff(bounds) // width)
    first = np.repeat(bounds[:-1], segment_counts) + width * arrays.concat_ranges(
        0, segment_counts
    )
    last = np.append(first[1:], len(keys)) - 1

    text_idx = np.searchsorted(offsets, start + first, side="right") - 1
    in_bounds = start + first + depth <= offsets[text_idx + 1]
    anchor_counts = 1 + (anchor_idx[first] != anchor_idx[last])
    columns = (text_idx, keys[first], start + first, last - first + 1, anchor_counts)
    return tuple(column[in_bounds] for column in columns)


def find_factors(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Find substrings that occur earlier, given segments with their ``text`` sorted by bucket."""
    for batch in arrays.rebatch_by_key(batches, "key"):
        bucket_starts = arrays.run_offsets(batch["key"].to_numpy())
        suffix_counts = pc.binary_length(batch["text"]).to_numpy() - depth + 1
        chunk_ids = (
            arrays.sizes_to_offsets(suffix_counts)[bucket_starts[:-1]]
            // _SORTED_SUFFIXES
        )
        bounds = bucket_starts[arrays.run_offsets(chunk_ids)]
        chunks = (batch.slice(start, end - start) for start, end in pairwise(bounds))
        yield pa.concat_batches(
            [_compute_factors(segments, depth) for segments in chunks]
        )


def _compute_factors(segments: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    row = segments["row"].to_numpy()
    base = segments["base"].to_numpy()
    corpus_order = np.lexsort((base, row))
    row, base = row[corpus_order], base[corpus_order]
    data, offsets = arrays.from_binary(segments["text"].take(corpus_order))
    suffix_starts = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - depth + 1)

    sources = np.full(len(data), -1)
    suffix_array, lcp = sort_suffixes(data, suffix_starts, depth)
    sources[suffix_array] = longest_previous_factors(suffix_array, lcp, depth)[1]

    matches = np.flatnonzero(sources >= 0)
    runs = arrays.run_offsets(
        matches - np.arange(len(matches)), matches - sources[matches]
    )
    start = matches[runs[:-1]]
    match_idx, source_idx = (
        np.searchsorted(offsets, pos, side="right") - 1
        for pos in (start, sources[start])
    )
    return pa.record_batch(
        {
            "row": row[match_idx],
            "start": base[match_idx] + start - offsets[match_idx],
            "length": np.diff(runs) + depth - 1,
            "source_row": row[source_idx],
            "source_start": base[source_idx] + sources[start] - offsets[source_idx],
        }
    )


def locate_words(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Map ``spans`` (four bytes per word) to the byte ranges of their whole words in ``text``."""
    for batch in arrays.rebatch_by_bytes(batches):
        data, offsets = arrays.from_binary(batch["text"])
        is_space = (data == 0x20) | ((0x09 <= data) & (data <= 0x0D))
        runs = arrays.run_offsets(is_space, arrays.offsets_to_group_ids(offsets))
        starts, ends = (
            bounds[~is_space[runs[:-1]]] for bounds in (runs[:-1], runs[1:])
        )

        spans = batch["spans"].flatten()
        sizes = pc.list_value_length(batch["spans"]).to_numpy()
        first = -(-spans.field("start").to_numpy() // 4)
        last = spans.field("end").to_numpy() // 4
        text_idx = arrays.offsets_to_group_ids(arrays.sizes_to_offsets(sizes))
        is_long = last - first >= min_words
        text_idx = text_idx[is_long]
        first = first[is_long]
        last = last[is_long]
        base = offsets[text_idx]
        word_offset = np.searchsorted(starts, offsets[text_idx])
        start = starts[word_offset + first] - base
        end = ends[word_offset + last - 1] - base
        yield pa.record_batch(
            {"row": batch["row"].take(text_idx), "start": start, "end": end}
        )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the suffix array and longest common prefix (LCP) array, up to ``depth`` bytes."""
    prefixes = sliding_window_view(data, depth)[starts]
    strings = arrays.to_binary(prefixes, np.arange(len(starts) + 1) * depth)
    order = pc.sort_indices(strings).to_numpy().view(np.int64)
    prefixes = prefixes[order]
    differs = prefixes[1:] != prefixes[:-1]
    first_difference = differs.argmax(axis=1)
    lcp = np.where(
        differs[np.arange(len(differs)), first_difference], first_difference, depth
    )
    return starts[order], np.concatenate([[0], lcp])


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and start of each suffix's longest match at an earlier position.

    The best match is the nearest earlier position on either side in suffix order (Crochemore and
    Ilie, "Computing longest previous factor in linear time", 2008). Matches shorter than
    ``min_length`` are returned with length 0 and start -1.
    """
    left = _previous_smaller(suffix_array, lcp, min_length)
    reversed_arrays = suffix_array[::-1], np.append(lcp[1:], 0)[::-1]
    right = [column[::-1] for column in _previous_smaller(*reversed_arrays, min_length)]
    length, source = np.where(left[0] >= right[0], left, right)
    return np.where(length >= min_length, length, 0), np.where(
        length >= min_length, source, -1
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each previous smaller position by pointer jumping and return (LCP, position) arrays."""
    pointer = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        is_larger = positions[pointer[active]] > positions[active]
        active = active[is_larger & (min_lcp[active] >= min_length)]
        skipped = pointer[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointer[active] = pointer[skipped]
    return min_lcp, positions[pointer]
