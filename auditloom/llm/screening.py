"""Per-task logic for filtering out text that cannot be in a passage, without enumerating pairs.

Neither of the two filters has false negatives. Hash collisions only add false positives.

1. However its edits are distributed, a passage shares a link with its source: two word n-grams
   separated by one edit, which match by chance far less often than a single n-gram. Texts that
   share a link are assigned the same family, as are, in most cases, all links of one line.
2. A passage also shares most of its words, and many bigrams and trigrams, with its source (Jokinen
   and Ukkonen, "Two algorithms for approximate string matching in static texts", 1991). The segment
   around a link is dropped if the other segments in its tile together contain too few of them.
   This leaves fewer matches for the remaining segments, so the filter is applied iteratively.

A position is a query if it is near uncovered text, and a candidate source for later positions.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from auditloom.llm import arrays
from auditloom.llm.chaining import PassageSearch
from auditloom.llm.rematching import uncovered_window_mask

_PACKED_DTYPES = {
    "key": np.uint32,
    "before": np.uint32,
    "after": np.uint32,
    "row": np.int64,
    "at": np.int32,
    "asks": bool,
}
HEAD_SCHEMA = ", ".join(["bucket long", *(f"{name} binary" for name in _PACKED_DTYPES)])
LINK_SCHEMA = "family long, row long, at int, asks boolean, offers boolean"
CANDIDATE_SCHEMA = "row long, start long, end long"

# Cell size in words. Links in the same cell are shuffled together.
CELL_WORDS = 256
# At this link length, the context on each side of the head fits in four bytes, one per word.
_LINK_WORDS = 7


@dataclass(frozen=True)
class PassagePrefilter:
    """Filters that prune text without dropping any passage that ``search`` would find."""

    search: PassageSearch

    @property
    def margin(self) -> int:
        """Radius in words around a link that covers its anchor and a minimum-length passage."""
        return max(
            self.search.max_gap + self.search.anchor_words, 2 * self.search.min_words
        )

    @property
    def _head_and_tail(self) -> tuple[int, int]:
        """Lengths of a link's head (an exact match at one end) and tail (containing the edit)."""
        num_words = min(self.search.link_words, _LINK_WORDS)
        return num_words - num_words // 2, num_words // 2

    def heads(
        self, batches: Iterable[pa.RecordBatch], part: int, parts: int, buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Return the link heads in ``words`` that hash to partition ``part``, packed by bucket."""
        rebatched = arrays.rebatch_by_bytes(batches, "words")
        return arrays.pack_by_bucket(
            self._heads_of(batch, part, parts, buckets) for batch in rebatched
        )

    def links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the heads of links shared by a query and an earlier source, from sorted buckets."""
        for group in arrays.rebatch_by_key(batches, "bucket"):
            columns = [
                arrays.from_binary(group[name], dtype)[0]
                for name, dtype in _PACKED_DTYPES.items()
            ]
            duplicates, runs = _group_duplicate_hashes(columns[0].astype(np.uint64))
            row, pos, is_query = (column[duplicates] for column in columns[3:])
            sort_key = np.unique(row, return_inverse=True)[1] << 32 | pos
            roles = _match_queries_to_sources(
                np.arange(len(sort_key)),
                runs,
                sort_key,
                is_query,
                np.ones_like(is_query),
            )
            matched = np.flatnonzero(roles.any(axis=0))
            sort_key, head_ids, duplicates = (
                sort_key[matched],
                arrays.offsets_to_group_ids(runs)[matched],
                duplicates[matched],
            )
            before, after, row, pos, is_query = (
                column[duplicates] for column in columns[1:]
            )
            roles = self._linked(head_ids, before, sort_key, is_query) | self._linked(
                head_ids, after, sort_key, is_query
            )

            linked = np.flatnonzero(roles.any(axis=0))
            linked = linked[np.lexsort((sort_key[linked], head_ids[linked]))]
            runs = arrays.run_offsets(head_ids[linked])
            first = linked[runs[arrays.offsets_to_group_ids(runs)]]
            family = (
                arrays.splitmix64(row[first]).view(np.int64) + pos[first] // CELL_WORDS
            )
            columns = [family, row[linked], pos[linked], *roles[:, linked]]
            yield pa.record_batch(columns, ["family", "row", "at", "asks", "offers"])

    def suspects(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate spans where a passage anchor may start, from segments sorted by ``tile``.

        A segment's ``words`` are a slice of the :func:`with_short_codes` output beginning at ``start``.
        """
        widths = [width for width in (3, 2, 1) if self.search.shared_runs(width) > 0]
        for segments in arrays.rebatch_by_key(batches, "tile"):
            prev_count = math.inf
            while 0 < len(segments) < 0.8 * prev_count:
                prev_count = len(segments)
                for width in widths:
                    segments = self._with_enough_runs(segments, width)
            offsets, *roles = _find_shared_ngrams(segments, self.search.anchor_words)
            shared = np.flatnonzero(roles[0] | roles[1])
            segment_ids = np.searchsorted(offsets, shared, side="right") - 1
            runs = arrays.run_offsets(shared - np.arange(len(shared)), segment_ids)
            shared = shared[runs[:-1]]
            segment_ids = segment_ids[runs[:-1]]
            start = (
                segments["start"].to_numpy()[segment_ids]
                + shared
                - offsets[segment_ids]
            )
            columns = [segments["row"].take(segment_ids), start, start + np.diff(runs)]
            yield pa.record_batch(columns, ["row", "start", "end"])

    def _heads_of(
        self, batch: pa.RecordBatch, part: int, parts: int, buckets: int
    ) -> pa.RecordBatch:
        (head_len, _), width = self._head_and_tail, self.search.anchor_words
        codes, offsets = arrays.from_binary(batch["words"], np.uint32)
        keys, partition_hashes = (
            arrays.window_hashes(codes, head_len).view(np.uint32).reshape(-1, 2).T
        )
        selected = np.flatnonzero(
            partition_hashes // np.uint64((1 << 32) // parts + 1) == part
        )
        text_ids = arrays.offsets_to_group_ids(np.searchsorted(selected, offsets))
        in_bounds = selected + head_len <= offsets[text_ids + 1]
        selected = selected[in_bounds]
        text_ids = text_ids[in_bounds]

        is_uncovered = uncovered_window_mask(batch["spans"], offsets, width)
        suffix_sizes = np.minimum(np.diff(offsets), width - 1)
        is_uncovered[arrays.concat_ranges(offsets[1:] - suffix_sizes, suffix_sizes)] = (
            False
        )
        uncovered_cumsum = arrays.sizes_to_offsets(is_uncovered)
        start = offsets[text_ids]
        end = offsets[text_ids + 1]
        low = np.maximum(selected - self.margin, start)
        high = np.minimum(selected + self.margin, end)

        low_bytes = np.pad(codes.astype(np.uint8), 4)
        byte_windows = np.ndarray(len(low_bytes) - 3, "<u4", low_bytes, strides=1)
        contexts = (
            byte_windows[selected].byteswap(),
            byte_windows[selected + head_len + 4],
        )
        location = (batch["row"].to_numpy()[text_ids], selected - start)
        values = (
            keys[selected],
            *contexts,
            *location,
            uncovered_cumsum[high] > uncovered_cumsum[low],
        )
        columns = [
            partition_hashes[selected] % buckets,
            *map(np.asarray, values, _PACKED_DTYPES.values()),
        ]
        return pa.record_batch(columns, ["bucket", *_PACKED_DTYPES])

    def _linked(
        self,
        head_ids: np.ndarray,
        context: np.ndarray,
        sort_key: np.ndarray,
        is_query: np.ndarray,
    ) -> np.ndarray:
        """Return query and source masks for heads whose contexts match after one deletion from each."""
        tail_len = self._head_and_tail[1]
        prefix_masks = np.array(
            [[(1 << 8 * prefix_len) - 1] for prefix_len in range(tail_len + 1)],
            np.uint32,
        )
        deletion_variants = (
            context & prefix_masks | context >> 8 & ~prefix_masks
        ) & prefix_masks[-1]
        indices, runs = _group_duplicate_hashes(
            (head_ids.view(np.uint64) << 8 * tail_len | deletion_variants).ravel()
        )
        return _match_queries_to_sources(
            indices % max(len(head_ids), 1),
            runs,
            sort_key,
            is_query,
            np.ones_like(is_query),
        )

    def _with_enough_runs(self, segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
        offsets, *roles = _find_shared_ngrams(segments, width)
        is_query, is_source = (
            self._is_dense(np.flatnonzero(role), offsets, width) for role in roles
        )
        without_roles = segments.drop_columns(["asks", "offers"])
        flagged = without_roles.append_column("asks", pa.array(is_query))
        return flagged.append_column("offers", pa.array(is_source)).filter(
            pa.array(is_query | is_source)
        )

    def _is_dense(
        self, shared: np.ndarray, offsets: np.ndarray, width: int
    ) -> np.ndarray:
        """Flag segments with a region that meets the minimum count and density of shared n-grams."""
        min_shared = self.search.shared_runs(width)
        min_density = self.search.intact_share(width)
        segment_ids = arrays.offsets_to_group_ids(np.searchsorted(shared, offsets))
        # Offset each segment's scores far below the previous one's so no gain spans two segments.
        scores = (
            np.arange(len(shared))
            - min_density * shared
            - segment_ids * (2 * offsets[-1] + width)
        )
        end_scores = scores[min_shared - 1 :]
        max_gain = end_scores - np.minimum.accumulate(scores[: len(end_scores)])
        is_dense = np.zeros(len(offsets) - 1, bool)
        is_dense[
            segment_ids[min_shared - 1 :][max_gain >= (min_density - 1) * width - 0.01]
        ] = True
        return is_dense


def with_short_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``row`` with its ``words`` truncated to 16-bit codes."""
    for batch in arrays.rebatch_by_bytes(batches, "words"):
        codes, offsets = arrays.from_binary(batch["words"], np.uint32)
        words = arrays.to_binary(codes.astype(np.uint16), offsets)
        yield pa.record_batch([batch["row"], words], ["row", "words"])


def _find_shared_ngrams(segments: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Return segment offsets and the :func:`_match_queries_to_sources` masks for n-grams per tile."""
    codes, offsets = arrays.from_binary(segments["words"], np.uint16)
    tile, row, start, is_query, is_source = (
        segments[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "row", "start", "asks", "offers")
    )
    sizes = np.diff(offsets)
    padded = np.pad(codes, (0, width))
    keys = np.repeat(arrays.splitmix64(tile), sizes)
    for step in range(width):
        keys *= np.uint64(0x10001)
        keys += padded[step : step + len(keys)]
    indices, runs = _group_duplicate_hashes(keys)
    rank = np.unique(row, return_inverse=True)[1]
    sort_key = arrays.concat_ranges((rank << 32) + start, sizes)
    return offsets, *_match_queries_to_sources(
        indices, runs, sort_key, is_query.repeat(sizes), is_source.repeat(sizes)
    )


def _group_duplicate_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys with duplicate hashes, grouped by hash, and the group offsets.

    Each index is packed into the low bits of its hash, since sort is much faster than argsort.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys * np.uint64(0x9E3779B97F4A7C15)
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    matches_prev = np.zeros(len(keys) + 1, bool)
    matches_prev[1:-1] = packed[1:] ^ packed[:-1] <= index_mask
    duplicates = np.flatnonzero(matches_prev[1:] | matches_prev[:-1])
    runs = np.append(np.flatnonzero(~matches_prev[duplicates]), len(duplicates))
    return (packed[duplicates] & index_mask).view(np.int64), runs


def _match_queries_to_sources(
    indices: np.ndarray,
    runs: np.ndarray,
    sort_key: np.ndarray,
    is_query: np.ndarray,
    is_source: np.ndarray,
) -> np.ndarray:
    """Flag queries with an earlier source, and sources with a later query, within each group."""
    roles = np.zeros((2, len(sort_key)), bool)
    sizes = np.diff(runs)
    sort_key = sort_key[indices]
    is_query = is_query[indices]
    is_source = is_source[indices]
    first_source = np.minimum.reduceat(
        np.where(is_source, sort_key, np.iinfo(np.int64).max), runs[:-1]
    )
    roles[0, indices[is_query & (first_source.repeat(sizes) < sort_key)]] = True
    last_query = np.maximum.reduceat(np.where(is_query, sort_key, -1), runs[:-1])
    roles[1, indices[is_source & (sort_key < last_query.repeat(sizes))]] = True
    return roles
