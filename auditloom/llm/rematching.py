"""Per-task logic for matching text not covered by any passage against all earlier text.

Every short word n-gram is an anchor. An anchor in uncovered text is a query, and its earlier
occurrences are candidate sources. Anchors preceded by the same word are not paired, since the
preceding anchors seed the same alignment. The pairs of a frequent anchor are split into tiles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditloom.llm import arrays
from auditloom.llm.alignment import lenient_extension_lengths, extension_upper_bounds
from auditloom.llm.chaining import PassageSearch, sorted_duplicate_indices

_PACKED_DTYPES = {
    "key": np.uint64,
    "row": np.int64,
    "at": np.int32,
    "before": np.int32,
    "is_open": bool,
}
BUCKET_SCHEMA = ", ".join(
    ["bucket long", *(f"{name} binary" for name in _PACKED_DTYPES)]
)
TILE_SCHEMA = "tile long, asks boolean, row long, at int, before int"

# Number of pairs per alignment batch, and minimum number of sources per screening batch.
_PAIRS, _SOURCES = 2048, 256


@dataclass(frozen=True)
class AnchorRematcher:
    """Matches the anchors whose keys fall into hash partition ``part`` of ``parts``."""

    search: PassageSearch
    part: int
    parts: int
    buckets: int
    tile_side: int

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the anchors in ``words`` that start within ``suspects``, packed by bucket.

        Anchors that do not overlap ``spans`` are flagged ``is_open``.
        """
        width = self.search.anchor_words
        for batch in arrays.rebatch_by_bytes(batches, "words"):
            codes, offsets = arrays.from_binary(batch["words"], np.uint32)
            keys = arrays.window_hashes(codes, width)
            text_ids = arrays.offsets_to_group_ids(offsets)
            in_bounds = text_ids[: len(keys)] == text_ids[width - 1 :]
            is_candidate = ~uncovered_window_mask(batch["suspects"], offsets, 1)[
                : len(keys)
            ]
            selected = np.flatnonzero(
                in_bounds & is_candidate & (keys % self.parts == self.part)
            )
            is_uncovered = uncovered_window_mask(batch["spans"], offsets, width)
            selected = selected[
                is_uncovered[selected] | ~self._is_like_last(codes, text_ids, selected)
            ]
            bucket = (keys[selected] // self.parts % self.buckets).astype(np.int64)
            order = np.argsort(bucket)
            selected, bucket = selected[order], bucket[order]

            row = batch["row"].to_numpy()[text_ids[selected]]
            pos = selected - offsets[text_ids[selected]]
            prev_word = codes[selected - 1]
            # At the start of a text or an uncovered region, use a unique sentinel as the previous word.
            is_start = (pos == 0) | (
                is_uncovered[selected] & ~is_uncovered[selected - 1]
            )
            prev_word[is_start] = arrays.splitmix64(
                arrays.splitmix64(row[is_start]).view(np.int64) + pos[is_start]
            )

            runs, values = arrays.run_offsets(bucket), (
                keys[selected],
                row,
                pos,
                prev_word,
            )
            packed = {
                name: arrays.to_binary(column.astype(dtype), runs)
                for (name, dtype), column in zip(
                    _PACKED_DTYPES.items(), (*values, is_uncovered[selected])
                )
            }
            yield pa.record_batch({"bucket": bucket[runs[:-1]], **packed})

    def tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each pairable anchor once per tile it belongs to. Input must be sorted by bucket."""
        for group in arrays.rebatch_by_key(batches, "bucket"):
            columns = [
                arrays.from_binary(group[name], dtype)[0]
                for name, dtype in _PACKED_DTYPES.items()
            ]
            if not len(order := sorted_duplicate_indices(*columns[:3])):
                continue
            key, row, pos, prev_word, is_uncovered = (
                column[order] for column in columns
            )
            runs = arrays.run_offsets(key)
            is_uncovered &= self._is_earlier(
                runs[arrays.offsets_to_group_ids(runs)], np.arange(len(key)), row, pos
            )
            for is_query, indices, tile in self._deal(runs, prev_word, is_uncovered):
                yield pa.record_batch(
                    {
                        "tile": (key[indices] + arrays.splitmix64(tile)).view(np.int64),
                        "asks": np.full(len(indices), is_query),
                        "row": row[indices],
                        "at": pos[indices],
                        "before": prev_word[indices],
                    }
                )

    def matches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Match each query anchor to the first source in its tile that aligns to a passage.

        Input must include the surrounding ``words`` and be sorted by the ``TILE_SCHEMA`` columns.
        """
        search = self.search
        for tiles in arrays.rebatch_by_key(batches, "tile"):
            tile, is_query, row, pos, prev_word = (
                tiles[name].to_numpy(zero_copy_only=False)
                for name in ("tile", "asks", "row", "at", "before")
            )
            codes, offsets = arrays.from_binary(tiles["words"], np.uint32)
            anchor_start = np.minimum(pos, search.max_gap)
            contexts, matched_source = self._sides(
                codes, offsets, anchor_start, is_query
            ), np.full(len(row), -1)
            pairs = (
                np.column_stack([queries, sources])[
                    differs & self._is_earlier(sources, queries, row, pos)
                ]
                for queries, sources in self._pairs(
                    tile, is_query, prev_word, contexts, matched_source
                )
                for differs in [prev_word[queries] != prev_word[sources]]
            )
            for chunks in arrays.batch_by_size(
                self._with_enough_words(pairs, contexts), _PAIRS // 8
            ):
                for pair in self._far_reaching(
                    np.concatenate(chunks), contexts, matched_source
                ):
                    texts = (codes[offsets[i] : offsets[i + 1]].tolist() for i in pair)
                    if search.passage_at(
                        *texts, tuple(anchor_start[list(pair)].tolist())
                    )[0]:
                        matched_source[pair[0]] = pair[1]
            queries = np.flatnonzero(matched_source >= 0)
            columns = [
                row[queries],
                pos[queries],
                row[matched_source[queries]],
                pos[matched_source[queries]],
            ]
            yield pa.record_batch(columns, ["row", "at", "source_row", "source_at"])

    def _is_like_last(
        self, codes: np.ndarray, text_ids: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Flag anchors that duplicate the previous anchor's context within a run of one repeated word."""
        runs = arrays.run_offsets(codes, text_ids)
        context_size = self.search.max_gap
        run = np.searchsorted(runs, pos, side="right")
        end = pos + self.search.anchor_words + context_size
        return (runs[run - 1] < pos - context_size - 1) & (end <= runs[run])

    def _is_earlier(
        self, sources: np.ndarray, queries: np.ndarray, row: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        has_min_distance = pos[sources] + self.search.min_words <= pos[queries]
        return np.where(
            row[queries] == row[sources], has_min_distance, row[sources] < row[queries]
        )

    def _deal(
        self, runs: np.ndarray, prev_word: np.ndarray, is_uncovered: np.ndarray
    ) -> Iterator[tuple]:
        """Assign query and source anchors to tiles, numbered within each key.

        Within a frequent line, nearly all anchors have the same previous word. These anchors are
        not tiled against each other.
        """
        is_majority = np.zeros(len(prev_word), bool)
        for large_run in np.flatnonzero(np.diff(runs) > self.tile_side):
            words = prev_word[runs[large_run] : runs[large_run + 1]]
            is_median = words == np.sort(words)[len(words) // 2]
            if 2 * is_median.sum() > len(words):
                is_majority[runs[large_run] : runs[large_run + 1]] = is_median
        yield from self._tiled(
            runs, prev_word, is_uncovered & ~is_majority, np.ones_like(is_majority)
        )
        if is_majority.any():
            for is_query, indices, tile in self._tiled(
                runs, prev_word, is_uncovered & is_majority, ~is_majority
            ):
                yield is_query, indices, ~tile

    def _tiled(
        self,
        runs: np.ndarray,
        prev_word: np.ndarray,
        query_mask: np.ndarray,
        source_mask: np.ndarray,
    ) -> Iterator[tuple]:
        run = arrays.offsets_to_group_ids(runs)
        index = np.arange(len(prev_word))
        tile_side = self.tile_side

        def cumsum_by_run(flags: np.ndarray) -> np.ndarray:
            counts = arrays.sizes_to_offsets(flags)
            return counts[1:] - counts[runs[run]]

        def find_last(flags: np.ndarray) -> np.ndarray:
            return np.maximum.reduceat(np.where(flags, index, -1), runs[:-1])[run]

        is_query = query_mask & (cumsum_by_run(prev_word != prev_word[runs[run]]) > 0)
        differs = prev_word != prev_word[find_last(is_query)]
        is_source = source_mask & (
            index
            < np.where(differs, find_last(is_query), find_last(is_query & differs))
        )
        query_count = cumsum_by_run(is_query)
        source_count = cumsum_by_run(is_source)

        copies = is_query * -((is_source - source_count) // tile_side)
        indices = np.repeat(index, copies)
        yield True, indices, (
            (query_count[indices] - 1) // tile_side << 32
        ) + arrays.concat_ranges(0, copies)
        copies = is_source * (
            -(-query_count[runs[run + 1] - 1] // tile_side) - query_count // tile_side
        )
        indices = np.repeat(index, copies)
        query_block = arrays.concat_ranges(query_count // tile_side, copies)
        yield False, indices, (query_block << 32) + (
            source_count[indices] - 1
        ) // tile_side

    def _sides(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        anchor_start: np.ndarray,
        is_query: np.ndarray,
    ) -> list[np.ndarray]:
        """Return each anchor's left and right context, ordered outward. Padding never matches."""
        steps = np.arange(self.search.max_gap)
        contexts = []
        for distances in (-1 - steps, self.search.anchor_words + steps):
            positions = (offsets[:-1] + anchor_start)[:, None] + distances
            in_bounds = (offsets[:-1, None] <= positions) & (
                positions < offsets[1:, None]
            )
            contexts.append(
                np.where(
                    in_bounds, codes.take(positions, mode="clip"), is_query[:, None]
                )
            )
        return contexts

    def _with_enough_words(
        self, candidates: Iterable[np.ndarray], contexts: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield pairs that may share enough unedited words for a passage, counting repeats."""
        min_shared = self.search.shared_runs(1) - self.search.anchor_words
        histograms = np.hstack([_byte_histograms(context) for context in contexts])
        for pairs in (
            chunk for batch in candidates for chunk in _chunks(batch, _PAIRS)
        ):
            yield pairs[
                np.minimum(*histograms[pairs.T]).sum(axis=1, dtype=np.uint32)
                >= min_shared
            ]

    def _far_reaching(
        self,
        candidates: np.ndarray,
        contexts: list[np.ndarray],
        matched_source: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield pairs that align over at least ``min_words``, skipping queries already matched."""
        search = self.search
        for pairs in _chunks(candidates, _PAIRS):
            pairs = pairs[matched_source[pairs[:, 0]] < 0]
            extension = sum(
                lenient_extension_lengths(*context[pairs.T], search.lenient_drop)
                for context in contexts
            )
            for query, source in pairs[
                extension + search.anchor_words >= search.min_words
            ].tolist():
                if matched_source[query] < 0:
                    yield query, source

    def _pairs(
        self,
        tile: np.ndarray,
        is_query: np.ndarray,
        prev_word: np.ndarray,
        contexts: list[np.ndarray],
        matched_source: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all pairs in small tiles, and the pairs with enough shared words in large tiles."""
        runs = arrays.run_offsets(tile)
        min_extension = self.search.min_words - self.search.anchor_words
        run = arrays.offsets_to_group_ids(runs)
        num_queries = np.diff(arrays.sizes_to_offsets(is_query)[runs])
        num_sources = np.diff(runs) - num_queries
        is_large = num_queries * num_sources > _PAIRS
        queries = np.flatnonzero(is_query & ~is_large[run])
        yield np.repeat(queries, num_sources[run[queries]]), arrays.concat_ranges(
            runs[run[queries]], num_sources[run[queries]]
        )

        for large_run in np.flatnonzero(is_large):
            tile_sources, tile_queries = np.split(
                np.arange(runs[large_run], runs[large_run + 1]),
                [num_sources[large_run]],
            )
            words, counts = np.unique(prev_word[tile_queries], return_counts=True)
            is_mode = prev_word == words[counts.argmax()]
            mode_group = (
                tile_queries[is_mode[tile_queries]],
                tile_sources[~is_mode[tile_sources]],
            )
            for queries, sources in (
                mode_group,
                (tile_queries[~is_mode[tile_queries]], tile_sources),
            ):
                if len(queries) * len(sources) <= _PAIRS:
                    yield np.tile(queries, len(sources)), sources.repeat(len(queries))
                    continue
                for source_chunk in _chunks(
                    sources, max(_SOURCES, _SOURCES**2 // (len(queries) + 1))
                ):
                    if not len(queries := queries[matched_source[queries] < 0]):
                        break
                    bounds = sum(
                        extension_upper_bounds(context[queries], context[source_chunk])
                        for context in contexts
                    )
                    columns, rows = np.nonzero(bounds.T >= min_extension)
                    yield queries[rows], source_chunk[columns]


def uncovered_window_mask(
    spans: pa.Array, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Flag each word that starts a ``width``-word window overlapping none of its text's spans."""
    base = np.repeat(offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy())
    start, end = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    start = np.maximum(start - width + 1, 0)
    is_uncovered = np.ones(offsets[-1], bool)
    is_uncovered[arrays.concat_ranges(base + start, end - start)] = False
    return is_uncovered


def _byte_histograms(words: np.ndarray) -> np.ndarray:
    """Return a 256-bin histogram of the low bytes of each row's word codes."""
    bins = np.arange(len(words))[:, None] << 8 | words.astype(np.uint8)
    counts = np.bincount(bins.ravel(), minlength=len(words) << 8)
    return counts.astype(np.min_scalar_type(words.shape[1])).reshape(-1, 256)


def _chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
