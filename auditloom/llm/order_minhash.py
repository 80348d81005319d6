"""Executor-side near-duplicate detection: Order MinHash sketching and candidate verification.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from auditloom.llm import arrays
from auditloom.llm.alignment import banded_distance

SKETCH_SCHEMA = "row long, digest binary, keys array<long>"
SHINGLE_SCHEMA = "row long, component long, size int, shingle long"
LINK_SCHEMA = "source long, target long"

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6
# Number of distinct shingles per chunk when counting overlaps in a tile.
_MAX_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate matching criteria and candidate generation using Order MinHash.

    Each text is represented as a sequence of shingles of ``shingle_words`` lowercase words. Two
    texts are linked if 1 - edit distance / longer sequence length is at least ``similarity``.

    A sketch holds the ``picks`` shingles with the smallest hashes, in text order. Shingles are
    labelled with their occurrence number, so repeats count. Texts that match on any of their
    ``sketches`` are candidates. With the defaults, the false negative probability is 0.001 for a
    pair at the threshold, and below 0.000001 if the shingle sets have a Jaccard index of 0.8.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    picks: int = 3
    sketches: int = 20
    seed: int = 0

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute a word ``digest`` and bucket ``keys`` (one per sketch) for each ``text``."""
        for batch in arrays.rebatch_by_bytes(batches):
            words = arrays.split_lowercase_words(batch["text"])
            word_lists = pa.ListArray.from_arrays(
                words.offsets, words.vocabulary.take(words.indices)
            )
            normalized = pc.binary_join(
                word_lists, pa.scalar(" ", words.vocabulary.type)
            )
            digests = map(
                xxhash.xxh3_128_digest, arrays.binary_to_arrays(normalized, np.uint8)
            )
            keys = self._keys(*self.shingles(words.codes(), words.offsets))
            key_offsets = np.arange(len(batch) + 1) * self.sketches
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "digest": pa.array(digests, pa.binary()),
                    "keys": pa.ListArray.from_arrays(
                        key_offsets, keys.ravel().view(np.int64)
                    ),
                }
            )

    def shingles(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets. Short texts are padded to one shingle."""
        width = self.shingle_words
        sizes = np.diff(offsets)
        padded_offsets = arrays.sizes_to_offsets(np.maximum(sizes, width))
        padded = np.zeros(padded_offsets[-1], np.uint32)
        padded[arrays.concat_ranges(padded_offsets[:-1], sizes)] = codes
        counts = np.diff(padded_offsets) - width + 1
        hashes = arrays.window_hashes(padded, width)[
            arrays.concat_ranges(padded_offsets[:-1], counts)
        ]
        return hashes, arrays.sizes_to_offsets(counts)

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        max_edits = math.floor(
            (1 - self.similarity) * max(len(left), len(right)) + ROUNDING_TOLERANCE
        )
        # Each shingle missing from the other text costs an edit, which gives a cheap lower bound.
        sorted_right = np.sort(right)
        matches = sorted_right[
            np.searchsorted(sorted_right, left).clip(max=len(right) - 1)
        ]
        if np.count_nonzero(matches != left) > max_edits:
            return False
        return banded_distance(left, right, max_edits) is not None

    def verify_pairs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``source`` and ``target`` pairs that meet the similarity threshold."""
        for batch in arrays.rebatch_by_bytes(batches, "source_words"):
            sides = (
                self._each_text(batch[side])
                for side in ("source_words", "target_words")
            )
            is_link = pa.array(map(self.are_linked, *sides), pa.bool_())
            yield batch.select(["source", "target"]).filter(is_link)

    def list_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each text's ``words`` into one row per occurrence-labelled shingle."""
        for batch in arrays.rebatch_by_bytes(batches, "words"):
            shingles, offsets = self.shingles(
                *arrays.from_binary(batch["words"], np.uint32)
            )
            text_indices = arrays.offsets_to_group_ids(offsets)
            yield pa.record_batch(
                {
                    "row": batch["row"].take(text_indices),
                    "component": batch["component"].take(text_indices),
                    "size": np.diff(offsets).astype(np.int32)[text_indices],
                    "shingle": _label_by_occurrence(shingles, offsets).view(np.int64),
                }
            )

    def connect_tile(self, tile: pa.Table) -> pa.Table:
        """Return enough links to merge all components that have matching texts in a tile.

        Each ``is_left`` text is aligned with each ``is_right`` text, unless they share too few
        shingles or are already connected.
        """
        tile = tile.sort_by("row")
        texts = self._each_text(tile["words"].combine_chunks())
        initial_components, is_left, is_right = (
            tile[name].to_numpy() for name in ("component", "is_left", "is_right")
        )
        sizes = np.array(list(map(len, texts)))
        min_overlap = self.similarity * np.maximum.outer(sizes, sizes)
        is_candidate = _count_shared_shingles(texts) >= min_overlap - ROUNDING_TOLERANCE
        components = initial_components.copy()
        is_pending = is_right.copy()
        links = []
        for left in np.flatnonzero(is_left):
            is_pending[left] = False
            for right in np.flatnonzero(
                is_pending & is_candidate[left] & (components != components[left])
            ):
                is_disconnected = components[right] != components[left]
                if is_disconnected and self.are_linked(texts[left], texts[right]):
                    components[components == components[right]] = components[left]
                    links.append((initial_components[left], initial_components[right]))
        source, target = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"source": source, "target": target})

    def _each_text(self, words: pa.Array) -> list[np.ndarray]:
        shingles, offsets = self.shingles(*arrays.from_binary(words, np.uint32))
        return [shingles[start:end] for start, end in pairwise(offsets.tolist())]

    def _keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        labelled = _label_by_occurrence(shingles, offsets)
        positions = np.arange(len(shingles), dtype=np.uint64)
        multipliers = (
            arrays.splitmix64(np.arange(self.sketches) + self.seed * self.sketches) | 1
        )
        keys = np.tile(multipliers, (len(offsets) - 1, 1))
        selected_positions = np.empty((self.picks, len(keys)), np.int64)
        for sketch_index, multiplier in enumerate(multipliers):
            ranks = labelled * multiplier
            ranks &= arrays.RANK_BITS
            ranks |= positions
            for min_positions in selected_positions:
                min_positions[:] = arrays.unpack_hash_positions(
                    np.minimum.reduceat(ranks, offsets[:-1])
                )
                ranks[min_positions] |= arrays.RANK_BITS
            for ordered_positions in np.sort(selected_positions, axis=0):
                keys[:, sketch_index] = arrays.splitmix64(
                    keys[:, sketch_index] ^ shingles[ordered_positions]
                )
        return keys


def _count_shared_shingles(texts: list[np.ndarray]) -> np.ndarray:
    """Count labelled shingles shared by each pair of distinct texts, via chunked matrix products."""
    offsets = arrays.sizes_to_offsets(list(map(len, texts)))
    labelled = _label_by_occurrence(np.concatenate(texts), offsets)
    order = np.argsort(labelled)
    counts = np.diff(arrays.run_offsets(labelled[order]))
    text_indices = arrays.offsets_to_group_ids(offsets)[order][
        np.repeat(counts > 1, counts)
    ]
    chunk_ids, column_indices = np.divmod(
        arrays.offsets_to_group_ids(arrays.sizes_to_offsets(counts[counts > 1])),
        _MAX_MATRIX_COLUMNS,
    )
    overlap_counts = np.zeros((len(texts), len(texts)))
    for start, end in pairwise(arrays.run_offsets(chunk_ids)):
        incidence = np.zeros((len(texts), column_indices[end - 1] + 1), np.float32)
        incidence[text_indices[start:end], column_indices[start:end]] = 1
        overlap_counts += incidence @ incidence.T
    return overlap_counts


def _label_by_occurrence(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return arrays.splitmix64(
        shingles
        + arrays.occurrence_numbers(shingles, arrays.offsets_to_group_ids(offsets))
    )
