"""Per-task steps of fuzzy repeat detection: seeding, collinear chaining and alignment."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from auditloom.llm import arrays
from auditloom.llm.alignment import (
    LENIENT_EDIT_COST,
    Extension,
    extend,
    find_extensions,
    directional_slice,
)

_PACKED_DTYPES = {"key": np.uint64, "row": np.int64, "at": np.int32}
SEED_SCHEMA = ", ".join(["bucket long", *(f"{name} binary" for name in _PACKED_DTYPES)])
MATCH_SCHEMA = "row long, at int, source_row long, source_at int"
CHAIN_SCHEMA = "row long, source_row long, at array<int>, source_at array<int>"
_PASSAGE_COLUMNS = ("start", "end", "source_start", "source_end", "edits")
PASSAGE_SCHEMA = ", ".join(f"{name} long" for name in ("row", *_PASSAGE_COLUMNS))

_NO_CHAIN = (-math.inf, -1)


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over ``(score, item)`` entries."""

    def __init__(self, size: int):
        self._nodes = [_NO_CHAIN] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        """Insert a ``(score, item)`` entry at a zero-based rank."""
        nodes, node = self._nodes, rank + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best_below(self, rank: int) -> tuple[float, int]:
        """Return the maximum entry below ``rank``; its item is -1 if there is none."""
        nodes, best = self._nodes, _NO_CHAIN
        while rank:
            if nodes[rank] > best:
                best = nodes[rank]
            rank &= rank - 1
        return best


def compute_chain_scores(
    positions: list[int], source_positions: list[int], reward: int
) -> tuple[list[int], list[int]]:
    """Return the best score of a chain ending at each match, and each match's predecessor or -1.

    A chain is strictly increasing in both texts. Each match adds ``reward``, and each word between
    two matches, in either text, costs 1. This gap cost separates into one term per match, so the
    best predecessor is a prefix maximum. Matches must be sorted by ``positions`` ascending, then by
    ``source_positions`` descending.
    """
    ranks = {value: rank for rank, value in enumerate(sorted(set(source_positions)))}
    tree = MaxFenwickTree(len(ranks))
    scores = []
    predecessors = []
    for match, (x, y) in enumerate(zip(positions, source_positions)):
        prefix_max, predecessor = tree.best_below(ranks[y])
        if prefix_max < x + y:
            prefix_max, predecessor = x + y, -1
        scores.append(prefix_max - x - y + reward)
        predecessors.append(predecessor)
        tree.offer(ranks[y], (prefix_max + reward, match))
    return scores, predecessors


def matches_with_first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each later occurrence of a seed key to the first. Input must be sorted by bucket."""
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        columns = [
            arrays.from_binary(batch[name], dtype)[0]
            for name, dtype in _PACKED_DTYPES.items()
        ]
        order = sorted_duplicate_indices(*columns)
        keys, rows, positions = (column[order] for column in columns)
        runs = arrays.run_offsets(keys)
        first = runs[arrays.offsets_to_group_ids(runs)]
        later = np.flatnonzero((rows != rows[first]) | (positions != positions[first]))
        columns = [
            rows[later],
            positions[later],
            rows[first[later]],
            positions[first[later]],
        ]
        yield pa.record_batch(columns, ["row", "at", "source_row", "source_at"])


def sorted_duplicate_indices(
    keys: np.ndarray, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the indices of all entries with a duplicated key, sorted by key, row and position."""
    order = np.argsort(keys)
    counts = np.diff(arrays.run_offsets(keys[order]))
    order = order[np.repeat(counts > 1, counts)]
    return order[np.lexsort((positions[order], rows[order], keys[order]))]


@dataclass(frozen=True)
class PassageSearch:
    """Thresholds and search steps for finding repeated passages. Words are compared in lowercase.

    A passage has at least ``min_words`` words and at most 1 - ``min_identity`` edits per word.
    Matching words must outnumber edits toward both ends, so unrelated words cannot pad it.

    A fast first pass finds most passages. Its seeds are minimizers: the n-gram of ``seed_words``
    words with the smallest hash in each window of ``seed_window`` n-grams. Starting an alignment
    requires ``chain_seeds`` shared seeds. Seeds are chained across gaps of up to ``max_gap`` words,
    and an alignment may extend that far beyond its chain. In the remaining text, a single shared
    n-gram of ``anchor_words`` words starts an alignment.

    Repeats less than ``min_words`` apart in the same text are handled only by the fast pass. Text
    with a period shorter than the window, such as a single repeated word, is seeded once per
    window, so it must exceed ``min_words`` by one window to be found.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 7
    seed_window: int = 16
    max_gap: int = 100
    max_drop: int = 40
    chain_seeds: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.min_identity < 1:
            raise ValueError("The identity must lie between 0 and 1.")

    @property
    def anchor_words(self) -> int:
        """The exact-match length, in words, guaranteed in any passage wherever its edits fall."""
        lengths = range(self.min_words, self.min_words + math.ceil(self._edit_cost) + 1)
        return min(length // (self._max_edits(length) + 1) for length in lengths)

    @property
    def link_words(self) -> int:
        """The combined word count of two exact matches one edit apart guaranteed in any passage."""
        lengths = range(self.min_words, 2 * self.min_words)
        edit_limits = zip(lengths, map(self._max_edits, lengths))
        return min(
            math.ceil((length - edits) / (edits // 2 + 1))
            for length, edits in edit_limits
        )

    def intact_share(self, ngram_size: int) -> float:
        """Return the fraction of a passage's n-grams guaranteed to be unaffected by edits."""
        return 1 - ngram_size / self._edit_cost

    def shared_runs(self, ngram_size: int) -> int:
        """Return the number of n-grams guaranteed to match exactly in any passage."""
        return (
            math.ceil(self.min_words * self.intact_share(ngram_size) - 1e-9)
            - ngram_size
            + 1
        )

    @property
    def lenient_drop(self) -> float:
        """``max_drop`` rescaled to allow as many consecutive edits at ``LENIENT_EDIT_COST``."""
        return self.max_drop / (self._edit_cost - 1) + LENIENT_EDIT_COST

    @property
    def _edit_cost(self) -> float:
        return 1 / (1 - self.min_identity)

    def _max_edits(self, length: int) -> int:
        return math.floor(length / self._edit_cost + 1e-9)

    def seeds(
        self, batches: Iterable[pa.RecordBatch], buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Extract seeds from the texts and pack them by bucket."""
        return arrays.pack_by_bucket(self._seeds(batches, buckets))

    def _seeds(
        self, batches: Iterable[pa.RecordBatch], buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``key`` and starting word offset ``at`` of every seed in each text's ``words``.

        A key includes the seed's occurrence number in its text and its window index in a periodic
        region. Each seed is also emitted under the keys of the previous occurrence and the previous
        window, so it has at most three matches instead of one for every other occurrence.
        """
        for batch in arrays.rebatch_by_bytes(batches, "words"):
            codes, offsets = arrays.from_binary(batch["words"], np.uint32)
            hashes, doc_idx, positions, window_idx = self._smallest_hashes(
                codes, offsets
            )
            hashes = arrays.splitmix64(hashes + window_idx.astype(np.uint64))
            occurrences = arrays.occurrence_numbers(hashes, doc_idx)
            base_keys = hashes + occurrences
            repeated = np.flatnonzero(occurrences)
            periodic = np.flatnonzero(window_idx)
            seed_idx = np.concatenate([np.arange(len(base_keys)), repeated, periodic])
            keys = np.concatenate(
                [base_keys, base_keys[repeated] - 1, base_keys[periodic - 1]]
            )
            yield pa.record_batch(
                {
                    "bucket": keys % buckets,
                    "key": keys,
                    "row": batch["row"].take(doc_idx[seed_idx]),
                    "at": positions[seed_idx].astype(np.int32),
                }
            )

    def chains(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chain matches sorted by text pair, then as :func:`compute_chain_scores` requires."""
        for matches in arrays.rebatch_by_key(batches, "row"):
            pairs = matches.select(["row", "source_row"])
            positions, source_positions = (
                matches[name].to_numpy().tolist() for name in ("at", "source_at")
            )
            chains = [
                (start, *chain)
                for start, end in pairwise(
                    arrays.run_offsets(*map(np.asarray, pairs)).tolist()
                )
                if end - start >= self.chain_seeds
                for chain in self._chains_of(
                    positions[start:end], source_positions[start:end]
                )
            ]
            if chains:
                starts, *sides = zip(*chains)
                position_arrays = (
                    pa.array(side, pa.list_(pa.int32())) for side in sides
                )
                columns = [*pairs.take(list(starts)).columns, *position_arrays]
                yield pa.record_batch(columns, ["row", "source_row", "at", "source_at"])

    def passages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align chains into passages using their surrounding ``words`` and ``source_words``.

        The output has the chain's ``source_doc_id`` followed by the ``PASSAGE_SCHEMA`` columns.
        """
        for chains in arrays.rebatch_by_bytes(batches, "words"):
            texts = (
                arrays.binary_to_arrays(chains[s], np.uint32)
                for s in ("words", "source_words")
            )
            anchors = (chains[name].to_pylist() for name in ("at", "source_at"))
            passages = [
                (index, *passage)
                for index, chain in enumerate(zip(*texts, *anchors))
                for passage in self._align(*chain)
            ]
            index, *columns = (
                np.array(passages, np.int64).reshape(-1, 1 + len(_PASSAGE_COLUMNS)).T
            )
            id_columns = {
                name: chains[name].take(index) for name in ("source_doc_id", "row")
            }
            yield pa.record_batch(id_columns | dict(zip(_PASSAGE_COLUMNS, columns)))

    def passage_at(
        self, words: list[int], source_words: list[int], origin: tuple[int, int]
    ) -> tuple[bool, Extension, Extension]:
        """Return whether a passage contains ``origin``, and the backward and forward extensions."""
        args = (words, source_words, origin)
        backward, forward = (
            extend(*args, direction, self._edit_cost, self.max_drop)
            for direction in (-1, 1)
        )
        # The best alignment trims edit-heavy ends, even if the full passage is within the edit limit.
        candidates = [
            (length, left, right)
            for left, right in product(
                self._ends(*args, -1, backward), self._ends(*args, 1, forward)
            )
            if (length := left.first + right.first) >= self.min_words
            and left.edits + right.edits <= self._max_edits(length)
        ]
        length, backward, forward = max(
            candidates, default=(backward.first + forward.first, backward, forward)
        )
        return length >= self.min_words, backward, forward

    def _ends(
        self,
        words: list[int],
        source_words: list[int],
        origin: tuple[int, int],
        direction: int,
        best: Extension,
    ) -> list[Extension]:
        """Return ``best`` and its continuations that add more matching words than edits."""
        lookahead = 2 * self.min_words
        endpoints = (pos + direction * length for pos, length in zip(origin, best))
        tails = (
            directional_slice(text, pos, direction, lookahead)
            for text, pos in zip((words, source_words), endpoints)
        )
        extensions = find_extensions(
            *tails, (0, 0), 1, LENIENT_EDIT_COST, self.lenient_drop
        )
        return [Extension(*map(sum, zip(best, extension))) for extension in extensions]

    def _smallest_hashes(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hashes = arrays.window_hashes(codes, self.seed_words)
        positions = arrays.minimizers(hashes, self.seed_window)
        doc_idx = arrays.offsets_to_group_ids(offsets)
        positions = positions[
            doc_idx[: len(positions)]
            == doc_idx[self.seed_words + self.seed_window - 2 :]
        ]
        positions = positions[arrays.run_offsets(positions)[:-1]]
        # Periodic text yields the same minimizer every period, so keep only one per window.
        runs = arrays.run_offsets(hashes[positions], doc_idx[positions])
        run_ids = arrays.offsets_to_group_ids(runs)
        window_idx = (positions - positions[runs[run_ids]]) // self.seed_window
        window_starts = arrays.run_offsets(run_ids, window_idx)[:-1]
        positions = positions[window_starts]
        return (
            hashes[positions],
            doc_idx[positions],
            positions - offsets[doc_idx[positions]],
            window_idx[window_starts],
        )

    def _chains_of(
        self, positions: list[int], source_positions: list[int]
    ) -> Iterator[tuple[list[int], ...]]:
        """Backtrack chains, best first, stopping at a visited match or a gap over ``max_gap``."""
        scores, predecessors = compute_chain_scores(
            positions, source_positions, 2 * self.max_gap
        )
        visited = {-1}
        for match in sorted(
            range(len(positions)), key=scores.__getitem__, reverse=True
        ):
            xs, ys = [], []
            while match not in visited:
                if (
                    xs
                    and max(xs[-1] - positions[match], ys[-1] - source_positions[match])
                    > self.max_gap
                ):
                    break
                visited.add(match)
                xs.append(positions[match])
                ys.append(source_positions[match])
                match = predecessors[match]
            if len(xs) >= self.chain_seeds:
                yield xs[::-1], ys[::-1]

    def _align(
        self,
        words: np.ndarray,
        source_words: np.ndarray,
        positions: list[int],
        source_positions: list[int],
    ) -> Iterator[tuple[int, ...]]:
        """Extend each seed in both directions, skipping seeds covered by an earlier extension."""
        texts = (words.tolist(), source_words.tolist())
        offset, source_offset = (
            max(side[0] - self.max_gap, 0) for side in (positions, source_positions)
        )
        covered_end = 0
        for x, y in zip(positions, source_positions):
            if x < covered_end:
                continue
            is_passage, backward, forward = self.passage_at(
                *texts, (x - offset, y - source_offset)
            )
            covered_end = x + forward.first
            edits = backward.edits + forward.edits
            if is_passage:
                yield x - backward.first, covered_end, y - backward.second, y + forward.second, edits
