"""Pairwise alignment of hash sequences using furthest-reaching diagonals.

A diagonal is a fixed offset between positions in the two sequences. For each edit count, only the
furthest-reaching point on each diagonal is stored (Ukkonen, "Algorithms for approximate string
matching", 1985). Running time is roughly O(n + d^2) for sequence length n and d edits.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# With this edit cost, the alignment score increases wherever matches outnumber edits.
LENIENT_EDIT_COST = 2
_UNREACHED = -(1 << 40)
# Items to inspect after an exact match; usually enough to rule out further extension.
_LOOKAHEAD = 40


def banded_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> int | None:
    """Return the edit distance, or None if it exceeds ``max_edits``, which bounds the band."""
    target_diag = len(second) - len(first)
    if abs(target_diag) > max_edits:
        return None
    center = max_edits + 1
    furthest = np.full(2 * center + 1, _UNREACHED)
    furthest[center] = -1
    for edits in range(max_edits + 1):
        edits_left = max_edits - edits
        low = max(-edits, target_diag - edits_left)
        high = min(edits, target_diag + edits_left)
        diagonals = np.arange(low, high + 1)
        band = furthest[center + low - 1 : center + high + 2]
        limit = np.minimum(len(first), len(second) - diagonals)
        pos = np.minimum(
            np.maximum(np.maximum(band[1:-1], band[2:]) + 1, band[:-2]), limit
        )
        active = np.flatnonzero((pos >= np.maximum(-diagonals, 0)) & (pos < limit))
        for i in active[
            first[pos[active]] == second[pos[active] + diagonals[active]]
        ].tolist():
            pos[i] += _common_prefix_length(first[pos[i] :], second[pos[i] + low + i :])
        band[1:-1] = pos
        if furthest[center + target_diag] == len(first):
            return edits
    return None


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    limit = min(len(first), len(second))
    start = 0
    chunk_size = 256
    while start < limit:
        end = min(start + chunk_size, limit)
        mismatches = first[start:end] != second[start:end]
        if mismatches[offset := mismatches.argmax()]:
            return start + offset
        start, chunk_size = end, 2 * chunk_size
    return limit


class Extension(NamedTuple):
    """The aligned length in each sequence and the number of edits."""

    first: int
    second: int
    edits: int


def extend(
    first: list[int],
    second: list[int],
    origin: tuple[int, int],
    direction: int,
    edit_cost: float,
    max_drop: float,
) -> Extension:
    """Return the best-scoring extension from a pair of offsets, forward (1) or backward (-1)."""
    return find_extensions(first, second, origin, direction, edit_cost, max_drop)[-1]


def find_extensions(
    first: list[int],
    second: list[int],
    origin: tuple[int, int],
    direction: int,
    edit_cost: float,
    max_drop: float,
) -> list[Extension]:
    """Return each extension that improves the best score, ending with :func:`extend`'s result.

    The score is the mean of the two aligned lengths minus ``edit_cost`` per edit. X-drop pruning
    discards a diagonal once it falls ``max_drop`` below the best score (Zhang et al., "A greedy
    algorithm for aligning DNA sequences", 2000).
    """
    x, y = (offset - (direction < 0) for offset in origin)
    remaining_x, remaining_y = (
        origin if direction < 0 else (len(first) - x, len(second) - y)
    )
    extensions = [Extension(0, 0, 0)]
    best_score = 0.0
    edits = 0
    frontier = {0: 0}
    while frontier:
        next_frontier: dict[int, int] = {}
        for diag, pos in frontier.items():
            limit = min(remaining_x, remaining_y - diag)
            if pos > limit:
                continue
            shifted_y = y + direction * diag
            while (
                pos < limit
                and first[x + direction * pos] == second[shifted_y + direction * pos]
            ):
                pos += 1
            score = pos + diag / 2 - edit_cost * edits
            if score > best_score:
                extensions.append(Extension(pos, pos + diag, edits))
                best_score = score
            if not edits:
                band_width = int(max_drop / (edit_cost - 0.5)) + 2
                lookahead = directional_slice(
                    first, origin[0] + direction * pos, direction, _LOOKAHEAD
                )
                candidates = directional_slice(
                    second,
                    origin[1] + direction * pos,
                    direction,
                    _LOOKAHEAD + band_width,
                )
                if not _may_gain(lookahead, set(candidates), edit_cost, max_drop):
                    return extensions
            if score - edit_cost >= best_score - max_drop:
                for next_diag, next_pos in (
                    (diag - 1, pos + 1),
                    (diag, pos + 1),
                    (diag + 1, pos),
                ):
                    if next_frontier.get(next_diag, -1) < next_pos:
                        next_frontier[next_diag] = next_pos
        frontier, edits = next_frontier, edits + 1
    return extensions


def directional_slice(
    items: list[int], pos: int, direction: int, count: int
) -> list[int]:
    """Return up to ``count`` items from offset ``pos``, reading forward (1) or backward (-1)."""
    return (
        items[pos : pos + count]
        if direction > 0
        else items[max(pos - count, 0) : pos][::-1]
    )


def _may_gain(
    lookahead: list[int], candidates: set[int], edit_cost: float, max_drop: float
) -> bool:
    """Check whether an extension starting with an edit could improve the score, ignoring order."""
    if not (lookahead and candidates):
        return False
    score = 0.5 - edit_cost if lookahead[0] in candidates else 0.0
    for item in lookahead:
        score += 1 if item in candidates else 1 - edit_cost
        if score > -1e-9 or score < -max_drop:
            return score > -1e-9
    return len(lookahead) == _LOOKAHEAD


def lenient_extension_lengths(
    queries: np.ndarray, targets: np.ndarray, max_drop: float
) -> np.ndarray:
    """Return how far into each query its best alignment with the paired target row can extend.

    Uses ``LENIENT_EDIT_COST`` and is vectorized over all pairs. Scores are doubled to keep them
    integral, and each column is offset by its cumulative gap cost, which reduces gap handling to
    a running maximum.
    """
    num_pairs, length = queries.shape
    gap_cost = 2 * LENIENT_EDIT_COST - 1
    dtype = np.min_scalar_type(-8 * length)
    gap_offsets = gap_cost * np.arange(length + 1, dtype=dtype)[:, None]
    scores = np.zeros((length + 1, num_pairs), dtype)
    best_scores = np.zeros(num_pairs, dtype)
    active = np.arange(num_pairs)
    ends = np.zeros(num_pairs, int)
    targets = np.ascontiguousarray(targets.T)
    for pos in range(length):
        if not len(active):
            break
        match_bonus = (targets == queries[active, pos]) * dtype.type(
            2 * LENIENT_EDIT_COST
        )
        diag_scores = scores[:-1] + match_bonus + 1
        scores -= gap_cost
        np.maximum(scores[1:], diag_scores, out=scores[1:])
        step = 1
        while step * gap_cost <= 2 * max_drop and step <= length:
            scores[step:] = np.maximum(scores[step:], scores[:-step])
            step *= 2
        current_max = (scores - gap_offsets).max(axis=0)
        ends[active[current_max >= best_scores]] = pos + 1
        best_scores = np.maximum(best_scores, current_max)
        unpruned = np.flatnonzero(current_max >= best_scores - 2 * max_drop)
        if 4 * len(unpruned) < 3 * len(active):
            active = active[unpruned]
            best_scores = best_scores[unpruned]
            scores = scores.take(unpruned, axis=1)
            targets = targets.take(unpruned, axis=1)
    return ends


def extension_upper_bounds(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a cheap upper bound on :func:`lenient_extension_lengths` for all query-target pairs.

    An item counts as a match if it occurs anywhere in the target row. Each score encodes its
    position in the remainder modulo ``scale``, so the maximum also gives the argmax.
    """
    scale = queries.shape[1] + 1
    vocab = pc.unique(pa.array(min(queries, targets, key=len).ravel()))
    query_indices, target_indices = (
        pc.index_in(side.ravel(), vocab)
        .fill_null(len(vocab))
        .to_numpy()
        .reshape(side.shape)
        for side in (queries, targets)
    )
    deltas = np.full(
        (len(vocab) + 1, len(targets)), -scale - 1, np.min_scalar_type(-scale * scale)
    )
    deltas[target_indices, np.arange(len(targets))[:, None]] = scale - 1
    deltas[-1] = -scale - 1
    best_scores = np.zeros((len(queries), len(targets)), deltas.dtype)
    # Size the blocks to fit in the CPU cache.
    block_rows = max((1 << 16) // len(targets), 1)
    for start in range(0, len(queries), block_rows):
        block = best_scores[start : start + block_rows]
        scores = np.zeros_like(block)
        for column in query_indices[start : start + block_rows].T:
            scores += deltas.take(column, axis=0)
            np.maximum(block, scores, out=block)
    return -best_scores % scale
