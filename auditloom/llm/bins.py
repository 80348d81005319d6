"""Bin packing for a bounded group of items: best-fit decreasing followed by local search.

The search swaps items to increase the sum of squared bin loads. Moving d tokens from a bin with
load b to one with load a changes that sum by 2d(a + d - b), so a swap is an improvement if and only
if the receiver ends up fuller than the donor was. Such swaps concentrate the free space in fewer
and fewer bins until those are empty, and the search is guaranteed to terminate.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

# The indices of zero, one or two items from the same bin.
Bundle = tuple[int, ...]


def pack_bins(
    sizes: Sequence[int], capacity: int, initial_bins: list[list[int]] | None = None
) -> list[list[int]]:
    """Pack items into bins and return each bin as a list of indices into ``sizes``.

    Sizes must be between 1 and ``capacity``. The search starts from the best-fit packing, or from
    ``initial_bins`` if that uses fewer bins.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    best_fit = best_fit_decreasing(sizes, capacity)
    return SwapSearch(
        sizes, capacity, min(best_fit, initial_bins or best_fit, key=len)
    ).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = 0
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        size = sizes[item]
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << (free_space - size)
    return bins


class SwapSearch:
    """Local search over underfull bins using moves, one-for-one swaps and two-for-one swaps."""

    def __init__(self, sizes: Sequence[int], capacity: int, bins: list[list[int]]):
        self._sizes = sizes
        self._capacity = capacity
        self._bins = bins
        self._fills = [sum(sizes[item] for item in items) for items in bins]
        # Candidate bundles by underfull bin and total size; _donors is the inverted index.
        self._bundles: dict[int, dict[int, Bundle]] = {}
        self._donors: list[dict[int, Bundle]] = [{} for _ in range(capacity)]
        self._sizes_on_offer = 0
        for index in range(len(bins)):
            self._enlist(index)

    def run(self) -> list[list[int]]:
        """Apply improving swaps until none remain or the bin count reaches its lower bound."""
        min_bins = -(-sum(self._fills) // self._capacity)
        improved = True
        while improved and sum(map(bool, self._bins)) > min_bins:
            improved = False
            for receiver in sorted(
                self._bundles, key=lambda index: -self._fills[index]
            ):
                while receiver in self._bundles and (
                    swap := next(self._gains(receiver), None)
                ):
                    self._exchange(receiver, *swap)
                    improved = True
        return [items for items in self._bins if items]

    def _gains(self, receiver: int) -> Iterator[tuple[Bundle, int, Bundle]]:
        """Yield improving swaps as ``(outgoing, donor, incoming)``, largest load gain first."""
        load = self._fills[receiver]
        bundles = {0: (), **self._bundles[receiver]}
        gain_mask = 0
        for size in bundles:
            gain_mask |= self._sizes_on_offer >> size
        gain_mask &= (2 << (self._capacity - load)) - 2
        while gain_mask:
            gain = gain_mask.bit_length() - 1
            gain_mask ^= 1 << gain
            for size, outgoing in bundles.items():
                if not self._sizes_on_offer >> (size + gain) & 1:
                    continue
                for donor, incoming in self._donors[size + gain].items():
                    is_improvement = (
                        self._fills[donor] < load + gain and donor != receiver
                    )
                    if is_improvement and len(outgoing) + len(incoming) <= 3:
                        yield outgoing, donor, incoming

    def _exchange(
        self, receiver: int, outgoing: Bundle, donor: int, incoming: Bundle
    ) -> None:
        for index, removed, added in (
            (receiver, outgoing, incoming),
            (donor, incoming, outgoing),
        ):
            self._delist(index)
            items = [item for item in self._bins[index] if item not in removed] + list(
                added
            )
            self._bins[index], self._fills[index] = items, sum(
                self._sizes[item] for item in items
            )
            self._enlist(index)

    def _enlist(self, index: int) -> None:
        if not 0 < self._fills[index] < self._capacity:
            return
        sizes = self._sizes
        items_by_size = defaultdict(list)
        for item in self._bins[index]:
            items_by_size[sizes[item]].append(item)
        candidates = [item for group in items_by_size.values() for item in group[:2]]
        pairs = {sizes[i] + sizes[j]: (i, j) for i, j in combinations(candidates, 2)}
        self._bundles[index] = pairs | {sizes[item]: (item,) for item in candidates}
        for size, bundle in self._bundles[index].items():
            self._donors[size][index] = bundle
            self._sizes_on_offer |= 1 << size

    def _delist(self, index: int) -> None:
        for size in self._bundles.pop(index):
            del self._donors[size][index]
            self._sizes_on_offer ^= (not self._donors[size]) << size
