"""What the corpus operators share inside a task: bounded blocks of rows, words and hashes."""

from collections.abc import Iterable, Iterator, Sized
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on about this much text at a time, or on more if it pays for each distinct word.
BLOCK_BYTES = 1 << 20
VOCABULARY_BLOCK_BYTES = 6 << 20
# A ranked hash keeps its upper half and carries its position in the lower half.
RANK_BITS = np.uint64(0xFFFFFFFF00000000)
# So many items are packed at a time, so that each of many buckets gets more than a few.
_PACK_BATCH_SIZE = 1 << 19


class TokenizedTexts(NamedTuple):
    """The words of several texts, end to end, as indices into their vocabulary."""

    vocabulary: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    def codes(self) -> np.ndarray:
        """The code of every word."""
        return hash_words(self.vocabulary)[self.indices]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 32-bit hash of each word."""
    spellings = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh32_intdigest, spellings), np.uint32, len(spellings)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[pieces.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """:func:`split_words` in lower case."""
    return split_words(pc.utf8_lower(texts))


def with_word_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by a last column ``words``: four bytes for each word in lower case."""
    for block in rebatch_by_bytes(batches):
        words = split_lowercase_words(block["text"])
        codes = to_binary(words.codes(), words.offsets)
        yield block.drop_columns("text").append_column("words", codes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks with about so many bytes in one column. No value is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch[text]).to_numpy()
        for first, last in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // block_bytes)
        ):
            yield batch.slice(first, last - first)
    # The worker lives on, idle, while later stages need the executor's memory.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by a key anew, so that no key spans two of them."""
    pending = []
    for batch in filter(len, batches):
        last_group = run_offsets(batch[key].to_numpy())[-2]
        if last_group:
            yield pa.concat_batches([*pending, batch.slice(0, last_group)])
            pending = []
        elif pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch.slice(last_group))
    if pending:
        yield pa.concat_batches(pending)


def pack_by_bucket(items: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that hold the bytes of many items of one ``bucket``, and so are cheap to shuffle."""
    for pieces in batch_by_size(items, _PACK_BATCH_SIZE):
        batch = pa.concat_batches(pieces)
        bucket, names = (
            batch["bucket"].to_numpy(),
            batch.drop_columns("bucket").column_names,
        )
        order = np.argsort(
            bucket.astype(np.min_scalar_type(bucket.max())), kind="stable"
        )
        runs = run_offsets(bucket[order])
        columns = {name: batch[name].to_numpy(zero_copy_only=False) for name in names}
        packed = {
            name: to_binary(column[order], runs) for name, column in columns.items()
        }
        yield pa.record_batch(
            {"bucket": bucket[order[runs[:-1]]].astype(np.int64), **packed}
        )


def batch_by_size(pieces: Iterable[Sized], size: int) -> Iterator[list]:
    """The pieces that are not empty, in lists that end once they hold so many items in all."""
    pending, held = [], 0
    for piece in filter(len, pieces):
        pending.append(piece)
        if (held := held + len(piece)) >= size:
            yield pending
            pending, held = [], 0
    if pending:
        yield pending


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns starts, and where the last one ends."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """For items laid end to end in groups, the group of each."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each group of values."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets behind a binary column without nulls; see :func:`to_binary`."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def binary_to_arrays(column: pa.Array, dtype: type) -> list[np.ndarray]:
    """Each value of a binary column as an array."""
    values, offsets = from_binary(column, dtype)
    return [values[first:last] for first, last in pairwise(offsets.tolist())]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each integer, with the constants of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window of ``width`` integers, in logarithmically many passes."""
    hashes = values.astype(np.uint64)
    for step, factor in zip(
        _doubling_steps(width), splitmix64(np.arange(64)) | np.uint64(1)
    ):
        hashes = hashes[:-step] * factor + hashes[step:]
    return splitmix64(hashes)


def pack_hash_positions(hashes: np.ndarray) -> np.ndarray:
    """Hashes that carry their position, so that a minimum tells where it is. Ties go left."""
    return (hashes & RANK_BITS) | np.arange(len(hashes), dtype=np.uint64)


def unpack_hash_positions(ranked_hashes: np.ndarray) -> np.ndarray:
    """The positions that :func:`ranked` put in."""
    return (ranked_hashes & ~RANK_BITS).view(np.int64)


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest hash in every window. Equal windows choose alike."""
    smallest = pack_hash_positions(hashes)
    for step in _doubling_steps(width):
        smallest = np.minimum(smallest[:-step], smallest[step:])
    return unpack_hash_positions(smallest)


def occurrence_numbers(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each hash has occurred before with the same owner."""
    keys = hashes + owner.astype(np.uint64)
    # A stable sort is several times slower, so it is kept for the few keys that repeat.
    order = np.argsort(keys)
    counts = np.diff(run_offsets(keys[order]))
    repeated = np.sort(order[np.repeat(counts > 1, counts)])
    numbers = np.zeros(len(keys), np.uint64)
    numbers[repeated[np.argsort(keys[repeated], kind="stable")]] = concat_ranges(
        0, counts[counts > 1]
    )
    return numbers


def _doubling_steps(width: int) -> Iterator[int]:
    """By how much to widen a window of one item, again and again, until it has this width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step
