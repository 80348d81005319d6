"""Bin packing of document pieces into as few fixed-length training sequences as possible.

1. Hash-partition the pieces into groups of bounded size, so that each group approximates the length
   distribution of the corpus, and pack each group with :mod:`auditloom.llm.bins`.
2. Packing concentrates a group's free space in a few sequences. Merge the least-filled sequences of
   several groups into a new group and repack, repeating until one group remains.

Packing uses only the lengths. The pieces are shuffled once, to join them to their placements.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from auditloom.llm import arrays, bins
from auditloom.llm.frames import Workspace, hint_hash_join, keep, union
from auditloom.operators.joins import spread

SEQUENCE_TOKENS = 2048

_PLACEMENT_SCHEMA = (
    "serial long, length long, sequence_id long, offset long, is_open boolean"
)
# Number of groups whose open sequences are merged into one group in the next pass.
_FAN_IN = 32


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = 8192
) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Offsets start at 0 and leave no gaps. Every row is packed, so duplicate rows each take up space
    and are distributed across groups like any other rows. Pieces of equal length are processed in
    input order. Other columns pass through and may be null; those with an output column's name are
    overwritten. A length that is null, non-positive or above ``capacity`` raises an error. Empty
    input returns an empty DataFrame.
    """
    piece = struct("*").alias("piece")
    serial = monotonically_increasing_id().alias("serial")
    indexed_pieces = keep(pieces.drop("sequence_id", "offset").select(piece, serial))
    length = coalesce("piece.length", lit(0)).cast("long").alias("length")
    placements = _compute_placements(
        indexed_pieces.select("serial", length), capacity, group_pieces
    )
    return indexed_pieces.join(hint_hash_join(placements), "serial").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and ``pieces`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .withColumn(
            "ids", aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        )
        .withColumn(
            "pieces", transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )


def _compute_placements(
    lengths: DataFrame, capacity: int, group_pieces: int
) -> DataFrame:
    """Compute the placement of each ``serial``. A sequence's id is its first piece's serial."""

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, open_pieces=group_pieces // _FAN_IN)

    piece_count = lengths.count()
    workspace = Workspace(lengths.sparkSession, piece_count)
    group_count = max(math.ceil(piece_count / group_pieces), 1)
    pending = lengths.withColumn("sequence_id", col("serial"))
    finalized = []
    while True:
        sequence_hash = xxhash64(lit(len(finalized)), "sequence_id")
        partitioned = spread(
            pending.withColumn("group", pmod(sequence_hash, lit(group_count))), "group"
        )
        packed = workspace.table(
            partitioned.groupBy("group").applyInArrow(pack, _PLACEMENT_SCHEMA)
        )
        if group_count == 1:
            return union([*finalized, packed])
        finalized.append(packed.filter(~col("is_open")))
        pending = packed.filter("is_open")
        group_count = math.ceil(group_count / _FAN_IN)


def _pack_group(group: pa.Table, capacity: int, open_pieces: int) -> pa.Table:
    """Repack a group without adding sequences, and mark the least-filled ones as open."""
    group = group.sort_by("serial")
    serials, lengths, sequence_ids = (
        group[name].to_numpy() for name in ("serial", "length", "sequence_id")
    )
    by_sequence = np.argsort(sequence_ids, kind="stable")
    initial_bins = np.split(
        by_sequence, arrays.run_offsets(sequence_ids[by_sequence])[1:-1]
    )
    sizes = lengths.tolist()
    sequences = bins.pack_bins(
        sizes, capacity, [items.tolist() for items in initial_bins]
    )
    sequences.sort(key=lambda items: sum(sizes[item] for item in items))

    order = np.concatenate(sequences)
    sequence_offsets = arrays.sizes_to_offsets(list(map(len, sequences)))
    sequence_indices = arrays.offsets_to_group_ids(sequence_offsets)
    token_offsets = arrays.sizes_to_offsets(lengths[order])
    is_open = (np.diff(token_offsets[sequence_offsets]) < capacity) & (
        sequence_offsets[:-1] <= open_pieces
    )
    return pa.table(
        {
            "serial": serials[order],
            "length": lengths[order],
            "sequence_id": serials[order[sequence_offsets[sequence_indices]]],
            "offset": token_offsets[:-1]
            - token_offsets[sequence_offsets[sequence_indices]],
            "is_open": is_open[sequence_indices],
        }
    )
