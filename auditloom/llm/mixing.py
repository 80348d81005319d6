"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Allocate the word budget by weight. Each source is capped at ``max_epochs`` epochs, and any
   shortfall is redistributed among the other sources.
2. Split the budget into equal blocks and assign them to sources by the highest quotient,
   target / (2 * blocks assigned + 1). Shards are filled in that order, so each shard gets a whole
   number of blocks from each source and approximates the overall proportions.
3. Concatenate each source's documents in seeded order, once per epoch, and split them into the
   blocks that fill its quotas. The seed therefore determines the sample, no word is repeated until
   all have been used, and at most one document per source is truncated.

Uses only built-in DataFrame operations. Planning shuffles document sizes rather than text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    shiftright,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from auditloom.llm.frames import KeyedRows, Workspace, keep, unique_column_name
from auditloom.llm.text import select_words, span, total_span_length, word_count

# The source table is ranked in a single task and broadcast, so larger tables are rejected.
MAX_SOURCES = 100_000
# Number of hash bits used to split each source into sections that can be processed in parallel.
_SECTION_BITS = 12


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    ``weights`` maps sources to weights; omitted sources get weight 0. A sequence is instead
    assigned round-robin to the sources in code point order, nulls last. ``budget`` is the mixture
    size as a fraction of the total word count, and ``shards`` is the number of shards.

    Blocks default to one word, so the rounding error per source does not grow with the mixture.
    Set ``shard_blocks`` to use larger blocks, with at most that many per shard. A source whose
    target is less than half a block may then get none.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    shards: int = 16
    shard_blocks: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.budget)
        ):
            raise ValueError(
                "The weights and the budget must be given, finite and not negative."
            )
        counts = (self.max_epochs, self.shards, self.shard_blocks)
        if any(count is not None and count < 1 for count in counts):
            raise ValueError("There must be at least one epoch, shard and block.")


class Mixture:
    """Sampling plan for a mixture of documents with ``doc_id``, ``source`` and ``text`` columns.

    Null is treated as a separate source. Null or empty text has size 0 and is never sampled. Every
    row is a separate document, even if its id is null or duplicated. Quotient ties go to the source
    that sorts first. A text longer than a block spans several blocks. Empty input produces empty
    output. The result is deterministic for the same rows and seed, regardless of partitioning.
    """

    def __init__(self, docs: DataFrame, recipe: Recipe):
        self._docs = docs
        self._rows = KeyedRows(docs)
        self._recipe = recipe
        size = word_count(col("text")).alias("size")
        self._sizes = keep(self._rows.select("doc_id", "source", size))
        with Workspace(docs.sparkSession) as workspace:
            source_sizes = self._sizes.groupBy("source").agg(
                F.sum("size").alias("source_size")
            )
            source_sizes = workspace.table(source_sizes)
            num_sources, num_words = source_sizes.agg(
                F.count("*"), F.sum("source_size")
            ).first()
            if num_sources > MAX_SOURCES:
                raise ValueError(
                    f"{num_sources} sources are too many; group them first."
                )
            self._targets = keep(
                _targets(source_sizes, recipe, recipe.budget * (num_words or 0))
            )

        target_words = round(self._targets.agg(F.sum("target")).first()[0] or 0)
        block_size = (
            target_words / (recipe.shards * recipe.shard_blocks)
            if recipe.shard_blocks
            else 1
        )
        self.block_words = max(math.ceil(block_size), 1)
        self._seats = _apportion_blocks(
            self._targets, round(target_words / self.block_words), recipe.shards
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` that each ``source`` contributes to each ``shard``."""
        previous_total = lag("won", default=0).over(
            Window.partitionBy("place").orderBy("shard")
        )
        return self._seats.select(
            "shard", "source", (col("won") - previous_total).alias("blocks")
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and words ``taken``.

        ``uses`` has one entry per sampled occurrence: its word span and the shard it starts in.
        """
        return self._planned().select(
            "doc_id", "size", "source_size", "target", "taken", "source", "uses"
        )

    def documents(self, shard_column: str | None = None) -> DataFrame:
        """Return one row per sampled occurrence, with ``text`` truncated to the sampled words."""
        sample_col = unique_column_name(self._docs, "use")
        samples = self._planned().select("row", "size", explode("uses").alias("use"))
        is_whole = col("use.end") - col("use.start") == col("size")
        samples = samples.select(
            "row", col("use").withField("is_whole", is_whole).alias(sample_col)
        )

        sample, text = col(sample_col), col("text")
        sampled_text = when(sample["is_whole"], text).otherwise(
            select_words(text, array(sample))
        )
        output_cols = {"text": sampled_text} | (
            {shard_column: sample["shard"]} if shard_column else {}
        )
        return (
            self._rows.attach(samples, "inner")
            .withColumns(output_cols)
            .drop(sample_col)
        )

    def _planned(self) -> DataFrame:
        recipe = self._recipe
        block_size = self.block_words
        shard_ends = self._seats.groupBy("place").agg(
            sort_array(collect_list(col("won") * block_size)).alias("shard_ends")
        )
        allocated_words = array_max("shard_ends").alias("drawn")
        allocations = self._targets.join(shard_ends, "place")
        allocations = allocations.select(
            "place", "source_size", "target", "shard_ends", allocated_words
        )
        positions = _assign_positions(self._sizes, self._targets, recipe.seed)
        plan = positions.join(broadcast(allocations), "place").withColumn(
            "uses", _epoch_spans(recipe)
        )
        return plan.withColumn("taken", total_span_length(col("uses")))


def _targets(source_sizes: DataFrame, recipe: Recipe, word_budget: float) -> DataFrame:
    """Assign each source an index (``place``) and a ``target`` word count by water-filling.

    Sources are exhausted in ascending order of capacity per unit weight. For each source, compute
    the words per unit weight that the remaining sources would get if all preceding ones were
    exhausted. The actual allocation rate is the maximum of these values.
    """
    global_window = Window.partitionBy(lit(True))
    source_index = (
        row_number().over(global_window.orderBy(col("source").asc_nulls_last())) - 1
    )
    weight = col("weight")
    capacity = col("source_size") * recipe.max_epochs
    exhaustion_window = global_window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "place"
    )
    preceding_window = exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    remaining_window = global_window.orderBy(desc("dryness")).rowsBetween(
        *cumulative_frame
    )
    allocation_rate = try_divide(
        word_budget - col("dry_words"), F.sum(weight).over(remaining_window)
    )
    uncapped_target = coalesce(weight * F.max("level").over(global_window), lit(0.0))
    return (
        source_sizes.withColumn("place", source_index)
        .withColumn("weight", _source_weight(recipe.weights))
        .withColumn("dryness", row_number().over(exhaustion_window))
        .withColumn(
            "dry_words", coalesce(F.sum(capacity).over(preceding_window), lit(0))
        )
        .withColumn("level", allocation_rate)
        .select(
            "source",
            "place",
            "source_size",
            least(uncapped_target, capacity).alias("target"),
        )
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[col("place") % len(weights)]
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_source)).cast("array<string>"),
        lit(list(by_source.values())).cast("array<double>"),
    )
    mapped_weight = coalesce(try_element_at(weight_map, "source"), lit(0.0))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _apportion_blocks(
    targets: DataFrame, num_blocks: int, num_shards: int
) -> DataFrame:
    """Return each source's cumulative block count (``won``) at the end of each ``shard``.

    Rounding the exact shares of n sources changes their total by at most n / 2. A source's
    allocation is therefore bounded by its rounded shares of (total - n) and (total + n) blocks.
    Only the quotients between these bounds, about 2n per shard, need to be ranked.
    """
    shard_window = Window.partitionBy("shard")
    block_index = col("seat")
    cumulative_blocks = floor((col("shard") + 1).cast("long") * num_blocks / num_shards)
    share = coalesce(try_divide("target", F.sum("target").over(shard_window)), lit(0.0))
    margin = F.count("*").over(shard_window)
    quotient_window = shard_window.orderBy(
        (col("target") / (2 * block_index + 1)).desc(), "place", "seat"
    )
    return (
        targets.withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))
        .withColumn(
            "sure", floor(share * greatest(cumulative_blocks - margin, lit(0)) + 0.5)
        )
        .withColumn("most", floor(share * (cumulative_blocks + margin) + 0.5))
        .withColumn("open", cumulative_blocks - F.sum("sure").over(shard_window))
        .withColumn("seat", explode(sequence("sure", "most")))
        .withColumn("wins", row_number().over(quotient_window) <= col("open"))
        .groupBy("shard", "place", "source")
        .agg((F.min("sure") + count_if("wins")).alias("won"))
    )


def _assign_positions(doc_sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add ``position``, the offset of each document's first word within its source."""
    source_indices = broadcast(targets.select(col("source").alias("listed"), "place"))
    hashed_docs = (
        doc_sizes.join(source_indices, col("source").eqNullSafe(col("listed")))
        .withColumn("lot", xxhash64(lit(seed), "row"))
        .withColumn("section", shiftright("lot", 64 - _SECTION_BITS))
    )

    def count_preceding_words(window: Window) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(cumulative_window) - col("size")

    key_cols = ["place", "section"]
    section_start = count_preceding_words(
        Window.partitionBy("place").orderBy("section")
    ).alias("section_start")
    sections = (
        hashed_docs.groupBy(*key_cols)
        .agg(F.sum("size").alias("size"))
        .select(*key_cols, section_start)
    )
    offset_in_section = count_preceding_words(
        Window.partitionBy(*key_cols).orderBy("lot", "row")
    )
    return hashed_docs.join(sections, key_cols).withColumn(
        "position", col("section_start") + offset_in_section
    )


def _epoch_spans(recipe: Recipe) -> Column:
    """Return the span of a document covered by the allocated blocks in each epoch."""

    def build_span(epoch: Column) -> Column:
        offset = col("position") + epoch * col("source_size")
        shard = F.size(F.filter("shard_ends", lambda end: end <= offset))
        return span(lit(0), least("size", col("drawn") - offset)).withField(
            "shard", shard
        )

    epochs = sequence(lit(0), lit(recipe.max_epochs - 1))
    return F.filter(
        transform(epochs, build_span), lambda epoch_span: epoch_span["end"] > 0
    )
