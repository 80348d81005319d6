"""Near-duplicate document clustering using Order MinHash, verified by banded alignment.

The clusters match those from verifying all pairs in every bucket, but those pairs are never
materialized, so a single bucket can hold a third of the corpus:

1. Deduplicate documents with identical word sequences, keeping the first.
2. Align each bucket member with one pivot, the bucket's most central member. This links almost all
   near duplicates in linear time. A bucket whose members now share a component is resolved.
3. Filter the members of unresolved buckets by shingle overlap. A member can link to another
   component only if most of its shingles occur there, which excludes boilerplate-only matches.
4. Compare the remaining candidates exhaustively, in tiles of bounded size.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from auditloom.llm import arrays, order_minhash
from auditloom.llm.frames import (
    KeyedRows,
    Workspace,
    hint_hash_join,
    filter_duplicate_keys,
)
from auditloom.llm.order_minhash import OrderMinHash
from auditloom.operators.graphs import connected_components
from auditloom.operators.joins import skew_join, spread

# Approximate limits on the number of texts and the total shingles on each side of a tile.
TILE_TEXTS, TILE_SHINGLES = 200, 1_000_000


def group_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``cluster_id`` (the cluster's lowest ``doc_id``) and a ``kept`` flag to each row.

    A cluster is a connected component of linked documents; exactly one of its rows is kept.
    Case and whitespace are ignored, so all null, empty and blank texts form one cluster. A text
    shorter than a shingle links only to texts with the same words. Texts are compared in full,
    regardless of length. Each row is a separate document, so repeated rows count as duplicates.
    Null ids sort last. The similarity threshold is inclusive. Existing columns with an output
    column's name are overwritten, and empty input returns an empty DataFrame.
    """
    rows = KeyedRows(docs)
    cluster_ids = rows.select(col("doc_id").alias("cluster_id")).withColumnRenamed(
        "row", "keeper"
    )
    clusters = skew_join(_assign_representatives(rows, method), cluster_ids, ["keeper"])
    is_kept = col("row") == col("keeper")
    return rows.attach(
        clusters.select("row", "cluster_id", is_kept.alias("kept")), "inner"
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as kept, unchanged."""
    rows = KeyedRows(docs)
    representatives = _assign_representatives(rows, method).filter(
        col("row") == col("keeper")
    )
    return rows.attach(representatives.select("row"), "left_semi")


def _assign_representatives(rows: KeyedRows, method: OrderMinHash) -> DataFrame:
    """Map each ``row`` to its ``keeper``, the first row of its cluster."""
    texts = rows.texts()
    with rows.workspace() as workspace:
        sketches = workspace.table(
            texts.mapInArrow(method.sketch, order_minhash.SKETCH_SCHEMA)
        )
        first_rows = workspace.table(
            sketches.groupBy("digest").agg(F.min("row").alias("first"))
        )
        unique_sketches = sketches.join(
            first_rows.select(col("first").alias("row")), "row", "left_semi"
        )
        buckets = unique_sketches.select("row", explode("keys").alias("key"))
        members = workspace.table(filter_duplicate_keys(buckets))

        words = texts.mapInArrow(arrays.with_word_codes, "row long, words binary")
        words = workspace.table(
            words.join(
                hint_hash_join(members.select("row").distinct()), "row", "left_semi"
            )
        )
        components = _find_components(members, words, method, workspace)

        row_to_first = skew_join(
            sketches.select("row", "digest"), first_rows, ["digest"]
        )
        clustered = skew_join(
            row_to_first, components.toDF("first", "component"), ["first"], "left"
        )
        return rows.keep(
            clustered.select("row", coalesce("component", "first").alias("keeper"))
        )


def _find_components(
    members: DataFrame, words: DataFrame, method: OrderMinHash, workspace: Workspace
) -> DataFrame:
    components = connected_components(
        _links_to_pivots(members, words, method), workspace
    )
    labelled = members.join(components.withColumnRenamed("node", "row"), "row", "left")
    labelled = labelled.select(
        "key", "row", coalesce("component", "row").alias("component")
    )
    unresolved = workspace.table(_filter_cross_component_keys(labelled, "key"))
    if unresolved.isEmpty():
        return components
    candidates = workspace.table(_filter_by_shingle_overlap(unresolved, words, method))
    if candidates.isEmpty():
        return components
    tiles = _group_by_block_pair(
        _filter_cross_component_keys(unresolved.join(candidates, "row"), "key"), words
    )
    new_links = tiles.applyInArrow(
        lambda tile: method.connect_tile(tile), order_minhash.LINK_SCHEMA
    )
    new_links = workspace.table(new_links)
    if new_links.isEmpty():
        return components
    return connected_components(new_links.union(components), workspace)


def _links_to_pivots(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the verified links between each bucket's members and its pivot.

    The pivot is the member with the largest total bucket size. This favors the original of many
    near duplicates, since it appears in all of their largest buckets.
    """
    centrality = members.groupBy("row").agg(F.sum("count").alias("centrality"))
    pivots = members.join(centrality, "row").groupBy("key")
    pivots = pivots.agg(F.max(struct("centrality", "row"))["row"].alias("target"))
    pairs = skew_join(
        members.select("key", col("row").alias("source")), pivots, ["key"]
    )
    pairs = (
        pairs.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    for side in ("source", "target"):
        pairs = skew_join(pairs, words.toDF(side, f"{side}_words"), [side])
    return pairs.mapInArrow(method.verify_pairs, order_minhash.LINK_SCHEMA)


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in more than one ``component``."""
    spans_components = F.min("component") != F.max("component")
    shared_keys = (
        df.groupBy(key)
        .agg(spans_components.alias("is_mixed"))
        .filter("is_mixed")
        .select(key)
    )
    return skew_join(df, shared_keys, [key])


def _filter_by_shingle_overlap(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``row`` and ``size`` for texts that share enough shingles with other components."""
    texts = spread(members.select("row", "component").distinct(), "row").join(
        words, "row"
    )
    shingles = texts.mapInArrow(method.list_shingles, order_minhash.SHINGLE_SCHEMA)
    overlap_counts = (
        _filter_cross_component_keys(shingles, "shingle").groupBy("row", "size").count()
    )
    min_overlap = method.similarity * col("size") - order_minhash.ROUNDING_TOLERANCE
    return overlap_counts.filter(col("count") >= min_overlap).drop("count")


def _group_by_block_pair(members: DataFrame, words: DataFrame) -> GroupedData:
    """Split each bucket into blocks and group the texts by the block pairs to compare.

    A large bucket is dominated by one ``main`` component. That component's blocks are numbered last
    and are paired only with blocks from other components.
    """
    load = F.sum(greatest(col("size"), lit(TILE_SHINGLES // TILE_TEXTS))).alias("load")
    is_large = F.sum("load") > TILE_SHINGLES
    main_load = when(is_large, F.max("load")).otherwise(0)
    layouts = (
        members.groupBy("key", "component")
        .agg(load)
        .groupBy("key")
        .agg(
            when(is_large, F.max(struct("load", "component"))["component"]).alias(
                "main"
            ),
            ceil(main_load / TILE_SHINGLES).alias("main_blocks"),
            ceil((F.sum("load") - main_load) / TILE_SHINGLES).alias("blocks"),
        )
    )
    is_main = col("component") == col("main")
    row_hash = xxhash64("row")
    block_count = col("blocks")
    main_block_count = col("main_blocks")
    other_block = col("other")
    block = when(is_main, block_count + pmod(row_hash, main_block_count)).otherwise(
        pmod(row_hash, block_count)
    )
    pair_count = when(is_main, block_count).otherwise(block_count + main_block_count)
    tile_rows = (
        skew_join(members, layouts, ["key"])
        .join(words, "row")
        .withColumn("other", explode(sequence(lit(0), pair_count - 1)))
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        .withColumns(
            {"is_left": block <= other_block, "is_right": block >= other_block}
        )
    )
    return spread(tile_rows, "key", "low", "high").groupBy("key", "low", "high")
