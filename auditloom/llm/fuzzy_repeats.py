"""Remove passages that are exact or fuzzy duplicates of earlier text.

1. Join seeds by key. Each seed is matched only with the first occurrence of its key, so a passage
   shared by a third of all documents produces one match per copy rather than all pairs.
2. Chain the matches between two texts in order, with gap penalties, using a Fenwick tree.
3. Fetch each chain's surrounding words and align them to find the exact passage boundaries.
4. Seeds are sparse, and a first occurrence may be only a fragment, so compare every uncovered word
   n-gram with all its earlier occurrences and run steps 2 and 3 on those that align. A prefilter
   first discards nearly all n-grams, with no false negatives.

Only word hashes are shuffled until the passages are removed.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from auditloom.llm import arrays, chaining, rematching, screening
from auditloom.llm.chaining import PassageSearch
from auditloom.llm.frames import KeyedRows, Workspace, hint_hash_join, id_type, union
from auditloom.llm.text import (
    complement_spans,
    merge_spans,
    select_words,
    total_span_length,
)
from auditloom.operators.joins import skew_join, spread

# There is one anchor per word, so anchors are shuffled in up to _PARTS sequential passes to limit
# disk usage. A task holds one bucket of anchors, or one tile with _TILE_SIDE anchors per side.
_PARTS = 6
_PART_WORDS = 4_000_000
_BUCKET_WORDS = 250_000
_TILE_SIDE = 4096
# The prefilter shuffles less data per word, so it needs fewer passes. Each of its tiles holds two
# slices of a family, each of about _SLICE_WORDS words.
_SCREEN_PARTS, _SLICE_WORDS = 3, 1_500_000
# A gap longer than any text, so that chains are aligned against the full texts.
_UNBOUNDED_GAP = 1 << 28


def remove_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove passages that already occur in a lower ``doc_id`` or earlier in the same ``text``.

    ``passages`` lists each passage's ``start`` and ``end`` word offsets, source and ``edits``.
    ``spans`` lists the merged word ranges that were removed. Texts without duplicates, including
    null and empty ones, are unchanged. Texts are searched in full, regardless of length.

    Every row is a separate document, so a duplicate row counts as a later copy. Null ids sort last.
    If a passage has several sources, the earliest is reported. Existing columns with the same name
    as an output column are overwritten. Empty input produces empty output.
    """
    keyed_rows = KeyedRows(docs)
    passages = _find_passages(keyed_rows, search)
    details = struct(
        "start", "end", "source_doc_id", "source_start", "source_end", "edits"
    )
    by_row = passages.groupBy("row").agg(
        sort_array(collect_set(details)).alias("passages")
    )
    duplicates = by_row.join(merge_spans(passages), "row")

    text, spans = col("text"), col("spans")
    # The byte length is an upper bound on the word count and avoids scanning the text.
    remaining_text = select_words(text, complement_spans(spans, octet_length(text)))
    array_columns = {name: coalesce(name, array()) for name in ("passages", "spans")}
    cleaned_text = when(spans.isNull(), text).otherwise(remaining_text)
    return keyed_rows.attach(duplicates).withColumns(
        {"text": cleaned_text, **array_columns}
    )


def _find_passages(keyed_rows: KeyedRows, search: PassageSearch) -> DataFrame:
    texts = keyed_rows.texts("doc_id")
    schema = f"row long, doc_id {id_type(texts).simpleString()}, words binary"
    with keyed_rows.workspace() as workspace:
        words = workspace.table(texts.mapInArrow(arrays.with_word_codes, schema))
        num_words = _sum_column(words, F.length("words")) // 4
        chains = workspace.table(
            _chain_matches(_match_first_occurrences(words, num_words, search), search)
        )
        first_pass = _align_chains(chains, words, search, workspace)

        words = workspace.table(
            words.join(hint_hash_join(merge_spans(first_pass)), "row", "left"),
            superseding=words,
        )
        candidates = _suspects(
            words.drop("doc_id"),
            num_words,
            screening.PassagePrefilter(search),
            workspace,
        )
        words = workspace.table(
            words.join(hint_hash_join(candidates), "row"), superseding=words
        )
        unbounded_search = replace(search, max_gap=_UNBOUNDED_GAP, chain_seeds=1)
        chains = workspace.table(
            _chain_matches(
                _match_remaining_anchors(words, num_words, search, workspace),
                unbounded_search,
            )
        )
        second_pass = _align_chains(
            chains, words.drop("spans", "suspects"), unbounded_search, workspace
        )
        return keyed_rows.keep(first_pass.unionByName(second_pass))


def _chain_matches(matches: DataFrame, search: PassageSearch) -> DataFrame:
    sort_keys = ("row", "source_row", "at", desc("source_at"))
    sorted_matches = spread(matches, "row").sortWithinPartitions(*sort_keys)
    return sorted_matches.mapInArrow(search.chains, chaining.CHAIN_SCHEMA)


def _align_chains(
    chains: DataFrame, words: DataFrame, search: PassageSearch, workspace: Workspace
) -> DataFrame:
    row_keys = chains.select(
        explode(array("row", "source_row")).alias("row")
    ).distinct()
    words = workspace.table(words.join(hint_hash_join(row_keys), "row", "left_semi"))
    schema = f"source_doc_id {id_type(words).simpleString()}, {chaining.PASSAGE_SCHEMA}"
    passages = _attach_word_hashes(chains, words, search).mapInArrow(
        search.passages, schema
    )
    return workspace.table(passages, superseding=words)


def _match_first_occurrences(
    words: DataFrame, num_words: int, search: PassageSearch
) -> DataFrame:
    pack_seeds = partial(
        search.seeds, buckets=4 * num_words // (search.seed_window * _BUCKET_WORDS) + 1
    )
    seeds = (
        words.drop("doc_id")
        .mapInArrow(pack_seeds, chaining.SEED_SCHEMA)
        .repartition("bucket")
    )
    sorted_seeds = seeds.sortWithinPartitions("bucket")
    return sorted_seeds.mapInArrow(chaining.matches_with_first, chaining.MATCH_SCHEMA)


def _suspects(
    words: DataFrame,
    num_words: int,
    prefilter: screening.PassagePrefilter,
    workspace: Workspace,
) -> DataFrame:
    """Return the candidate spans per ``row`` that may contain an anchor of an uncovered passage."""
    segments = _find_candidate_segments(words, num_words, prefilter, workspace)
    start = col("start")
    length = col("length")
    num_slices = col("slices")
    families = segments.groupBy("family").agg(F.sum(length).alias("size"))
    families = workspace.table(
        families.withColumn("slices", ceil(col("size") / _SLICE_WORDS))
    )
    sliced = skew_join(segments, families.drop("size"), ["family"])
    by_row = sliced.groupBy("row").agg(
        collect_list(struct(*sliced.drop("row").columns))
    )
    short_codes = words.drop("spans").mapInArrow(
        screening.with_short_codes, "row long, words binary"
    )
    texts = workspace.table(
        short_codes.join(hint_hash_join(by_row.toDF("row", "own")), "row"),
        superseding=segments,
    )

    slice_id = pmod(xxhash64("row", start), num_slices)
    other_slice_id = col("other")
    tiles = (
        texts.select("row", "words", inline("own"))
        .withColumn("words", substring("words", 2 * start + 1, 2 * length))
        .withColumn("other", explode(sequence(lit(0), num_slices - 1)))
        .withColumn(
            "tile",
            xxhash64(
                "family",
                least(slice_id, other_slice_id),
                greatest(slice_id, other_slice_id),
            ),
        )
        .select("tile", "row", "start", "asks", "offers", "words")
    )

    def prefilter_batch(batch: DataFrame) -> DataFrame:
        sorted_tiles = batch.repartition("tile").sortWithinPartitions("tile")
        return sorted_tiles.mapInArrow(prefilter.suspects, screening.CANDIDATE_SCHEMA)

    num_batches = _wave_count(
        _sum_column(families, col("size") * num_slices) // 2, num_words
    )
    spans = merge_spans(
        _process_in_batches(
            tiles, num_batches, prefilter_batch, lambda df: df.distinct(), workspace
        )
    )
    return workspace.table(
        spans.withColumnRenamed("spans", "suspects"), superseding=texts
    )


def _find_candidate_segments(
    words: DataFrame,
    num_words: int,
    prefilter: screening.PassagePrefilter,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``start`` and ``length`` of the segments around each row's links, per family."""
    num_parts = min(num_words // _PART_WORDS + 1, _SCREEN_PARTS)
    num_buckets = num_words // (num_parts * _BUCKET_WORDS) + 1

    def find_links(part: int) -> DataFrame:
        pack_heads = partial(
            prefilter.heads, part=part, parts=num_parts, buckets=num_buckets
        )
        heads = words.mapInArrow(pack_heads, screening.HEAD_SCHEMA).repartition(
            "bucket"
        )
        sorted_heads = heads.sortWithinPartitions("bucket")
        return workspace.table(
            sorted_heads.mapInArrow(prefilter.links, screening.LINK_SCHEMA)
        )

    cell = floor(col("at") / screening.CELL_WORDS).alias("cell")
    start = greatest(F.min("at") - prefilter.margin, lit(0))
    length = F.max("at") + prefilter.margin - start
    role_flags = (bool_or(role).alias(role) for role in ("asks", "offers"))
    links_by_cell = union(map(find_links, range(num_parts))).groupBy(
        "family", "row", cell
    )
    return workspace.table(
        links_by_cell.agg(
            start.alias("start"), length.alias("length"), *role_flags
        ).drop("cell")
    )


def _match_remaining_anchors(
    annotated_words: DataFrame,
    num_words: int,
    search: PassageSearch,
    workspace: Workspace,
) -> DataFrame:
    """Match each anchor outside ``spans`` with its earliest occurrence that yields a passage."""
    words = annotated_words.select("row", "words")
    num_candidates = _sum_column(annotated_words, total_span_length(col("suspects")))
    num_parts = min(num_candidates // max(num_words // _PARTS, _PART_WORDS) + 1, _PARTS)
    context = _slice_context(
        "words", col("at"), col("at") + search.anchor_words, search
    )

    def match_part(part: int) -> DataFrame:
        def match_batch(batch: DataFrame) -> DataFrame:
            with_context = skew_join(batch, words, ["row"]).withColumn("words", context)
            sorted_tiles = spread(with_context, "tile").sortWithinPartitions(
                "tile", "asks", "row", "at"
            )
            return sorted_tiles.mapInArrow(rematcher.matches, chaining.MATCH_SCHEMA)

        num_buckets = num_candidates // (num_parts * _BUCKET_WORDS) + 1
        rematcher = rematching.AnchorRematcher(
            search, part, num_parts, num_buckets, _TILE_SIDE
        )
        anchors = annotated_words.mapInArrow(
            rematcher.anchors, rematching.BUCKET_SCHEMA
        ).repartition("bucket")
        tiles = anchors.sortWithinPartitions("bucket").mapInArrow(
            rematcher.tiles, rematching.TILE_SCHEMA
        )
        tiles = workspace.table(tiles)
        num_batches = _wave_count(
            tiles.count() * (2 * search.max_gap + search.anchor_words), num_words
        )
        return workspace.table(
            _process_in_batches(
                tiles, num_batches, match_batch, _select_earliest_sources, workspace
            ),
            superseding=tiles,
        )

    return _select_earliest_sources(union(map(match_part, range(num_parts))))


def _select_earliest_sources(matches: DataFrame) -> DataFrame:
    earliest_source = F.min(struct("source_row", "source_at")).alias("source")
    return (
        matches.groupBy("row", "at")
        .agg(earliest_source)
        .select("row", "at", "source.*")
    )


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _wave_count(tile_words: int, corpus_words: int) -> int:
    """Return the batch count needed to limit each batch to about the corpus size in words."""
    return tile_words // max(corpus_words, _PART_WORDS) + 1


def _process_in_batches(
    tiles: DataFrame,
    num_batches: int,
    process_batch: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
) -> DataFrame:
    """Process the tiles in sequential batches, merging the results after each batch."""
    result = None
    for batch_id in range(num_batches):
        batch_result = process_batch(
            tiles.filter(pmod("tile", lit(num_batches)) == batch_id)
        )
        combined = batch_result if result is None else batch_result.unionByName(result)
        result = workspace.table(merge(combined), superseding=result)
    return result


def _attach_word_hashes(
    chains: DataFrame, words: DataFrame, search: PassageSearch
) -> DataFrame:
    """Join each chain with its surrounding word hashes from both texts (four bytes per word)."""

    def slice_chain_context(hashes_col: str, seeds_col: str) -> Column:
        return _slice_context(
            hashes_col,
            array_min(seeds_col),
            array_max(seeds_col) + search.seed_words,
            search,
        )

    with_context = chains.join(words.drop("doc_id"), "row").withColumn(
        "words", slice_chain_context("words", "at")
    )
    sources = words.toDF(*(f"source_{name}" for name in words.columns))
    joined = skew_join(with_context, sources, ["source_row"])
    return joined.withColumn(
        "source_words", slice_chain_context("source_words", "source_at")
    )


def _slice_context(
    hashes_col: str, start: Column, end: Column, search: PassageSearch
) -> Column:
    context_start = greatest(start - search.max_gap, lit(0))
    return substring(
        hashes_col, 4 * context_start + 1, 4 * (end + search.max_gap - context_start)
    )
