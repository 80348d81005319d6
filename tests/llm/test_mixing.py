"""Tests for mixture targets, Sainte-Laguë quotas and document sampling."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from auditloom.llm.mixing import Mixture, Recipe
from tests.compare import physical_plan
from tests.llm.corpus import (
    extra_columns_preserved,
    create_df,
    random_words,
    collect_records,
    with_extra_columns,
    split_words,
)

RECIPE = Recipe((5, 2, 1), shards=4, shard_blocks=100)


def create_source_documents_df(spark, rows):
    return create_df(
        spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    counts = {"B": 3, "a": 150, "b": 40, "c": 12, "é": 30, "😀": 1, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = (
        " ".join(random_words(seed, rng.randrange(60))) for seed in range(len(sources))
    )
    return [
        *zip(range(len(sources)), sources, texts),
        (900, "a", None),
        (901, "empty", ""),
    ]


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return Mixture(create_source_documents_df(spark, rows), RECIPE)


def reference_mix_targets(rows):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            targets |= {
                source: weight * words_per_weight for source, weight in weights.items()
            }
            return {source: targets[source] for source in sorted_sources}
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_each_source_meets_target_within_one_block(mixture, rows):
    targets = reference_mix_targets(rows)
    usage = collect_records(mixture.usage())
    sampled_words = Counter()
    assert len(usage) == len(rows)
    for row in usage:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, abs=mixture.block_words)
    assert "Python" not in physical_plan(mixture.usage())


def test_quotas_match_sequential_block_allocation(mixture, rows):
    targets = reference_mix_targets(rows)
    num_blocks = round(sum(targets.values()) / mixture.block_words)
    allocated = Counter()
    expected = Counter()
    for shard in range(RECIPE.shards):
        while allocated.total() < (shard + 1) * num_blocks // RECIPE.shards:
            next_source = max(
                targets,
                key=lambda source: targets[source] / (2 * allocated[source] + 1),
            )
            allocated[next_source] += 1
            expected[shard, next_source] += 1
    assert (
        Counter({(shard, source): n for shard, source, n in mixture.quotas().collect()})
        == expected
    )


def test_output_word_counts_match_planned_usage(mixture, rows):
    texts = {doc_id: text for doc_id, _, text in rows}
    word_counts = Counter()
    for row in collect_records(mixture.documents("shard")):
        assert row["text"] in texts[row["doc_id"]] and 0 <= row["shard"] < RECIPE.shards
        word_counts[row["doc_id"]] += len(split_words(row["text"]))
    assert word_counts == Counter(
        {row["doc_id"]: row["taken"] for row in collect_records(mixture.usage())}
    )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mixture, rows):
    docs = create_source_documents_df(spark, rows[::-1]).repartition(5)
    usage = collect_records(mixture.usage(), "doc_id")
    assert collect_records(Mixture(docs, RECIPE).usage(), "doc_id") == usage
    reseeded = Recipe((5, 2, 1), shards=4, shard_blocks=100, seed=1)
    assert collect_records(Mixture(docs, reseeded).usage(), "doc_id") != usage


def test_handles_edge_case_rows_named_weights_and_column_name_collisions(spark):
    long_text = " ".join(["word"] * 99_994)
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "p q"),
        (2, "unlisted", long_text),
    ]
    docs = with_extra_columns(
        create_source_documents_df(spark, rows),
        "size",
        "use",
        "_use",
        "place",
        "target",
    )
    mixed_df = Mixture(docs, Recipe({"a": 2, None: 1}, budget=12 / 100_000)).documents()
    result = collect_records(mixed_df, "doc_id")
    assert mixed_df.columns == docs.columns and extra_columns_preserved(result)
    word_counts = Counter(word for row in result for word in split_words(row["text"]))
    assert word_counts == {"x": 4, "y": 4, "p": 2, "q": 2}


def test_breaks_ties_by_source_order(spark):
    docs = create_source_documents_df(spark, [(1, "b", "x y"), (2, "a", "z")])
    usage = collect_records(Mixture(docs, Recipe((1,), shards=1)).usage(), "doc_id")
    assert [(row["target"], row["taken"]) for row in usage] == [(1.5, 1), (1.5, 2)]


@pytest.mark.parametrize("large", [4_000_000, 10**12])
def test_small_source_meets_target_regardless_of_mixture_size(
    spark, monkeypatch, large
):
    # Stub word_count to simulate large documents: each synthetic text is its own word count.
    monkeypatch.setattr(
        "auditloom.llm.mixing.word_count", lambda text: text.cast("long")
    )
    docs = create_source_documents_df(
        spark, [(1, "a", str(large)), (2, "b", "1"), (3, "c", "10000")]
    )
    usage = collect_records(Mixture(docs, Recipe((5, 2, 1))).usage(), "doc_id")
    assert [row["taken"] for row in usage] == [large - 20_002, 3, 30_000]


def test_handles_empty_input_and_null_text(spark):
    assert Mixture(create_source_documents_df(spark, []), RECIPE).documents().isEmpty()
    (row,) = collect_records(
        Mixture(create_source_documents_df(spark, [(1, None, None)]), RECIPE).usage()
    )
    assert (row["size"], row["source_size"], row["target"], row["taken"]) == (
        0,
        0,
        0,
        0,
    )


@pytest.mark.parametrize("weights", [(), (1, -1), (float("nan"),)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Recipe(weights)
