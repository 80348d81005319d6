"""Tests for corpora with string IDs, such as hashes or URLs. All rows are synthetic."""

import pyarrow as pa
import pytest

from auditloom.llm import (
    exact_repeats,
    fuzzy_repeats,
    jobs,
    mixing,
    near_duplicates,
    near_vectors,
)
from tests.llm.corpus import create_df, random_words, collect_records

SHARED = " ".join(random_words(1, 100))
OWN = " ".join(random_words(2, 100))
# The first two IDs would collide if cast to a numeric type.
IDS = ["07", "7", "page/a"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = zip(IDS, [SHARED, SHARED, OWN], "aab")
    return create_df(
        spark, rows, doc_id=pa.string(), text=pa.string(), source=pa.string()
    )


def column(df, name, order_by="doc_id"):
    return [row[name] for row in collect_records(df, order_by)]


def test_cluster_id_is_lexicographically_smallest_id(spark, docs):
    clusters_df = near_duplicates.group_near_duplicates(docs)
    assert column(clusters_df, "cluster_id") == ["07", "07", "page/a"]

    rows = zip(IDS, [0] * 3, [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0]])
    schema = {
        "vec_id": pa.string(),
        "label": pa.int32(),
        "embedding": pa.list_(pa.float64()),
    }
    clusters_df = near_vectors.group_near_vectors(create_df(spark, rows, **schema), 0.9)
    assert column(clusters_df, "component_id", "vec_id") == ["07", "07", "page/a"]


def test_deduplication_keeps_text_with_lexicographically_smallest_id(docs):
    assert column(exact_repeats.remove_repeats(docs), "text") == [SHARED, "", OWN]
    passages_per_doc = column(fuzzy_repeats.remove_passages(docs), "passages")
    assert [
        [passage["source_doc_id"] for passage in passages]
        for passages in passages_per_doc
    ] == [[], ["07"], []]


def test_mixing_and_packing_preserve_ids(docs):
    mixed_df = mixing.Mixture(docs, mixing.Recipe({"a": 2, "b": 1})).documents()
    assert column(jobs.packing_plan(mixed_df), "doc_id") == IDS
