"""Tests for the subword classifier and toxicity scoring on held-out documents."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from auditloom.llm import jobs
from auditloom.llm.subwords import Trainer
from auditloom.llm.toxicity import train_toxicity_classifier, score_toxicity
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    create_df,
    random_words,
    collect_records,
    with_extra_columns,
)

# Nonsense words that stand in for real insults.
INSULTS = ("blorptwaddle", "snarkwhistle", "grumplefrotz")


def make_text(seed, insult=None):
    return " ".join(
        random_words(seed, 100) + [insult] * 3 if insult else random_words(seed, 100)
    )


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def examples():
    return [
        (n, make_text(n, INSULTS[n % 3] if n % 5 == 0 else None)) for n in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels_df = create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    return train_toxicity_classifier(documents(spark, examples), labels_df)


def test_detects_unseen_misspellings(model):
    misspellings = ("Blorptwaddles!", "snarkwhist1e", "grrumplefrotz")
    texts = [
        make_text(1000 + n, word) for n, word in enumerate((*INSULTS, *misspellings))
    ]
    assert model.scores(pa.array(texts)).min() >= 0.7
    assert model.scores(pa.array([make_text(2000 + n) for n in range(200)])).max() < 0.7


def test_training_ignores_row_order_duplicates_and_invalid_labels(
    spark, examples, model
):
    docs_df = documents(
        spark, examples[::-1] + examples[:9] + [(300, None), (301, "x"), (None, "y")]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(301)] + [
        (0, 0),
        (301, None),
        (None, 1),
        (999, 1),
    ]
    retrained_model = train_toxicity_classifier(
        with_extra_columns(docs_df, "toxic", "lot", "bytes"),
        create_labels_df(spark, labels),
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_respects_per_class_limits(spark, examples, monkeypatch):
    monkeypatch.setattr(
        Trainer, "fit", lambda _, texts, labels: (texts.to_pylist(), labels)
    )
    docs_df = documents(spark, examples)
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(300)])
    assert np.bincount(
        train_toxicity_classifier(docs_df, labels_df, class_docs=20)[1]
    ).tolist() == [20, 20]
    texts, _ = train_toxicity_classifier(docs_df, labels_df, class_bytes=5000)
    assert 8000 < len("".join(texts).encode()) <= 10_000


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    text_with_toxic_suffix = " ".join(random_words(1, 150_000) + [INSULTS[0]] * 6000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, text_with_toxic_suffix),
        (5, "a" * 10**6),
        (None, INSULTS[1]),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows + rows[-1:]), "score", "predicted"
    )
    scored_rows = collect_records(score_toxicity(docs_df, model), "doc_id")
    assert [row["predicted"] for row in scored_rows] == [0, 0, 0, 1, 0, 1, 1]
    assert all(
        0 <= row["score"] <= 1 for row in scored_rows
    ) and extra_columns_preserved(scored_rows)
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_scores_are_one_half_without_training_data(spark):
    model = train_toxicity_classifier(documents(spark, []), create_labels_df(spark, []))
    assert model.scores(pa.array(["anything", ""])).tolist() == [0.5, 0.5]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    labels_df = jobs.read_table(spark, data_dir, "labels")
    scored_rows = collect_records(
        jobs.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in scored_rows
    )
    false_positive_rate, true_positive_rate = (
        np.mean(
            [
                row["predicted"]
                for row in scored_rows
                if row["held_out"] and row["toxic"] == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.01 and true_positive_rate > 0.9
