"""Integration tests for the five pipeline stages, using a corpus with one test case per stage."""

import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from auditloom.llm.chaining import PassageSearch
from auditloom.llm.cover_tree import link_summary
from auditloom.llm.frames import keep
from auditloom.llm.order_minhash import OrderMinHash
from auditloom.llm.subwords import Trainer
from auditloom.llm.suffix_array import find_factors
from auditloom.llm.tokens import Encoder
from auditloom.sources import files
from tests.failures import stopped_at
from tests.llm.corpus import (
    apply_random_edits,
    extra_columns_preserved,
    create_df,
    random_words,
    collect_records,
    with_extra_columns,
    split_words,
)

COLUMNS = {
    "doc_id": pa.int64(),
    "source": pa.string(),
    "text": pa.string(),
    "n_chars": pa.int64(),
}


def test_each_stage_produces_expected_output(spark):
    passage = random_words(0, 90)
    words = {
        1: random_words(1, 200),
        2: apply_random_edits(random_words(1, 200), 2, 0),
        3: random_words(3, 100) + passage,
    }
    words |= {
        4: passage + random_words(4, 100),
        5: ["too", "short"],
        None: random_words(6, 60),
    }
    texts = {doc_id: " ".join(doc_words) + "." for doc_id, doc_words in words.items()}
    rows = [(n, "a" if n == 1 else None, text, len(text)) for n, text in texts.items()]
    docs = input_df = with_extra_columns(
        create_df(spark, [*rows, rows[2], (7, "a", None, None)], **COLUMNS)
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = keep(stage(spark, docs, "unused"))
        results.append(collect_records(docs, "doc_id"))
    filtered, deduplicated, trimmed, mixed, packed = results

    assert [row["doc_id"] for row in filtered] == [1, 2, 3, 3, 4, None]
    assert [row["doc_id"] for row in deduplicated] == [1, 3, 4, None]
    remaining_text = texts[4].removeprefix(" ".join(passage))
    assert [row["text"] for row in trimmed] == [
        texts[1],
        texts[3],
        remaining_text,
        texts[None],
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for row in trimmed + mixed
    ) and extra_columns_preserved(mixed)
    # The mixture samples 5/7 of the remaining 550-word budget from the first source.
    words_by_source = Counter(
        row["source"] for row in mixed for _ in split_words(row["text"])
    )
    assert words_by_source == {"a": 393, None: 157}
    assert [row["doc_id"] for row in packed] == [row["doc_id"] for row in mixed]


def test_removes_fifty_word_repeat_regardless_of_byte_length(spark):
    words = [f"é{n}" for n in range(50)]
    long_words = " ".join(f"{n:_>30}" for n in range(20))
    passage = " ".join(words)
    fragment = " ".join(words[1:])
    assert len(passage.encode()) < 400
    texts = [
        f"a {passage} b {long_words}",
        f" ß\t{passage}\nc",
        f"d {fragment} e",
        passage,
    ]
    texts += ["f " + "\n".join(words).upper(), f"g{long_words}h {passage} i"]
    docs = create_df(
        spark, [(n, "a", text, len(text)) for n, text in enumerate(texts)], **COLUMNS
    )
    trimmed = collect_records(
        corpus_pipeline.remove_repeats(spark, docs, "unused"), "doc_id"
    )
    assert [row["text"] for row in trimmed] == [
        texts[0],
        " ß\t\nc",
        texts[2],
        "f ",
        "gh  i",
    ]


def test_each_stage_handles_null_and_empty_text(spark):
    docs = create_df(
        spark, [(1, None, None, None), (2, None, "", 0), (3, None, "a b", 3)], **COLUMNS
    )
    results = (stage(spark, docs, "unused") for _, stage in corpus_pipeline.STAGES)
    ids = [[row["doc_id"] for row in collect_records(df, "doc_id")] for df in results]
    assert ids == [[], [1, 3], [3], [3], [1, 2, 3]]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_df(spark, [], **COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    texts = [" ".join(random_words(seed, 80)) + "." for seed in (1, 1, 2)] + [
        "too short"
    ]
    docs = create_df(
        spark, [(n, "a", text, len(text)) for n, text in enumerate(texts)], **COLUMNS
    )
    source_path = tmp_path / "documents.parquet"
    stage_dir = tmp_path / "stages"
    docs.write.parquet(str(source_path))

    def run():
        return corpus_pipeline.run_resumable(
            spark, str(tmp_path), stage_dir=str(stage_dir)
        )

    # Fail on the fifth marker file: the mixing stage's table is written but not marked complete.
    with stopped_at(files, "create_text", call=5):
        run()
    failing_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:3] + corpus_pipeline.STAGES[3:]
    )
    packed = collect_records(run(), "doc_id")
    assert [row["doc_id"] for row in packed] == [0, 2]

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert collect_records(run(), "doc_id") == packed
    docs.write.parquet(str(source_path), mode="append")
    with pytest.raises(ValueError, match="was begun with"):
        run()


def test_tasks_deserialize_without_library_installed():
    task_objects = [
        Encoder,
        Trainer(),
        OrderMinHash(),
        PassageSearch(),
        find_factors,
        link_summary,
    ]
    script = "import pickle, sys; sys.modules['auditloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_objects),
        check=True,
    )
