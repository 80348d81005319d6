"""Tests for the helpers shared by the corpus operators."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from auditloom.llm.arrays import rebatch_by_key
from auditloom.llm.frames import Workspace


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_no_group_spans_two_batches(keys, batch_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_workspace_limits_file_count_and_restores_session_config(spark, configure):
    cores = spark.sparkContext.defaultParallelism
    batch_bytes = "7m"
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(5 * cores),
            "spark.sql.execution.arrow.maxBytesPerBatch": batch_bytes,
        }
    )
    with Workspace(spark, documents=1000) as workspace:
        table = workspace.table(spark.range(1000).repartition("id"))
        assert table.count() == 1000 and len(table.inputFiles()) <= cores
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == batch_bytes
