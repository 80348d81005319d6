"""Score documents for toxicity with the subword classifier from :mod:`auditloom.llm.subwords`.

The model is trained on a bounded sample of labelled documents. The number of hash buckets limits
its size, so it is shipped in the task closure and scoring takes one pass without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from auditloom.llm import arrays
from auditloom.llm.frames import Workspace, union
from auditloom.llm.subwords import SubwordClassifier, Trainer

THRESHOLD = 0.7


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    class_docs: int = 5000,
    class_bytes: int = 8 << 20,
    trainer: Trainer = Trainer(),
) -> SubwordClassifier:
    """Train a classifier on the full ``text``, with ``toxic`` labels (0 or 1) joined on ``doc_id``.

    To bound training memory, each class is limited to a seeded sample of at most ``class_docs``
    texts and ``class_bytes`` bytes. Other label values, null ids and null texts are dropped.
    Rows are deduplicated, and a document with both labels is treated as toxic. The model is
    independent of row order and partitioning. Other columns are ignored.
    """
    doc_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    sample_key = xxhash64(lit(trainer.seed), "doc_id", "text").alias("lot")
    texts = docs.select(
        "doc_id", "text", sample_key, octet_length("text").alias("bytes")
    )
    with Workspace(docs.sparkSession) as workspace:
        sizes = texts.filter(col("bytes") <= class_bytes).select(
            "doc_id", "lot", "bytes"
        )
        sizes = workspace.table(sizes.distinct().join(doc_labels, "doc_id"))
        class_dfs = (sizes.filter(col("toxic") == label) for label in (0, 1))
        candidates = union(
            df.orderBy("lot").limit(class_docs) for df in class_dfs
        ).toArrow()

    sample = docs.sparkSession.createDataFrame(
        _limit_bytes_per_class(candidates.sort_by("lot"), class_bytes)
    )
    examples = texts.join(broadcast(sample), ["doc_id", "lot"]).select(
        "lot", "text", "toxic"
    )
    examples = examples.distinct().toArrow().sort_by("lot")
    return trainer.fit(examples["text"].combine_chunks(), examples["toxic"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and a ``predicted`` label (1 if ``score >= threshold``).

    The score depends only on the full ``text``, so identical texts score the same and other columns
    may be null. Null or empty text gets the model's baseline score. Existing ``score`` and
    ``predicted`` columns are overwritten, and empty input produces empty output.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch = pa.record_batch({"text": texts})
            blocks = arrays.rebatch_by_bytes(
                [batch], block_bytes=arrays.VOCABULARY_BLOCK_BYTES
            )
            yield pa.array(
                np.concatenate([model.scores(block["text"]) for block in blocks])
            )

    scored = docs.withColumn("score", score(coalesce("text", lit(""))))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _limit_bytes_per_class(candidates: pa.Table, class_bytes: int) -> pa.Table:
    """Select candidates in order, skipping any that would exceed their class's byte budget."""
    remaining_bytes = [class_bytes, class_bytes]
    keep_mask = []
    for label, size in zip(
        candidates["toxic"].to_pylist(), candidates["bytes"].to_pylist()
    ):
        keep_mask.append(size <= remaining_bytes[label])
        remaining_bytes[label] -= size * keep_mask[-1]
    return candidates.filter(pa.array(keep_mask, pa.bool_()))
