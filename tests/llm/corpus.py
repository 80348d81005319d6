"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wä ße çi".split()
_INTERNAL_COLUMN_NAMES = (
    "row",
    "_row",
    "_row_",
    "key",
    "count",
    "first",
    "component",
    "with.dot",
)


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds are unlikely to share even a short word sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, result = random.Random(seed), list(words)
    for new_word in random_words(-seed - 1_000_003, num_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + 1] = rng.choice([[new_word], [new_word, result[pos]], []])
    return result


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def create_df(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with multiple partitions from the given rows."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to their own names, including names that the operators use internally."""
    return df.withColumns(
        {name: lit(name) for name in (*_INTERNAL_COLUMN_NAMES, *names)}
    )


def extra_columns_preserved(records: list[dict]) -> bool:
    return all(
        record[name] == name for record in records for name in _INTERNAL_COLUMN_NAMES
    )


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect a DataFrame's rows as dicts, sorted by the given columns with nulls last."""
    records = df.toArrow().to_pylist()
    return sorted(
        records,
        key=lambda row: [(row[name] is None, row[name] or 0) for name in sort_columns],
    )


def edit_distance(left: list, right: list) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        curr_row = [i]
        for j, right_item in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
