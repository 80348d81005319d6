"""Shared Spark helpers for the corpus operators: row keys, scratch tables and key counts."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType

from auditloom.functions import ColumnOrName
from auditloom.operators.joins import skew_join
from auditloom.operators.ordering import sort_with_salt
from auditloom.sources.scratch import Scratch

_STEP_SETTINGS = {
    # Spark otherwise keeps shuffle files until the next garbage collection, so a multi-step
    # operator would need disk space for all of its shuffles at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches sent to Python are held off-heap, in multiple copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Results for fewer documents than this are too small to justify a separate file.
_DOCUMENTS_PER_FILE = 5000


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the Spark settings that limit disk and memory use in text processing."""
    with ExitStack() as stack:
        for name, value in _STEP_SETTINGS.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


class Workspace(Scratch):
    """Scratch tables written with :func:`step_settings` applied."""

    def __init__(self, spark: SparkSession, documents: int | None = None):
        super().__init__(spark)
        self._documents = documents

    def table(self, df: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
        with step_settings(df.sparkSession):
            return super().table(self._without_tiny_files(df), superseding)

    def _without_tiny_files(self, df: DataFrame) -> DataFrame:
        """Repartition if there are far too many shuffle partitions and AQE coalescing is off."""
        conf = self._spark.conf
        sc = self._spark.sparkContext
        coalesce_enabled = (
            conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
        )
        if coalesce_enabled or self._documents is None:
            return df
        num_files = max(sc.defaultParallelism, self._documents // _DOCUMENTS_PER_FILE)
        is_overpartitioned = (
            int(conf.get("spark.sql.shuffle.partitions")) > 4 * num_files
        )
        return df.repartition(num_files) if is_overpartitioned else df


def keep(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage for the lifetime of the application."""
    return Workspace(df.sparkSession).table(df)


class KeyedRows:
    """A table with a unique ``row`` key that increases in id order.

    Operators work on narrow projections and join their results back at the end, which avoids name
    collisions with other columns. If the ids are distinct integers, they are used as the key.
    Otherwise a surrogate key is assigned once, ordered by id (nulls last) and then by a hash of
    ``content``.
    """

    def __init__(self, df: DataFrame, id_column: str = "doc_id", content: str = "text"):
        self._key = unique_column_name(df, "row")
        self._count, distinct_ids = df.agg(
            count("*"), count_distinct(id_column)
        ).first()
        if distinct_ids == self._count and isinstance(
            id_type(df, id_column), IntegralType
        ):
            self._rows = df.withColumn(self._key, col(id_column).cast("long"))
            return
        sort_key = struct(col(id_column).isNull(), id_column, xxhash64(content))
        wrapped = df.select(struct("*").alias("fields"), sort_key.alias("order"))
        surrogate_key = monotonically_increasing_id().alias(self._key)
        self._rows = keep(
            sort_with_salt(wrapped, "order").select("fields.*", surrogate_key)
        )

    def workspace(self) -> Workspace:
        """Create a workspace for the intermediate tables of an operator on these rows."""
        return Workspace(self._rows.sparkSession, self._count)

    def keep(self, results: DataFrame) -> DataFrame:
        """Materialize an operator's results for these rows, as :func:`keep` does."""
        return self.workspace().table(results)

    def select(self, *columns: ColumnOrName) -> DataFrame:
        """Select ``row`` and the given columns."""
        return self._rows.select(col(self._key).alias("row"), *columns)

    def texts(self, *columns: ColumnOrName) -> DataFrame:
        """Select ``row``, ``text`` with nulls replaced by empty strings, and the given columns."""
        return self.select(coalesce("text", lit("")).alias("text"), *columns)

    def attach(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join ``results`` to the table on ``row``, replacing existing columns of the same name."""
        results = hint_hash_join(results.withColumnRenamed("row", self._key))
        replaced = (name for name in results.columns if name != self._key)
        return self._rows.drop(*replaced).join(results, self._key, how).drop(self._key)


def id_type(df: DataFrame, id_column: str = "doc_id") -> DataType:
    """Return the data type of the id column, which may hold integers or strings."""
    return df.select(id_column).schema[0].dataType


def hint_hash_join(narrow_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join that builds on the narrow side, to avoid sorting the texts."""
    return narrow_df.hint("shuffle_hash")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return rows whose ``key`` occurs more than once, with its ``count``. Handles skewed keys."""
    counts = df.groupBy("key").count().filter(col("count") > 1)
    return skew_join(df, counts, ["key"])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression used inside a lambda is otherwise re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
