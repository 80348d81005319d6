"""Parquet tables that jobs update incrementally.

Tables are plain Parquet directories that any engine can read, and every update is a standard Spark
partition overwrite. Each table supports only one writer at a time.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, lit

from auditloom.functions.ranges import is_among
from auditloom.functions.times import to_epoch_hour
from auditloom.sources import files, partitions
from auditloom.sources.journal import Journal, Progress
from auditloom.sources.partitions import Partitioning
from auditloom.sources.tables import (
    NULL_PARTITION,
    create_literal_df,
    replace_table,
    get_table_path,
)

# Reduces a DataFrame with the table's schema to one row per key.
ConsolidateFn = Callable[[DataFrame], DataFrame]

# With hourly merges, a merge-on-read table is compacted once a day.
MAX_LAYERS = 24

# Table readers skip directories whose names start with an underscore.
_PROGRESS_FOLDER = "_progress"
_STAGED_TABLE = "staged"


def get_table_journal(spark: SparkSession, folder: str, name: str) -> Journal:
    """Return a table's journal, stored in its directory so both are moved or deleted together."""
    return Journal(
        spark, files.join(get_table_path(folder, name), _PROGRESS_FOLDER, "journal")
    )


class StoredTable:
    """A partitioned table in a data directory. Its schema may omit the partition column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        partitioning: Partitioning,
    ):
        self.path = get_table_path(folder, name)
        self.journal = get_table_journal(spark, folder, name)
        self._spark = spark
        self._folder = folder
        self._name = name
        self._bookkeeping = files.join(self.path, _PROGRESS_FOLDER)
        self._column = partitioning.column
        self._no_rows = create_literal_df(spark, [], schema).limit(0)
        self._no_stored_rows = self._no_rows.withColumn(
            partitioning.column, lit(None).cast(partitioning.data_type)
        )

    def read(self) -> DataFrame:
        """Read the entire table."""
        return self._read_folders([self.path])

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._read_folders(map(self._partition_path, values))

    def replace_partition(self, value: object, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, preserving row order."""
        self._claim()
        output_df = df.select(
            [name for name in self._no_rows.columns if name != self._column]
        )
        output_df.write.mode("overwrite").parquet(self._partition_path(value))

    def truncate(self) -> None:
        """Delete all rows and reset the journal, preserving the schema."""
        self._write_empty()
        self.journal.write(Progress())

    def _read_folders(self, paths: Iterable[str]) -> DataFrame:
        return self._read_with_partition(paths).select(self._no_rows.columns)

    def _read_with_partition(self, paths: Iterable[str]) -> DataFrame:
        existing_paths = [path for path in paths if files.exists(self._spark, path)]
        if not existing_paths:
            return self._no_stored_rows
        reader = self._spark.read.schema(self._no_stored_rows.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*existing_paths)

    def _stage(self, df: DataFrame) -> None:
        """Overwrite the staging table, which is hidden from readers, with ``df``."""
        replace_table(df, self._bookkeeping, _STAGED_TABLE)

    def _staged(self, like: DataFrame) -> DataFrame:
        path = get_table_path(self._bookkeeping, _STAGED_TABLE)
        return self._spark.read.schema(like.schema).parquet(path)

    def _write_empty(self) -> None:
        replace_table(self._no_stored_rows, self._folder, self._name, [self._column])

    def _claim(self) -> None:
        """Mark a new table as managed by this class. Raise if the path holds unmanaged data."""
        if files.exists(self._spark, self._bookkeeping):
            return
        if self._has_content():
            raise FileExistsError(
                f"{self.path} is not a table of a store. Choose another folder."
            )
        files.make_folder(self._spark, self._bookkeeping)

    def _has_content(self) -> bool:
        placeholder = f"{self._column}={NULL_PARTITION}"
        entries = files.list_names(self._spark, self.path, "[!_.]*")
        return files.is_file(self._spark, self.path) or any(
            name != placeholder for name in entries
        )

    def _partition_path(self, value: object) -> str:
        return files.join(self.path, f"{self._column}={value}")


class MergedTable(StoredTable, ABC):
    """A keyed table that merges each batch of changes exactly once.

    A merge writes the affected partitions to a staging directory, records that in the journal, and
    only then publishes them. A failure before the journal entry leaves the table unchanged. If it
    fails after the entry, the next merge republishes the staged rows instead of adding them twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        partitioning: Partitioning,
        consolidate: ConsolidateFn,
    ):
        super().__init__(spark, folder, name, schema, partitioning)
        self._consolidate = consolidate

    def merge(self, changes_df: DataFrame, batch_ids: Collection[int]) -> None:
        """Merge the given batches into the table. No-op if they are all already committed.

        ``changes_df`` has the table's columns and may contain duplicate keys. It is read more than
        once.
        """
        incoming_ids = frozenset(batch_ids)
        if self.journal.is_empty():
            self._create(changes_df)
            self.journal.write(Progress(incoming_ids))
            return

        committed_ids = self.recover()
        if incoming_ids <= committed_ids:
            return
        if incoming_ids & committed_ids:
            raise ValueError(
                f"Batches {sorted(incoming_ids & committed_ids)} are already in {self.path}."
            )
        self._apply(changes_df, Progress(committed_ids, staged=incoming_ids))

    def recover(self) -> frozenset[int]:
        """Publish any merge that is still staged and return the committed batch IDs."""
        progress = self.journal.read()
        if progress.staged:
            self._publish(self._staged(like=self._no_rows))
            progress = Progress(progress.done | progress.staged)
            self.journal.write(progress)
        return progress.done

    def _apply(self, changes_df: DataFrame, progress: Progress) -> None:
        self._stage(self._merged(changes_df))
        self.journal.write(progress)
        self.recover()

    @abstractmethod
    def _merged(self, changes_df: DataFrame) -> DataFrame:
        """Return the merged rows of the partitions affected by ``changes_df``, ready to publish."""

    @abstractmethod
    def _publish(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, without a shuffle."""

    def _prepared(self, df: DataFrame) -> DataFrame:
        """Consolidate to one row per key, partitioned for writing."""
        return self._consolidate(df).select(self._no_rows.columns)

    def _create(self, df: DataFrame) -> None:
        """Run the initial load, which needs no staging because it does not read the table."""
        self._claim()
        if self._has_content():  # partial output from an interrupted initial load
            self._write_empty()
        self._publish(self._prepared(df))


class DatePartitionedTable(MergedTable):
    """A merged table partitioned by the day of its ``time`` column.

    A merge rewrites only the affected days, regardless of table size. It shuffles only the rows in
    the same ``merge_hours``-hour bucket as a change and copies the rest. Each file is sorted by the
    columns in ``order`` to enable data skipping when readers filter on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        consolidate: ConsolidateFn,
        *,
        time: str,
        order: Sequence[str],
        merge_hours: int = 1,
    ):
        partitioning = partitions.partition_by_day(time)
        super().__init__(spark, folder, name, schema, partitioning, consolidate)
        self._day = partitioning.value
        self._span = floor(to_epoch_hour(time) / merge_hours)
        self._order = order

    def read_near(self, changes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Read the affected partitions, split into rows in changed time buckets and the rest."""
        # Collects at most one row per calendar hour, regardless of the number of changes.
        day_by_bucket = dict(
            changes_df.select(self._span, self._day).distinct().collect()
        )
        df = self.read_partitions(set(day_by_bucket.values())).withColumn(
            "_span", self._span
        )
        is_affected = is_among("_span", day_by_bucket)
        return df.filter(is_affected).drop("_span"), df.filter(~is_affected).drop(
            "_span"
        )

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        affected_df, unaffected_df = self.read_near(changes_df)
        return self._prepared(affected_df.unionByName(changes_df)).unionByName(
            unaffected_df
        )

    def _prepared(self, df: DataFrame) -> DataFrame:
        consolidated_df = super()._prepared(df).withColumn(self._column, self._day)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        return consolidated_df.hint("rebalance", self._column).drop(self._column)

    def _publish(self, df: DataFrame) -> None:
        self._claim()
        date_col = self._column
        sorted_df = df.withColumn(date_col, self._day).sortWithinPartitions(
            date_col, *self._order
        )
        replace_table(
            sorted_df, self._folder, self._name, [date_col], keep_other_partitions=True
        )


class MergeOnReadTable(MergedTable):
    """A merge-on-read table for keys with no date component, such as access paths or queries.

    Any batch can update keys across the whole table, so a merge only appends its consolidated
    changes as a delta layer, and reads consolidate the layers. Every ``MAX_LAYERS``-th merge
    compacts them. ``consolidate`` must therefore give the same result when applied incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        consolidate: ConsolidateFn,
    ):
        # Store the layers in their own partition directory so that overwrites preserve the journal.
        super().__init__(
            spark,
            folder,
            name,
            schema,
            partitions.partition_by_number("part"),
            consolidate,
        )

    def read(self) -> DataFrame:
        """Read all layers and consolidate them to one row per key."""
        return self._prepared(self._layers())

    def _layers(self) -> DataFrame:
        progress = self.journal.read()
        if progress.staged:
            return self._staged(like=self._no_rows)
        return self._read_folders(map(self._layer_path, range(progress.last_id + 1)))

    def _apply(self, changes_df: DataFrame, progress: Progress) -> None:
        layer_id = self.journal.read().last_id + 1
        if layer_id >= MAX_LAYERS:
            super()._apply(changes_df, progress)
            return
        self._prepared(changes_df).write.mode("overwrite").parquet(
            self._layer_path(layer_id)
        )
        self.journal.write(Progress(progress.done | progress.staged, last_id=layer_id))

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        return self._prepared(self._layers().unionByName(changes_df))

    def _publish(self, df: DataFrame) -> None:
        writer = (
            df.withColumn("layer", lit(0)).write.partitionBy("layer").mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._partition_path(0)
        )

    def _layer_path(self, layer_id: int) -> str:
        return files.join(self._partition_path(0), f"layer={layer_id}")
