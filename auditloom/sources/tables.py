"""Table I/O for a data directory, where each table is a ``<table>.parquet`` file or directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from auditloom.settings import Settings, SiteConfig
from auditloom.sources import files
from auditloom.sources.schemas import SCHEMAS

_SUFFIX = ".parquet"
# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return files.join(folder, name + _SUFFIX)


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the tables in a data directory."""
    entries = files.list_names(spark, folder, f"*{_SUFFIX}")
    return sorted(entry.removesuffix(_SUFFIX) for entry in entries)


def replace_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> None:
    """Overwrite a table, using dynamic partition overwrite if ``keep_other_partitions`` is set."""
    path = get_table_path(folder, name)
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*partition_by).parquet(path)
    if partition_by and not any(files.list_names(rows.sparkSession, path, "*=*")):
        # An empty DataFrame creates no partitions, so write an empty file to preserve the schema.
        null_partition = (f"{column}={NULL_PARTITION}" for column in partition_by)
        rows.drop(*partition_by).limit(0).write.parquet(
            files.join(path, *null_partition)
        )


def store_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table with :func:`replace_table` and read it back."""
    replace_table(rows, folder, name)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        get_table_path(folder, name)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, it starts no Python workers."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )


@dataclass(frozen=True)
class Tables:
    """The input tables in a data directory, each read with its declared schema."""

    spark: SparkSession
    folder: str
    site: SiteConfig = SiteConfig()

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, get_table_path(self.folder, name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            get_table_path(self.folder, name)
        )

    def settings(self) -> Settings:
        """Load the parameters and ignore lists for this data directory."""
        return Settings.from_table(self["audit_settings"], self.site)
