"""Load and profile snapshots of the catalog and the plan cache."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct

from auditloom.session import for_each_table
from auditloom.sources import files
from auditloom.sources.exports import read_export
from auditloom.sources.tables import store_table

SNAPSHOT_TABLES = (
    "db_catalog",
    "query_stats",
    "sql_text",
    "exec_requests",
    "exec_sessions",
)


def load_snapshots(
    spark: SparkSession,
    export_dir: str,
    data_dir: str,
    names: Sequence[str] = SNAPSHOT_TABLES,
    file_format: str = "json",
    crlf: bool = False,
) -> dict[str, DataFrame]:
    """Load each table's export from ``export_dir/<name>`` into ``data_dir``."""

    def load_table(name: str) -> DataFrame:
        export_df = read_export(
            spark.read, name, files.join(export_dir, name), file_format, crlf
        )
        return store_table(export_df, data_dir, name)

    return for_each_table(spark, names, load_table)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, in one scan per table."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            count_distinct(column).alias("distinct_count"),
        )
        for column in df.columns
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
