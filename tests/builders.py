"""Input row builders with sensible defaults, so a test specifies only the relevant fields.

All names, statements and handles here are synthetic.
"""

import re
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from auditloom.settings import Settings
from auditloom.sources.schemas import SCHEMAS

AS_OF = datetime(2025, 1, 10)
INFRASTRUCTURE_SETTINGS = (("MonitoringServer", "mon01"), ("SQLInstanceName", "DB01"))

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(time: str) -> datetime:
    """A time such as ``2024-03-10 02:30``, or a time of day on 2025-01-06."""
    return datetime.fromisoformat(time if "-" in time else f"2025-01-06 {time}")


def event(time: str | None = "10:00", **changes) -> dict:
    return {
        "source_seq": 1,
        "batch_id": 1,
        "host_name": "web1",
        "application_name": "shop",
        "login_name": "ann",
        "database_name": "sales",
        "database_id": 7,
        "spid": 60,
        "start_time": time and at(time),
        "text_data": "select 1",
    } | changes


def hour(time: str = "10:00", hits: int = 1, **changes) -> dict:
    return {
        "date_hour": at(time),
        "database_name": "sales",
        "host_name": "web1",
        "login_name": "ann",
        "application_name": "shop",
        "hits": hits,
    } | changes


def make_query_stats(
    executions: int = 1,
    total_elapsed: int = 1,
    slowest: int = 1,
    cpu: int = 1,
    **changes,
) -> dict:
    return {
        "plan_handle": b"\x01",
        "sql_handle": b"\x0a",
        "query_hash": b"\xaa",
        "execution_count": executions,
        "total_elapsed_time": total_elapsed,
        "max_elapsed_time": slowest,
        "min_elapsed_time": 0,
        "total_worker_time": cpu,
        "total_logical_reads": 0,
        "last_execution_time": None,
    } | changes


def make_principal(name: str, kind: str = "local_user", **changes) -> dict:
    return {
        "host_name": "host1",
        "principal_kind": kind,
        "principal_name": name,
        "is_enabled": True,
        "is_system": False,
        "member_names": None,
    } | changes


def group(name: str, *members: str | None, **changes) -> dict:
    return make_principal(name, "group", member_names=list(members), **changes)


def make_share(name: str = "data", **changes) -> dict:
    return {
        "host_name": "host1",
        "share_name": name,
        "share_path": f"E:\\{name}",
        "share_description": None,
    } | changes


def make_acl_entry(
    ordinal: int, account: str = "corp\\ann", layer: str = "share", **changes
) -> dict:
    return {
        "ordinal": ordinal,
        "host_name": "host1",
        "share_name": "data",
        "acl_layer": layer,
        "account_name": account,
        "rights": "Read",
        "access_type": "Allow",
        "inheritance": None,
        "propagation": None,
    } | changes


def settings(*pairs: tuple[str, str]) -> Settings:
    """Build settings from the two infrastructure hosts and any extra key-value pairs."""
    return Settings(INFRASTRUCTURE_SETTINGS + pairs)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL schema string."""
    columns = re.findall(r"(\w+) ([\w<>]+)", SCHEMAS.get(schema, schema))
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write each table to ``folder`` as Parquet and return the directory path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)
