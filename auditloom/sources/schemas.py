"""Explicit schemas for the input tables. Readers never use schema inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from auditloom.functions.handles import binary_handle

# An access path identifies who accessed which database from where. The summary key adds the hour.
ACCESS_PATH_COLUMNS = ("database_name", "host_name", "login_name", "application_name")
SUMMARY_KEY = ("date_hour", *ACCESS_PATH_COLUMNS)
ACCESS_PATH_SCHEMA = ", ".join(f"{name} string" for name in ACCESS_PATH_COLUMNS)

SCHEMAS = {
    "trace_events": (
        "source_seq bigint, batch_id bigint, host_name string, application_name string, "
        "login_name string, database_name string, database_id bigint, spid bigint, "
        "start_time timestamp_ntz, text_data string"
    ),
    "stored_summary": f"date_hour timestamp_ntz, {ACCESS_PATH_SCHEMA}, hits bigint",
    "db_catalog": "database_id bigint, database_name string, db_state int",
    "audit_settings": "param_name string, param_value string",
    "query_stats": (
        "plan_handle binary, sql_handle binary, query_hash binary, execution_count bigint, "
        "total_elapsed_time bigint, max_elapsed_time bigint, min_elapsed_time bigint, "
        "total_worker_time bigint, total_logical_reads bigint, last_execution_time timestamp_ntz"
    ),
    "sql_text": "sql_handle binary, query_text string",
    "exec_sessions": "session_id bigint, program_name string",
    "exec_requests": "session_id bigint, plan_handle binary",
    "host_principals": (
        "host_name string, principal_kind string, principal_name string, is_enabled boolean, "
        "is_system boolean, member_names array<string>"
    ),
    "host_map": "source_fqdn string, target_fqdn string",
    "file_shares": (
        "host_name string, share_name string, share_path string, share_description string"
    ),
    "acl_entries": (
        "ordinal bigint, host_name string, share_name string, acl_layer string, "
        "account_name string, rights string, access_type string, inheritance string, "
        "propagation string"
    ),
}


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast columns from any source, such as JDBC, to match an input table's schema.

    Columns are matched by name. Hex strings are accepted for binary columns.
    """
    string_cols = {
        field.name.lower() for field in df.schema if field.dataType == StringType()
    }

    def cast_field(field: StructField) -> Column:
        if field.dataType == BinaryType() and field.name in string_cols:
            return binary_handle(field.name)
        return col(field.name).cast(field.dataType)

    target_schema = StructType.fromDDL(SCHEMAS[table_name])
    return df.select(*(cast_field(field).alias(field.name) for field in target_schema))
