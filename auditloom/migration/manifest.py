"""Share manifest: a record for each visible share with its share and file permission arrays.

Shares with very large ACLs are split across multiple records (*pages*), so that no single task or
row has to hold all their entries. ``page_count`` is 1 for all other shares.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    rtrim,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from auditloom.functions.names import fold
from auditloom.operators.joins import broadcast_if_small, skew_join
from auditloom.sources.scratch import Scratch
from auditloom.sources.tables import replace_table, get_table_path

SHARE_LAYER = "share"
FILE_LAYER = "file"
MANIFEST_TABLE = "share_manifest"

SHARE_COLUMNS = ("host_name", "share_name", "share_path", "share_description")
ENTRY_COLUMNS = (
    "ordinal",
    "acl_layer",
    "account_name",
    "rights",
    "access_type",
    "inheritance",
    "propagation",
)

_SHARE_FIELDS = ("ordinal", "account_name", "rights", "access_type")
_FOLDER_FIELDS = ("inheritance", "propagation")
_FIELDS_BY_LAYER = {
    SHARE_LAYER: _SHARE_FIELDS,
    FILE_LAYER: _SHARE_FIELDS + _FOLDER_FIELDS,
}
_SCHEMA = """
    host_name string, share_name string, share_path string, share_description string,
    share_permissions array<struct<
        ordinal: bigint, account_name: string, rights: string, access_type: string>>,
    file_permissions array<struct<
        ordinal: bigint, account_name: string, rights: string, access_type: string,
        inheritance: string, propagation: string>>,
    page_count bigint
"""


def filter_visible_shares(shares: DataFrame) -> DataFrame:
    """Filter out hidden administrative shares, whose names end in ``$``."""
    return shares.filter(~rtrim("share_name").endswith("$"))


def write_manifest(
    shares: DataFrame, entries: DataFrame, manifest_dir: str, page_size: int = 10_000
) -> None:
    """Write the manifest of visible shares, with up to roughly ``page_size`` entries per page.

    Permission arrays are deduplicated and sorted by ``ordinal``, and are empty rather than null.
    """
    join_keys = {"host_key": fold("host_name"), "share_key": fold("share_name")}
    entries = entries.filter(col("acl_layer").isin(*_FIELDS_BY_LAYER)).withColumns(
        join_keys
    )
    page_counts = entries.groupBy(*join_keys).agg(
        ceil(count("*") / page_size).alias("page_count")
    )

    with Scratch(shares.sparkSession) as scratch:
        oversized = broadcast_if_small(
            scratch.table(page_counts.filter(col("page_count") > 1))
        )

        def with_page_count(df: DataFrame) -> DataFrame:
            return skew_join(df, oversized, list(join_keys), "left").fillna(
                {"page_count": 1}
            )

        page_permissions = (
            with_page_count(entries)
            .groupBy(
                *join_keys, pmod(xxhash64("ordinal"), col("page_count")).alias("page")
            )
            .agg(*(_collect_entries(layer) for layer in _FIELDS_BY_LAYER))
        )
        pages = with_page_count(
            filter_visible_shares(shares).distinct().withColumns(join_keys)
        ).withColumn("page", explode(sequence(lit(0), col("page_count") - 1)))
        manifest = pages.join(page_permissions, [*join_keys, "page"], "left").select(
            *SHARE_COLUMNS,
            *(
                coalesce(name, array()).alias(name)
                for name in map(_permissions_column_name, _FIELDS_BY_LAYER)
            ),
            "page_count",
        )
        replace_table(manifest, manifest_dir, MANIFEST_TABLE)


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Read the stored manifest, with one row per page."""
    return spark.read.schema(_SCHEMA).parquet(
        get_table_path(manifest_dir, MANIFEST_TABLE)
    )


def merge_manifest_pages(manifest: DataFrame) -> DataFrame:
    """Merge pages into one record per share. All of a share's entries must fit in a single row.

    Only multi-page shares are shuffled. :func:`flatten_permissions` has no such row size limit.
    """
    permission_columns = [_permissions_column_name(layer) for layer in _FIELDS_BY_LAYER]
    merged = (
        manifest.filter(col("page_count") > 1)
        .groupBy(*SHARE_COLUMNS)
        .agg(
            *(
                sort_array(flatten(collect_list(name))).alias(name)
                for name in permission_columns
            )
        )
    )
    return (
        manifest.filter(col("page_count") == 1).drop("page_count").unionByName(merged)
    )


def flatten_permissions(
    manifest: DataFrame, keep_empty_shares: bool = False
) -> DataFrame:
    """Explode both permission arrays into one row per share and ACL entry.

    Entries are not merged, and denies are preserved. With ``keep_empty_shares``, a share without
    entries produces one row with null entry columns.
    """

    def get_layer_entries(layer: str) -> Column:
        def align_schema(entry: Column) -> Column:
            values = {name: entry[name] for name in _FIELDS_BY_LAYER[layer]}
            values["acl_layer"] = lit(layer)
            null_string = lit(None).cast("string")
            return struct(
                *(values.get(name, null_string).alias(name) for name in ENTRY_COLUMNS)
            )

        return transform(_permissions_column_name(layer), align_schema)

    entries = concat(*map(get_layer_entries, _FIELDS_BY_LAYER))
    exploded = manifest.select("*", inline_outer(entries)).drop(
        *map(_permissions_column_name, _FIELDS_BY_LAYER)
    )
    keep_null_entry = lit(keep_empty_shares) & (col("page_count") == 1)
    return exploded.filter(isnotnull("ordinal") | keep_null_entry).drop("page_count")


def _permissions_column_name(layer: str) -> str:
    return f"{layer}_permissions"


def _collect_entries(layer: str) -> Column:
    entry = when(col("acl_layer") == layer, struct(*_FIELDS_BY_LAYER[layer]))
    return sort_array(collect_set(entry)).alias(_permissions_column_name(layer))
