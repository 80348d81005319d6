"""Source-to-target host mapping. The map is maintained manually, so it is validated before use."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    substr,
    upper,
    when,
)

from auditloom.functions import ColumnOrName, as_column
from auditloom.functions.names import (
    account_prefix,
    keep_left,
    coalesce_empty,
    replace_prefix,
    short_host_name,
)
from auditloom.operators.joins import skew_join


def get_host_moves(host_map: DataFrame) -> DataFrame:
    """Return one valid move per ``source_host``, using the minimum ``target_host`` on conflict."""
    valid_moves = _flag_invalid_moves(host_map).filter(isnull("defect"))
    return valid_moves.groupBy("source_host").agg(
        F.min("target_host").alias("target_host")
    )


def get_rejected_moves(host_map: DataFrame) -> DataFrame:
    """Return the invalid rows that :func:`get_host_moves` skips, with the reason in ``defect``."""
    rejected = _flag_invalid_moves(host_map).filter(isnotnull("defect"))
    return rejected.select("source_fqdn", "target_fqdn", "defect")


def validate_host_map(host_map: DataFrame) -> DataFrame:
    """Return a ``verdict`` per distinct move: its defect, else its conflict type, else ``ok``."""
    pairs = (
        _flag_invalid_moves(host_map)
        .groupBy("source_host", "target_host", "defect")
        .count()
    )
    checked = pairs
    for host_column, count_column in (
        ("source_host", "targets"),
        ("target_host", "sources"),
    ):
        move_counts = (
            pairs.filter(isnull("defect"))
            .groupBy(host_column)
            .agg(count("*").alias(count_column))
        )
        checked = skew_join(
            checked, move_counts.filter(col(count_column) > 1), [host_column], "left"
        )
    conflict = (
        when(isnotnull("targets"), "several_targets")
        .when(isnotnull("sources"), "shared_target")
        .otherwise("ok")
    )
    return checked.select(
        "source_host",
        "target_host",
        col("count").alias("map_rows"),
        coalesce("defect", conflict).alias("verdict"),
    )


def remap_account(account: ColumnOrName) -> Column:
    """Replace the row's ``source_host`` prefix with ``target_host`` in a case-folded account name.

    The full host name must match: remapping ``n1`` does not affect accounts on ``n10``.
    """
    return replace_prefix(
        account, account_prefix("source_host"), account_prefix("target_host")
    )


def remap_path(path: ColumnOrName, drive_map: Mapping[str, str]) -> Column:
    """Replace a path's drive prefix, matching case-insensitively. Replacements are not chained."""
    path = as_column(path)
    replacements = [
        when(
            upper(keep_left(path, len(old))) == old.upper(),
            concat(lit(new), substr(path, lit(len(old) + 1))),
        )
        for old, new in drive_map.items()
    ]
    return coalesce(*replacements, path)


def _flag_invalid_moves(host_map: DataFrame) -> DataFrame:
    source = col("source_host")
    target = col("target_host")
    defect = (
        when(source == "", "missing_source")
        .when(target == "", "missing_target")
        .when(source == target, "same_host")
    )
    return host_map.withColumns(
        {
            "source_host": coalesce_empty(short_host_name("source_fqdn")),
            "target_host": coalesce_empty(short_host_name("target_fqdn")),
        }
    ).withColumn("defect", defect)
