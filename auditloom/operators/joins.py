"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from auditloom.functions import ColumnOrName


def broadcast_if_small(rows: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``max_rows`` rows.

    Larger inputs fall back to a shuffle join. Use this when the planner cannot tell that a side is
    small, such as after a selective filter, and would only find out after shuffling the other side.
    The size check stops reading at ``max_rows``.
    """
    return broadcast(rows) if rows.offset(max_rows).isEmpty() else rows


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, regardless of input size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on keys that may be skewed on the left side.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if the join
    shares no shuffle with an upstream or downstream aggregation. Adding a hash to the join keys
    forces dedicated shuffles and lets the sort compare numbers instead of long strings.
    """
    hashed_left, hashed_right = (
        df.withColumn("_key_hash", xxhash64(*keys)) for df in (left, right)
    )
    return hashed_left.join(hashed_right, ["_key_hash", *keys], how).drop("_key_hash")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    result_rows: int | None = None,
    tile: int = 1000,
) -> DataFrame:
    """Run a many-to-many inner join, salting keys with high fan-out.

    A key with a few thousand rows per side is cheap to shuffle but produces millions of rows, which
    skew detection based on input size misses. These hot keys are salted into buckets of about
    ``tile`` rows per side and repartitioned across the cluster. Hot key detection is skipped if
    ``result_rows`` is given and is at most ``tile**2``.
    """
    if result_rows is not None and result_rows <= tile**2:
        return skew_join(left, right, [key])

    tagged_keys = left.select(key, lit(True).alias("_is_left")).union(
        right.select(key, lit(False))
    )
    hot_keys = (
        tagged_keys.groupBy(key)
        .agg(
            (count_if("_is_left") / tile).alias("_rows"),
            (count_if(~col("_is_left")) / tile).alias("_columns"),
        )
        .filter(col("_rows") * col("_columns") > 1)
    )
    if hot_keys.isEmpty():
        return skew_join(left, right, [key])

    salted_key = [key, "_rows", "_columns"]

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt_count, replica_count = (
            coalesce(ceil(name), lit(1)) for name in (salt_col, replica_col)
        )
        return (
            skew_join(df, hot_keys, [key], "left")
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_count))
            .withColumn(replica_col, explode(sequence(lit(0), replica_count - 1)))
            .transform(spread, *salted_key)
        )

    joined = add_salt(left, "_rows", "_columns").join(
        add_salt(right, "_columns", "_rows"), salted_key
    )
    return joined.drop("_rows", "_columns")


def upsert_by_key(
    target: DataFrame, updates: DataFrame, key: Sequence[ColumnOrName]
) -> DataFrame:
    """Return ``target`` with ``updates`` upserted: replace matching keys and insert new ones."""
    join_key = struct(*key).alias("_key")
    unchanged = target.select("*", join_key).join(
        updates.select(join_key), "_key", "left_anti"
    )
    return unchanged.drop("_key").unionByName(updates)
