"""Use the access audit to find hosts and databases that must be migrated or validated together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from auditloom.functions.names import fold, case_fold_columns
from auditloom.operators.graphs import connected_components
from auditloom.operators.joins import skew_join, spread
from auditloom.sources.scratch import Scratch, materialize

_FOOTPRINT_BLOCK_SIZE = 32


def migration_impact(actions: DataFrame, moves: DataFrame) -> DataFrame:
    """Summarize each migrating host's database usage, so access can be verified from its target."""
    usage = actions.groupBy(
        fold("host_name").alias("source_host"), *case_fold_columns("database_name")
    ).agg(
        count_distinct(fold("login_name")).alias("logins"),
        F.sum("hits").alias("hits"),
        F.max("date_hour").alias("last_access"),
    )
    return usage.join(moves, "source_host").select(
        "source_host", "target_host", "database_name", "logins", "hits", "last_access"
    )


def compute_database_affinity(actions: DataFrame) -> DataFrame:
    """Return database pairs that share client hosts, with the Jaccard similarity of their hosts.

    Host pairs are never generated, however many clients a database has. Hosts that use the same
    set of databases are grouped into one footprint, which adds its host count to each of its
    database pairs. The server's catalog bounds footprint size, and large footprints are split into
    blocks to distribute the work.
    """
    footprints = materialize(
        actions.select(*case_fold_columns("host_name", "database_name"))
        .distinct()
        .groupBy("host_name")
        .agg(sort_array(collect_list("database_name")).alias("databases"))
        .groupBy("databases")
        .agg(count("*").alias("hosts"))
    )
    database_count = size("databases")
    block_starts = sequence(lit(1), database_count, lit(_FOOTPRINT_BLOCK_SIZE))
    block = F.slice("databases", 1, _FOOTPRINT_BLOCK_SIZE)
    remaining_databases = F.slice("databases", col("offset") + 2, database_count)
    pairs = (
        footprints.withColumn("first", explode(block_starts))
        # A block needs only the array suffix from its start; group equal suffixes to pair them once.
        .groupBy(F.slice("databases", col("first"), database_count).alias("databases"))
        .agg(F.sum("hosts").alias("hosts"))
        .transform(spread, "databases", "hosts")
        .select("*", posexplode(block).alias("offset", "database_a"))
        .select("database_a", explode(remaining_databases).alias("database_b"), "hosts")
        .groupBy("database_a", "database_b")
        .agg(F.sum("hosts").alias("shared_hosts"))
    )
    host_counts = (
        footprints.select(explode("databases").alias("database_a"), "hosts")
        .groupBy("database_a")
        .agg(F.sum("hosts").alias("hosts_a"))
    )
    union_size = col("hosts_a") + col("hosts_b") - col("shared_hosts")
    return (
        pairs.join(host_counts, "database_a")
        .join(host_counts.toDF("database_b", "hosts_b"), "database_b")
        .withColumn("similarity", col("shared_hosts") / union_size)
        .select("database_a", "database_b", "shared_hosts", "similarity")
    )


def find_cutover_groups(actions: DataFrame) -> DataFrame:
    """Group client hosts into connected components based on shared logins.

    Each group is identified by its minimum host name. A login's hosts are linked only to its
    anchor (minimum host name), so the edge count is linear in its hosts rather than quadratic.
    """
    with Scratch(actions.sparkSession) as scratch:
        normalized = actions.select(*case_fold_columns("host_name", "login_name"))
        host_logins = scratch.table(
            normalized.filter(col("login_name") != "").distinct()
        )
        anchors = host_logins.groupBy("login_name").agg(
            F.min("host_name").alias("anchor")
        )
        edges = scratch.table(
            skew_join(host_logins, anchors, ["login_name"])
            .groupBy(col("host_name").alias("source"), col("anchor").alias("target"))
            .agg(count("*").alias("logins"))
        )
        # Count each login only at its anchor host to avoid double counting within a group.
        anchor_logins = when(col("source") == col("target"), col("logins")).otherwise(0)
        nodes = edges.groupBy(col("source").alias("node")).agg(
            F.sum(anchor_logins).alias("logins")
        )
        hosts = materialize(
            nodes.join(connected_components(edges, scratch), "node", "left").select(
                col("node").alias("host_name"),
                coalesce("component", "node").alias("group_host"),
                "logins",
            )
        )
    group_totals = hosts.groupBy("group_host").agg(
        count("*").alias("group_hosts"), F.sum("logins").alias("group_logins")
    )
    return skew_join(hosts, group_totals, ["group_host"]).select(
        "host_name", "group_host", "group_hosts", "group_logins"
    )
