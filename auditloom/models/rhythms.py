"""Clustering of logins by hourly activity profile.

Uses k-means with predefined rather than randomly sampled initial centers, which MLlib's estimator
does not support. Results are therefore independent of data partitioning, and cluster IDs keep the
same meaning across runs.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count,
    count_if,
    expr,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from auditloom.functions.names import case_fold_columns
from auditloom.sources.scratch import materialize

Profile = list[float]

_HOURS = range(24)
# Active hours used to initialize clusters 0 to 3: office hours, night, evening, 24/7.
INITIAL_ACTIVE_HOURS = (range(8, 18), range(0, 6), range(18, 24), _HOURS)

# Fitting stops when at most this fraction of logins would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.005
# Round centers to this many decimals so that distributed summation order does not affect results.
_DECIMALS = 12


def build_login_profiles(summary: DataFrame) -> DataFrame:
    """Return each known login's ``total_hits`` and ``profile``, its fraction of hits by hour of day."""
    hourly_hits = [
        F.sum(when(col("hour") == hour, col("hits")).otherwise(0)) for hour in _HOURS
    ]
    totals = (
        summary.select(
            *case_fold_columns("login_name"), F.hour("date_hour").alias("hour"), "hits"
        )
        .filter(col("login_name") != "")
        .groupBy("login_name")
        .agg(F.sum("hits").alias("total_hits"), array(*hourly_hits).alias("day"))
        .filter(col("total_hits") > 0)
    )
    profile = transform("day", lambda hits: hits / col("total_hits"))
    return totals.select("login_name", "total_hits", profile.alias("profile"))


def cluster_logins_by_activity(
    summary: DataFrame,
    initial_active_hours: Sequence[Sequence[int]] = INITIAL_ACTIVE_HOURS,
) -> DataFrame:
    """Return each login's ``cluster_id`` and its ``squared_distance`` from the cluster mean.

    Produces one non-empty cluster per initial center, or fewer if there are fewer distinct
    profiles. Each iteration runs one aggregation, which collects only the updated centers.
    """
    profiles = materialize(build_login_profiles(summary))
    initial_centers = [
        [(hour in hours) / len(hours) for hour in _HOURS]
        for hours in initial_active_hours
    ]
    assignment_centers, means = _fit_kmeans(profiles, initial_centers)
    return profiles.withColumn(
        "cluster_id", _assign_cluster(assignment_centers)
    ).select(
        "login_name",
        "total_hits",
        "cluster_id",
        get(_squared_distances(means), "cluster_id").alias("squared_distance"),
    )


def _fit_kmeans(
    profiles: DataFrame, centers: list[Profile]
) -> tuple[list[Profile], list[Profile]]:
    """Run k-means and return the centers used for assignment and the resulting cluster means."""
    num_clusters = len(centers)
    previous_centers = None  # set only when the current centers are exactly the means of their clusters
    while True:
        means, reassigned_fraction = _update_centers(
            profiles, centers, previous_centers or centers
        )
        if not means:  # there are no logins
            return centers, centers
        if previous_centers and reassigned_fraction <= _CONVERGENCE_TOLERANCE:
            return previous_centers, centers

        previous_centers = centers if len(means) == len(centers) else None
        centers = [means[cluster] for cluster in sorted(means)]
        if len(centers) < num_clusters and (
            outlier := _find_farthest_profile(profiles, centers)
        ):
            first_empty = min(set(range(num_clusters)) - set(means))
            centers.insert(first_empty, outlier)
            previous_centers = None


def _update_centers(
    profiles: DataFrame, centers: list[Profile], previous_centers: list[Profile]
) -> tuple[dict[int, Profile], float]:
    """Return the mean of each non-empty cluster and the fraction of logins that were reassigned."""
    clusters = (
        profiles.withColumn("cluster", _assign_cluster(centers))
        .groupBy("cluster")
        .agg(
            expr(
                f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
            ).alias("mean"),
            count("*").alias("logins"),
            count_if(col("cluster") != _assign_cluster(previous_centers)).alias(
                "moved"
            ),
        )
        .collect()
    )
    means = {
        row.cluster: [round(fraction, _DECIMALS) for fraction in row.mean]
        for row in clusters
    }
    login_count = sum(row.logins for row in clusters)
    return means, sum(row.moved for row in clusters) / max(login_count, 1)


def _find_farthest_profile(
    profiles: DataFrame, centers: list[Profile]
) -> Profile | None:
    """Return the farthest profile to reseed an empty cluster, or None if all are already centers."""
    distance = array_min(_squared_distances(centers)).alias("distance")
    farthest = profiles.agg(F.max(struct(distance, "profile"))).first()[0]
    return (
        farthest.profile
        if farthest.distance > len(_HOURS) * 10 ** (-2 * _DECIMALS)
        else None
    )


def _squared_distances(centers: list[Profile]) -> Column:
    """Compute the squared Euclidean distance from the row's profile to each center."""
    return transform(
        from_json(lit(json.dumps(centers)), "array<array<double>>"),
        lambda center: aggregate(
            zip_with("profile", center, lambda fraction, mean: fraction - mean),
            lit(0.0),
            lambda acc, diff: acc + diff * diff,
        ),
    )


def _assign_cluster(centers: list[Profile]) -> Column:
    indexed_distances = transform(
        _squared_distances(centers),
        lambda distance, index: struct(distance, index.alias("cluster")),
    )
    return array_min(indexed_distances)["cluster"]
