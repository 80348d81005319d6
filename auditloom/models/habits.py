"""Per-login behavioral baselines and anomaly scoring of new activity.

A login's baseline is how often it used each database, host, application and hour of the day. The
surprisal of a value is ``-log2`` of its probability under that baseline, in bits. Witten-Bell
smoothing reserves probability mass for unseen values based on the login's number of distinct
values, so a new host scores far higher for a single-host service than for a user of many hosts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    isnull,
    log2,
    struct,
    when,
)

from auditloom.functions.names import case_fold_columns
from auditloom.functions.numbers import coalesce_zero
from auditloom.operators.joins import skew_join
from auditloom.sources.schemas import ACCESS_PATH_COLUMNS, SUMMARY_KEY
from auditloom.sources.scratch import Scratch

FEATURES = ("database", "host", "application", "hour")


def build_login_baselines(summary: DataFrame) -> DataFrame:
    """Count summary rows per login, feature (``aspect``) and value as ``uses``.

    Counts rows rather than hits, so that a single bulk job cannot dominate the baseline.
    """
    normalized = summary.select("date_hour", *case_fold_columns(*ACCESS_PATH_COLUMNS))
    return (
        _unpivot_features(normalized)
        .groupBy("login_name", "aspect", "value")
        .agg(count("*").alias("uses"))
    )


def score_activity(activity: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return hourly activity with per-feature surprisal, sorted by descending anomaly score.

    ``unusual_score`` is the total surprisal. ``never_seen`` lists the features whose values are new
    for the login. A login without history is scored against the global baseline and receives an
    additional unknown-login penalty.
    """
    scratch = Scratch(activity.sparkSession)
    activity = scratch.table(activity)
    baselines = scratch.table(baselines)
    surprisals = scratch.table(
        _compute_surprisal(_unpivot_features(activity).distinct(), baselines)
    )

    scored = activity
    for feature, value in _feature_columns().items():
        feature_scores = surprisals.filter(col("aspect") == feature).select(
            "login_name",
            "value",
            struct("surprise", "is_new", "login_surprise").alias(feature),
        )
        scored = skew_join(
            scored.withColumn("value", value), feature_scores, ["login_name", "value"]
        )

    score_components = {
        f"{feature}_surprise": col(feature)["surprise"] for feature in FEATURES
    }
    score_components["login_surprise"] = col(FEATURES[0])["login_surprise"]
    never_seen = [when(col(feature)["is_new"], feature) for feature in FEATURES]
    return scored.select(
        *SUMMARY_KEY,
        "hits",
        F.round(sum(score_components.values()), 6).alias("unusual_score"),
        (score_components["login_surprise"] == 0).alias("known_login"),
        concat_ws(",", *never_seen).alias("never_seen"),
        *(F.round(bits, 6).alias(name) for name, bits in score_components.items()),
    ).orderBy(desc("unusual_score"), *SUMMARY_KEY)


def _compute_surprisal(observed: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each distinct (login, feature, value) once, regardless of how often it occurs."""
    per_login = baselines.groupBy("login_name", "aspect").agg(
        F.sum("uses").alias("login_uses"), count("*").alias("login_values")
    )
    per_value = baselines.groupBy("aspect", "value").agg(
        F.sum("uses").alias("value_uses")
    )
    per_feature = per_value.groupBy("aspect").agg(
        F.sum("value_uses").alias("all_uses"), count("*").alias("all_values")
    )
    counts = observed
    for table in (baselines, per_login, per_value, per_feature):
        join_keys = [column for column in observed.columns if column in table.columns]
        counts = skew_join(counts, table, join_keys, "left")

    # Global baseline, with add-one smoothing over the known values and one bucket for unseen values.
    global_prob = (coalesce_zero("value_uses") + 1) / (
        coalesce_zero("all_uses") + coalesce_zero("all_values") + 1
    )
    prior_weight = col("login_values")
    login_prob = (coalesce_zero("uses") + prior_weight * global_prob) / (
        col("login_uses") + prior_weight
    )
    unknown_login_penalty = when(
        isnull("login_uses"), log2(coalesce_zero("all_uses") + 2)
    ).otherwise(0.0)
    return counts.select(
        *observed.columns,
        log2(1 / coalesce(login_prob, global_prob)).alias("surprise"),
        isnull("uses").alias("is_new"),
        unknown_login_penalty.alias("login_surprise"),
    )


def _feature_columns() -> dict[str, Column]:
    hour = F.hour("date_hour").cast("string")
    return {
        feature: hour if feature == "hour" else col(f"{feature}_name")
        for feature in FEATURES
    }


def _unpivot_features(df: DataFrame) -> DataFrame:
    features = df.withColumns(_feature_columns())
    return features.unpivot("login_name", list(FEATURES), "aspect", "value")
