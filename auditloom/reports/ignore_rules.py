"""Ignore rules that filter noise from the access report, and reports for maintaining them."""

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    from_json,
    inline,
    lit,
    regexp_like,
    size,
    when,
)

from auditloom.functions.names import fold, fold_text, case_fold_columns, is_one_of
from auditloom.functions.numbers import coalesce_zero
from auditloom.functions.patterns import any_name_regex, longest_literal, name_regex
from auditloom.operators.joins import skew_join
from auditloom.settings import (
    IGNORE_APPLICATION,
    IGNORE_DATABASE,
    IGNORE_HOST,
    IGNORE_LOGIN,
    Settings,
)
from auditloom.sources.schemas import ACCESS_PATH_COLUMNS
from auditloom.sources.scratch import materialize

# Map each ignore list to the column it filters, by exact name or by wildcard pattern.
_NAME_RULE_COLUMNS = {IGNORE_DATABASE: "database_name", IGNORE_HOST: "host_name"}
_PATTERN_RULE_COLUMNS = {
    IGNORE_LOGIN: "login_name",
    IGNORE_APPLICATION: "application_name",
}
_RULE_COLUMNS = _NAME_RULE_COLUMNS | _PATTERN_RULE_COLUMNS
_RULE_SCHEMA = (
    "rule int, param_name string, param_value string, clue string, regex string"
)


def exclude_ignored_names(df: DataFrame, settings: Settings) -> DataFrame:
    """Drop rows whose database or host is on an ignore list."""
    for setting, column in _NAME_RULE_COLUMNS.items():
        df = df.filter(~is_one_of(column, settings.values(setting)))
    return df


def build_pattern_predicates(settings: Settings) -> list[Column]:
    """Build one predicate each for login and application, true if any ignore pattern matches."""
    return [_matches_any_rule(settings, setting) for setting in _PATTERN_RULE_COLUMNS]


def ignore_rule_coverage(summary: DataFrame, settings: Settings) -> DataFrame:
    """Count the summary rows and hits each ignore rule matches, and its exclusively matched rows.

    A rule with no matches is unused, and one with no ``sole_rows`` is covered by other rules.
    Names are deduplicated and filtered to those matching some rule before the rule lookup.
    """
    access_paths = materialize(
        summary.groupBy(*case_fold_columns(*ACCESS_PATH_COLUMNS)).agg(
            count("*").alias("rows"), F.sum("hits").alias("hits")
        )
    )
    rule_arrays = {
        setting: _build_rule_array(settings, setting) for setting in _RULE_COLUMNS
    }
    paths_with_rules = access_paths.withColumn("rules", array().cast("array<int>"))
    for setting, column in _RULE_COLUMNS.items():
        matched_names = (
            access_paths.select(column)
            .distinct()
            .filter(_matches_any_rule(settings, setting))
        )
        rule_lookup = matched_names.withColumn(
            "found", _get_matching_rule_ids(col(column), rule_arrays[setting])
        )
        combined_rule_ids = concat("rules", coalesce("found", array()))
        paths_with_rules = skew_join(paths_with_rules, rule_lookup, [column], "left")
        paths_with_rules = paths_with_rules.withColumn("rules", combined_rule_ids).drop(
            "found"
        )

    coverage = (
        paths_with_rules.withColumn("rule", explode_outer("rules"))
        .groupBy("rule")
        .agg(
            F.sum("rows").alias("matched_rows"),
            F.sum("hits").alias("matched_hits"),
            F.sum(when(size("rules") == 1, col("rows"))).alias("sole_rows"),
        )
    )
    all_rules = summary.sparkSession.range(1).select(
        inline(concat(*rule_arrays.values()))
    )
    metrics = [
        coalesce_zero(name).alias(name)
        for name in ("matched_rows", "matched_hits", "sole_rows")
    ]
    return all_rules.join(coverage, "rule", "left").select(
        "param_name", "param_value", *metrics
    )


def find_ignore_rule_candidates(
    access_paths: DataFrame, min_databases: int
) -> DataFrame:
    """Find reported login and application pairs that access at least ``min_databases`` databases.

    This is typical of backup agents and scanners, which make idle databases look active.
    ``sole_databases`` counts the databases that would drop out of the access report if the client
    were ignored.
    """
    client_key = ("login_name", "application_name")
    database_clients = materialize(
        access_paths.groupBy("database_name", *client_key).agg(
            F.max("last_access").alias("last_access")
        )
    )
    client_counts = database_clients.groupBy("database_name").agg(
        count("*").alias("clients")
    )
    return (
        skew_join(database_clients, client_counts, ["database_name"])
        .groupBy(*client_key)
        .agg(
            count("*").alias("databases"),
            count_if(col("clients") == 1).alias("sole_databases"),
            F.max("last_access").alias("last_access"),
        )
        .filter(col("databases") >= min_databases)
    )


def _matches_any_rule(settings: Settings, setting: str) -> Column:
    """Return a single predicate that matches any rule in an ignore list, regardless of its size."""
    column = _RULE_COLUMNS[setting]
    values = settings.values(setting)
    if setting in _NAME_RULE_COLUMNS:
        return is_one_of(column, values)
    return fold(column).rlike(any_name_regex(values))


def _build_rule_array(settings: Settings, setting: str) -> Column:
    """Build an array of one ignore list's rules. ``clue`` is a cheap substring prefilter."""
    is_exact_match = setting in _NAME_RULE_COLUMNS
    rules = [
        {
            "rule": rule_id,
            "param_name": name,
            "param_value": value,
            "clue": fold_text(value) if is_exact_match else longest_literal(value),
            "regex": (
                rf"\A{re.escape(fold_text(value))}\z"
                if is_exact_match
                else name_regex(value)
            ),
        }
        for rule_id, (name, value) in enumerate(settings.pairs)
        if fold_text(name) == fold_text(setting)
    ]
    return from_json(lit(json.dumps(rules)), f"array<struct<{_RULE_SCHEMA}>>")


def _get_matching_rule_ids(name: Column, rules: Column) -> Column:
    def matches_rule(rule: Column) -> Column:
        return name.contains(rule["clue"]) & regexp_like(name, rule["regex"])

    return F.filter(rules, matches_rule)["rule"]
