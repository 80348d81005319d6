"""Plan cache jobs. They read snapshot tables from ``data_dir`` and never connect to a server."""

import logging

from pyspark.sql import DataFrame, SparkSession

from auditloom import defaults
from auditloom.collection.audit import read_retained_events
from auditloom.plans import metrics, requests, triage, workload
from auditloom.settings import IGNORE_PROGRAM, SiteConfig
from auditloom.sources.scratch import new_folder
from auditloom.sources.tables import Tables

log = logging.getLogger(__name__)


def toxic_plans(
    spark: SparkSession,
    data_dir: str,
    *,
    query_hash: str | None = None,
    search: str | None = None,
    own_session: int = defaults.OWN_SESSION_ID,
    toxic_only: bool = False,
    exclude_diagnostics: bool = True,
    exclude_monitoring: bool = False,
) -> DataFrame:
    """Find cached statements by hash or text, then classify, score and rank their plans.

    If both ``query_hash`` and ``search`` are set, either may match. If neither is set, the result
    is empty. Plans running in ``own_session`` are excluded. ``exclude_monitoring`` also excludes
    plans that the configured monitoring programs are running.
    """
    tables = Tables(spark, data_dir)
    texts = tables["sql_text"]
    active_requests = tables["exec_requests"]
    if exclude_diagnostics:
        texts = triage.exclude_diagnostics(texts)
    excluded = requests.filter_own_requests(active_requests, own_session)
    if exclude_monitoring:
        sessions = tables["exec_sessions"]
        programs = tables.settings().values(IGNORE_PROGRAM)
        excluded = excluded.unionByName(
            requests.filter_requests_by_program(active_requests, sessions, programs)
        )
    stats = requests.exclude_running_plans(tables["query_stats"], excluded)
    return triage.rank_plans(
        triage.search_plans(stats, texts, query_hash, search), toxic_only
    )


def toxic_plans_by_text(
    spark: SparkSession, data_dir: str, *, search: str = defaults.PLAN_SEARCH
) -> DataFrame:
    """Triage every cached statement whose text contains the search text."""
    return toxic_plans(spark, data_dir, search=search)


def toxic_plans_by_hash(
    spark: SparkSession, data_dir: str, *, query_hash: str = defaults.QUERY_HASH
) -> DataFrame:
    """Triage every cached plan for a query hash, even if its text is encrypted or diagnostic."""
    return toxic_plans(
        spark, data_dir, query_hash=query_hash, exclude_diagnostics=False
    )


def toxic_plans_only(
    spark: SparkSession, data_dir: str, *, search: str = defaults.TOXIC_PLAN_SEARCH
) -> DataFrame:
    """Return toxic plans matching the search text, excluding those run by monitoring programs."""
    return toxic_plans(
        spark, data_dir, search=search, toxic_only=True, exclude_monitoring=True
    )


def plan_eviction_script(
    spark: SparkSession,
    data_dir: str,
    *,
    script_dir: str | None = None,
    own_session: int = defaults.OWN_SESSION_ID,
) -> DataFrame:
    """Write a script for review that evicts each toxic plan once, worst first; return its lines."""
    tables = Tables(spark, data_dir)
    excluded = requests.filter_own_requests(tables["exec_requests"], own_session)
    stats = requests.exclude_running_plans(tables["query_stats"], excluded)
    toxic_workload = triage.get_toxic_workload(
        stats, triage.exclude_diagnostics(tables["sql_text"])
    )
    lines = triage.build_eviction_plan(toxic_workload)
    script_dir = script_dir or new_folder(spark, "eviction-script")
    triage.write_eviction_script(lines, script_dir)
    log.info("The eviction script is in %s. Nothing has been evicted.", script_dir)
    return lines


def toxic_plan_callers(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Find the clients in the access audit that submit statements with toxic plans."""
    tables = Tables(spark, data_dir, site)
    events = read_retained_events(tables)
    return triage.toxic_plan_callers(tables["query_stats"], tables["sql_text"], events)


def plan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and per-execution times and average reads for every cached statement."""
    return metrics.plan_metrics(Tables(spark, data_dir)["query_stats"])


def running_plan_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the program running each plan and flag the configured monitoring programs."""
    tables = Tables(spark, data_dir)
    programs = tables.settings().values(IGNORE_PROGRAM)
    return requests.running_plan_programs(
        tables["exec_requests"], tables["exec_sessions"], programs
    )


def toxicity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the plan cache by toxicity reason and concern, showing where the two disagree."""
    return workload.toxicity_breakdown(Tables(spark, data_dir)["query_stats"])


def query_hash_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank query hashes by total CPU time across their plans to prioritize triage."""
    return workload.query_hash_workload(Tables(spark, data_dir)["query_stats"])


def plan_regressions(
    spark: SparkSession, data_dir: str, *, factor: int = 5
) -> DataFrame:
    """Find plans that run several times slower than the best cached plan of the same query."""
    return workload.find_plan_regressions(
        Tables(spark, data_dir)["query_stats"], factor
    )


def approx_plan_percentiles(
    spark: SparkSession, data_dir: str, *, max_digests: int = workload.MAX_DIGESTS
) -> DataFrame:
    """Estimate percentiles of statement time, CPU and reads, for tuning the toxicity thresholds.

    The full scan uses at most ``max_digests`` tasks, because a single task merges their results.
    """
    stats = Tables(spark, data_dir)["query_stats"]
    return workload.approx_plan_percentiles(stats, max_digests=max_digests)
