"""Model training and scoring jobs for the tables in ``data_dir``."""

import json
import logging
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from auditloom import defaults
from auditloom.collection.audit import AUDIT_TABLE, read_retained_events
from auditloom.collection.events import filter_accepted_events
from auditloom.collection.rollup import hourly_rollup
from auditloom.functions.handles import hex_handle
from auditloom.models import habits, rhythms, toxicity
from auditloom.settings import SiteConfig
from auditloom.sources import files
from auditloom.sources.scratch import Scratch, materialize, new_folder
from auditloom.sources.tables import Tables

log = logging.getLogger(__name__)


def login_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster logins by hourly activity profile: office users, nightly jobs and 24/7 services."""
    return rhythms.cluster_logins_by_activity(Tables(spark, data_dir)["stored_summary"])


def unusual_access_scores(
    spark: SparkSession, data_dir: str, *, site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Score each hour and access path in the new trace against its login's baseline."""
    tables = Tables(spark, data_dir)
    activity = hourly_rollup(filter_accepted_events(tables["trace_events"], site))
    return habits.score_activity(
        activity, habits.build_login_baselines(tables["stored_summary"])
    )


def toxic_statement_classifier(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train a toxic statement classifier on SQL text and score every statement in the plan cache.

    Saves the model and its holdout metrics (``quality.json``) to ``model_dir``, a new directory.
    """
    tables = Tables(spark, data_dir)
    model_dir = model_dir or new_folder(spark, "toxicity-model")
    with Scratch(spark) as scratch:
        labelled = toxicity.label_statements(tables["query_stats"], tables["sql_text"])
        statements = scratch.table(labelled)
        model = toxicity.train(statements.filter("NOT is_held_out"))
        scored = materialize(toxicity.score(model, statements).drop("query_text"))

    metrics = toxicity.evaluate_holdout(scored)
    model.save(model_dir)
    files.create_text(
        spark, files.join(model_dir, "quality.json"), json.dumps(asdict(metrics))
    )
    log.info("The model is in %s. %s", model_dir, metrics)
    return scored.withColumn("sql_handle", hex_handle("sql_handle"))


def screen_new_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    site: SiteConfig = defaults.SITE
) -> DataFrame:
    """Predict the toxicity probability of each audited statement that has no cached plan.

    Loads the classifier from ``model_dir`` if given; otherwise trains one on the plan cache.
    """
    tables = Tables(spark, data_dir, site)
    if model_dir:
        model = PipelineModel.load(model_dir)
    else:
        labelled = toxicity.label_statements(tables["query_stats"], tables["sql_text"])
        with Scratch(spark) as scratch:
            model = toxicity.train(scratch.table(labelled))
    events = read_retained_events(tables)
    has_audit_table = AUDIT_TABLE in tables
    return toxicity.screen_statements(
        model, events, tables["sql_text"], events_are_cut=has_audit_table
    )
