"""Text classifier that predicts the probability of a SQL statement having a toxic plan."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    regexp_replace,
    sha2,
    substring,
)

from auditloom.collection.events import normalize_statement
from auditloom.functions.names import case_fold_columns
from auditloom.functions.statements import text_digest
from auditloom.operators.joins import skew_join
from auditloom.plans.metrics import classify
from auditloom.sources.tables import create_literal_df

# Hold out about 3/16 of the texts by the first hex digit of their SHA-256 digest. Hashing the text
# keeps duplicates in the same split, so holdout statements never leak into the training set.
_HOLDOUT_DIGITS = ("0", "1", "2")
# Match words and single symbols. Skip digits, since literal values do not predict plan behavior.
_TOKEN_PATTERN = r"\p{L}+|[^\p{L}\d\s]"


@dataclass(frozen=True)
class EvaluationMetrics:
    """Holdout class counts and ROC AUC. The AUC is ``None`` unless both classes are present."""

    toxic_statements: int
    other_statements: int
    area_under_roc: float | None


def label_statements(stats: DataFrame, texts: DataFrame) -> DataFrame:
    """Return non-null query texts that have statistics, with ``is_toxic`` and ``is_held_out``."""
    is_toxic = bool_or(col("concern") != "").alias("is_toxic")
    labels = classify(stats).groupBy("sql_handle").agg(is_toxic)
    is_held_out = substring(sha2("query_text", 256), 1, 1).isin(*_HOLDOUT_DIGITS)
    non_null_texts = texts.filter(isnotnull("query_text"))
    return non_null_texts.join(labels, "sql_handle").withColumn(
        "is_held_out", is_held_out
    )


def train(statements: DataFrame) -> PipelineModel:
    """Fit a bag-of-words logistic regression on all the given labelled statements.

    Statements that differ only in their numbers have identical tokens. They are aggregated into one
    weighted example, so each iteration scans distinct query patterns instead of every text.
    """
    examples = statements.groupBy(
        regexp_replace("query_text", r"\d+", "0").alias("query_text"),
        col("is_toxic").cast("double").alias("label"),
    ).agg(count("*").alias("weight"))
    # Add one empty text per class as a weak prior, so training also works on single-class input.
    prior = create_literal_df(
        statements.sparkSession,
        [("", 0.0, 1), ("", 1.0, 1)],
        "query_text string, label double, weight bigint",
    )
    stages = [
        RegexTokenizer(
            inputCol="query_text",
            outputCol="tokens",
            pattern=_TOKEN_PATTERN,
            gaps=False,
        ),
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=1 << 14, binary=True
        ),
        # Disable standardization so rare tokens, such as a table name, are regularized toward zero.
        LogisticRegression(
            weightCol="weight",
            regParam=0.01,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(examples.unionByName(prior))


def score(model: PipelineModel, statements: DataFrame) -> DataFrame:
    """Add ``toxic_probability`` to each row. ``query_text`` must not be null."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(statements).select(
        *statements.columns, probability.alias("toxic_probability")
    )


def screen_statements(
    model: PipelineModel,
    events: DataFrame,
    texts: DataFrame,
    events_are_cut: bool = False,
) -> DataFrame:
    """Return statements missing from the plan cache, with predicted toxicity and event counts.

    These statements have no statistics, so the toxicity rules cannot be applied. Each distinct text
    is scored once per database. Matching uses a digest of the full text. Set ``events_are_cut`` for
    events from an audit table, which truncates long statements.
    """
    cached_text = normalize_statement("query_text") if events_are_cut else "query_text"
    cached_digests = texts.select(text_digest(cached_text).alias("digest")).distinct()
    statements = (
        events.filter(isnotnull("text_data"))
        .groupBy(
            *case_fold_columns("database_name"), col("text_data").alias("query_text")
        )
        .agg(count("*").alias("event_count"), F.max("start_time").alias("last_seen"))
    )
    hashed = statements.withColumn("digest", text_digest("query_text"))
    return score(
        model,
        skew_join(hashed, cached_digests, ["digest"], "left_anti").select(
            statements.columns
        ),
    )


def evaluate_holdout(scored: DataFrame) -> EvaluationMetrics:
    """Compute evaluation metrics on the holdout split of scored, labelled statements."""
    holdout = scored.filter("is_held_out").withColumn(
        "label", col("is_toxic").cast("double")
    )
    positives, negatives = holdout.agg(
        count_if("is_toxic"), count_if(~col("is_toxic"))
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="toxic_probability")
    return EvaluationMetrics(
        positives,
        negatives,
        evaluator.evaluate(holdout) if positives and negatives else None,
    )
