"""Evaluate the scores in the prediction log against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.operators import metrics
from gatecast.operators.metrics import Evaluation
from gatecast.operators.predictions import join_scores_with_labels
from gatecast.plans import scoring
from gatecast.queries.features import feature_history
from gatecast.queries.preparation import HOLDOUT_START_DATE
from gatecast.schemas import PREDICTIONS
from gatecast.sources.store import Store
from gatecast.sources.tables import read_table

LATEST_SCORES_SQL = """
    SELECT *, count(*) OVER (PARTITION BY flight_id) AS n_scores
    FROM flight_predictions
    WHERE flight_id IS NOT NULL AND prediction IS NOT NULL AND predicted_label IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY flight_id
        ORDER BY predicted_on DESC NULLS LAST, prediction DESC, predicted_label DESC
    ) = 1
"""

_SCORED_SQL = (
    f"SELECT * FROM ({LATEST_SCORES_SQL}) JOIN feature_history USING (flight_id)"
)


def _with_mid_rank_sql(partition_by: str) -> str:
    return f"""
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY prediction)
            + (count(*) OVER (PARTITION BY {partition_by}, prediction) - 1) / 2 AS mid_rank
        FROM ({_SCORED_SQL})
    """


_RANK_SUM_AUC_SQL = """
    (sum(mid_rank * delay_flag) - sum(delay_flag) * (sum(delay_flag) + 1) / 2)
        / nullif(sum(delay_flag) * sum(1 - delay_flag), 0)
"""


def _read_scored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_scores_with_labels(
        read_table(spark, data_dir, PREDICTIONS.name), feature_history(spark, data_dir)
    )


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's latest score after merging the log in two batches, older then newer."""
    log_df = read_table(spark, data_dir, PREDICTIONS.name)
    is_newer = (F.col("predicted_on") >= F.lit(HOLDOUT_START_DATE)).eqNullSafe(True)
    store = Store.scratch(spark)
    scoring.merge_current_scores(
        store, log_df.where(~is_newer), f"before {HOLDOUT_START_DATE}"
    )
    scoring.merge_current_scores(
        store, log_df.where(is_newer), f"from {HOLDOUT_START_DATE}"
    )
    return scoring.read_current_scores(store)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored flights by actual and predicted class."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(_read_scored_flights(spark, data_dir))
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT delay_flag, predicted_label, count(flight_id) AS n_flights
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(delay_flag, predicted_label)
    LEFT JOIN ({_SCORED_SQL}) USING (delay_flag, predicted_label) GROUP BY 1, 2
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with their averages and overall accuracy."""
    return metrics.classification_report(
        metrics.confusion_counts(_read_scored_flights(spark, data_dir))
    )


_PER_CLASS_METRICS_SQL = " UNION ALL ".join(f"""
    SELECT '{label}' AS report_line,
        coalesce(avg(hit) FILTER (predicted_label = {label}), 0) AS precision_score,
        coalesce(avg(hit) FILTER (delay_flag = {label}), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score,
        count(*) FILTER (delay_flag = {label}) AS support, coalesce(avg(hit), 0) AS accuracy
    FROM (SELECT *, (delay_flag = predicted_label)::INTEGER AS hit FROM ({_SCORED_SQL}))
    """ for label in (0, 1))

CLASSIFICATION_REPORT_SQL = f"""
    WITH classes AS ({_PER_CLASS_METRICS_SQL})
    SELECT * FROM classes
    UNION ALL SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
        sum(support)::BIGINT, max(accuracy) FROM classes
    UNION ALL SELECT 'weighted avg', weighted_avg(precision_score, support),
        weighted_avg(recall_score, support), weighted_avg(f1_score, support),
        sum(support)::BIGINT, max(accuracy) FROM classes
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return metrics.roc_auc(_read_scored_flights(spark, data_dir))


ROC_AUC_SQL = f"""
    SELECT count(*) FILTER (delay_flag = 1) AS positives, count(*) FILTER (delay_flag = 0) AS negatives,
        {_RANK_SUM_AUC_SQL} AS auc
    FROM ({_with_mid_rank_sql("true")})
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true and false positive rates at every threshold."""
    return Evaluation.of(_read_scored_flights(spark, data_dir)).roc_curve()


ROC_CURVE_SQL = f"""
    SELECT DISTINCT prediction AS threshold,
        (sum(delay_flag) OVER (ORDER BY prediction DESC))::BIGINT AS tp,
        (sum(1 - delay_flag) OVER (ORDER BY prediction DESC))::BIGINT AS fp,
        tp / nullif(sum(delay_flag) OVER (), 0) AS tpr, fp / nullif(sum(1 - delay_flag) OVER (), 0) AS fpr
    FROM ({_SCORED_SQL})
"""


def metrics_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for each origin airport."""
    summary_df = Evaluation.of(
        _read_scored_flights(spark, data_dir), ["origin"]
    ).summary()
    n_flights = F.col("n_rows").alias("n_flights")
    return summary_df.select(
        "origin",
        n_flights,
        "positives",
        "accuracy",
        "precision_score",
        "recall_score",
        "auc",
    )


ORIGIN_METRICS_SQL = f"""
    SELECT origin, count(*) AS n_flights, sum(delay_flag)::BIGINT AS positives,
        avg((delay_flag = predicted_label)::INTEGER) AS accuracy,
        coalesce(avg(delay_flag) FILTER (predicted_label = 1), 0) AS precision_score,
        coalesce(avg(predicted_label) FILTER (delay_flag = 1), 0) AS recall_score,
        {_RANK_SUM_AUC_SQL} AS auc
    FROM ({_with_mid_rank_sql("origin")}) GROUP BY origin
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC for each month to within 0.005."""
    scored_df = _read_scored_flights(spark, data_dir).withColumn(
        "month_start", F.trunc("flight_date", "month")
    )
    return metrics.approx_roc_auc(scored_df, ["month_start"])


EXACT_MONTHLY_AUC_SQL = f"""
    SELECT date_trunc('month', flight_date)::DATE AS month_start, sum(delay_flag)::BIGINT AS positives,
        sum(1 - delay_flag)::BIGINT AS negatives, {_RANK_SUM_AUC_SQL} AS auc
    FROM ({_with_mid_rank_sql("date_trunc('month', flight_date)")}) GROUP BY 1
"""
