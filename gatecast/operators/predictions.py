"""Deduplicate the append-only prediction log to the latest score per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.schemas import ID, PREDICTIONS


def latest_scores(log_df: DataFrame) -> DataFrame:
    """Return each flight's latest valid score, with its number of valid scores as ``n_scores``."""
    valid_df = log_df.dropna(subset=[ID, "prediction"]).where(
        F.col("predicted_label").isin(0, 1)
    )
    return merge_scores(valid_df.withColumn("n_scores", F.lit(1)))


def merge_scores(scores_df: DataFrame) -> DataFrame:
    """Merge outputs of :func:`latest_scores`; the result does not depend on their order.

    A null timestamp sorts as the oldest. Ties are broken by highest prediction, then label.
    """
    latest = F.max(F.struct("predicted_on", "prediction", "predicted_label"))
    merged_df = scores_df.groupBy(ID).agg(
        latest.alias("newest"), F.sum("n_scores").alias("n_scores")
    )
    return merged_df.select(ID, "newest.*", "n_scores").select(
        *PREDICTIONS.names, "n_scores"
    )


def join_scores_with_labels(log_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Join each flight's latest score to its features and true label. The join is one-to-one."""
    return latest_scores(log_df).join(features_df, ID)
