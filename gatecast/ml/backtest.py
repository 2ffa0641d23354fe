"""Walk-forward backtesting with monthly retraining, to estimate a model's performance in production."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.ml.base import Classifier
from gatecast.ml.preparation import TrainingSet, drop_incomplete_rows
from gatecast.operators.metrics import roc_auc_by_ranges
from gatecast.schemas import ID, LABEL, MODEL_INPUTS
from gatecast.session import run_concurrently, checkpoint_rows, create_small_df

_SIZES_SCHEMA = "month_start date, n_train bigint, n_features int"
_SCORES_SCHEMA = f"month_start date, {LABEL} int, prediction double"


def backtest_by_month(features: DataFrame, classifier: Classifier) -> DataFrame:
    """For each month after the first, evaluate a model trained only on earlier flights.

    The preprocessor is refitted for each month, and incomplete rows are dropped. If a month's training
    data contains only one class, no model is fitted and its ``auc`` and ``brier_score`` are null.
    """
    spark = features.sparkSession
    flight_date = F.col("flight_date")
    flights_df = drop_incomplete_rows(
        features.select(ID, LABEL, "flight_date", *MODEL_INPUTS)
    ).where(flight_date.isNotNull())
    flights_df = flights_df.withColumn("month_start", F.trunc(flight_date, "month"))
    count_exprs = [
        F.count("*").alias("n_rows"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
    ]
    monthly_counts_df = checkpoint_rows(
        flights_df.groupBy("month_start").agg(*count_exprs)
    )
    empty_scores_df = create_small_df(spark, [], _SCORES_SCHEMA)

    def backtest_month(month_start: date) -> tuple[tuple, DataFrame]:
        training = TrainingSet.of(flights_df.where(flight_date < month_start))
        sizes = (
            month_start,
            sum(training.class_sizes.values()),
            len(training.preprocessor.feature_names),
        )
        if len(training.class_sizes) < 2:
            return sizes, empty_scores_df
        test_df = flights_df.where(
            flight_date.between(month_start, F.last_day(F.lit(month_start)))
        )
        return sizes, checkpoint_rows(
            classifier.fit(training).score(test_df).select(empty_scores_df.columns)
        )

    test_months = sorted(row.month_start for row in monthly_counts_df.collect())[1:]
    results = run_concurrently(
        spark, [partial(backtest_month, month_start) for month_start in test_months]
    )
    scores_df = reduce(
        DataFrame.union, [scores for _, scores in results], empty_scores_df
    )
    brier_score = F.avg((F.col("prediction") - F.col(LABEL)) ** 2).alias("brier_score")
    return (
        create_small_df(spark, [sizes for sizes, _ in results], _SIZES_SCHEMA)
        .join(monthly_counts_df, "month_start")
        .join(
            roc_auc_by_ranges(scores_df, ["month_start"]).select("month_start", "auc"),
            "month_start",
            "left",
        )
        .join(scores_df.groupBy("month_start").agg(brier_score), "month_start", "left")
    )
