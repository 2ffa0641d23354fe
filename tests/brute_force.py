"""Naive reference implementations of preprocessing, logistic regression and ROC AUC."""

from __future__ import annotations

import numpy as np
import pandas as pd

from gatecast.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def design_matrices(
    train_df: pd.DataFrame, *other_dfs: pd.DataFrame
) -> list[pd.DataFrame]:
    """Return dense standardised matrices for the training set (no missing values) and any other sets."""
    train_df = train_df.assign(wind_speed_kph=train_df.wind_speed_kph.clip(upper=350))
    destination_counts = train_df.destination.value_counts()

    def one_hot_encode(df: pd.DataFrame) -> pd.DataFrame:
        grouped = df.assign(
            destination=df.destination.mask(
                df.destination.map(destination_counts) < 100, "Other"
            )
        )
        categories = (
            grouped[list(CATEGORICAL_FEATURES)].astype({"day_of_week": int}).astype(str)
        )
        return df[list(NUMERIC_FEATURES)].join(pd.get_dummies(categories, dtype=float))

    encoded_train = one_hot_encode(train_df)
    stddevs = encoded_train.std(ddof=0).where(encoded_train.nunique() > 1, 1.0)
    return [
        (
            one_hot_encode(df).reindex(columns=encoded_train.columns, fill_value=0.0)
            - encoded_train.mean()
        )
        / stddevs
        for df in (train_df, *other_dfs)
    ]


def balanced_weights(labels: pd.Series) -> np.ndarray:
    return (len(labels) / (2 * labels.map(labels.value_counts()))).to_numpy()


def fit_logistic_newton(
    matrix: pd.DataFrame, labels: pd.Series, sample_weights: np.ndarray
) -> pd.Series:
    """Fit L2-regularised logistic regression with full Newton steps; return the intercept and coefficients by name."""
    x = np.column_stack([np.ones(len(matrix)), matrix])
    penalty = np.diag([0.0] + [1.0] * matrix.shape[1])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (sample_weights * (p - labels.to_numpy())) + penalty @ beta
        beta -= np.linalg.solve(
            (x.T * sample_weights * p * (1 - p)) @ x + penalty, gradient
        )
    return pd.Series(beta, ["(intercept)", *matrix.columns])


def probabilities(matrix: pd.DataFrame, coefficients: pd.Series) -> pd.Series:
    return 1 / (1 + np.exp(-(matrix @ coefficients.iloc[1:] + coefficients.iloc[0])))


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )
