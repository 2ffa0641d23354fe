"""Check built-in queries with no SQL equivalent against brute-force references or holdout accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gatecast.operators.sampling import stratified_folds, stratified_split
from gatecast.queries import preparation, profile
from gatecast.schemas import CATEGORICAL_FEATURES, MODEL_INPUTS, NUMERIC_FEATURES
from tests import brute_force
from tests.comparing import assert_rows_equal


def read_complete_history(tables_dir: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{tables_dir}/feature_history.parquet")
    return pdf.dropna(subset=list(MODEL_INPUTS)).set_index("flight_id")


@pytest.fixture(scope="module")
def flights(small_tables) -> pd.DataFrame:
    return read_complete_history(small_tables)


@pytest.fixture(scope="module")
def earlier(flights) -> pd.DataFrame:
    return flights[flights.flight_date < preparation.HOLDOUT_START_DATE]


def fit_balanced_logistic(pdf: pd.DataFrame) -> pd.Series:
    (matrix,) = brute_force.design_matrices(pdf)
    return brute_force.fit_logistic_newton(
        matrix, pdf.delay_flag, brute_force.balanced_weights(pdf.delay_flag)
    )


def test_samples_are_subsets_of_source_table(spark, medium_tables, history):
    assert (
        len(
            set(profile.sample_rows(spark, medium_tables).collect())
            & set(history.collect())
        )
        == 5
    )
    sample_df = preparation.stratified_sample(spark, medium_tables)
    assert (
        sample_df.intersect(history.select(sample_df.columns)).count()
        == sample_df.count()
        == 5000
    )


def schema_ddl(df) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def test_prepare_training_set_preserves_nulls_and_split_sizes(
    spark, medium_tables, history
):
    split_df = preparation.stratified_split(spark, medium_tables)
    prepared_df = preparation.prepare_training_set(spark, medium_tables)
    assert schema_ddl(split_df) == "flight_id bigint, delay_flag int, split string"
    assert schema_ddl(prepared_df) == (
        "flight_id bigint, split string, delay_flag int, destination string, features array<double>"
    )
    assert_rows_equal(prepared_df.select(split_df.columns), split_df.collect())
    pdf = history.toPandas().merge(
        prepared_df.toPandas(), on="flight_id", suffixes=("", "_out"), validate="1:1"
    )
    n_holdout = -(-history.count() // 5)
    n_validation = -(-n_holdout // 5)
    sizes = {
        "train": history.count() - n_holdout,
        "test": n_holdout - n_validation,
        "validation": n_validation,
    }
    for name, group in pdf.groupby("split"):
        assert len(group) == sizes[name]
        assert group.delay_flag.sum() == pytest.approx(
            pdf.delay_flag.mean() * len(group), abs=1.01
        )

    is_train = pdf.split == "train"
    pdf["wind_speed_kph"] = pdf.wind_speed_kph.mask(
        is_train & (pdf.wind_speed_kph > 350), 350
    )
    train_counts = pdf.destination.map(pdf.destination[is_train].value_counts())
    pdf["destination"] = pdf.destination.mask(train_counts < 100, "Other")
    assert pdf.destination.equals(pdf.destination_out)
    columns = [pdf[name] for name in NUMERIC_FEATURES]
    for name in CATEGORICAL_FEATURES:
        columns += [
            pdf[name] == value
            for value in sorted(pdf[name][is_train].dropna().unique())
        ]
        columns += [pdf[name].isna()] * bool(pdf[name][is_train].isna().any())
    matrix = pd.concat(columns, axis=1, ignore_index=True).astype(float)
    assert matrix.isna().any(axis=None)
    expected = (matrix - matrix[is_train].mean()) / matrix[is_train].std(ddof=0)
    np.testing.assert_allclose(np.array(list(pdf.features), float), expected, atol=1e-9)


def test_pca_and_class_separability_match_brute_force(spark, small_tables, flights):
    (matrix,) = brute_force.design_matrices(flights.sort_index())
    components = np.linalg.svd(matrix, full_matrices=False).Vh[:3]
    points = (
        matrix
        @ (
            components.T
            * np.sign([max(component, key=abs) for component in components])
        )
    ).to_numpy()
    labels = flights.delay_flag.sort_index().to_numpy()
    projected_df = preparation.pca_project(spark, small_tables)
    assert (
        schema_ddl(projected_df)
        == "flight_id bigint, delay_flag int, pc1 double, pc2 double, pc3 double"
    )
    assert_rows_equal(
        projected_df, zip(matrix.index, labels.tolist(), *points.T.tolist()), 1e-7
    )

    neighbours = np.linalg.norm(points[:, None] - points, axis=2).argsort(
        kind="stable"
    )[:, 1:16]
    same_class_fractions = (labels[neighbours] == labels[:, None]).mean(axis=1)
    class_masks = enumerate([labels == 0, labels == 1])
    assert_rows_equal(
        preparation.class_separability(spark, small_tables),
        [
            (label, int(mask.sum()), mask.mean(), same_class_fractions[mask].mean())
            for label, mask in class_masks
        ],
    )
