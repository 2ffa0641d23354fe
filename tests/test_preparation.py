from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gatecast.ml import projection
from gatecast.ml.categories import RareValues
from gatecast.ml.preparation import Preprocessor, TrainingSet, drop_incomplete_rows
from gatecast.ml.scaling import fit_scales
from gatecast.ml.weights import BALANCED, class_weights
from gatecast.operators.neighbours import class_separability, nearest_neighbours
from gatecast.schemas import FEATURES
from gatecast.session import create_small_df
from tests import brute_force
from tests.building import make_feature_row, make_df
from tests.comparing import assert_rows_equal


def test_scaling_ignores_nulls_and_maps_constants_to_zero(spark):
    df = create_small_df(
        spark,
        [(x, 0.1, None) for x in (1, 2, 3, None)],
        "x double, same double, none double",
    )
    scaled_df = df.select(
        [scale.apply(F.col(name)) for name, scale in fit_scales(df, df.columns).items()]
    )
    assert_rows_equal(
        scaled_df, [(z, 0.0, None) for z in (-(1.5**0.5), 0.0, 1.5**0.5, None)]
    )


def test_groups_only_infrequent_training_values_as_rare(spark):
    train_df = create_small_df(
        spark, [("A",)] * 100 + [("B",)] * 99 + [(None,)], "destination string"
    )
    holdout_df = create_small_df(
        spark, [("A",), ("B",), ("C",), (None,)], "destination string"
    )
    assert_rows_equal(
        RareValues.fit(train_df).group(holdout_df),
        [("A",), ("Other",), ("C",), (None,)],
    )


def test_class_weights():
    assert class_weights(BALANCED, {0: 3, 1: 1}) == [2 / 3, 2]
    assert class_weights(BALANCED, {1: 4})[1] == 1
    assert class_weights(3, {}) == class_weights({0: 1, 1: 3}, {}) == [1, 3]


def test_one_hot_encoding_sorts_naturally_with_nulls_last_and_ignores_unseen_values(
    spark, tmp_path
):
    train_rows = [
        make_feature_row(1, 0, dep_hour=10, carrier_code=""),
        make_feature_row(2, 1, dep_hour=0, carrier_code=None),
    ]
    Preprocessor.fit(make_df(spark, FEATURES, train_rows)).save(str(tmp_path))
    reloaded = Preprocessor.load(spark, str(tmp_path))
    indicators = [
        "carrier_code_",
        "carrier_code_nan",
        "destination_Other",
        "dep_hour_0",
        "dep_hour_10",
        "day_of_week_6",
    ]
    assert reloaded.feature_names[4:] == indicators
    new_row = make_feature_row(
        3,
        0,
        carrier_code=None,
        destination="NEW",
        dep_hour=10,
        day_of_week=None,
        temp_c=None,
    )
    features = (
        reloaded.transform(
            make_df(spark, FEATURES, [{**new_row, "wind_speed_kph": 999.0}])
        )
        .first()
        .features
    )
    assert features == [None, 899, 0, 0, -1, 1, -1, -1, 1, -1]


def test_pca_matches_svd(history):
    (matrix,) = brute_force.design_matrices(
        drop_incomplete_rows(history).toPandas().set_index("flight_id")
    )
    components = np.linalg.svd(matrix, full_matrices=False).Vh[:3]
    components *= np.sign([max(component, key=abs) for component in components])[
        :, None
    ]
    projected_pdf = (
        projection.project(TrainingSet.of(history)).toPandas().set_index("flight_id")
    )
    np.testing.assert_allclose(
        projected_pdf.loc[matrix.index, ["pc1", "pc2", "pc3"]],
        matrix @ components.T,
        atol=1e-7,
    )


@pytest.mark.parametrize(
    "spectrum", [[0] * 8, [5, 5, 5, 5, 1, 0, 0], [3, 2] + [0] * 300]
)
def test_leading_eigenvectors_handles_repeated_and_zero_eigenvalues(spectrum):
    eigenvectors = projection.leading_eigenvectors(
        lambda vector: spectrum * vector, len(spectrum), 3
    )
    np.testing.assert_allclose(eigenvectors @ eigenvectors.T, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(eigenvectors**2 @ spectrum, spectrum[:3], atol=1e-9)


@pytest.fixture(scope="module")
def points() -> pd.DataFrame:
    """Return Gaussian points, a tight cluster, a grid with tied distances, duplicates and a distant outlier."""
    rng = np.random.default_rng(5)
    coords = np.vstack(
        [
            rng.normal(size=(200, 3)),
            3 + rng.normal(size=(100, 3)) / 1e4,
            rng.integers(-2, 2, size=(100, 3)),
            np.full((200, 3), 0.5),
            [[900.0, -900.0, 0.0]],
        ]
    )
    pdf = pd.DataFrame(rng.permutation(coords), columns=["x", "y", "z"])
    return pdf.assign(
        flight_id=pdf.index, delay_flag=rng.integers(2, size=len(pdf), dtype="int32")
    )


def brute_force_neighbours(points: pd.DataFrame, k: int) -> np.ndarray:
    coords = points[["x", "y", "z"]].to_numpy()
    distances = np.sqrt(((coords[:, None] - coords) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    return np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(points) - 1)]


@pytest.mark.parametrize("n_points", [601, 4])
def test_nearest_neighbours_match_brute_force(spark, points, n_points):
    df = spark.createDataFrame(points.head(n_points))
    expected = brute_force_neighbours(points.head(n_points), 15)
    actual_df = nearest_neighbours(df, df, ["x", "y", "z"], 15).select(
        "probe_id", "flight_id"
    )
    assert_rows_equal(
        actual_df,
        [
            (probe, neighbour)
            for probe, neighbours in enumerate(expected.tolist())
            for neighbour in neighbours
        ],
    )


def test_separability_is_fraction_of_same_class_neighbours(spark, points):
    labels = points.delay_flag.to_numpy()
    same_class_fractions = (
        labels[brute_force_neighbours(points, 15)] == labels[:, None]
    ).mean(axis=1)
    expected = [
        (
            label,
            int(mask.sum()),
            float(mask.mean()),
            float(same_class_fractions[mask].mean()),
        )
        for label, mask in enumerate([labels == 0, labels == 1])
    ]
    assert_rows_equal(
        class_separability(spark.createDataFrame(points), ["x", "y", "z"]), expected
    )
