"""Check that the same algorithms scale to high-cardinality features, using synthetic dirty carrier codes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from gatecast.ml import projection
from gatecast.ml.logistic import Logistic
from gatecast.ml.per_origin import fit_per_origin
from gatecast.ml.preparation import TrainingSet
from tests import brute_force
from tests.comparing import assert_rows_equal


def make_flights_with_carriers(spark, n_carriers: int) -> DataFrame:
    return spark.range(2 * n_carriers).selectExpr(
        "id AS flight_id",
        "'ATL' AS origin",
        f"string(id % {n_carriers}) AS carrier_code",
        "string(pmod(hash(id, 1), 3)) AS destination",
        "pmod(hash(id, 2), 24) AS dep_hour",
        "pmod(hash(id, 3), 7) AS day_of_week",
        "double(pmod(hash(id, 4), 30)) AS temp_c",
        "double(pmod(hash(id, 5), 300)) AS wind_speed_kph",
        "16.1D AS visibility_km",
        "0.1D AS diversion_rate_carrier",
        "int(pmod(hash(id, 6), 600) < pmod(hash(id, 5), 300)) AS delay_flag",
    )


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    return TrainingSet.of(make_flights_with_carriers(spark, 70_000))


def test_logistic_converges_with_70_000_categories(training):
    model = Logistic().fit(training)
    scored_pdf = model.with_probability(training.rows).toArrow().to_pandas()
    residuals = brute_force.balanced_weights(scored_pdf.delay_flag) * (
        scored_pdf.prediction - scored_pdf.delay_flag
    )
    stddev = np.sqrt(1 / 70_000 * (1 - 1 / 70_000))
    gradient = (
        residuals.groupby(scored_pdf.carrier_code_index).sum() / stddev
        + model.coefficients[4:70_004]
    )
    np.testing.assert_allclose([residuals.sum(), *gradient], 0, atol=1e-3)


def test_principal_components_are_centred_and_uncorrelated_with_70_000_categories(
    training,
):
    points: pd.DataFrame = (
        projection.project(training).toArrow().to_pandas()[projection.component_names()]
    )
    np.testing.assert_allclose(points.mean(), 0, atol=1e-7)
    np.testing.assert_allclose(points.corr(), np.eye(3), atol=1e-6)
    assert points.pc1.var() >= points.pc2.var() >= points.pc3.var() > 1.7


def test_per_origin_model_matches_direct_fit_with_5_000_categories(spark):
    flights_df = make_flights_with_carriers(spark, 5000)
    expected = Logistic().fit(TrainingSet.of(flights_df)).named_coefficients().collect()
    assert_rows_equal(
        fit_per_origin(flights_df).coefficients().drop("origin"), expected, 1e-4
    )
