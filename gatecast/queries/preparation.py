"""Queries that split, encode and scale the feature table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.ml import projection
from gatecast.ml.categories import RareValues, one_hot_encode_sparse
from gatecast.ml.preparation import Preprocessor, TrainingSet, class_sizes
from gatecast.ml.scaling import cap_wind, fit_scales
from gatecast.ml.weights import BALANCED, row_weight
from gatecast.operators import neighbours, sampling
from gatecast.operators.sampling import TEST, TRAIN, VALIDATION
from gatecast.plans import preparation
from gatecast.queries.features import feature_history
from gatecast.schemas import CATEGORICAL_FEATURES, ID, LABEL, NUMERIC_FEATURES
from gatecast.session import new_scratch_dir
from gatecast.sources.store import Store

# Time-based split: the first 80% of the one-year feature history is used for training.
HOLDOUT_START_DATE = date(2022, 10, 20)
VALIDATION_START_DATE = date(2022, 12, 17)

_EXPLICIT_WEIGHTS = {0: 1, 1: 3}
_Z_SCORE_COLUMNS = dict(
    zip(NUMERIC_FEATURES, ("temp_z", "wind_z", "visibility_z", "carrier_rate_z"))
)

_CAPPED_HISTORY_SQL = """
    SELECT * REPLACE (if(is_training AND wind_speed_kph > 350, 350, wind_speed_kph) AS wind_speed_kph)
    FROM (SELECT *, flight_date < DATE '2022-10-20' AS is_training FROM feature_history)
"""
_DESTINATION_GROUP_SQL = """
    CASE WHEN count(destination) FILTER (is_training) OVER (PARTITION BY destination) BETWEEN 1 AND 99
    THEN 'Other' ELSE destination END
"""


def _z_score_sql(name: str) -> str:
    train_window = "FILTER (is_training) OVER ()"
    is_constant = f"min({name}) {train_window} = max({name}) {train_window}"
    return f"({name} - avg({name}) {train_window}) / if({is_constant}, 1, stddev_pop({name}) {train_window})"


def is_training() -> Column:
    return F.col("flight_date") < F.lit(HOLDOUT_START_DATE)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split flights 80/16/4 into train, test and validation sets, stratified by label."""
    return sampling.stratified_split(feature_history(spark, data_dir).select(ID, LABEL))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 5,000 flights, preserving the class proportions."""
    return sampling.stratified_sample(
        feature_history(spark, data_dir).select(ID, LABEL)
    )


def cap_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap wind speed in the training rows, then standardise numeric features using training statistics."""
    capped_df = cap_wind(feature_history(spark, data_dir), is_training())
    scalers = fit_scales(capped_df.where(is_training()), NUMERIC_FEATURES)
    return capped_df.select(
        ID,
        is_training().alias("is_training"),
        F.col("wind_speed_kph").alias("wind_used"),
        *[
            scaler.apply(F.col(name)).alias(_Z_SCORE_COLUMNS[name])
            for name, scaler in scalers.items()
        ],
    )


SCALED_NUMERIC_FEATURES_SQL = f"""
    SELECT flight_id, is_training, wind_speed_kph AS wind_used,
        {", ".join(f"{_z_score_sql(name)} AS {z_name}" for name, z_name in _Z_SCORE_COLUMNS.items())}
    FROM ({_CAPPED_HISTORY_SQL})
"""


def group_rare_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map destinations that are rare in the training set to "Other", using a saved and reloaded list."""
    df = feature_history(spark, data_dir).select(
        ID, is_training().alias("is_training"), "destination"
    )
    artifact_dir = new_scratch_dir(spark, "rare-destinations")
    RareValues.fit(df.where("is_training")).save(artifact_dir)
    return RareValues.load(spark, artifact_dir).group(df, "destination_group")


DESTINATION_GROUPS_SQL = f"""
    SELECT flight_id, is_training, destination, {_DESTINATION_GROUP_SQL} AS destination_group
    FROM ({_CAPPED_HISTORY_SQL})
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode carrier, destination, hour and weekday, returning one row per active indicator."""
    features = feature_history(spark, data_dir)
    return one_hot_encode_sparse(
        features, features.where(is_training()), CATEGORICAL_FEATURES, [ID]
    )


_UNPIVOTED_CATEGORIES_SQL = " UNION ALL ".join(f"""
    SELECT flight_id, is_training, {block_index} AS block,
        dense_rank() OVER (ORDER BY {name} NULLS LAST) AS place,
        '{name}_' || coalesce({name}::VARCHAR, 'nan') AS feature
    FROM flights
    """ for block_index, name in enumerate(CATEGORICAL_FEATURES))

ONE_HOT_SQL = f"""
    WITH flights AS ({_CAPPED_HISTORY_SQL}), cells AS ({_UNPIVOTED_CATEGORIES_SQL})
    SELECT flight_id, feature_index, feature
    FROM cells JOIN (
        SELECT block, place, (row_number() OVER (ORDER BY block, place) - 1)::INTEGER AS feature_index
        FROM cells WHERE is_training GROUP BY block, place
    ) USING (block, place)
"""


def apply_saved_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the holdout flights into feature vectors with a saved and reloaded preprocessor."""
    features = feature_history(spark, data_dir)
    artifact_dir = new_scratch_dir(spark, "preprocessor")
    Preprocessor.fit(features.where(is_training())).save(artifact_dir)
    holdout_df = features.where(~is_training())
    return (
        Preprocessor.load(spark, artifact_dir)
        .transform(holdout_df)
        .select(ID, "features")
    )


HOLDOUT_DESIGN_MATRIX_SQL = f"""
    WITH flights AS (
        SELECT * REPLACE ({_DESTINATION_GROUP_SQL} AS destination),
            [{", ".join(map(_z_score_sql, NUMERIC_FEATURES))}] AS numbers
        FROM ({_CAPPED_HISTORY_SQL})
    ), cells AS ({_UNPIVOTED_CATEGORIES_SQL}), shares AS (
        SELECT block, place AS level, count(*) / sum(count(*)) OVER (PARTITION BY block) AS p
        FROM cells WHERE is_training GROUP BY block, place
    )
    SELECT flight_id, numbers || indicators AS features
    FROM flights JOIN (
        SELECT flight_id, list(
            ((place = level)::INTEGER - p) / if(p = 1, 1, sqrt(p * (1 - p))) ORDER BY block, level
        ) AS indicators
        FROM cells JOIN shares USING (block) WHERE NOT is_training GROUP BY flight_id
    ) USING (flight_id)
"""


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's split and feature vector, fitting preprocessing on the training split only."""
    prepared = preparation.prepare_training_set(
        feature_history(spark, data_dir), Store.scratch(spark)
    )
    return prepared.select(ID, "split", LABEL, "destination", "features")


def export_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export features and labels for three time-based splits to separate CSV files, and read them back."""
    is_test = F.col("flight_date") < F.lit(VALIDATION_START_DATE)
    split = F.when(is_training(), TRAIN).when(is_test, TEST).otherwise(VALIDATION)
    store = Store.scratch(spark)
    preparation.export_splits(
        feature_history(spark, data_dir).withColumn("split", split), store
    )
    return preparation.read_exported_splits(store)


EXPORTED_SPLITS_SQL = """
    SELECT flight_id, CASE
        WHEN flight_date < DATE '2022-10-20' THEN 'train'
        WHEN flight_date < DATE '2022-12-17' THEN 'test' ELSE 'validation'
    END AS split, nullif(carrier_code, '') AS carrier_code, nullif(destination, '') AS destination,
    dep_hour, day_of_week, temp_c, wind_speed_kph, visibility_km, diversion_rate_carrier, delay_flag
    FROM feature_history
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's balanced class weight and its explicit weight (3 if delayed, otherwise 1)."""
    features = feature_history(spark, data_dir)
    class_counts = class_sizes(features)
    return features.select(
        ID,
        LABEL,
        row_weight(BALANCED, class_counts).alias("balanced_weight"),
        row_weight(_EXPLICIT_WEIGHTS, class_counts).alias("explicit_weight"),
    )


CLASS_WEIGHTS_SQL = """
    SELECT flight_id, delay_flag,
        count(*) OVER () / count(DISTINCT delay_flag) OVER () / count(*) OVER (PARTITION BY delay_flag)
            AS balanced_weight,
        if(delay_flag = 1, 3, 1)::DOUBLE AS explicit_weight
    FROM feature_history
"""


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project flights with no missing features onto the design matrix's first three principal components."""
    return projection.project(TrainingSet.of(feature_history(spark, data_dir)))


def class_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between delayed and on-time flights using nearest-neighbour labels."""
    return neighbours.class_separability(
        pca_project(spark, data_dir), projection.component_names()
    )
