"""Data profiling queries for the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.operators import distributions, frames, profile, sampling
from gatecast.operators.distributions import Distributions
from gatecast.plans import profile as profile_job
from gatecast.queries.features import feature_history
from gatecast.queries.matching import read_flights_and_weather
from gatecast.schemas import CATEGORICAL_FEATURES, FEATURES, FLIGHTS, ID, LABEL, WEATHER
from gatecast.sources.store import Store
from gatecast.sources.tables import read_table

_WEATHER_COLUMNS = ("temp_c", "wind_speed_kph", "visibility_km")
_MEASURE_COLUMNS = (*_WEATHER_COLUMNS, "dep_delay", "arr_delay")
_NUMERIC_COLUMNS = (
    "dep_hour",
    "day_of_week",
    *_MEASURE_COLUMNS,
    LABEL,
    "diversion_rate_carrier",
)
_CATEGORICAL_COLUMNS = (
    "carrier_code",
    "origin",
    "destination",
    "dep_hour",
    "day_of_week",
)
_DISTINCT_COUNT_KEYS = {
    "origin": ["origin"],
    "destination": ["destination"],
    "carrier_code": ["carrier_code"],
    "route": ["origin", "destination"],
    "service": ["carrier_code", "flight_number", "origin"],
    "flight": ["carrier_code", "flight_number", "origin", "flight_date"],
}


def _unpivot_sql(columns: tuple[str, ...], sql_type: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT flight_id, origin, delay_flag, '{name}' AS column_name, {name}::{sql_type} AS value
        FROM feature_history"""
        for name in columns
    )


_NUMERIC_VALUES_SQL = _unpivot_sql(_NUMERIC_COLUMNS, "DOUBLE")
_QUARTILES_SQL = """
    quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
"""
_SUMMARY_STATS_SQL = f"""
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
    {_QUARTILES_SQL}, max(value) AS max_value
"""
_OUTLIER_FLAGS_SQL = f"""
    SELECT *, value < q1 - 1.5 * (q3 - q1) AS below, value > q3 + 1.5 * (q3 - q1) AS above
    FROM ({_NUMERIC_VALUES_SQL})
    JOIN (SELECT column_name, {_QUARTILES_SQL} FROM ({_NUMERIC_VALUES_SQL}) GROUP BY 1) USING (column_name)
"""


def _pearson_sql(a: str, b: str) -> str:
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    has_variance = f"count(DISTINCT {a}) {non_null_filter} > 1 AND count(DISTINCT {b}) {non_null_filter} > 1"
    return f"CASE WHEN {has_variance} THEN corr({a}, {b}) END"


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the feature table, ordered by flight ID."""
    return sampling.first_rows(feature_history(spark, data_dir))


FIRST_ROWS_SQL = "SELECT * FROM feature_history ORDER BY flight_id LIMIT 5"


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random rows from the feature table for a spot check."""
    return sampling.sample_rows(feature_history(spark, data_dir))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, column types and non-null counts of the stored tables."""
    table_summaries = [
        profile.table_info(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in (FLIGHTS.name, WEATHER.name, "feature_history")
    ]
    return reduce(DataFrame.union, table_summaries)


TABLE_INFO_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, '{name}' AS column_name, {position} AS column_index,
        '{dtype}' AS data_type, count({name}) AS non_null, count(*) AS n_rows,
        {len(table.names)} AS n_columns
    FROM {table_name}
    """
    for table_name, table in [
        ("flights_raw", FLIGHTS),
        ("weather_raw", WEATHER),
        ("feature_history", FEATURES),
    ]
    for position, (name, dtype) in enumerate(table.types.items(), start=1)
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each feature column that contains nulls."""
    return profile.null_profile(
        profile_job.profiled_columns(feature_history(spark, data_dir))
    )


NULL_PROFILE_SQL = f"""
    SELECT *, (count(*) FILTER (null_count = 0) OVER ())::INTEGER AS null_free_columns
    FROM (
        SELECT column_name, count(*) - count(value) AS null_count,
            100 * null_count / count(*) AS null_percent
        FROM ({_unpivot_sql(tuple(FEATURES.names), "VARCHAR")})
        WHERE column_name NOT IN ('flight_id', 'diversion_rate_origin') GROUP BY 1
    ) QUALIFY null_count > 0
"""


def null_delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution of flights with a null departure or arrival delay."""
    return profile_job.null_delay_labels(feature_history(spark, data_dir))


NULL_DELAY_LABELS_SQL = """
    SELECT delay_flag, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS share_percent
    FROM feature_history WHERE dep_delay IS NULL OR arr_delay IS NULL GROUP BY delay_flag
"""


def _read_features_and_numeric_columns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    features = feature_history(spark, data_dir)
    return features, frames.get_numeric_columns(profile_job.profiled_columns(features))


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, mode, min and max of each numeric column."""
    summary = Distributions.of(
        *_read_features_and_numeric_columns(spark, data_dir)
    ).summary()
    return summary.select(
        "column_name", "mean", "median", "mode_value", "min_value", "max_value"
    )


BASIC_STATS_SQL = f"""
    SELECT column_name, avg(value) AS mean, median(value) AS median,
        first(value ORDER BY frequency DESC, value) AS mode_value,
        min(value) AS min_value, max(value) AS max_value
    FROM (
        SELECT *, count(value) OVER (PARTITION BY column_name, value) AS frequency
        FROM ({_NUMERIC_VALUES_SQL})
    ) GROUP BY column_name
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return (
        Distributions.of(*_read_features_and_numeric_columns(spark, data_dir))
        .summary()
        .drop("mode_value")
    )


NUMERIC_STATS_SQL = (
    f"SELECT column_name, {_SUMMARY_STATS_SQL} FROM ({_NUMERIC_VALUES_SQL}) GROUP BY 1"
)


def describe_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the weather and delay columns per origin airport."""
    by_origin = Distributions.of(
        feature_history(spark, data_dir), _MEASURE_COLUMNS, ["origin"]
    )
    return by_origin.summary().drop("mode_value")


ORIGIN_STATS_SQL = f"""
    SELECT origin, column_name, {_SUMMARY_STATS_SQL} FROM ({_unpivot_sql(_MEASURE_COLUMNS, "DOUBLE")}) GROUP BY 1, 2
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value in the categorical and label columns."""
    return profile.value_counts(
        feature_history(spark, data_dir), [*_CATEGORICAL_COLUMNS, LABEL]
    )


VALUE_COUNTS_SQL = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
        (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category))::INTEGER
            AS frequency_rank
    FROM (
        SELECT column_name, value AS category, count(*) AS n_rows
        FROM ({_unpivot_sql((*_CATEGORICAL_COLUMNS, LABEL), "VARCHAR")}) WHERE value IS NOT NULL GROUP BY 1, 2
    )
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each categorical column and flag constant columns."""
    features = profile_job.profiled_columns(feature_history(spark, data_dir))
    return profile.distinct_counts(features, frames.get_categorical_columns(features))


DISTINCT_COUNTS_SQL = f"""
    SELECT column_name, count(DISTINCT value) AS n_distinct, n_distinct <= 1 AS is_constant
    FROM ({_unpivot_sql((*_CATEGORICAL_COLUMNS, "weather_code"), "VARCHAR")}) GROUP BY 1
"""


def crosstab_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and delayed flights for each carrier, destination, hour and weekday."""
    return profile.label_crosstab(
        feature_history(spark, data_dir), CATEGORICAL_FEATURES
    )


LABEL_CROSSTAB_SQL = f"""
    SELECT column_name, value AS category,
        count(*) FILTER (delay_flag = 0) AS n_on_time, count(*) FILTER (delay_flag = 1) AS n_delayed
    FROM ({_unpivot_sql(CATEGORICAL_FEATURES, "VARCHAR")}) WHERE value IS NOT NULL GROUP BY 1, 2
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of numeric columns to reveal redundancy and target leakage."""
    return profile.correlation_matrix(
        *_read_features_and_numeric_columns(spark, data_dir)
    )


CORRELATIONS_SQL = f"""
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
        {_pearson_sql("a.value", "b.value")} AS pearson_r
    FROM ({_NUMERIC_VALUES_SQL}) a JOIN ({_NUMERIC_VALUES_SQL}) b USING (flight_id) GROUP BY 1, 2
"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that have outliers under the 1.5 * IQR rule, along with the outlier values."""
    return distributions.outlying_values(
        *_read_features_and_numeric_columns(spark, data_dir), keep=[ID]
    )


OUTLIERS_SQL = f"""
    SELECT flight_id,
        {", ".join(f"max(value) FILTER (column_name = '{name}') AS {name}" for name in _NUMERIC_COLUMNS)}
    FROM ({_OUTLIER_FLAGS_SQL}) WHERE below OR above GROUP BY flight_id
"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram for each numeric column."""
    return distributions.histograms(
        *_read_features_and_numeric_columns(spark, data_dir)
    )


HISTOGRAMS_SQL = f"""
    WITH cells AS ({_NUMERIC_VALUES_SQL}), ranges AS (
        SELECT column_name, if(min(value) = max(value), 0.5, 0) AS margin,
            min(value) - margin AS low, max(value) + margin AS high
        FROM cells WHERE value IS NOT NULL GROUP BY column_name
    ), bins AS (
        SELECT column_name, bin::INTEGER AS bin, low + (bin - 1) * ((high - low) / 10) AS lo,
            if(bin = 10, high, low + bin * ((high - low) / 10)) AS hi
        FROM (SELECT *, unnest(range(1, 11)) AS bin FROM ranges)
    )
    SELECT bins.*, count(value) AS n_rows
    FROM bins LEFT JOIN cells
        ON cells.column_name = bins.column_name AND value >= lo AND (value < hi OR bin = 10)
    GROUP BY ALL
"""


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of each numeric column."""
    return Distributions.of(
        *_read_features_and_numeric_columns(spark, data_dir)
    ).box_plots()


BOX_PLOTS_SQL = f"""
    SELECT column_name, q1, median, q3,
        least(q1, min(value) FILTER (NOT below AND NOT above)) AS whisker_low,
        greatest(q3, max(value) FILTER (NOT below AND NOT above)) AS whisker_high,
        count(*) FILTER (below) AS n_below, count(*) FILTER (above) AS n_above
    FROM ({_OUTLIER_FLAGS_SQL}) GROUP BY 1, 2, 3, 4
"""


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the delay, distance and weather columns in the raw tables."""
    flights, weather = read_flights_and_weather(spark, data_dir)
    return distributions.approx_quartiles(
        flights, ["dep_delay", "arr_delay", "distance"]
    ).union(distributions.approx_quartiles(weather, _WEATHER_COLUMNS))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of airports, carriers, routes, services and flights."""
    return profile.approx_distinct_counts(
        read_table(spark, data_dir, FLIGHTS.name), _DISTINCT_COUNT_KEYS
    )


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling reports and return a summary of each feature column, including its model role."""
    return profile_job.profile_features(
        feature_history(spark, data_dir), Store.scratch(spark)
    )


COLUMN_SUMMARY_SQL = f"""
    SELECT * FROM (
        SELECT column_name, CASE
            WHEN column_name = 'delay_flag' THEN 'label'
            WHEN column_name IN ('dep_delay', 'arr_delay') THEN 'leak'
            WHEN column_name IN {CATEGORICAL_FEATURES} THEN 'categorical'
            WHEN column_name IN {_NUMERIC_COLUMNS} THEN 'numeric'
            ELSE 'dropped'
        END AS role, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count
        FROM ({_unpivot_sql(tuple(FEATURES.names), "VARCHAR")}) GROUP BY column_name
    ) LEFT JOIN (
        SELECT column_name, avg(value) AS mean, stddev_samp(value) AS stddev,
            min(value) AS min_value, median(value) AS median, max(value) AS max_value,
            {_pearson_sql("value", "delay_flag")} AS label_corr
        FROM ({_NUMERIC_VALUES_SQL}) GROUP BY column_name
    ) USING (column_name)
"""
