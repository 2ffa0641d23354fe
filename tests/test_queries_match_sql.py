"""Check every query that has a SQL equivalent against DuckDB's result on the same tables."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gatecast.queries import (
    audits,
    evaluation,
    features,
    ingest,
    matching,
    operations,
    preparation,
    profile,
    streams,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    ingest.ensure_tables: ingest.STORE_TABLES_SQL,
    ingest.clean_weather_true_units: ingest.PHYSICAL_UNITS_SQL,
    ingest.load_flights_all_origins: ingest.LOADED_FLIGHTS_SQL,
    ingest.scan_flight_files: ingest.ARCHIVED_FLIGHTS_SQL,
    ingest.scan_weather_files: ingest.ARCHIVED_REPORTS_SQL,
    ingest.require_columns: ingest.HEADER_CHECKS_SQL,
    ingest.check_constraints: ingest.VIOLATIONS_SQL,
    ingest.feed_parse_report: ingest.PARSE_REPORT_SQL,
    ingest.publish_validated_files: ingest.FILE_VALIDATION_SQL,
    ingest.upsert_flight_corrections: ingest.MERGED_FLIGHTS_SQL,
    ingest.append_new_observations: ingest.APPENDED_OBSERVATIONS_SQL,
    features.build_features: features.HUB_FEATURES_SQL,
    features.build_features_all_origins: features.NETWORK_FEATURES_SQL,
    features.refresh_features: features.REFRESHED_FEATURES_SQL,
    features.apply_late_deliveries: features.CORRECTED_FEATURES_SQL,
    features.export_features: features.EXPORTED_FEATURES_SQL,
    features.database_round_trip: features.STORED_FEATURES_SQL,
    matching.assign_flight_ids: matching.FLIGHT_IDS_SQL,
    matching.join_same_hour: matching.SAME_HOUR_PAIRS_SQL,
    matching.join_adjacent_hour: matching.ADJACENT_HOUR_PAIRS_SQL,
    matching.join_nearest_hour: matching.NEAREST_HOUR_MATCHES_SQL,
    matching.first_observation: matching.SAME_HOUR_MATCHES_SQL,
    matching.anti_join_matched: matching.FLIGHTS_WITHOUT_SAME_HOUR_SQL,
    matching.fallback_matches: matching.FALLBACK_MATCHES_SQL,
    matching.union_matches: matching.ALL_FALLBACK_CANDIDATES_SQL,
    matching.weather_match_coverage: matching.MATCH_COVERAGE_SQL,
    matching.match_prior_weather: matching.PRIOR_WEATHER_SQL,
    matching.match_weather_local_time: matching.LOCAL_TIME_MATCHES_SQL,
    matching.weather_gaps: matching.WEATHER_GAPS_SQL,
    operations.diversion_rate_origin: operations.ORIGIN_RATES_SQL,
    operations.diversion_rate_carrier: operations.CARRIER_RATES_SQL,
    operations.join_rate_lookups: operations.FLIGHTS_WITH_RATES_SQL,
    operations.prior_diversion_rates: operations.PRIOR_RATES_SQL,
    operations.monthly_delay_summary: operations.MONTHLY_DELAYS_SQL,
    operations.delay_rate_by_weather: operations.DELAYS_BY_WEATHER_SQL,
    profile.profile_features: profile.COLUMN_SUMMARY_SQL,
    profile.head_rows: profile.FIRST_ROWS_SQL,
    profile.table_info: profile.TABLE_INFO_SQL,
    profile.null_profile: profile.NULL_PROFILE_SQL,
    profile.null_delay_labels: profile.NULL_DELAY_LABELS_SQL,
    profile.basic_stats: profile.BASIC_STATS_SQL,
    profile.describe_numeric: profile.NUMERIC_STATS_SQL,
    profile.describe_by_origin: profile.ORIGIN_STATS_SQL,
    profile.value_counts: profile.VALUE_COUNTS_SQL,
    profile.distinct_counts: profile.DISTINCT_COUNTS_SQL,
    profile.crosstab_label: profile.LABEL_CROSSTAB_SQL,
    profile.correlation_matrix: profile.CORRELATIONS_SQL,
    profile.iqr_outliers: profile.OUTLIERS_SQL,
    profile.histogram: profile.HISTOGRAMS_SQL,
    profile.boxplot_stats: profile.BOX_PLOTS_SQL,
    audits.decode_temperature: audits.TEMPERATURE_CONVERSIONS_SQL,
    audits.decode_wind_speed: audits.WIND_CONVERSIONS_SQL,
    audits.decode_visibility: audits.VISIBILITY_CONVERSIONS_SQL,
    audits.parse_flight_date: audits.DATE_FORMATS_SQL,
    audits.hhmm_to_hour: audits.DEPARTURE_TIMES_SQL,
    audits.station_key: audits.ORIGIN_STATIONS_SQL,
    audits.filter_any_null: audits.ROWS_WITHOUT_DELAY_SQL,
    preparation.cap_and_scale: preparation.SCALED_NUMERIC_FEATURES_SQL,
    preparation.group_rare_destinations: preparation.DESTINATION_GROUPS_SQL,
    preparation.one_hot_encode: preparation.ONE_HOT_SQL,
    preparation.apply_saved_preprocessor: preparation.HOLDOUT_DESIGN_MATRIX_SQL,
    preparation.export_splits: preparation.EXPORTED_SPLITS_SQL,
    preparation.class_weights: preparation.CLASS_WEIGHTS_SQL,
    evaluation.latest_predictions: evaluation.LATEST_SCORES_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.roc_auc: evaluation.ROC_AUC_SQL,
    evaluation.roc_curve: evaluation.ROC_CURVE_SQL,
    evaluation.metrics_by_origin: evaluation.ORIGIN_METRICS_SQL,
    streams.stream_clean_weather: ingest.DECODED_REPORTS_SQL,
    streams.stream_load_flights: streams.DISTINCT_LOADED_FLIGHTS_SQL,
    streams.stream_hourly_weather: streams.HOURLY_WEATHER_SQL,
    streams.stream_flight_weather_match: streams.LABELLED_MATCHES_SQL,
    streams.stream_diversion_rates: streams.RATES_BY_CODE_SQL,
}

# Queries that use a different code path on large inputs or depend on time-of-day calculations.
SIZE_OR_TIME_SENSITIVE_QUERIES = [
    ingest.scan_weather_files,
    ingest.upsert_flight_corrections,
    features.build_features_all_origins,
    matching.union_matches,
    matching.match_prior_weather,
    matching.match_weather_local_time,
    matching.weather_gaps,
    profile.describe_by_origin,
    profile.boxplot_stats,
    preparation.one_hot_encode,
    evaluation.roc_curve,
    streams.stream_hourly_weather,
]

# Non-nullable columns by table. Tables with non-nullable columns have a unique key.
NON_NULL_COLUMNS = {
    "flights_raw": (),
    "weather_raw": (),
    "weather_feed": (),
    "flight_predictions": (),
    "flight_feed": ("source_file", "line_no", "delivered_at"),
    "flight_lines": ("file_name", "line_no", "line_text"),
    "weather_lines": ("file_name", "line_no", "line_text"),
    "feature_history": ("flight_id", "flight_date", "origin", "dep_hour", "delay_flag"),
    "stations": ("station",),
}


@pytest.fixture(scope="module")
def roughened_tables(small_tables, tmp_path_factory) -> str:
    """Write shuffled copies of the small tables with extra nulls, adding duplicate rows to those without a key."""
    output_dir = tmp_path_factory.mktemp("roughened")
    rng = np.random.default_rng(1)
    for name, non_null_cols in NON_NULL_COLUMNS.items():
        table = pq.read_table(Path(small_tables, f"{name}.parquet"))
        columns = [
            pc.if_else(
                (rng.random(len(table)) < 0.02) & (column not in non_null_cols),
                None,
                table[column],
            )
            for column in table.column_names
        ]
        duplicate_indices = rng.integers(
            len(table), size=0 if non_null_cols else len(table) // 10
        )
        row_order = rng.permutation([*range(len(table)), *duplicate_indices])
        pq.write_table(
            pa.table(columns, table.column_names).take(row_order),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, roughened_tables, query):
    assert_matches_sql(
        query(spark, roughened_tables), SQL_BY_QUERY[query], roughened_tables
    )


@pytest.mark.parametrize("query", SIZE_OR_TIME_SENSITIVE_QUERIES)
def test_query_matches_sql_with_cluster_settings(
    spark, as_on_a_cluster, medium_tables, query
):
    assert_matches_sql(query(spark, medium_tables), SQL_BY_QUERY[query], medium_tables)


def test_approx_monthly_auc_is_close_to_exact(spark, medium_tables):
    approx_auc_df = evaluation.approx_roc_auc(spark, medium_tables)
    assert_matches_sql(
        approx_auc_df, evaluation.EXACT_MONTHLY_AUC_SQL, medium_tables, tolerance=0.005
    )
