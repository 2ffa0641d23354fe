"""Profile a table: its shape, nulls, categories and correlations.

Each profile covers all its columns in a single pass and returns a long-format DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.general import any_of, constant_array
from gatecast.operators.frames import unpivot_columns
from gatecast.operators.ordering import add_running_totals
from gatecast.schemas import LABEL
from gatecast.session import create_small_df

# Relative standard deviation of the distinct-count sketch: a 5% error is about six standard deviations.
_SKETCH_RSD = 0.01


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, with the table's shape."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_index"),
            F.lit(dtype).alias("data_type"),
            F.count(name).alias("non_null"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and percentage per column with nulls, and the number of null-free columns."""
    counts_df = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(name).isNull()).alias(name) for name in df.columns],
    )
    n_null_free = F.size(F.filter(F.array(*df.columns), lambda count: count == 0))
    return (
        counts_df.withColumn("null_free_columns", n_null_free)
        .unpivot(
            ["_rows", "null_free_columns"], df.columns, "column_name", "null_count"
        )
        .where(F.col("null_count") > 0)
        .select(
            "column_name",
            "null_count",
            (100.0 * F.col("null_count") / F.col("_rows")).alias("null_percent"),
            "null_free_columns",
        )
    )


def class_balance(
    df: DataFrame, groups: Sequence[str] = (), label_col: str = LABEL
) -> DataFrame:
    """Return the row count and percentage of each observed class of a binary label."""
    class_counts = [
        F.struct(
            F.lit(value).alias(label_col),
            F.count_if(F.col(label_col) == value).alias("n_rows"),
        )
        for value in (0, 1)
    ]
    return (
        df.groupBy(*groups)
        .agg(
            F.count(label_col).alias("_rows"), F.array(*class_counts).alias("_classes")
        )
        .select(*groups, "_rows", F.inline("_classes"))
        .where(F.col("n_rows") > 0)
        .withColumn("share_percent", 100.0 * F.col("n_rows") / F.col("_rows"))
        .drop("_rows")
    )


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    unpivoted_df = unpivot_columns(df, columns, "string", keep_cols).withColumnRenamed(
        "value", "category"
    )
    return unpivoted_df.where(F.col("category").isNotNull())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and frequency rank of each non-null value within its column."""
    counts_df = (
        _unpivot_categories(df, columns)
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"), F.lit(1).alias("values"))
    )
    order_by = [F.desc("n_rows"), F.asc("category")]
    return add_running_totals(
        counts_df, ["column_name"], order_by, ["n_rows", "values"]
    ).select(
        "column_name",
        "category",
        "n_rows",
        (F.col("n_rows") / F.col("n_rows_total")).alias("share"),
        F.col("values_so_far").cast("int").alias("frequency_rank"),
    )


def value_conversions(
    df: DataFrame, column: str, **conversions: Callable[[Column], Column]
) -> DataFrame:
    """Count each distinct value of a column, including null, and apply the named conversions to it."""
    counts_df = df.groupBy(column).agg(F.count("*").alias("n_rows"))
    return counts_df.withColumns(
        {name: convert(F.col(column)) for name, convert in conversions.items()}
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""
    counts_df = df.agg(*[F.count_distinct(name).alias(name) for name in columns])
    unpivoted_df = counts_df.unpivot([], list(columns), "column_name", "n_distinct")
    return unpivoted_df.withColumn("is_constant", F.col("n_distinct") <= 1)


def approx_distinct_counts(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct value combinations of each named column set, shuffling only sketches."""
    hashes = [
        F.when(
            ~any_of(F.col(name).isNull() for name in columns), F.xxhash64(*columns)
        ).alias(set_name)
        for set_name, columns in column_sets.items()
    ]
    placeholders_df = create_small_df(
        df.sparkSession,
        [(set_name, None) for set_name in column_sets],
        "subject string, digest bigint",
    )
    return (
        df.unpivot([], hashes, "subject", "digest")
        .union(placeholders_df)
        .groupBy("subject")
        .agg(
            F.count("digest").alias("n_rows"),
            F.approx_count_distinct("digest", _SKETCH_RSD).alias("n_distinct"),
        )
    )


def label_crosstab(
    df: DataFrame, columns: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Count on-time and delayed flights for each non-null value of each column."""
    return (
        _unpivot_categories(df, columns, [label_col])
        .groupBy("column_name", "category")
        .agg(
            F.count_if(F.col(label_col) == 0).alias("n_on_time"),
            F.count_if(F.col(label_col) == 1).alias("n_delayed"),
        )
    )


def correlations(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Compute Pearson's r for each column pair, over the rows where both are non-null.

    The result is null if either column is constant over those rows. This is checked with min and
    max, which are exact, because a floating-point variance may not come out as exactly zero.
    """
    pairs = list(pairs)
    columns = sorted({name for pair in pairs for name in pair})

    def get_pair_value(index: int) -> Column:
        positions = constant_array(
            [columns.index(pair[index]) for pair in pairs], "int"
        )
        return F.col("values")[positions[F.col("pair")]]

    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    stats_df = (
        df.select(F.array(*columns).cast("array<double>").alias("values"))
        .withColumn("pair", F.explode(constant_array(range(len(pairs)), "int")))
        .select("pair", get_pair_value(0).alias("x"), get_pair_value(1).alias("y"))
        .dropna()
        .groupBy("pair")
        .agg(F.count("*").alias("n_pairs"), F.when(both_vary, r).alias("r"))
    )
    pairs_df = create_small_df(
        df.sparkSession,
        [(i, a, b) for i, (a, b) in enumerate(pairs)],
        "pair int, column_a string, column_b string",
    )
    is_perfect_correlation = (F.abs("r") > 1) | (F.col("column_a") == F.col("column_b"))
    return pairs_df.join(stats_df, "pair", "left").select(
        "column_a",
        "column_b",
        F.zeroifnull("n_pairs").alias("n_pairs"),
        F.when(is_perfect_correlation, F.signum("r"))
        .otherwise(F.col("r"))
        .alias("pearson_r"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlations of all ordered column pairs by computing one triangle and mirroring it."""

    def make_pair(first: str, second: str) -> Column:
        return F.struct(F.col(first).alias("column_a"), F.col(second).alias("column_b"))

    symmetric_pairs = F.array(
        make_pair("column_a", "column_b"), make_pair("column_b", "column_a")
    )
    triangle_df = correlations(df, combinations_with_replacement(columns, 2))
    return triangle_df.select(
        F.inline(F.array_distinct(symmetric_pairs)), "n_pairs", "pearson_r"
    )
