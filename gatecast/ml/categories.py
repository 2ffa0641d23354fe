"""Count, group and index the values of categorical columns. Fitted state is stored in DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.operators.frames import unpivot_columns, get_numeric_columns
from gatecast.operators.joins import Lookup, lookup_join
from gatecast.operators.ordering import add_row_numbers

GROUPED_COLUMN = "destination"
RARE_COUNT_THRESHOLD = 100
OTHER_CATEGORY = "Other"
NULL_CATEGORY_NAME = "nan"


def category_counts(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` per ``column_name`` and ``value`` (cast to string), including nulls."""
    unpivoted_df = unpivot_columns(df, columns, "string", groups)
    return unpivoted_df.groupBy(*groups, "column_name", "value").agg(
        F.count("*").alias("n")
    )


def _is_rare(column: str, below: int) -> Column:
    return (
        (F.col("column_name") == column)
        & F.col("value").isNotNull()
        & (F.col("n") < below)
    )


def pool_rare_counts(
    counts: DataFrame, column: str = GROUPED_COLUMN, below: int = RARE_COUNT_THRESHOLD
) -> DataFrame:
    """Merge the counts of rare values into "Other" without rescanning the source data."""
    pooled_df = counts.withColumn(
        "value",
        F.when(_is_rare(column, below), OTHER_CATEGORY).otherwise(F.col("value")),
    )
    return pooled_df.groupBy(counts.drop("n").columns).agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class RareValues:
    """A lookup of a column's infrequent values in the training data. Its size is unbounded."""

    values: Lookup

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        column: str = GROUPED_COLUMN,
        below: int = RARE_COUNT_THRESHOLD,
    ) -> RareValues:
        return cls.from_counts(category_counts(training, [column]), column, below)

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        column: str = GROUPED_COLUMN,
        below: int = RARE_COUNT_THRESHOLD,
    ) -> RareValues:
        return cls(
            Lookup.of(
                counts.where(_is_rare(column, below)).select(
                    F.col("value").alias(column)
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RareValues:
        return cls(Lookup.of_stored(spark.read.parquet(path)))

    def save(self, path: str) -> None:
        self.values.rows.write.parquet(path)

    def group(self, df: DataFrame, output_col: str | None = None) -> DataFrame:
        """Replace rare values with "Other". Nulls and values unseen in training are left unchanged."""
        (column,) = self.values.rows.columns
        joined_df = self.values.with_constant("_rare", OTHER_CATEGORY).attach(
            df, [column]
        )
        grouped_df = joined_df.withColumn(
            output_col or column, F.coalesce("_rare", column)
        )
        return grouped_df.select(*dict.fromkeys([*df.columns, output_col or column]))


def one_hot_encode_sparse(
    df: DataFrame,
    training: DataFrame,
    columns: Sequence[str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """One-hot encode into a sparse table with one row per nonzero indicator, at any cardinality.

    ``feature_index`` is zero-based and ordered by position in ``columns``, then by training value
    ascending with nulls last. Values unseen in training produce no row.
    """
    column_name = F.col("column_name")
    value = F.col("value")
    join_key = F.struct(column_name, value).alias("_cell")
    sort_keys = {
        "_column": F.array_position(F.lit(list(columns)), column_name),
        "_is_null": value.isNull(),
        "_number": F.when(
            column_name.isin(get_numeric_columns(training)), value.try_cast("double")
        ),
        "_text": value,
    }
    vocabulary = category_counts(training, columns).select(
        join_key,
        F.concat_ws(
            "_", column_name, F.coalesce(value, F.lit(NULL_CATEGORY_NAME))
        ).alias("feature"),
        *[key.alias(alias) for alias, key in sort_keys.items()],
    )
    indexed_vocabulary = add_row_numbers(
        vocabulary, list(sort_keys), "feature_index", ["_cell", "feature"], first=0
    )
    unpivoted_df = unpivot_columns(df, columns, "string", passthrough_cols).select(
        *passthrough_cols, join_key
    )
    return lookup_join(unpivoted_df, indexed_vocabulary, ["_cell"], "inner").select(
        *passthrough_cols, F.col("feature_index").cast("int"), "feature"
    )
