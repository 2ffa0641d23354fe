"""Preprocess feature rows into model input, using state fitted on training rows only.

The design matrix holds the standardised numeric features followed by one standardised indicator per
category value, about 200 columns in all. It is rarely materialised. Instead, an *encoded* row stores
one z-score per numeric feature and one index per categorical feature. Dense rows, sparse vectors and
linear scores are all derived from those eight columns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.functions.general import any_of, constant_array, total
from gatecast.ml.categories import (
    NULL_CATEGORY_NAME,
    RARE_COUNT_THRESHOLD,
    RareValues,
    category_counts,
    pool_rare_counts,
)
from gatecast.ml.scaling import Scale, cap_wind, fit_scales
from gatecast.operators.frames import get_numeric_columns
from gatecast.operators.joins import Lookup
from gatecast.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    ID,
    LABEL,
    MODEL_INPUTS,
    NUMERIC_FEATURES,
)
from gatecast.session import run_concurrently, checkpoint_rows, create_small_df
from gatecast.sources.files import Folder

Z_SCORE_COLUMNS = tuple(f"{name}_z" for name in NUMERIC_FEATURES)
INDEX_COLUMNS = tuple(f"{name}_index" for name in CATEGORICAL_FEATURES)
ENCODED_COLUMNS = (*Z_SCORE_COLUMNS, *INDEX_COLUMNS)

# The partition count grows with the square root of the row count until partitions reach the row limit.
_ROWS_PER_SQUARED_TASK = 1600
_MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class CategoryEncoding:
    """A column's distinct training values in ascending order, null last, and their row counts."""

    values: list[str | int | None]
    counts: list[int]

    @property
    def scales(self) -> list[Scale]:
        n_rows = sum(self.counts)
        return [Scale.of_indicator(count / n_rows) for count in self.counts]

    def with_index(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the index of ``input_col`` in ``values`` as ``output_col``. Unseen values get ``len(values)``."""
        non_null_entries = [
            (value, index)
            for index, value in enumerate(self.values)
            if value is not None
        ]
        lookup_df = create_small_df(
            df.sparkSession,
            non_null_entries,
            f"{input_col} {FEATURES.types[input_col]}, {output_col} int",
        )
        n_bytes = sum(16 + len(str(value).encode()) for value, _ in non_null_entries)
        indexed_df = Lookup(lookup_df, len(non_null_entries), n_bytes).attach(
            df, [input_col]
        )
        fallback_index = F.when(F.isnull(input_col), len(non_null_entries)).otherwise(
            len(self.values)
        )
        return indexed_df.withColumn(output_col, F.coalesce(output_col, fallback_index))

    def indicators(self, index: Column) -> Column:
        """Return the standardised one-hot array, built by replacing at most one entry of a constant array."""
        width = len(self.values)
        off_values = constant_array(
            [scale.apply(0.0) for scale in self.scales], "double"
        )
        on_values = constant_array(
            [scale.apply(1.0) for scale in self.scales], "double"
        )
        return F.concat(
            F.slice(off_values, 1, index),
            F.slice(on_values, index + 1, 1),
            F.slice(off_values, index + 2, width),
        )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state: numeric scales, category encodings and rare destinations.

    Like the models fitted on its output, it stores one entry per feature, with no limit on their number.
    """

    numbers: dict[str, Scale]
    categories: dict[str, CategoryEncoding]
    rare: RareValues

    @classmethod
    def fit(
        cls, training_df: DataFrame, rare_threshold: int = RARE_COUNT_THRESHOLD
    ) -> Preprocessor:
        """Fit on training rows, capping wind speed before computing the scales."""
        counts_df, numeric_scales = run_concurrently(
            training_df.sparkSession,
            [
                lambda: checkpoint_rows(
                    category_counts(training_df, CATEGORICAL_FEATURES)
                ),
                lambda: fit_scales(cap_wind(training_df), NUMERIC_FEATURES),
            ],
        )
        pooled_counts, rare_values = run_concurrently(
            training_df.sparkSession,
            [
                pool_rare_counts(counts_df, below=rare_threshold).collect,
                lambda: RareValues.from_counts(counts_df, below=rare_threshold),
            ],
        )

        def build_encoding(name: str) -> CategoryEncoding:
            parse = int if name in get_numeric_columns(training_df) else str
            value_counts = {
                text and parse(text): count
                for column, text, count in pooled_counts
                if column == name
            }
            values = sorted(value_counts, key=lambda value: (value is None, value))
            return CategoryEncoding(values, [value_counts[value] for value in values])

        return cls(
            numeric_scales,
            {name: build_encoding(name) for name in CATEGORICAL_FEATURES},
            rare_values,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        folder = Folder(spark, path)
        state = folder.read_json("preprocessor.json")
        return cls(
            {name: Scale(**fields) for name, fields in state["numbers"].items()},
            {
                name: CategoryEncoding(**fields)
                for name, fields in state["categories"].items()
            },
            RareValues.load(spark, folder / "rare_destinations"),
        )

    def save(self, path: str) -> None:
        """Save the fitted state to ``path``, which must not already contain a preprocessor."""
        folder = Folder(self.spark, path)
        self.rare.save(folder / "rare_destinations")
        state = {
            "numbers": {name: asdict(scale) for name, scale in self.numbers.items()},
            "categories": {
                name: asdict(encoding) for name, encoding in self.categories.items()
            },
            "feature_names": self.feature_names,
        }
        folder.create_json("preprocessor.json", state)

    @property
    def spark(self) -> SparkSession:
        return self.rare.values.rows.sparkSession

    @property
    def levels(self) -> list[int]:
        """The cardinality of each categorical feature."""
        return [len(encoding.values) for encoding in self.categories.values()]

    @cached_property
    def feature_names(self) -> list[str]:
        indicator_names = [
            f"{name}_{NULL_CATEGORY_NAME if value is None else value}"
            for name, encoding in self.categories.items()
            for value in encoding.values
        ]
        return [*self.numbers, *indicator_names]

    @cached_property
    def encoded_scales(self) -> tuple[np.ndarray, np.ndarray]:
        """Each feature's mean and standard deviation after encoding: 0 and 1 for the z-scores."""
        scales = [Scale(0.0, 1.0)] * len(self.numbers)
        scales += [
            scale for encoding in self.categories.values() for scale in encoding.scales
        ]
        return np.array([s.mean for s in scales]), np.array(
            [s.deviation for s in scales]
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Group rare destinations and add ``ENCODED_COLUMNS``. Values are not capped here."""
        z_scores = [scale.apply(F.col(name)) for name, scale in self.numbers.items()]
        encoded_df = self.rare.group(df).withColumns(
            dict(zip(Z_SCORE_COLUMNS, z_scores))
        )
        for (name, encoding), output_col in zip(self.categories.items(), INDEX_COLUMNS):
            encoded_df = encoding.with_index(encoded_df, name, output_col)
        return encoded_df.select(*df.columns, *ENCODED_COLUMNS)

    def dense_features(self) -> Column:
        """Expand an encoded row into its dense design matrix row. Null numeric values stay null."""
        indicator_arrays = map(
            CategoryEncoding.indicators,
            self.categories.values(),
            map(F.col, INDEX_COLUMNS),
        )
        return F.concat(F.array(*Z_SCORE_COLUMNS), *indicator_arrays)

    def transform(self, df: DataFrame) -> DataFrame:
        """Group rare destinations and add the design matrix row as the array column ``features``."""
        return (
            self.encode(df)
            .withColumn("features", self.dense_features())
            .drop(*ENCODED_COLUMNS)
        )

    def with_sparse_features(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``features`` as a Spark ML vector whose indicators are scaled but not centred.

        Skipping centring preserves sparsity and affects neither covariances nor models with an
        unpenalised intercept.
        """
        vector_cols = [f"{name}_vector" for name in INDEX_COLUMNS]
        df = encoded_df
        for name, n_levels in zip(INDEX_COLUMNS, self.levels):
            df = df.withMetadata(
                name, {"ml_attr": {"type": "nominal", "num_vals": n_levels + 1}}
            )
        stages = [
            OneHotEncoder(
                inputCols=list(INDEX_COLUMNS), outputCols=vector_cols, dropLast=True
            ).fit(df),
            VectorAssembler(
                inputCols=[*Z_SCORE_COLUMNS, *vector_cols], outputCol="_unscaled"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(1 / self.encoded_scales[1]),
                inputCol="_unscaled",
                outputCol="features",
            ),
        ]
        for stage in stages:
            df = stage.transform(df)
        return df.drop("_unscaled", *vector_cols)

    def with_linear_scores(
        self,
        encoded_df: DataFrame,
        coefficients: np.ndarray,
        intercepts: np.ndarray,
        model_indexes: Mapping[str, Column | int],
    ) -> DataFrame:
        """Add linear score columns. ``model_indexes`` maps each output name to a row of ``coefficients``.

        Indicator terms are precomputed into lookup tables with one term per category value and model,
        so a score takes four joins and eight lookups regardless of the design matrix width.
        """
        means, deviations = self.encoded_scales
        slopes = coefficients / deviations
        split_points = list(accumulate(self.levels[:-1], initial=len(self.numbers)))
        numeric_slopes, *category_slopes = np.split(slopes, split_points, axis=1)
        joined_df = encoded_df
        for name, terms in zip(INDEX_COLUMNS, category_slopes):
            lookup_df = create_small_df(
                self.spark,
                enumerate(terms.T),
                f"{name} int, {name}_terms array<double>",
            )
            joined_df = Lookup(
                lookup_df, terms.shape[1], terms.nbytes + 32 * terms.shape[1]
            ).attach(joined_df, [name])
        offsets, *factors = [
            constant_array(row, "double")
            for row in (intercepts - slopes @ means, *numeric_slopes.T)
        ]

        def build_score(model_index: Column | int) -> Column:
            numeric_terms = [
                factor[model_index] * F.col(name)
                for factor, name in zip(factors, Z_SCORE_COLUMNS)
            ]
            category_terms = [
                F.zeroifnull(F.col(f"{name}_terms")[model_index])
                for name in INDEX_COLUMNS
            ]
            return total([offsets[model_index], *numeric_terms, *category_terms])

        return joined_df.select(
            *encoded_df.columns,
            *[build_score(index).alias(name) for name, index in model_indexes.items()],
        )


def is_complete() -> Column:
    """Return whether all model inputs are non-null. Missing values are never imputed."""
    return ~any_of(F.col(name).isNull() for name in MODEL_INPUTS)


def drop_incomplete_rows(features_df: DataFrame) -> DataFrame:
    return features_df.where(is_complete())


@dataclass(frozen=True)
class TrainingSet:
    """Complete, encoded rows, checkpointed for reuse across training passes."""

    rows: DataFrame
    preprocessor: Preprocessor
    class_sizes: dict[int, int]

    @classmethod
    def of(cls, features_df: DataFrame) -> TrainingSet:
        """Fit a preprocessor on the complete feature rows and encode them."""
        training_df = drop_incomplete_rows(features_df)
        preprocessor, class_counts = run_concurrently(
            features_df.sparkSession,
            [lambda: Preprocessor.fit(training_df), lambda: class_sizes(training_df)],
        )
        return cls.of_encoded(
            preprocessor.encode(cap_wind(training_df)), preprocessor, class_counts
        )

    @classmethod
    def of_encoded(
        cls,
        encoded_df: DataFrame,
        preprocessor: Preprocessor,
        class_counts: dict[int, int],
    ) -> TrainingSet:
        """Build a training set whose partitioning depends only on the ids and the row count.

        Spark seeds its sampling per partition, so this makes seeded models reproducible regardless of
        the storage layout or the cluster.
        """
        n_rows = sum(class_counts.values())
        n_partitions = math.ceil(
            max(
                1,
                math.sqrt(n_rows / _ROWS_PER_SQUARED_TASK),
                n_rows / _MAX_ROWS_PER_TASK,
            )
        )
        partitioned_df = (
            encoded_df.select(ID, LABEL, *ENCODED_COLUMNS)
            .repartition(n_partitions, ID)
            .sortWithinPartitions(ID)
        )
        return cls(checkpoint_rows(partitioned_df), preprocessor, class_counts)

    @cached_property
    def vectors(self) -> DataFrame:
        """Labels and sparse ``features`` for Spark ML, built once and reused across a hyperparameter search."""
        return checkpoint_rows(
            self.preprocessor.with_sparse_features(self.rows).select(LABEL, "features")
        )

    def where(self, condition: Column) -> TrainingSet:
        """Filter the rows without refitting the preprocessor."""
        filtered_df = self.rows.where(condition)
        return TrainingSet(filtered_df, self.preprocessor, class_sizes(filtered_df))


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count for each binary label, omitting labels with no rows."""
    counts = df.agg(*[F.count_if(F.col(LABEL) == label) for label in (0, 1)]).first()
    return {label: count for label, count in enumerate(counts) if count}
