"""One logistic delay model per origin airport, each preprocessed and fitted on its own flights.

There is no driver-side loop over airports, and no airport has to fit into one task. Preprocessing
state and coefficients are stored as DataFrame rows, and flights are packed into blocks of bounded
size. A single-block airport is fitted within the task that holds its block. Larger airports share
distributed Newton passes, each stepping from the merged aggregates of its own blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.ml import newton
from gatecast.ml.base import predicted_label
from gatecast.ml.categories import (
    GROUPED_COLUMN,
    OTHER_CATEGORY,
    category_counts,
    pool_rare_counts,
)
from gatecast.ml.logistic import INTERCEPT, sigmoid
from gatecast.ml.passes import tree_reduce_partials
from gatecast.ml.preparation import ENCODED_COLUMNS, INDEX_COLUMNS, drop_incomplete_rows
from gatecast.ml.scaling import cap_wind, scale_figures
from gatecast.operators.joins import Lookup, lookup_join
from gatecast.operators.metrics import roc_auc
from gatecast.schemas import (
    CATEGORICAL_FEATURES,
    ID,
    LABEL,
    MODEL_INPUTS,
    NUMERIC_FEATURES,
)
from gatecast.session import run_concurrently, checkpoint_rows

BLOCK_ROWS = 16_384

_KEY_COLUMNS = ["origin"]
_CATEGORY_VALUE_COLUMNS = [f"{name}_values" for name in CATEGORICAL_FEATURES]
_FIT_SCHEMA = f"origin string, {newton.FitState.SCHEMA}"


@dataclass(frozen=True)
class OriginModels:
    """Preprocessing state (``designs``) for every origin, and fits for origins with both classes."""

    blocks: DataFrame
    designs: DataFrame
    fits: DataFrame

    def coefficients(self) -> DataFrame:
        """Return each origin's intercept and named coefficients on the standardised scale."""
        slopes = F.slice("trial", 2, F.size("means"))
        shifts = F.zip_with(slopes, "means", lambda slope, mean: slope * mean)
        intercept = F.aggregate(
            shifts, F.col("trial")[0], lambda acc, shift: acc + shift
        )
        scaled_slopes = F.zip_with(
            slopes, "deviations", lambda slope, deviation: slope * deviation
        )
        named_coefficients = F.arrays_zip(
            F.array_prepend("feature_names", INTERCEPT).alias("feature"),
            F.concat(F.array(intercept), scaled_slopes).alias("coefficient"),
        )
        names_df = self.designs.select(*_KEY_COLUMNS, "feature_names")
        return self.fits.join(names_df, _KEY_COLUMNS).select(
            *_KEY_COLUMNS, F.inline(named_coefficients)
        )

    def training_scores(self) -> DataFrame:
        """Return each training flight's label and the score from its origin's model."""

        def score_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                pairs = [newton.fit_and_block(row) for row in batch.to_dict("records")]
                yield batch[_KEY_COLUMNS].assign(
                    label=[block.labels for _, block in pairs],
                    margin=[fit.margins(block) for fit, block in pairs],
                )

        joined_df = Lookup.of_stored(self.fits).attach(
            self.blocks, _KEY_COLUMNS, "inner"
        )
        return (
            joined_df.mapInPandas(
                score_blocks, "origin string, label array<bigint>, margin array<double>"
            )
            .select(
                *_KEY_COLUMNS,
                F.inline(F.arrays_zip(F.col("label").alias(LABEL), "margin")),
            )
            .withColumn("prediction", sigmoid(F.col("margin")))
            .withColumn("predicted_label", predicted_label(F.col("prediction")))
        )

    def summary(self) -> DataFrame:
        """Return each origin's row, positive and feature counts, and its training ROC AUC."""
        auc_df = roc_auc(self.training_scores(), _KEY_COLUMNS).select(
            *_KEY_COLUMNS, F.col("auc").alias("train_auc")
        )
        n_features = F.size("feature_names").alias("n_features")
        return self.designs.select(
            *_KEY_COLUMNS, "n_rows", "positives", n_features
        ).join(auc_df, _KEY_COLUMNS, "left")


def fit_per_origin(
    features_df: DataFrame, c: float = 1.0, block_rows: int = BLOCK_ROWS
) -> OriginModels:
    """Fit a class-balanced model on the complete rows of each origin."""
    training_df = cap_wind(drop_incomplete_rows(features_df)).select(
        *_KEY_COLUMNS, ID, LABEL, *MODEL_INPUTS
    )
    n_blocks = F.ceil(F.col("n_rows") / block_rows).cast("int")
    designs_df = checkpoint_rows(
        _fit_designs(training_df).withColumn("n_blocks", n_blocks)
    )
    two_class_designs_df = designs_df.where(
        F.col("positives").between(1, F.col("n_rows") - 1)
    )
    blocks_df = checkpoint_rows(_pack(_encode(training_df, two_class_designs_df)))
    initial_fits_df = _initialize_fits(two_class_designs_df, c)

    fits_df = _fit_single_blocks(
        blocks_df, initial_fits_df.where(F.col("n_blocks") == 1).drop("n_blocks")
    )
    max_blocks = initial_fits_df.agg(F.max("n_blocks")).first()[0] or 1
    if max_blocks > 1:
        multi_block_fits_df = initial_fits_df.where(F.col("n_blocks") > 1).drop(
            "n_blocks"
        )
        fits_df = fits_df.union(
            _fit_across_blocks(blocks_df, multi_block_fits_df, max_blocks)
        )
    return OriginModels(blocks_df, designs_df, checkpoint_rows(fits_df))


def _fit_designs(df: DataFrame) -> DataFrame:
    """Compute each origin's row counts, numeric scales, and category vocabularies with their counts."""
    counts_df = pool_rare_counts(
        category_counts(df, CATEGORICAL_FEATURES, _KEY_COLUMNS)
    )

    def collect_by_frequency(name: str) -> Column:
        value_count = F.when(F.col("column_name") == name, F.struct("n", "value"))
        return F.sort_array(F.collect_list(value_count), asc=False)

    def build_indicator_names(name: str) -> Column:
        return F.transform(
            collect_by_frequency(name)["value"],
            lambda value: F.concat(F.lit(f"{name}_"), value),
        )

    feature_names = F.concat(
        F.lit(list(NUMERIC_FEATURES)), *map(build_indicator_names, CATEGORICAL_FEATURES)
    )
    vocabularies_df = counts_df.groupBy(_KEY_COLUMNS).agg(
        *[
            collect_by_frequency(name)["value"].alias(alias)
            for name, alias in zip(CATEGORICAL_FEATURES, _CATEGORY_VALUE_COLUMNS)
        ],
        F.concat(
            *[collect_by_frequency(name)["n"] for name in CATEGORICAL_FEATURES]
        ).alias("counts"),
        feature_names.alias("feature_names"),
    )
    scales_df = df.groupBy(_KEY_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        *[scale_figures(name).alias(f"{name}_scale") for name in NUMERIC_FEATURES],
    )
    return scales_df.join(vocabularies_df, _KEY_COLUMNS)


def _encode(df: DataFrame, designs_df: DataFrame) -> DataFrame:
    """Encode rows for the origins in ``designs_df``. Out-of-vocabulary values get the pooled rare index."""
    pooled_index = (
        (F.array_position(f"{GROUPED_COLUMN}_values", OTHER_CATEGORY) - 1)
        .cast("int")
        .alias("pooled")
    )
    stats_df = designs_df.select(
        *_KEY_COLUMNS,
        "n_blocks",
        pooled_index,
        *[f"{name}_scale" for name in NUMERIC_FEATURES],
    )
    vocabulary_dfs = [
        designs_df.select(
            *_KEY_COLUMNS, F.posexplode(values_col).alias(index_col, name)
        )
        for name, values_col, index_col in zip(
            CATEGORICAL_FEATURES, _CATEGORY_VALUE_COLUMNS, INDEX_COLUMNS
        )
    ]
    lookup_builders = [
        partial(Lookup.of_stored, lookup_df)
        for lookup_df in (stats_df, *vocabulary_dfs)
    ]
    stats_lookup, *vocabulary_lookups = run_concurrently(
        df.sparkSession, lookup_builders
    )
    joined_df = stats_lookup.attach(df, _KEY_COLUMNS, "inner")
    for name, lookup in zip(CATEGORICAL_FEATURES, vocabulary_lookups):
        joined_df = lookup.attach(joined_df, [*_KEY_COLUMNS, name])

    def z_score(name: str) -> Column:
        scale = F.col(f"{name}_scale")
        return (F.col(name) - scale["mean"]) / scale["deviation"]

    encoded_exprs = [
        *map(z_score, NUMERIC_FEATURES),
        *[F.coalesce(index_col, "pooled") for index_col in INDEX_COLUMNS],
    ]
    return joined_df.withColumns(dict(zip(ENCODED_COLUMNS, encoded_exprs))).select(
        *_KEY_COLUMNS, ID, LABEL, *ENCODED_COLUMNS, "n_blocks"
    )


def _pack(encoded_df: DataFrame) -> DataFrame:
    """Hash-partition each origin's rows evenly into blocks, and flatten each block into one array."""
    block_id = F.pmod(F.xxhash64(ID), F.col("n_blocks")).cast("int").alias("part")
    matrix = F.flatten(F.collect_list(F.array(LABEL, *ENCODED_COLUMNS)))
    return encoded_df.groupBy(*_KEY_COLUMNS, block_id).agg(matrix.alias("matrix"))


def _initialize_fits(designs_df: DataFrame, c: float) -> DataFrame:
    """Build the :class:`newton.FitState` columns with balanced class weights and zero coefficients."""
    n_rows = F.col("n_rows")
    positives = F.col("positives")
    n_numeric = len(NUMERIC_FEATURES)
    frequencies = F.transform("counts", lambda count: count / n_rows)
    stddevs = F.transform(
        frequencies, lambda p: F.when(p < 1, F.sqrt(p * (1 - p))).otherwise(1.0)
    )
    zeros = F.array_repeat(F.lit(0.0), 1 + F.size("feature_names"))
    return designs_df.select(
        *_KEY_COLUMNS,
        "n_blocks",
        F.array(*map(F.size, _CATEGORY_VALUE_COLUMNS)).alias("levels"),
        F.concat(F.lit([0.0] * n_numeric), frequencies).alias("means"),
        F.concat(F.lit([1.0] * n_numeric), stddevs).alias("deviations"),
        F.array(
            *[
                c * n_rows / (2 * class_size)
                for class_size in (n_rows - positives, positives)
            ]
        ).alias("costs"),
        zeros.alias("trial"),
        zeros.alias("best"),
        F.lit(float("inf")).alias("best_objective"),
        F.lit(False).alias("converged"),
    )


def _fit_single_blocks(blocks_df: DataFrame, fits_df: DataFrame) -> DataFrame:
    def solve_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = []
            for row in batch.to_dict("records"):
                fit, block = newton.fit_and_block(row)
                results.append({"origin": row["origin"], **asdict(fit.solve(block))})
            yield pd.DataFrame(results)

    return lookup_join(blocks_df, fits_df, _KEY_COLUMNS, "inner").mapInPandas(
        solve_blocks, _FIT_SCHEMA
    )


def _fit_across_blocks(
    blocks_df: DataFrame, fits_df: DataFrame, max_blocks: int
) -> DataFrame:
    def aggregate_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = map(newton.fit_and_block, batch.to_dict("records"))
            aggregates_pdf = pd.DataFrame(
                [asdict(fit.sums(block)) for fit, block in pairs], batch.index
            )
            yield batch[[*_KEY_COLUMNS, "part"]].join(aggregates_pdf)

    def advance_fit(
        state_pdf: pd.DataFrame, partials_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if partials_pdf.empty:
            return state_pdf
        (row,) = state_pdf.to_dict("records")
        fit = newton.FitState.from_row(row).advance(
            newton.LossAggregate.total(partials_pdf.itertuples())
        )
        return pd.DataFrame([{"origin": row["origin"], **asdict(fit)}])

    for _ in range(newton.MAX_PASSES):
        active_fits = Lookup.of_stored(fits_df.where(~F.col("converged")))
        if not active_fits.n_rows:
            return fits_df
        partials_df = active_fits.attach(blocks_df, _KEY_COLUMNS, "inner").mapInPandas(
            aggregate_blocks, f"origin string, part int, {newton.LossAggregate.SCHEMA}"
        )
        partials_by_origin = tree_reduce_partials(
            partials_df, "origin", max_blocks
        ).groupBy(_KEY_COLUMNS)
        fits_df = checkpoint_rows(
            fits_df.groupBy(_KEY_COLUMNS)
            .cogroup(partials_by_origin)
            .applyInPandas(advance_fit, _FIT_SCHEMA)
        )
    raise newton.convergence_error()
