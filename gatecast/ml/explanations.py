"""Attribute each flight's random forest score to its eight inputs, and compare attribution methods."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gatecast.functions.general import constant_array
from gatecast.ml.attribution import ForestLeaves
from gatecast.ml.passes import make_rebatcher
from gatecast.ml.preparation import INDEX_COLUMNS, Z_SCORE_COLUMNS, drop_incomplete_rows
from gatecast.ml.splits import LEAF
from gatecast.ml.trees import ForestModel, SparkModel, TreeModel
from gatecast.schemas import CATEGORICAL_FEATURES, ID, MODEL_INPUTS, NUMERIC_FEATURES
from gatecast.session import new_scratch_dir, repartition_if_small
from gatecast.shipping import ship_package

INPUT_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# The per-leaf effect tables are computed once per block of this many rows.
_BLOCK_ROWS = 200_000

# Nodes keyed by (tree ID, node ID).
_NodeMap = dict[tuple[int, int], Row]


def explain_scores(forest: TreeModel, features: DataFrame) -> DataFrame:
    """Return the ``shapley_value`` and ``surrogate_weight`` of each input for each complete flight row.

    All of ``features`` is used as the background dataset, and the one-hot indicators of a categorical
    feature count as one input. Each row also includes the flight's ``prediction`` and the ``base_value``.
    A flight's Shapley values sum to the difference between the two.
    """
    nodes = (
        _get_tree_nodes(forest)
        if isinstance(forest, ForestModel)
        else _read_saved_nodes(forest)
    )
    split_points = _collect_split_points(nodes, _feature_to_input_index(forest))
    bins = _bin_indexes(split_points, _feature_to_input_index(forest)).alias("bins")
    encoded = forest.preprocessor.encode(
        repartition_if_small(drop_incomplete_rows(features).select(ID, *MODEL_INPUTS))
    )
    frequencies = _bin_frequencies(
        encoded.select(bins), [1 + len(input_splits) for input_splits in split_points]
    )
    leaves = _extract_leaves(
        nodes, split_points, _feature_to_input_index(forest), frequencies
    )
    ship_package(features.sparkSession)
    broadcast_leaves = features.sparkSession.sparkContext.broadcast(leaves)
    rebatch = make_rebatcher(_BLOCK_ROWS)

    def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rebatch(batches):
            unique_bins, inverse = np.unique(
                np.stack(batch.pop("bins")), axis=0, return_inverse=True
            )
            shapley, surrogate = broadcast_leaves.value.explain(unique_bins)
            yield batch.assign(
                shapley_value=list(shapley[inverse]),
                surrogate_weight=list(surrogate[inverse]),
            )

    scored = forest.with_probability(encoded)
    explained = scored.select(ID, "prediction", bins).mapInPandas(
        explain_batches,
        f"{ID} bigint, prediction double, shapley_value array<double>, surrogate_weight array<double>",
    )
    attributions = F.arrays_zip(
        F.lit(list(INPUT_FEATURES)).alias("feature"),
        "shapley_value",
        "surrogate_weight",
    )
    base_value = F.lit(leaves.base_value).alias("base_value")
    return explained.select(ID, "prediction", base_value, F.inline(attributions))


def compare_explanations(explanations: DataFrame, forest: TreeModel) -> DataFrame:
    """Compare inputs by forest importance, mean absolute Shapley value and mean absolute surrogate weight.

    Also reports the correlation and sign agreement between the two local methods.
    """
    importances = np.bincount(_feature_to_input_index(forest), forest.importances)
    shapley = F.col("shapley_value")
    surrogate = F.col("surrogate_weight")
    stddev_product = F.stddev_pop(shapley) * F.stddev_pop(surrogate)
    summary_df = explanations.groupBy("feature").agg(
        F.count("*").alias("n_flights"),
        F.map_from_arrays(F.lit(list(INPUT_FEATURES)), F.lit(importances.tolist()))[
            F.col("feature")
        ].alias("importance"),
        F.avg(F.abs(shapley)).alias("mean_abs_shapley"),
        F.avg(F.abs(surrogate)).alias("mean_abs_surrogate"),
        F.try_divide(F.covar_pop(shapley, surrogate), stddev_product).alias(
            "local_correlation"
        ),
        F.avg((F.signum(shapley) == F.signum(surrogate)).cast("double")).alias(
            "sign_agreement"
        ),
    )

    def rank_by(metric: str) -> Column:
        """Rank by descending ``metric``. The unpartitioned window is safe: it has only eight rows, one per input."""
        return F.row_number().over(Window.orderBy(F.desc(metric), "feature"))

    return summary_df.withColumns(
        {
            "importance_rank": rank_by("importance"),
            "shapley_rank": rank_by("mean_abs_shapley"),
            "surrogate_rank": rank_by("mean_abs_surrogate"),
        }
    )


def _get_tree_nodes(forest: ForestModel) -> _NodeMap:
    make_node = Row("tree", "id", "feature", "threshold", "children", "probability")
    nodes = {}
    feature_by_split = {LEAF: LEAF, **dict(enumerate(forest.bins.feature.tolist()))}
    lower_bounds = dict(
        enumerate(
            bound
            for thresholds in forest.bins.thresholds
            for bound in (None, *thresholds)
        )
    )
    for tree_id, tree in enumerate(forest.trees):
        columns = tree.cuts, tree.left_children(), tree.probabilities(forest.weights)
        for node_id, (split, left, probability) in enumerate(
            zip(*[column.tolist() for column in columns])
        ):
            nodes[tree_id, node_id] = make_node(
                tree_id,
                node_id,
                feature_by_split[split],
                lower_bounds.get(split),
                (left, left + 1),
                probability,
            )
    return nodes


def _read_saved_nodes(forest: SparkModel) -> _NodeMap:
    """Save the forest and read its nodes back from Parquet.

    Spark ML exposes the nodes only in the saved model. The collected table is bounded by the model size.
    """
    spark = forest.preprocessor.spark
    model_dir = new_scratch_dir(spark, "forest")
    forest.fitted.save(model_dir)
    impurity_stats = F.col("nodeData.impurityStats")
    nodes_df = spark.read.parquet(f"{model_dir}/data").select(
        F.col("treeID").alias("tree"),
        "nodeData.id",
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.array("nodeData.leftChild", "nodeData.rightChild").alias("children"),
        F.try_divide(impurity_stats[1], impurity_stats[0] + impurity_stats[1]).alias(
            "probability"
        ),
    )
    return {(node.tree, node.id): node for node in nodes_df.collect()}


def _feature_to_input_index(forest: TreeModel) -> np.ndarray:
    widths = [1] * len(NUMERIC_FEATURES) + forest.preprocessor.levels
    return np.repeat(np.arange(len(INPUT_FEATURES)), widths)


def _get_split_point(node: Row) -> float:
    """Return the threshold of a numeric split, or the one-hot feature index of a categorical split."""
    return node.threshold if node.feature < len(NUMERIC_FEATURES) else node.feature


def _collect_split_points(
    nodes: _NodeMap, feature_to_input: np.ndarray
) -> list[list[float]]:
    """Return the sorted, distinct split points for each input."""
    split_points = [set() for _ in INPUT_FEATURES]
    for node in nodes.values():
        if node.feature >= 0:
            split_points[feature_to_input[node.feature]].add(_get_split_point(node))
    return list(map(sorted, split_points))


def _bin_indexes(
    split_points: list[list[float]], feature_to_input: np.ndarray
) -> Column:
    """Return an encoded row's bin index for each input. Categories not used in any split share the last bin."""

    def bin_numeric(name: str, thresholds: list[float]) -> Column:
        return F.size(
            F.filter(
                constant_array(thresholds, "double"),
                lambda threshold: threshold < F.col(name),
            )
        )

    def bin_categorical(input_index: int, name: str) -> Column:
        bin_by_feature = {
            feature: bin_index
            for bin_index, feature in enumerate(split_points[input_index])
        }
        features = [*np.flatnonzero(feature_to_input == input_index).tolist(), None]
        return constant_array(
            [bin_by_feature.get(feature, len(bin_by_feature)) for feature in features],
            "int",
        )[F.col(name)]

    categorical_bins = [
        bin_categorical(*indexed_column)
        for indexed_column in enumerate(INDEX_COLUMNS, len(Z_SCORE_COLUMNS))
    ]
    return F.array(*map(bin_numeric, Z_SCORE_COLUMNS, split_points), *categorical_bins)


def _bin_frequencies(binned: DataFrame, n_bins: list[int]) -> list[np.ndarray]:
    """Return the fraction of rows in each bin, for each input."""
    counts = [np.zeros(n) for n in n_bins]
    for input_index, bin_index, n in (
        binned.select(F.posexplode("bins")).groupBy("pos", "col").count().collect()
    ):
        counts[input_index][bin_index] = n
    return [bin_counts / bin_counts.sum() for bin_counts in counts]


def _extract_leaves(
    nodes: _NodeMap,
    split_points: list[list[float]],
    feature_to_input: np.ndarray,
    frequencies: list[np.ndarray],
) -> ForestLeaves:
    """Traverse each tree to build a mask of the bins that can reach each leaf.

    Leaves with identical masks are merged, and leaves that contribute nothing to the score are dropped.
    """
    bin_offsets = list(accumulate(map(len, frequencies), initial=0))

    @cache
    def get_child_masks(
        input_index: int, split_point: float
    ) -> tuple[np.ndarray, np.ndarray]:
        bins = np.arange(len(frequencies[input_index]))
        split_bin = split_points[input_index].index(split_point)
        goes_left = (
            bins <= split_bin
            if input_index < len(NUMERIC_FEATURES)
            else bins != split_bin
        )
        left, right = np.ones((2, bin_offsets[-1]), bool)
        (
            left[bin_offsets[input_index] : bin_offsets[input_index + 1]],
            right[bin_offsets[input_index] : bin_offsets[input_index + 1]],
        ) = (goes_left, ~goes_left)
        return left, right

    stack = [
        (node, np.ones(bin_offsets[-1], bool))
        for node in nodes.values()
        if node.id == 0
    ]
    n_trees = len(stack)
    value_by_mask = defaultdict(float)
    while stack:
        node, mask = stack.pop()
        if node.feature >= 0:
            children = [nodes[node.tree, child] for child in node.children]
            child_masks = get_child_masks(
                feature_to_input[node.feature], _get_split_point(node)
            )
            stack += [
                (child, mask & child_mask)
                for child, child_mask in zip(children, child_masks)
            ]
        elif node.probability:
            value_by_mask[mask.tobytes()] += node.probability / n_trees
    leaf_masks = np.frombuffer(b"".join(value_by_mask), bool).reshape(
        -1, bin_offsets[-1]
    )
    input_masks = np.split(leaf_masks, bin_offsets[1:-1], axis=1)
    probabilities = np.column_stack(
        [
            input_mask @ frequency
            for input_mask, frequency in zip(input_masks, frequencies)
        ]
    )
    return ForestLeaves(
        np.array(list(value_by_mask.values())), input_masks, probabilities
    )
