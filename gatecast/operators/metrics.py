"""Compute binary classification metrics from a DataFrame of scored rows.

A scored row has the true label ``delay_flag``, the score ``prediction`` and a ``predicted_label``.
All metrics are unweighted and can be computed per group, such as model, split or airport.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.functions.general import constant_array, ratio_or_zero
from gatecast.operators.joins import Lookup
from gatecast.operators.ordering import add_running_totals
from gatecast.schemas import LABEL
from gatecast.session import checkpoint_rows

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_SCORE_BINS = 4096
# Approximate number of packed scores a task holds in memory at once.
_PACKED_ROWS = 1_000_000
_SCORE_PARTITION_KEYS = ("_below", "_tied", "_salt")


def confusion_counts(scored_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` counts as columns, with one row per group."""
    actual = F.col(LABEL)
    predicted = F.col("predicted_label")
    return scored_df.groupBy(*groups).agg(
        *[
            F.count_if((actual == a) & (predicted == p)).alias(cell)
            for cell, (a, p) in CONFUSION_CELLS.items()
        ]
    )


def confusion_matrix(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including cells with a zero count."""
    cells = [
        F.struct(
            F.lit(actual).alias(LABEL),
            F.lit(predicted).alias("predicted_label"),
            F.col(cell).alias("n_flights"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return counts.select(*groups, F.inline(F.array(*cells)))


def classification_report(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute per-class metrics, their macro and weighted averages, and accuracy from confusion counts."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    negative = _precision_recall_f1(tn, fn, fp)
    positive = _precision_recall_f1(tp, fp, fn)
    n_negative = tn + fp
    n_positive = tp + fn
    n_rows = tn + fp + fn + tp
    macro = {name: (negative[name] + positive[name]) / 2 for name in positive}
    weighted = {
        name: ratio_or_zero(
            negative[name] * n_negative + positive[name] * n_positive, n_rows
        )
        for name in positive
    }
    report_lines = [
        F.struct(
            F.lit(line_name).alias("report_line"),
            *[score.alias(name) for name, score in scores.items()],
            support.alias("support"),
        )
        for line_name, scores, support in [
            ("0", negative, n_negative),
            ("1", positive, n_positive),
            ("macro avg", macro, n_rows),
            ("weighted avg", weighted, n_rows),
        ]
    ]
    accuracy = ratio_or_zero(tn + tp, n_rows).alias("accuracy")
    return counts.select(*groups, F.inline(F.array(*report_lines)), accuracy)


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _auc_area() -> Column:
    """Compute ROC AUC from running totals by descending score, counting tied positive-negative pairs as half."""
    positives_above = F.col("positives_so_far") - F.col("positives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(F.col("negatives") * positives_above), n_pairs)


@dataclass(frozen=True)
class Evaluation:
    """Confusion counts per distinct score, with running totals in descending score order.

    The scored rows are read once, and every report is derived from these counts. No step requires
    all of a group's scores in a single task.
    """

    thresholds: DataFrame
    groups: Sequence[str]

    @classmethod
    def of(cls, scored_df: DataFrame, groups: Sequence[str] = ()) -> Evaluation:
        tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
        counts = confusion_counts(scored_df, [*groups, "prediction"]).withColumns(
            {"positives": tp + fn, "negatives": tn + fp}
        )
        order = [F.desc("prediction")]
        return cls(
            add_running_totals(counts, groups, order, ["positives", "negatives"]),
            groups,
        )

    def roc_curve(self) -> DataFrame:
        """Return the true and false positive counts and rates at every threshold."""
        return self.thresholds.select(
            *self.groups,
            F.col("prediction").alias("threshold"),
            F.col("positives_so_far").alias("tp"),
            F.col("negatives_so_far").alias("fp"),
            F.try_divide("positives_so_far", "positives_total").alias("tpr"),
            F.try_divide("negatives_so_far", "negatives_total").alias("fpr"),
        )

    def summary(self) -> DataFrame:
        """Return counts, positive-class metrics, accuracy and exact ROC AUC (null unless both classes are present)."""
        totals = self.thresholds.groupBy(*self.groups).agg(
            *[F.zeroifnull(F.sum(cell)).alias(cell) for cell in CONFUSION_CELLS],
            _auc_area().alias("auc"),
        )
        tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
        n_rows = tn + fp + fn + tp
        return totals.select(
            *self.groups,
            n_rows.alias("n_rows"),
            (tp + fn).alias("positives"),
            *CONFUSION_CELLS,
            *[
                score.alias(name)
                for name, score in _precision_recall_f1(tp, fp, fn).items()
            ],
            ratio_or_zero(tn + tp, n_rows).alias("accuracy"),
            "auc",
        )

    def reports(self, prefix: str = "") -> dict[str, DataFrame]:
        """Return all reports keyed by name, ready to be published."""
        summary = checkpoint_rows(self.summary())
        return {
            f"{prefix}metrics": summary,
            f"{prefix}classification_report": classification_report(
                summary, self.groups
            ),
            f"{prefix}confusion_matrix": confusion_matrix(summary, self.groups),
            f"{prefix}roc_curve": self.roc_curve(),
        }


def roc_auc(scored_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the probability that a delayed flight outscores an on-time one, with ties counting half."""
    return roc_auc_by_ranges(
        checkpoint_rows(scored_df.select(*groups, LABEL, "prediction")), groups
    )


def roc_auc_by_ranges(
    scored_df: DataFrame, groups: Sequence[str], packed: bool = False
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and exact ``auc`` with one shuffle, for input that is cheap to read twice.

    A first pass computes score quantiles. Rows between two consecutive quantiles are ranked in one task.
    Rows equal to a quantile, which includes any very frequent score, need no ranking and are salted.
    ``packed`` shuffles and ranks arrays instead of rows, which suits the few large groups of a hyperparameter search.
    """
    n_ranges = int(scored_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if packed:
        n_ranges = max(n_ranges, math.ceil(scored_df.count() / _PACKED_ROWS))
    probabilities = [i / n_ranges for i in range(n_ranges + 1)]
    boundaries = sorted(
        set(scored_df.approxQuantile("prediction", probabilities, 0.25 / n_ranges))
    )
    quantiles = constant_array(boundaries, "double")
    score = F.col("prediction")
    range_index = F.col("_below")
    bucketed_df = scored_df.select(
        *groups, LABEL, "prediction", F.lit(0).alias("_below")
    )
    for step in reversed([1 << power for power in range(len(boundaries).bit_length())]):
        exceeds_boundary = F.get(quantiles, range_index + (step - 1)) < score
        bucketed_df = bucketed_df.withColumn(
            "_below",
            F.when(exceeds_boundary, range_index + step).otherwise(range_index),
        )

    is_tied = F.get(quantiles, range_index).eqNullSafe(score)
    salted_df = bucketed_df.withColumns(
        {"_tied": is_tied, "_salt": F.when(is_tied, F.spark_partition_id())}
    )
    rank_stats = (
        _rank_stats_from_arrays(salted_df, groups)
        if packed
        else _rank_stats_from_rows(salted_df, groups)
    )
    # Treat all scores in a range as tied, then add ``lead`` to correct for their actual order.
    descending_window = Window.partitionBy(*groups).orderBy(
        F.desc("_below"), F.desc("_tied")
    )
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("positives", "negatives")
    ]
    return (
        rank_stats.groupBy(*groups, "_below", "_tied")
        .agg(*_class_count_aggregates(), F.sum("lead").alias("lead"))
        .withColumn("positives_so_far", F.sum("positives").over(descending_window))
        .groupBy(*groups)
        .agg(
            *totals,
            F.try_divide(F.sum(_discordant_pairs() + F.col("lead")), n_pairs).alias(
                "auc"
            ),
        )
    )


def _class_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("positives", "negatives")]


def _discordant_pairs() -> Column:
    return F.col("negatives") * (F.col("positives_so_far") - F.col("positives") / 2)


def _rank_stats_from_rows(salted_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute class counts and ``lead`` (Mann-Whitney U minus half the pair count) per group and score partition."""
    partition_keys = [*groups, *_SCORE_PARTITION_KEYS]
    descending_window = Window.partitionBy(*partition_keys).orderBy(
        -F.col("prediction")
    )
    return (
        salted_df.repartition(*partition_keys)
        .groupBy(*partition_keys, "prediction")
        .agg(
            F.sum(LABEL).alias("positives"), F.sum(1 - F.col(LABEL)).alias("negatives")
        )
        .withColumn("positives_so_far", F.sum("positives").over(descending_window))
        .groupBy(*partition_keys)
        .agg(
            *_class_count_aggregates(),
            (
                F.sum(_discordant_pairs()) - F.sum("positives") / 2 * F.sum("negatives")
            ).alias("lead"),
        )
    )


def _rank_stats_from_arrays(salted_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the same statistics as :func:`_rank_stats_from_rows`, shuffling rows as one array per column."""
    packed_columns = [*groups, LABEL, "prediction"]
    buffer_size = _PACKED_ROWS
    output_columns = [*groups, "_below", "_tied", "positives", "negatives", "lead"]

    def pack_by_partition(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        (combined,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
        keys = 2 * combined["_below"].to_numpy() + combined["_tied"].to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
        offsets = np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1))
        arrays = {
            name: pa.ListArray.from_arrays(offsets, combined[name].take(order))
            for name in packed_columns
        }
        return pa.record_batch(
            {
                **{
                    name: combined[name].take(order[offsets[:-1]])
                    for name in _SCORE_PARTITION_KEYS
                },
                **arrays,
            }
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_size:
                yield pack_by_partition(buffer)
                buffer = []
        if buffer:
            yield pack_by_partition(buffer)

    def compute_rank_stats(
        partition_key: tuple, packed_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        pdf = pd.DataFrame(
            {name: np.concatenate(packed_pdf[name].tolist()) for name in packed_columns}
        )
        scores = pdf["prediction"].to_numpy()
        labels = pdf[LABEL].to_numpy()
        records = []
        for (_, *group_key), group_rows in pdf.assign(_all=0).groupby(
            ["_all", *groups], dropna=False
        )["_all"]:
            indices = group_rows.index.to_numpy()
            positives, negatives = (
                np.sort(scores[indices[labels[indices] == label]]) for label in (1, 0)
            )
            u_statistic = (
                sum(
                    negatives.searchsorted(positives, side).sum()
                    for side in ("left", "right")
                )
                / 2
            )
            class_counts = len(positives), len(negatives)
            records.append(
                (
                    *group_key,
                    *partition_key[:2],
                    *class_counts,
                    u_statistic - math.prod(class_counts) / 2,
                )
            )
        return pd.DataFrame(records, columns=output_columns)

    packed_schema = salted_df.select(
        *_SCORE_PARTITION_KEYS, *[F.array(name).alias(name) for name in packed_columns]
    ).schema
    output_schema = salted_df.selectExpr(
        *groups, "_below", "_tied", "0L positives", "0L negatives", "0D lead"
    ).schema
    return (
        salted_df.mapInArrow(pack_batches, packed_schema.toNullable())
        .groupBy(*_SCORE_PARTITION_KEYS)
        .applyInPandas(compute_rank_stats, output_schema.toNullable())
    )


def approx_roc_auc(
    scored_df: DataFrame, groups: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Approximate each group's ROC AUC from a score histogram, with an error of at most ``tolerance``.

    Only pairs in the same bin can be miscounted, so the histogram also gives an error bound. A group
    whose scores are concentrated in too few bins to meet the tolerance falls back to the exact AUC.
    """
    score = F.col("prediction")
    score_bin = F.floor(
        F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * _SCORE_BINS
    )
    histogram = scored_df.groupBy(*groups, score_bin.alias("bin")).agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
        (F.min(score) < F.max(score)).alias("mixed"),
    )
    descending_window = Window.partitionBy(*groups).orderBy(F.desc("bin"))
    ambiguous_pairs = F.sum(
        F.col("mixed").cast("double") * F.col("positives") * F.col("negatives")
    )
    estimates = checkpoint_rows(
        histogram.withColumn(
            "positives_so_far", F.sum("positives").over(descending_window)
        )
        .groupBy(*groups)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _auc_area().alias("auc"),
            (
                ambiguous_pairs / 2
                <= tolerance * F.sum("positives") * F.sum("negatives")
            ).alias("sure"),
        )
    )
    within_tolerance_df = estimates.where("sure").drop("sure")
    group_key = F.struct(*groups)
    fallback_groups = Lookup.of_stored(
        estimates.where(~F.col("sure")).select(group_key.alias("_group"))
    )
    if not fallback_groups.n_rows:
        return within_tolerance_df
    fallback_df = fallback_groups.attach(
        scored_df.withColumn("_group", group_key), ["_group"], "left_semi"
    )
    return within_tolerance_df.union(roc_auc(fallback_df, groups))
