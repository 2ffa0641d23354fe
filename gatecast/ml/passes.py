"""Distributed passes over encoded training rows, each shared by any number of logistic fits."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, replace

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.ml import newton
from gatecast.ml.base import with_fold
from gatecast.ml.preparation import ENCODED_COLUMNS
from gatecast.schemas import LABEL

FAN_IN = 32
_MAX_COLLECTED_TERMS_PER_PASS = 50_000
_BLOCK_ROWS = 50_000


def fit_until_converged(
    fits: Sequence[newton.FitState], rows: DataFrame, n_folds: int = 0
) -> list[newton.FitState]:
    """Advance the active fits by one step per pass until all fits have converged.

    Among fits that differ only in C, one is solved first and the others warm-start from its final
    aggregate. The penalty matters less as the row count grows, so fewer of them need another pass.
    """
    warm_starts = _group_warm_starts(fits, n_folds)
    states = {fit_id: fits[fit_id] for fit_id in warm_starts}
    for _ in range(newton.MAX_PASSES):
        active_fits = {
            fit_id: fit for fit_id, fit in states.items() if not fit.converged
        }
        if not active_fits:
            return [states[fit_id] for fit_id in range(len(fits))]
        for fit_id, aggregate in total_sums(active_fits, rows, n_folds).items():
            fit = active_fits[fit_id]
            states[fit_id] = fit.advance(aggregate)
            for dependent_id in (
                warm_starts.get(fit_id, ()) if states[fit_id].converged else ()
            ):
                warm_fit = replace(fits[dependent_id], trial=fit.trial, best=fit.trial)
                states[dependent_id] = warm_fit.advance(
                    aggregate.scaled(warm_fit.costs.sum() / fit.costs.sum())
                )
    raise newton.convergence_error()


def _group_warm_starts(
    fits: Sequence[newton.FitState], n_folds: int
) -> dict[int, list[int]]:
    """Group fit indexes by fold and class cost ratio, and map each group's median-cost fit to the rest."""
    groups = defaultdict(list)
    for fit_id, fit in sorted(enumerate(fits), key=lambda item: item[1].costs.sum()):
        cost_ratio = (
            f"{fit.costs[1] / fit.costs[0]:.12g}" if fit.costs.all() else fit_id
        )
        groups[fit_id % max(n_folds, 1), cost_ratio].append(fit_id)
    return {group.pop(len(group) // 2): group for group in groups.values()}


def total_sums(
    fits: Mapping[int, newton.FitState], rows: DataFrame, n_folds: int = 0
) -> dict[int, newton.LossAggregate]:
    """Compute each fit's loss aggregate in one pass. With ``n_folds``, fit ``i`` holds out fold ``i % n_folds``."""
    first_fit = next(iter(fits.values()))
    rebatch = make_rebatcher(_BLOCK_ROWS)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in rebatch(batches):
            fold_ids = batch.pop("fold").to_numpy()
            values = batch.to_numpy(float)
            subsets = [values[fold_ids != held_out] for held_out in range(n_folds)] or [
                values
            ]
            blocks = [
                newton.DesignBlock(subset, first_fit.levels) for subset in subsets
            ]
            for fit_id, fit in fits.items():
                aggregate = fit.sums(blocks[fit_id % len(blocks)])
                totals[fit_id] = (
                    newton.LossAggregate.total([totals[fit_id], aggregate])
                    if fit_id in totals
                    else aggregate
                )
        if totals:
            partition_id = TaskContext.get().partitionId()
            yield pd.DataFrame(
                [
                    {"fit": fit_id, "part": partition_id, **asdict(aggregate)}
                    for fit_id, aggregate in totals.items()
                ]
            )

    matrix_df = with_fold(rows, n_folds).select("fold", LABEL, *ENCODED_COLUMNS)
    partials_df = tree_reduce_partials(
        matrix_df.mapInPandas(
            aggregate_partition, f"fit int, part int, {newton.LossAggregate.SCHEMA}"
        ),
        "fit",
        n_parts=rows.rdd.getNumPartitions(),
        at_most=max(
            1, _MAX_COLLECTED_TERMS_PER_PASS // (len(fits) * len(first_fit.trial))
        ),
    )
    partials_by_fit = partials_df.toArrow().to_pandas().groupby("fit")
    return {
        fit_id: newton.LossAggregate.total(partials_pdf.itertuples())
        for fit_id, partials_pdf in partials_by_fit
    }


def make_rebatcher(
    min_rows: int,
) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Return a function that concatenates batches up to ``min_rows`` or more; as a closure, it is pickled by value."""

    def rebatch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= min_rows:
                yield pd.concat(buffer, ignore_index=True)
                buffer = []
        if buffer:
            yield pd.concat(buffer, ignore_index=True)

    return rebatch


def tree_reduce_partials(
    partials_df: DataFrame, key: str, n_parts: int, at_most: int = FAN_IN
) -> DataFrame:
    """Tree-reduce partial loss aggregates until each ``key`` has no more than ``at_most`` rows.

    The ``part`` column must be less than ``n_parts``. Each level merges up to ``FAN_IN`` parts at a
    time, so that no task has to fetch shuffle data from every other task.
    """

    def merge_partials(group_key: tuple, partials_pdf: pd.DataFrame) -> pd.DataFrame:
        aggregate = newton.LossAggregate.total(partials_pdf.itertuples())
        return pd.DataFrame(
            [{key: group_key[0], "part": group_key[1], **asdict(aggregate)}]
        )

    while n_parts > at_most:
        n_parts = math.ceil(n_parts / FAN_IN)
        bucketed_df = partials_df.withColumn("part", F.col("part") % n_parts)
        partials_df = bucketed_df.groupBy(key, "part").applyInPandas(
            merge_partials, partials_df.schema
        )
    return partials_df
