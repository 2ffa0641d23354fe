"""Exact k-nearest-neighbour search for a few probes (query points) among any number of low-dimensional points.

To avoid a cross join, points are indexed in a multi-level grid whose cell size halves at each level:

1. Count the points in each cell that contains a probe. The smallest cell with enough points gives
   the probe a search radius that is guaranteed to contain its neighbours.
2. Join the points to the few cells that overlap each search radius, and keep the nearest.

The number of candidates per probe therefore depends on ``k`` rather than on the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.functions.general import constant_array, total
from gatecast.operators.joins import Lookup, lookup_join
from gatecast.operators.profile import class_balance
from gatecast.operators.sampling import stratified_sample
from gatecast.schemas import DEFAULT_SEED, ID, LABEL
from gatecast.session import checkpoint_rows, repartition_if_small

_GRID_LEVELS = 24
# Pads the search radius to allow for floating-point rounding error.
_RADIUS_MARGIN = 1 + 1e-6


def nearest_neighbours(
    points: DataFrame, probes: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each probe's ``k`` nearest other points with its ``probe_id``, breaking ties by lowest id.

    ``probes`` must be a subset of ``points``.
    """
    # Among points with identical coordinates, only the first k + 1 can be neighbours of any probe.
    coordinate_window = Window.partitionBy(*axes).orderBy(ID)
    ranked_df = points.withColumn("_rank", F.row_number().over(coordinate_window))
    candidates = repartition_if_small(
        checkpoint_rows(ranked_df.where(F.col("_rank") <= k + 1).drop("_rank"))
    )

    search_radii = checkpoint_rows(_compute_search_radii(candidates, probes, axes, k))
    cell_sizes = [
        row.cell_size for row in search_radii.select("cell_size").distinct().collect()
    ]
    cell_keys = ["cell_size", *_cell_column_names(axes)]
    candidate_pairs = lookup_join(
        _assign_grid_cells(candidates, axes, cell_sizes),
        _explode_overlapping_cells(search_radii, axes),
        cell_keys,
        "inner",
    )
    distance = _euclidean_norm([F.col(axis) - F.col(f"probe_{axis}") for axis in axes])
    distance_window = Window.partitionBy("probe_id").orderBy("distance", ID)
    return (
        candidate_pairs.withColumn("distance", distance)
        .where(
            (F.col("distance") <= F.col("radius")) & (F.col(ID) != F.col("probe_id"))
        )
        .select("probe_id", *points.columns, "distance")
        .withColumn("_rank", F.row_number().over(distance_window))
        .where(F.col("_rank") <= k)
        .drop("_rank")
    )


def _cell_column_names(axes: Sequence[str]) -> list[str]:
    return [f"cell_{axis}" for axis in axes]


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return F.sqrt(total(component * component for component in components))


def _assign_grid_cells(
    points: DataFrame, axes: Sequence[str], cell_sizes: Sequence[float]
) -> DataFrame:
    """Assign each point to its cell at every grid level. Cell sizes are powers of two, so division is exact."""
    exploded_df = points.withColumn(
        "cell_size", F.explode(constant_array(cell_sizes, "double"))
    )
    return exploded_df.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / F.col("cell_size")) for axis in axes}
    )


def _compute_search_radii(
    points: DataFrame, probes: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Compute each probe's ``cell_size`` and a ``radius`` containing at least ``k`` other points (or all, if fewer)."""
    max_norm = (
        points.agg(F.max(_euclidean_norm([F.col(axis) for axis in axes]))).first()[0]
        or 1.0
    )
    max_cell_size = 2.0 ** math.ceil(math.log2(2 * max_norm))
    cell_sizes = [max_cell_size / 2**level for level in range(1, _GRID_LEVELS + 1)]
    cell_keys = ["cell_size", *_cell_column_names(axes)]
    probe_cells = _assign_grid_cells(probes.select(ID, *axes), axes, cell_sizes)
    cell_occupancy = (
        Lookup.of_stored(probe_cells.select(cell_keys))
        .attach(
            _assign_grid_cells(points.select(*axes), axes, cell_sizes),
            cell_keys,
            "left_semi",
        )
        .groupBy(cell_keys)
        .agg((F.count("*") > k).alias("full"))
    )
    cell_size = F.col("cell_size")
    centre_offsets = [
        F.col(axis) - (F.col(f"cell_{axis}") + 0.5) * cell_size for axis in axes
    ]
    far_corner_distance = _euclidean_norm(
        [F.abs(offset) + cell_size / 2 for offset in centre_offsets]
    )

    def min_over_full_cells(value: Column) -> Column:
        return F.min(F.when(F.col("full"), value).otherwise(max_cell_size))

    return (
        probe_cells.join(cell_occupancy.where("full"), cell_keys, "left")
        .groupBy(
            F.col(ID).alias("probe_id"),
            *[F.col(axis).alias(f"probe_{axis}") for axis in axes],
        )
        .agg(
            min_over_full_cells(cell_size).alias("cell_size"),
            (min_over_full_cells(far_corner_distance) * _RADIUS_MARGIN).alias("radius"),
        )
    )


def _explode_overlapping_cells(
    search_radii: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Explode each probe into one row per cell of its grid that overlaps its search radius."""
    cell_size = F.col("cell_size")
    radius = F.col("radius")
    axis_distances = []
    for axis in axes:
        centre = F.col(f"probe_{axis}")
        cell_column = f"cell_{axis}"
        cell_range = F.sequence(
            F.floor((centre - radius) / cell_size),
            F.floor((centre + radius) / cell_size),
        )
        search_radii = search_radii.withColumn(cell_column, F.explode(cell_range))
        axis_distances.append(
            F.greatest(
                F.abs(centre - (F.col(cell_column) + 0.5) * cell_size) - cell_size / 2,
                F.lit(0.0),
            )
        )
    return search_radii.where(_euclidean_norm(axis_distances) <= radius)


def class_separability(
    points: DataFrame,
    axes: Sequence[str],
    n_probes: int = 5000,
    k: int = 15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute, per class, the mean fraction of a probe's neighbours that have the same label.

    Fully overlapping classes have a ``same_label_share`` equal to their ``base_rate``.
    """
    points = checkpoint_rows(points.select(ID, LABEL, *axes))
    probes = checkpoint_rows(stratified_sample(points, n_probes, seed))
    probe_labels = probes.select(F.col(ID).alias("probe_id"), LABEL)
    neighbours = nearest_neighbours(points, probes, axes, k).select(
        "probe_id", F.col(LABEL).alias("neighbour_label")
    )
    same_label_shares = (
        probe_labels.join(neighbours, "probe_id", "left")
        .groupBy("probe_id", LABEL)
        .agg(
            F.avg((F.col("neighbour_label") == F.col(LABEL)).cast("double")).alias(
                "share"
            )
        )
        .groupBy(LABEL)
        .agg(F.count("*").alias("n_probes"), F.avg("share").alias("same_label_share"))
    )
    return (
        class_balance(points)
        .join(same_label_shares, LABEL, "left")
        .select(
            LABEL,
            F.zeroifnull("n_probes").alias("n_probes"),
            (F.col("share_percent") / 100).alias("base_rate"),
            "same_label_share",
        )
    )
