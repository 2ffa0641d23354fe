"""Training weights that offset the imbalance between punctual and delayed flights."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatecast.schemas import LABEL

BALANCED = "balanced"

# "balanced", a weight per class, or the weight of a delayed flight (on-time flights get 1).
ClassWeight = Literal["balanced"] | Mapping[int, float] | float


def class_weights(spec: ClassWeight, class_counts: Mapping[int, int]) -> list[float]:
    """Return the weights for classes 0 and 1. Balanced weights give each non-empty class the same total."""
    if spec == BALANCED:
        nonzero_counts = {
            label: count for label, count in class_counts.items() if count
        }
        spec = {
            label: sum(class_counts.values()) / (len(nonzero_counts) * count)
            for label, count in nonzero_counts.items()
        }
    elif not isinstance(spec, Mapping):
        spec = {1: spec}
    return [float(spec.get(label, 1)) for label in (0, 1)]


def row_weight(spec: ClassWeight, class_counts: Mapping[int, int]) -> Column:
    return F.lit(class_weights(spec, class_counts))[F.col(LABEL)]
