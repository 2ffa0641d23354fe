"""Cap and standardise numeric features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.general import clip_upper

# In the stored units; higher readings are outliers or "not measured" sentinel values.
WIND_CAP = 350.0


def cap_wind(df: DataFrame, is_training: Column | None = None) -> DataFrame:
    """Cap wind speed in training rows (all rows by default). Others keep their outliers, as at inference time."""
    wind = F.col("wind_speed_kph")
    capped_wind = clip_upper(wind, WIND_CAP)
    if is_training is not None:
        capped_wind = F.when(is_training, capped_wind).otherwise(wind)
    return df.withColumn("wind_speed_kph", capped_wind)


@dataclass(frozen=True)
class Scale:
    """A feature's training mean (``None`` if it has no values) and population standard deviation."""

    mean: float | None
    deviation: float

    @classmethod
    def of_indicator(cls, frequency: float) -> Scale:
        """Return the scale of a 0/1 feature, given the fraction of rows in which it is 1."""
        return cls(frequency, math.sqrt(frequency * (1 - frequency)) or 1.0)

    def apply(self, value: Column | float) -> Column | float:
        return (value - self.mean) / self.deviation


def scale_figures(name: str) -> Column:
    """Aggregate a column into a struct of :class:`Scale` fields. A constant column gets a deviation of 1."""
    has_variance = F.min(name) < F.max(name)
    return F.struct(
        F.when(has_variance, F.avg(name)).otherwise(F.min(name)).alias("mean"),
        F.when(has_variance, F.stddev_pop(name)).otherwise(1.0).alias("deviation"),
    )


def fit_scales(training_df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute the :class:`Scale` of each column, ignoring nulls."""
    stats_row = training_df.agg(*map(scale_figures, columns)).first()
    return {name: Scale(*stats) for name, stats in zip(columns, stats_row)}
