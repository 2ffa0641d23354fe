"""L2-penalised logistic regression that fits a whole hyperparameter grid in shared passes over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.ml import newton, passes
from gatecast.ml.base import (
    CANDIDATE_SCORE_COLUMNS,
    Classifier,
    Model,
    require_both_classes,
    with_fold,
)
from gatecast.ml.preparation import Preprocessor, TrainingSet
from gatecast.ml.weights import BALANCED, ClassWeight, class_weights
from gatecast.schemas import LABEL
from gatecast.session import create_small_df
from gatecast.sources.files import Folder

INTERCEPT = "(intercept)"


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class LogisticModel(Model):
    """A fitted logistic regression. Coefficients are on the standardised scale, in ``feature_names`` order."""

    preprocessor: Preprocessor
    coefficients: np.ndarray
    intercept: float

    def with_probability(self, encoded: DataFrame) -> DataFrame:
        return _with_probability(encoded, [self], 0)

    def save_parameters(self, folder: Folder) -> None:
        parameters = {
            "coefficients": self.coefficients.tolist(),
            "intercept": self.intercept,
        }
        folder.create_json("logistic.json", parameters)

    @classmethod
    def load_parameters(
        cls, folder: Folder, preprocessor: Preprocessor
    ) -> LogisticModel:
        parameters = folder.read_json("logistic.json")
        return cls(
            preprocessor, np.array(parameters["coefficients"]), parameters["intercept"]
        )

    def named_coefficients(self) -> DataFrame:
        rows = [(INTERCEPT, self.intercept), *self._named()]
        return create_small_df(
            self.preprocessor.spark, rows, "feature string, coefficient double"
        )

    def ranked_coefficients(self, top_n: int | None = None) -> DataFrame:
        """Rank features by descending absolute coefficient, breaking ties by name."""
        ranked = sorted(self._named(), key=lambda pair: (-abs(pair[1]), pair[0]))[
            :top_n
        ]
        return create_small_df(
            self.preprocessor.spark,
            [
                (rank, name, value, abs(value))
                for rank, (name, value) in enumerate(ranked, start=1)
            ],
            "importance_rank int, feature string, coefficient double, abs_importance double",
        )

    def _named(self) -> list[tuple[str, float]]:
        return list(zip(self.preprocessor.feature_names, self.coefficients.tolist()))


def _with_probability(
    encoded: DataFrame, models: Sequence[LogisticModel], model_index: Column | int
) -> DataFrame:
    coefficients = np.array([model.coefficients for model in models])
    intercepts = np.array([model.intercept for model in models])
    margins = models[0].preprocessor.with_linear_scores(
        encoded, coefficients, intercepts, {"prediction": model_index}
    )
    return margins.withColumn("prediction", sigmoid(F.col("prediction")))


@dataclass(frozen=True)
class Logistic(Classifier):
    """Minimises half the squared coefficient norm plus ``c`` times the weighted log loss.

    The intercept is not penalised.
    """

    c: float = 1.0
    class_weight: ClassWeight = BALANCED

    candidates_at_once: ClassVar[int] = 32

    def fit(self, training: TrainingSet) -> LogisticModel:
        return self.fit_each([self], training)[0][0]

    @classmethod
    def fit_each(
        cls, candidates: Sequence[Logistic], training: TrainingSet, folds: int = 0
    ) -> list[list[LogisticModel]]:
        preprocessor = training.preprocessor
        class_sizes_by_fold = _class_sizes_without_fold(training, folds)
        initial_states = [
            newton.FitState.start(
                preprocessor.levels,
                *preprocessor.encoded_scales,
                costs=candidate.c
                * np.array(class_weights(candidate.class_weight, class_sizes)),
            )
            for candidate in candidates
            for class_sizes in class_sizes_by_fold
        ]
        models = [
            LogisticModel(preprocessor, state.coefficients, state.intercept)
            for state in passes.fit_until_converged(
                initial_states, training.rows, folds
            )
        ]
        models_per_candidate = len(class_sizes_by_fold)
        return [
            models[start : start + models_per_candidate]
            for start in range(0, len(models), models_per_candidate)
        ]

    @classmethod
    def score_each(
        cls, models: Sequence[Sequence[LogisticModel]], encoded: DataFrame
    ) -> DataFrame:
        models_per_candidate = len(models[0])
        candidate_index = F.explode(F.sequence(F.lit(0), F.lit(len(models) - 1)))
        model_index = F.col("candidate") * models_per_candidate + F.col("fold")
        exploded_df = with_fold(encoded, models_per_candidate).withColumn(
            "candidate", candidate_index
        )
        all_models = [model for fold_models in models for model in fold_models]
        return _with_probability(exploded_df, all_models, model_index).select(
            *CANDIDATE_SCORE_COLUMNS
        )


def _class_sizes_without_fold(
    training: TrainingSet, folds: int
) -> list[dict[int, int]]:
    held_out_counts = (
        training.rows.groupBy("fold", LABEL).count().collect() if folds else []
    )
    class_sizes_by_fold = [dict(training.class_sizes) for _ in range(max(folds, 1))]
    for fold, label, count in held_out_counts:
        class_sizes_by_fold[fold][label] -= count
    for class_sizes in class_sizes_by_fold:
        require_both_classes(class_sizes)
    return class_sizes_by_fold
