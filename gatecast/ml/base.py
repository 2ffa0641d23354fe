"""Base classes and shared helpers for classifiers and fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.ml.preparation import (
    ENCODED_COLUMNS,
    Preprocessor,
    TrainingSet,
    drop_incomplete_rows,
)
from gatecast.schemas import LABEL
from gatecast.session import run_concurrently
from gatecast.sources.files import Folder

DECISION_THRESHOLD = 0.5
CANDIDATE_SCORE_COLUMNS = ("candidate", "fold", LABEL, "prediction")


def predicted_label(probability: Column) -> Column:
    return (probability > DECISION_THRESHOLD).cast("int")


def require_both_classes(class_sizes: dict[int, int]) -> None:
    if not (class_sizes.get(0) and class_sizes.get(1)):
        raise ValueError(
            f"Training needs punctual and delayed flights, but has {class_sizes}"
        )


class Model(ABC):
    """A fitted delay model and the preprocessor it was trained with."""

    preprocessor: Preprocessor

    @abstractmethod
    def with_probability(self, encoded: DataFrame) -> DataFrame:
        """Add ``prediction``, the probability of delay, to encoded rows."""

    @abstractmethod
    def save_parameters(self, folder: Folder) -> None: ...

    @classmethod
    @abstractmethod
    def load_parameters(cls, folder: Folder, preprocessor: Preprocessor) -> Model: ...

    def score(self, features: DataFrame) -> DataFrame:
        """Drop incomplete feature rows and add ``prediction`` and ``predicted_label``."""
        return self.score_encoded(
            self.preprocessor.encode(drop_incomplete_rows(features))
        )

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        scored = self.with_probability(encoded).drop(*ENCODED_COLUMNS)
        return scored.withColumn(
            "predicted_label", predicted_label(F.col("prediction"))
        )


class Classifier(ABC):
    """An unfitted estimator. Subclasses are dataclasses whose fields are tunable hyperparameters.

    A hyperparameter search submits candidates in batches of ``candidates_at_once``. Model types that
    can share passes over the data between candidates override the class methods.
    """

    candidates_at_once: ClassVar[int] = 4

    @abstractmethod
    def fit(self, training: TrainingSet) -> Model: ...

    @classmethod
    def shared_input(cls, training: TrainingSet) -> DataFrame:
        """Return the input shared by all fits on ``training``. It is built once, before concurrent fits start."""
        return training.rows

    @classmethod
    def fit_each(
        cls, candidates: Sequence[Classifier], training: TrainingSet, folds: int = 0
    ) -> list[list[Model]]:
        """Fit one model per candidate, or one per candidate and held-out ``fold`` if ``folds`` is set."""
        training_sets = [
            training.where(F.col("fold") != fold) for fold in range(folds)
        ] or [training]
        for training_set in training_sets:
            cls.shared_input(training_set)

        def fit_candidate(candidate: Classifier) -> list[Model]:
            return [candidate.fit(training_set) for training_set in training_sets]

        tasks = [partial(fit_candidate, candidate) for candidate in candidates]
        return run_concurrently(training.rows.sparkSession, tasks)

    @classmethod
    def score_each(
        cls, models: Sequence[Sequence[Model]], encoded: DataFrame
    ) -> DataFrame:
        """Score rows with the models from :meth:`fit_each`, returning ``CANDIDATE_SCORE_COLUMNS``.

        With cross-validation, predictions are out-of-fold: each row is scored by the model that held it out.
        """
        df = with_fold(encoded, len(models[0]))
        score_dfs = [
            model.with_probability(df.where(F.col("fold") == fold))
            .withColumn("candidate", F.lit(candidate))
            .select(*CANDIDATE_SCORE_COLUMNS)
            for candidate, fold_models in enumerate(models)
            for fold, model in enumerate(fold_models)
        ]
        return reduce(DataFrame.union, score_dfs)


def with_fold(encoded: DataFrame, models_per_candidate: int) -> DataFrame:
    """Assign all rows to fold 0 when there is only one model per candidate (no cross-validation)."""
    return encoded if models_per_candidate > 1 else encoded.withColumn("fold", F.lit(0))
