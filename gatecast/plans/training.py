"""Train, tune and evaluate delay models, and publish them with their reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.ml import tuning
from gatecast.ml.base import Classifier, Model
from gatecast.ml.explanations import compare_explanations, explain_scores
from gatecast.ml.logistic import Logistic, LogisticModel
from gatecast.ml.per_origin import fit_per_origin
from gatecast.ml.persistence import save_model
from gatecast.ml.preparation import Preprocessor, TrainingSet, class_sizes, is_complete
from gatecast.ml.trees import Forest, TreeModel
from gatecast.operators.metrics import Evaluation
from gatecast.operators.profile import class_balance
from gatecast.operators.sampling import TEST, TRAIN, VALIDATION
from gatecast.plans.preparation import PREPARED, PREPROCESSOR, SPLIT_REPORT
from gatecast.schemas import DEFAULT_SEED, ID, LABEL, MODEL_INPUTS
from gatecast.session import run_concurrently, repartition_if_small
from gatecast.sources.files import Folder
from gatecast.sources.store import Store

METRICS = "metrics"
ORIGIN_MODELS = "origin_models"
EXPLANATIONS = "explanations"
EXPLANATION_COMPARISON = "explanation_comparison"


@dataclass(frozen=True)
class Splits:
    """The training set and the validation features. The test split is deliberately excluded.

    ``fingerprint`` uniquely identifies the data, so an interrupted hyperparameter search can resume.
    """

    training: TrainingSet
    validation: DataFrame | None = None
    fingerprint: str | None = None

    @classmethod
    def load(cls, prepared_store: Store) -> Splits:
        """Load the splits and the fitted preprocessor written by the preparation job."""
        snapshot = prepared_store.snapshot()
        complete_df = snapshot.read(PREPARED).where(is_complete())
        train_df = complete_df.where(F.col("split") == TRAIN)
        validation_df = complete_df.where(F.col("split") == VALIDATION).select(
            ID, LABEL, *MODEL_INPUTS
        )
        preprocessor = Preprocessor.load(
            prepared_store.spark, snapshot.location(PREPROCESSOR)
        )
        training_set = TrainingSet.of_encoded(
            train_df, preprocessor, class_sizes(train_df)
        )
        return cls(training_set, validation_df, snapshot.fingerprint(PREPARED.name))

    def progress(self, output_store: Store, search_name: str) -> Folder | None:
        """Return the folder where a search on this data checkpoints each completed grid point's score."""
        if self.fingerprint is None:
            return None
        return Folder(
            output_store.spark,
            output_store.root / f"_searches/{search_name}-{self.fingerprint}",
        )

    def evaluate(self, models: Mapping[str, Model]) -> Evaluation:
        """Score each split with each model, and evaluate them all together."""
        encoded_df = self.training.rows.withColumn("split", F.lit(TRAIN))
        if self.validation is not None:
            validation_df = self.training.preprocessor.encode(
                repartition_if_small(self.validation.where(is_complete()))
            )
            encoded_df = encoded_df.union(
                validation_df.withColumn("split", F.lit(VALIDATION)).select(
                    encoded_df.columns
                )
            )
        scored_dfs = [
            model.score_encoded(encoded_df).withColumn("model", F.lit(name))
            for name, model in models.items()
        ]
        return Evaluation.of(
            reduce(DataFrame.unionByName, scored_dfs), ["model", "split"]
        )


def train_and_evaluate(
    prepared_store: Store,
    output_store: Store,
    seed: int = DEFAULT_SEED,
    forest: Forest = Forest(),
) -> DataFrame:
    """Fit logistic regression and random forest models on the prepared splits and return their metrics."""
    splits = Splits.load(prepared_store)
    classifiers = {"logistic": Logistic(), "forest": replace(forest, seed=seed)}
    fit_tasks = [
        partial(classifier.fit, splits.training) for classifier in classifiers.values()
    ]
    models = dict(zip(classifiers, run_concurrently(output_store.spark, fit_tasks)))
    is_not_test = F.col("split") != TEST
    reports = {
        **splits.evaluate(models).reports(),
        "class_balance": class_balance(
            prepared_store.read(PREPARED).where(is_not_test & is_complete()), ["split"]
        ),
        "rows_left_out": prepared_store.read(SPLIT_REPORT)
        .where(is_not_test)
        .select("split", "incomplete_rows"),
    }
    publish_models(output_store, models, reports)
    return output_store.read(METRICS)


def tune_on_holdout(
    name: str,
    classifier: Classifier,
    grid: tuning.Grid,
    splits: Splits,
    output_store: Store,
) -> tuning.Search:
    """Grid search by validation AUC and publish the best model as ``name`` with reports ``<name>_...``."""
    checkpoint_dir = splits.progress(output_store, f"{name}-holdout")
    search = tuning.holdout_search(
        classifier, grid, splits.training, splits.validation, checkpoint_dir
    )
    _publish_search(name, search, "val_auc", splits, output_store)
    return search


def tune_by_cross_validation(
    name: str,
    classifier: Classifier,
    grid: tuning.Grid,
    splits: Splits,
    output_store: Store,
    seed: int = DEFAULT_SEED,
) -> tuning.Search:
    """Grid search by mean AUC over five folds and publish the refitted best model with its reports."""
    checkpoint_dir = splits.progress(output_store, f"{name}-folds{seed}")
    search = tuning.cross_validated_search(
        classifier, grid, splits.training, seed=seed, progress=checkpoint_dir
    )
    _publish_search(name, search, "mean_auc", splits, output_store)
    return search


def _publish_search(
    name: str,
    search: tuning.Search,
    metric_name: str,
    splits: Splits,
    output_store: Store,
) -> None:
    models = {name: search.model}
    reports = splits.evaluate(models).reports(f"{name}_")
    reports[f"{name}_results"] = search.results(metric_name)
    if isinstance(search.model, LogisticModel):
        reports[f"{name}_coefficients"] = search.model.ranked_coefficients()
    publish_models(output_store, models, reports)


def publish_models(
    output_store: Store,
    models: Mapping[str, Model],
    reports: Mapping[str, DataFrame] | None = None,
) -> None:
    """Save the named models and their reports in a single transaction."""
    with output_store.transaction() as txn:
        save_tasks = [
            partial(save_model, model, txn.new_location(name))
            for name, model in models.items()
        ]
        run_concurrently(
            output_store.spark,
            [*save_tasks, lambda: txn.replace_reports(reports or {})],
        )


def train_per_origin(features_df: DataFrame, output_store: Store) -> DataFrame:
    """Fit a logistic regression per origin airport, publish the coefficients, and return a summary."""
    models = fit_per_origin(features_df)
    output_store.publish(
        {ORIGIN_MODELS: models.summary(), "origin_coefficients": models.coefficients()}
    )
    return output_store.read(ORIGIN_MODELS)


def explain_forest(
    forest: TreeModel, features_df: DataFrame, output_store: Store
) -> DataFrame:
    """Publish per-flight score explanations and return a comparison of the three explanation methods."""
    with output_store.transaction() as txn:
        txn.replace_reports({EXPLANATIONS: explain_scores(forest, features_df)})
        comparison_df = compare_explanations(txn.read(EXPLANATIONS), forest)
        txn.replace_reports({EXPLANATION_COMPARISON: comparison_df})
    return output_store.read(EXPLANATION_COMPARISON)
