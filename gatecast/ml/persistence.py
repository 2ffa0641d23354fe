"""Save and load a model with its preprocessor, so that scoring needs only the model directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gatecast.ml.base import Model
from gatecast.ml.logistic import LogisticModel
from gatecast.ml.preparation import Preprocessor
from gatecast.ml.trees import ForestModel, SparkModel
from gatecast.sources.files import Folder

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (ForestModel, LogisticModel, SparkModel)
}


def save_model(model: Model, path: str) -> None:
    """Save the model and its preprocessor to ``path``, which must not already contain a model."""
    folder = Folder(model.preprocessor.spark, path)
    model.preprocessor.save(path)
    model.save_parameters(folder)
    folder.create_json("model.json", {"kind": type(model).__name__})


def load_model(spark: SparkSession, path: str) -> Model:
    folder = Folder(spark, path)
    model_class = _MODEL_CLASSES[folder.read_json("model.json")["kind"]]
    return model_class.load_parameters(folder, Preprocessor.load(spark, path))
