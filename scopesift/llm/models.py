"""Save and load fitted classifiers so that later crawls can be scored without retraining.

Each model is serialized as a single JSON document of bounded size, and loading it never executes arbitrary code.
Saving publishes a new version of the directory, so readers never see a partially written model.
"""

import base64
from dataclasses import fields

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from scopesift.errors import InputError
from scopesift.llm.deobfuscation import Channel, Restorer
from scopesift.llm.quality_classifier import QualityModel
from scopesift.llm.quality_network import Network
from scopesift.llm.toxicity import ToxicityModel, ToxicitySettings
from scopesift.sources.outputs import VersionedOutput

Classifier = QualityModel | ToxicityModel

_SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        QualityModel,
        Network,
        ToxicityModel,
        ToxicitySettings,
        Restorer,
        Channel,
    )
}


def _to_json(value: object) -> object:
    match value:
        case int() | float():
            return value
        case tuple():
            return list(map(_to_json, value))
        case Broadcast():
            return {"broadcast": _to_json(value.value)}
        case np.ndarray():
            return {
                "dtype": value.dtype.str,
                "shape": value.shape,
                "data": base64.b64encode(value.tobytes()).decode(),
            }
    attrs = {
        field.name: _to_json(getattr(value, field.name)) for field in fields(value)
    }
    return {"kind": type(value).__name__, "fields": attrs}


def _from_json(spark: SparkSession, serialized: object) -> object:
    match serialized:
        case int() | float():
            return serialized
        case list():
            return tuple(_from_json(spark, item) for item in serialized)
        case {"broadcast": value}:
            return spark.sparkContext.broadcast(_from_json(spark, value))
        case {"dtype": dtype, "shape": shape, "data": data}:
            return np.frombuffer(base64.b64decode(data), dtype).reshape(shape)
        case {"kind": class_name, "fields": attrs} if (
            class_name in _SERIALIZABLE_CLASSES
        ):
            return _SERIALIZABLE_CLASSES[class_name](
                **{name: _from_json(spark, attr) for name, attr in attrs.items()}
            )
    raise InputError("The saved model is neither a quality nor a toxicity classifier")


def save_classifier(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save ``model`` to the directory ``path``, replacing any existing model."""
    VersionedOutput(spark, path).write_json("model", _to_json(model))


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the latest classifier saved to ``path``. It reproduces the original model's scores exactly."""
    return _from_json(spark, VersionedOutput(spark, path).read_json("model"))
