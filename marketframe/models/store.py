"""Persist a fitted model as a Parquet table with one row per weight array."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marketframe.market import DIRECTIONS
from marketframe.models.base import Model, Untrained, small_table
from marketframe.models.linear import DirectionModel, LinearModel

WEIGHTS_SCHEMA = "kind string, classes array<string>, name string, shape array<int>, values array<double>"

_MODEL_CLASSES_BY_KIND = {
    model_class.kind: model_class for model_class in (LinearModel, DirectionModel)
}


def build_weights_table(spark: SparkSession, model: Model) -> DataFrame:
    """Serialize a model's weight arrays in row-major order, with the class labels for any predicted probabilities."""
    rows = [
        {
            "kind": model.kind,
            "classes": DIRECTIONS,
            "name": name,
            "shape": array.shape,
            "values": array.astype(float).ravel(),
        }
        for name, array in model.weights.items()
    ]
    return small_table(spark, rows, WEIGHTS_SCHEMA)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model from the :func:`build_weights_table` output at ``path``.

    The table is safe to collect because its size is bounded by the number of model inputs.
    """
    rows = spark.read.schema(WEIGHTS_SCHEMA).parquet(path).collect()
    weights = {row["name"]: np.reshape(row["values"], row["shape"]) for row in rows}
    return _MODEL_CLASSES_BY_KIND[rows[0]["kind"]](weights) if rows else Untrained()
