"""Train and score one model per symbol in parallel, using a caller-supplied trainer.

A task holds one symbol's daily windows in memory. The date range bounds their count, at 252 for the standard range.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from marketframe.models.base import Weights, sequence_tensor
from marketframe.operators.splits import TRAIN, VALIDATION, in_split

SYMBOL_MODELS_SCHEMA = """symbol string, train_samples bigint, validation_samples bigint,
    epochs array<struct<epoch: int, loss: double, val_loss: double>>, model binary"""


class Trainer(Protocol):
    """Training and inference interface. ``x`` has shape (sample, step, feature) and ``y`` has one value per sample."""

    def train(self, x: np.ndarray, y: np.ndarray, batch_size: int) -> Iterator[Weights]:
        """Yield the weights after each epoch until the caller stops iterating."""

    def predict(self, weights: Weights, x: np.ndarray) -> np.ndarray:
        """Return one prediction per sample."""


def _shuffled_batches(
    rng: np.random.Generator, num_samples: int, batch_size: int
) -> list[np.ndarray]:
    return np.split(
        rng.permutation(num_samples), range(batch_size, num_samples, batch_size)
    )


@dataclass(frozen=True)
class LinearTrainer:
    """Mini-batch gradient descent for a linear model of the whole window, with a learning rate too low to diverge."""

    seed: int = 0

    def train(self, x: np.ndarray, y: np.ndarray, batch_size: int) -> Iterator[Weights]:
        rng = np.random.default_rng(self.seed)
        x_mean = x.mean(axis=0).ravel()
        y_mean = y.mean()
        inputs = x.reshape(len(x), -1) - x_mean
        kernel = np.zeros(len(x_mean))
        max_batch_sq_norm = np.sort((inputs**2).sum(axis=1))[-batch_size:].sum()
        learning_rate = 1 / max_batch_sq_norm if max_batch_sq_norm > 1e-12 else 0.0
        while True:
            for batch in _shuffled_batches(rng, len(x), batch_size):
                kernel = (
                    kernel
                    - learning_rate
                    * (inputs[batch] @ kernel + y_mean - y[batch])
                    @ inputs[batch]
                )
            yield {"kernel": kernel, "bias": np.array(y_mean - x_mean @ kernel)}

    def predict(self, weights: Weights, x: np.ndarray) -> np.ndarray:
        return (
            x.reshape(-1, math.prod(x.shape[1:])) @ weights["kernel"] + weights["bias"]
        )


def fit_per_symbol(
    samples: DataFrame, trainer: Trainer, epochs: int = 20, batch_size: int = 32
) -> DataFrame:
    """Fit each symbol that has training samples, returning one row with its loss history and ``.npz`` model bytes."""
    if epochs < 1:
        raise ValueError("training needs at least one epoch")
    arrow_schema = to_arrow_schema(StructType.fromDDL(SYMBOL_MODELS_SCHEMA))

    def fit_symbol(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("target_ts")
        x = sequence_tensor(rows)
        y = rows["y_scaled"].to_numpy()
        is_train = rows["trains"].to_numpy()
        if not is_train.any():
            return arrow_schema.empty_table()

        def compute_mse(weights: Weights, mask: np.ndarray) -> float | None:
            return (
                float(np.mean((trainer.predict(weights, x[mask]) - y[mask]) ** 2))
                if mask.any()
                else None
            )

        history, buffer = [], io.BytesIO()
        for epoch, weights in enumerate(
            islice(trainer.train(x[is_train], y[is_train], batch_size), epochs), start=1
        ):
            history.append(
                (epoch, compute_mse(weights, is_train), compute_mse(weights, ~is_train))
            )
        np.savez(buffer, **weights)
        model_row = (
            rows["symbol"][0].as_py(),
            is_train.sum(),
            (~is_train).sum(),
            history,
            buffer.getvalue(),
        )
        return pa.table([[value] for value in model_row], schema=arrow_schema)

    train_val_samples = samples.filter(in_split(TRAIN, VALIDATION))
    columns = (
        "symbol",
        "target_ts",
        "steps",
        "y_scaled",
        in_split(TRAIN).alias("trains"),
    )
    return (
        train_val_samples.select(*columns)
        .groupBy("symbol")
        .applyInArrow(fit_symbol, SYMBOL_MODELS_SCHEMA)
    )


def explode_loss_history(models: DataFrame) -> DataFrame:
    """Explode the loss history into one row per symbol and epoch."""
    history = models.select("*", inline("epochs"))
    return history.select(
        "symbol", "epoch", "train_samples", "validation_samples", "loss", "val_loss"
    )


def score_per_symbol(
    samples: DataFrame, models: DataFrame, trainer: Trainer
) -> DataFrame:
    """Score each sample, replacing ``steps`` with a scaled ``prediction``. Symbols without a model are dropped."""
    output_schema = StructType(
        [field for field in samples.schema if field.name != "steps"]
    ).add("prediction", DoubleType())
    arrow_schema = to_arrow_schema(output_schema)

    def score_symbol(rows: pa.Table, model: pa.Table) -> pa.Table:
        if not len(rows) or not len(model):
            return arrow_schema.empty_table()
        weights = dict(np.load(io.BytesIO(model["model"][0].as_py())))
        prediction = np.asarray(
            trainer.predict(weights, sequence_tensor(rows)), np.float64
        )
        return (
            rows.drop_columns("steps")
            .append_column("prediction", pa.array(prediction))
            .cast(arrow_schema)
        )

    cogrouped = samples.groupBy("symbol").cogroup(
        models.select("symbol", "model").groupBy("symbol")
    )
    return cogrouped.applyInArrow(score_symbol, output_schema)
