"""Validation and batch scoring of exported per-symbol price and direction networks."""

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    flatten,
    forall,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.models import lstm
from marketframe.models.base import SEQUENCE_COLUMNS, Weights, sequence_tensor
from marketframe.operators.partitioning import repartition_by_keys
from marketframe.operators.sequences import TILE_KEY, Sequences, Tiling
from marketframe.storage.scratch import checkpointed

# A task scores one tile at a time: up to TILE_SAMPLES of a symbol's samples against one block of its models.
# There is at most one block per TILE_MODELS models.
TILE_SAMPLES, TILE_MODELS = 64, 8

# A symbol's sessions are replicated for each model block. Beyond _FREE_COPIES, allow one per _WEIGHTS_PER_COPY weights.
_FREE_COPIES, _WEIGHTS_PER_COPY = 4, 1 << 18

WEIGHT_COLUMNS = (
    "input_kernel",
    "recurrent_kernel",
    "gate_bias",
    "dense_kernel",
    "dense_bias",
    "head_kernel",
    "head_bias",
)
_SCALER_COLUMNS = ("feature_mean", "feature_scale", "price_mean", "price_scale")
_SCORES_SCHEMA = "run_id bigint, symbol string, target_date date, predicted_close double, probabilities array<double>"


def validate_models(models: DataFrame, num_features: int) -> DataFrame:
    """Add a ``reason`` column with each model's validation failure, or null if the model is valid."""
    lstm_units = array_size("recurrent_kernel")
    dense_units = array_size("dense_bias")
    num_outputs = 4
    vector_sizes = {
        "feature_mean": num_features,
        "feature_scale": num_features,
        "gate_bias": 4 * lstm_units,
        "dense_bias": dense_units,
        "head_bias": num_outputs,
    }
    matrix_shapes = {
        "input_kernel": (num_features, 4 * lstm_units),
        "recurrent_kernel": (lstm_units, 4 * lstm_units),
        "dense_kernel": (lstm_units, dense_units),
        "head_kernel": (dense_units, num_outputs),
    }

    def has_shape(
        name: str, num_rows: Column | int, num_columns: Column | int
    ) -> Column:
        return (array_size(name) == num_rows) & forall(
            name, lambda row: array_size(row) == num_columns
        )

    def all_true(conditions: list[Column]) -> Column:
        return coalesce(reduce(and_, conditions), lit(False))

    shape_checks = [array_size(name) == size for name, size in vector_sizes.items()]
    shape_checks += [has_shape(name, *shape) for name, shape in matrix_shapes.items()]
    values = concat(
        array("price_mean", "price_scale"), *vector_sizes, *map(flatten, matrix_shapes)
    )
    reason = (
        when(
            ~all_true([lstm_units > 0, dense_units > 0, *shape_checks]),
            "unfitting shapes",
        )
        .when(
            exists(values, lambda value: value.isNull() | isnan(value)),
            "null or NaN number",
        )
        .when(exists("feature_scale", lambda scale: scale == 0), "zero feature scale")
    )
    return models.withColumn("reason", reason)


def _fold_scaler_into_weights(network: dict) -> Weights:
    """Fold the feature scaler into the network's weights, so all models in a tile can share one input tensor."""
    weights = {name: np.array(network[name]) for name in WEIGHT_COLUMNS}
    kernel = weights["input_kernel"] / np.array(network["feature_scale"])[:, None]
    return weights | {
        "input_kernel": kernel,
        "gate_bias": weights["gate_bias"] - network["feature_mean"] @ kernel,
    }


def score_with_models(
    sequences: Sequences,
    models: DataFrame,
    tile_samples: int = TILE_SAMPLES,
    tile_models: int = TILE_MODELS,
) -> DataFrame:
    """Compute each valid model's ``predicted_close`` and class ``probabilities`` for every sample of its symbol.

    A symbol's samples and models are split into blocks and each pair of blocks forms one group, so a symbol with a
    long history or thousands of models is distributed across the cluster. Only sessions and models are shuffled:
    sequences are assembled in the task that scores them.
    """
    num_weights = sum(
        array_size(flatten(name)) for name in WEIGHT_COLUMNS if name.endswith("kernel")
    )
    max_copies = greatest(
        lit(_FREE_COPIES), ceil(F.sum(num_weights) / _WEIGHTS_PER_COPY)
    )
    num_copies = least(ceil(count("*") / tile_models), max_copies).alias("copies")
    tiling = Tiling(
        checkpointed(models.groupBy("symbol").agg(num_copies)), tile_samples
    )

    sample_tiles = sequences.samples(tiling=tiling).select(
        *TILE_KEY, "target_date", *SEQUENCE_COLUMNS
    )
    model_tiles = (
        models.join(sequences.chunks(tiling), "symbol")
        .withColumn("copy", pmod(xxhash64("run_id"), col("copies")))
        .select(*TILE_KEY, "run_id", *_SCALER_COLUMNS, *WEIGHT_COLUMNS)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SCORES_SCHEMA))

    def score_tile(rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        if not len(rows) or not len(model_rows):
            return arrow_schema.empty_table()
        networks, results = model_rows.to_pylist(), []
        outputs = lstm.predict_per_network(
            map(_fold_scaler_into_weights, networks), sequence_tensor(rows)
        )
        for network, (scaled_price, probabilities) in zip(networks, outputs):
            close = scaled_price * network["price_scale"] + network["price_mean"]
            columns = [
                [network["run_id"]] * len(rows),
                rows["symbol"],
                rows["target_date"],
                close,
                list(probabilities),
            ]
            results.append(pa.table(columns, schema=arrow_schema))
        return pa.concat_tables(results)

    tiles = sample_tiles.groupBy(*TILE_KEY).cogroup(
        repartition_by_keys(model_tiles, *TILE_KEY).groupBy(*TILE_KEY)
    )
    return tiles.applyInArrow(score_tile, _SCORES_SCHEMA)
