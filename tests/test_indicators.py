"""Test series operators and indicators against pandas and loop-based reference implementations."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sha1, when

from marketframe.operators import partitioning
from marketframe.operators.series import (
    ExponentialAverage,
    build_unchunked_series,
    split_into_chunks,
    number_rows,
    span_to_alpha,
)
from marketframe.schemas import TRADES
from tests.building import closes, table
from tests.comparing import values


def random_walk(count: int) -> np.ndarray:
    return np.round(
        100 * np.exp(np.cumsum(np.random.default_rng(count).normal(0, 0.02, count))), 2
    )


def column(df, name: str, by: str = "bar_ts") -> np.ndarray:
    return np.array(values(df, name, by=by), float)


def reference_smoothing(inputs: pd.Series, period: int, alpha: float) -> pd.Series:
    non_null = inputs.dropna()
    result = [non_null.iloc[:period].mean()]
    for value in non_null.iloc[period:]:
        result.append((1 - alpha) * result[-1] + alpha * value)
    return pd.Series(result, non_null.index[period - 1 :]).reindex(inputs.index)


def compute_spark_ema(spark, prices, span: int) -> np.ndarray:
    df = table(
        spark,
        "symbol string, n int, price double",
        [("AAA", n, price) for n, price in enumerate(prices)],
    )
    series = build_unchunked_series(df, "n").with_averages(
        ema=ExponentialAverage(col("price"), span_to_alpha(span))
    )
    return column(series.result(), "ema", by="n")


def test_ema_is_seeded_with_first_value(spark):
    assert compute_spark_ema(spark, [3.0, 5.0, 4.0, 8.0, 7.0], 12)[
        [0, -1]
    ] == pytest.approx([3, 4.562830])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(0, 1e12), min_size=1, max_size=6), st.integers(2, 400))
def test_ema_matches_pandas_across_blocks_for_any_span(spark, levels, span):
    prices = np.repeat(levels, 1500)
    expected = pd.Series(prices).ewm(span=span, adjust=False).mean()
    np.testing.assert_allclose(
        compute_spark_ema(spark, prices, span), expected, rtol=1e-10, atol=1e-15
    )


def test_only_hot_keys_are_routed_to_skew_handling(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", 2)
    keys_df = table(spark, "key string", zip(["small"] * 2 + ["hot", None] * 3))
    transforms = [
        lambda df, name=name: df.withColumn("route", lit(name))
        for name in ("small", "hot")
    ]
    actual = values(
        partitioning.route_hot_keys(keys_df, ["key"], *transforms), "key", "route"
    )
    assert (
        actual == [(None, "hot")] * 3 + [("hot", "hot")] * 3 + [("small", "small")] * 2
    )


def test_hot_key_rows_are_numbered_across_partitions_and_chunked(spark):
    df = spark.range(200_000).select(
        when(col("id") % 10 > 0, "hot").otherwise("cold").alias("key"), "id"
    )
    numbered_df = number_rows(
        df.withColumn("filler", sha1(col("id").cast("string"))), ["key"], ["id"], "step"
    )
    expected = when(col("key") == "hot", col("id") - floor(col("id") / 10)).otherwise(
        col("id") / 10 + 1
    )
    assert numbered_df.filter(col("step") == expected).count() == 200_000
    chunks = split_into_chunks(numbered_df, ["key"], chunk_rows=5000, history=10)
    assert (
        chunks.rows.groupBy(chunks.partition).count().agg(F.max("count")).first()[0]
        == 5010
    )
