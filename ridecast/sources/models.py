"""Storage of model weights and category lists as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators.mlp import WEIGHT_SCHEMA
from ridecast.sources.files import write_parquet


def save_weights(weights: DataFrame, path: str) -> int:
    """Write a weight table ``(layer, out_unit, in_unit, weight)``; float bits are kept exactly."""
    return write_parquet(weights.select("layer", "out_unit", "in_unit", "weight"), f"{path}/weights")


def load_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read a weight table written by :func:`save_weights`, with the stored schema."""
    return spark.read.schema(WEIGHT_SCHEMA).parquet(f"{path}/weights")


def save_vocabulary(vocab: DataFrame, path: str) -> int:
    """Write ordered category lists ``(feature, value, idx)`` next to a model."""
    return write_parquet(vocab.select("feature", "value", "idx"), f"{path}/vocabulary")


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read category lists written by :func:`save_vocabulary`."""
    return spark.read.schema("feature string, value string, idx int").parquet(f"{path}/vocabulary")


def save_table(df: DataFrame, path: str, name: str) -> int:
    """Write a small side table (statistics, logs) next to a model."""
    return write_parquet(df, f"{path}/{name}")
