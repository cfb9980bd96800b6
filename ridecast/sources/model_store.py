"""Versions of the demand model in one folder, and which of them scores requests.

A version holds the weights, the category lists of its input vector, and the
scaling of its measures. Versions are never changed. The one in use is named by
the last row of a log, and each row is a file of its own. So a new version takes
over in a single step, readers see the old model or the new one, and a stopped
job leaves the old one in use.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import mlp
from ridecast.operators.encoding import fitted_slots
from ridecast.sources import models
from ridecast.sources.files import write_parquet

LIST_SCHEMA = "feature string, position int, value string"
SCALING_SCHEMA = "name string, shift double, scale double"
LOG_SCHEMA = "turn bigint, promoted_at bigint, version string"


@dataclass
class StoredModel:
    """A version as scoring needs it: the network, its ordered lists and the scaling of its measures.

    If the model was trained on scaled vectors or labels, the network takes raw ones and predicts trips.
    """
    version: str
    network: mlp.Network
    lists: DataFrame
    scaling: dict[str, tuple[float | None, float | None]]


def supplied_form(vocabulary: DataFrame) -> DataFrame:
    """Fitted lists ``(feature, value, idx)`` in the form of supplied ones, ``(feature, position, value)``."""
    return fitted_slots(vocabulary).select("feature", F.col("slot").alias("position"), "value")


def add_version(spark: SparkSession, store: str, name: str, weights: DataFrame, lists: DataFrame,
                scaling: dict[str, tuple[float | None, float | None]] | None = None) -> str:
    """Store a model and return its version. It isn't in use until :func:`promote` names it.

    ``scaling`` has a pair of shift and scale per measure. Two more names are undone when the model
    is loaded: ``features``, if the whole vectors were scaled for training, and ``label``.
    """
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    path = f"{store}/versions/{version}"
    models.save_weights(weights, path)
    write_parquet(lists.select("feature", "position", "value").distinct().coalesce(1), f"{path}/lists")
    write_parquet(spark.createDataFrame([(k, *pair) for k, pair in (scaling or {}).items()], SCALING_SCHEMA), f"{path}/scaling")
    return version


def _log(spark: SparkSession, store: str) -> DataFrame:
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(f"{store}/promotions")  # makes the folder
    return spark.read.schema(LOG_SCHEMA).parquet(f"{store}/promotions")


def promote(spark: SparkSession, store: str, version: str) -> None:
    """Put ``version`` into use. Of two jobs that promote at the same time, the later one wins."""
    load_version(spark, store, version)  # fails here rather than in every reader
    turn = (_log(spark, store).agg(F.max("turn")).first()[0] or 0) + 1
    spark.createDataFrame([(turn, time.time_ns(), version)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/promotions")


def load_version(spark: SparkSession, store: str, version: str) -> StoredModel:
    """Read one version."""
    path = f"{store}/versions/{version}"
    scaling = {row["name"]: (row["shift"], row["scale"]) for row in spark.read.schema(SCALING_SCHEMA).parquet(f"{path}/scaling").collect()}
    network = mlp.load_network(models.load_weights(spark, path))
    if {"features", "label"} & set(scaling):
        network = mlp.unscaled(network, scaling.get("features", (0.0, 1.0)), scaling.get("label", (0.0, 1.0)))
    return StoredModel(version, network, spark.read.schema(LIST_SCHEMA).parquet(f"{path}/lists"), scaling)


def current_model(spark: SparkSession, store: str) -> StoredModel | None:
    """The model in use, or None if none was promoted yet."""
    last = _log(spark, store).orderBy(F.desc("turn"), F.desc("promoted_at")).first()
    return load_version(spark, store, last["version"]) if last else None
