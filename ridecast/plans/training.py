"""Training jobs: the demand regressor, its validation curve, its loss curve and the count classifier."""

from __future__ import annotations

import dataclasses
import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import demand as D
from ridecast.operators import encoding as E
from ridecast.operators import mlp
from ridecast.operators import training as TR
from ridecast.operators.profile import regression_metrics
from ridecast.operators.scaling import standardize
from ridecast.operators.windows import moving_average
from ridecast.plans.examples import encode_with_vocabulary
from ridecast.plans.features import MEASURES, load_inputs, staged_feature_table, staged_splits
from ridecast.session import new_work_dir
from ridecast.sources import model_store, models
from ridecast.sources.files import write_parquet

log = logging.getLogger("ridecast")

LOSS_WINDOW = 100

# Training rows of the classifier in one file; scoring them takes a task about a second.
ROWS_PER_FILE = 100_000


def compact_rows(vectors: DataFrame) -> DataFrame:
    """Slots, measures, target and a stable key of encoded feature rows with no null measure."""
    key = F.xxhash64("period", "weekday", "station_id", "n_temp", "n_humidity", "n_wind", "demand")
    return (vectors.where(F.col("n_temp").isNotNull() & F.col("n_humidity").isNotNull()
                          & F.col("n_wind").isNotNull() & F.col("demand").isNotNull())
            .select(key.alias("row_key"), "p_slot", "d_slot", "s_slot", F.col("n_temp").alias("t"),
                    F.col("n_humidity").alias("h"), F.col("n_wind").alias("w"),
                    F.col("demand").cast("double").alias("y")))


def _offsets(layout: E.Layout) -> TR.Offsets:
    return TR.Offsets(layout.day_offset, layout.weather_offset, layout.station_offset, layout.width)


def _stage_compact(spark: SparkSession, enc: DataFrame, root: str, name: str) -> tuple[DataFrame, int]:
    """Write compact rows once (cutting lineage) and read them back with their count."""
    n = write_parquet(compact_rows(enc), f"{root}/{name}")
    return spark.read.parquet(f"{root}/{name}"), n


def prepare_training(spark: SparkSession, train_features: DataFrame, root: str, s: TR.SgdSettings):
    """Fit and store the lists, plan the minibatches below ``root``; returns rows, lists, layout and the first network."""
    models.save_vocabulary(E.fit_vocabulary(train_features), root)
    vocab = models.load_vocabulary(spark, root)
    enc, layout = encode_with_vocabulary(train_features, vocab)
    compact, n = _stage_compact(spark, enc, root, "train_rows")
    if n:
        TR.plan_minibatches(compact, n, s, f"{root}/minibatches")
    return n, vocab, layout, mlp.glorot_network([layout.width, *s.hidden, 1], s.seed, "relu")


def store_model(spark: SparkSession, net: mlp.Network, history: list[dict], root: str) -> None:
    """Write the weights and the loss of every step below ``root``."""
    models.save_weights(mlp.network_frame(spark, net), root)
    models.save_table(spark.createDataFrame([(h["step"], h["epoch"], h["rows"], h["loss"]) for h in history],
                                            "step bigint, epoch int, rows bigint, loss double"), root, "loss_log")


def train_regressor(spark: SparkSession, train_features: DataFrame, root: str,
                    settings: TR.SgdSettings | None = None):
    """Fit lists on the training rows, plan minibatches and run SGD; stores model, lists and loss log."""
    s = settings or TR.SgdSettings()
    n, vocab, layout, net = prepare_training(spark, train_features, root, s)
    if n == 0:
        raise ValueError("no training rows: every feature row has a null measure or the table is empty")
    net, history = TR.train_sgd(spark, f"{root}/minibatches", net, _offsets(layout), s)
    store_model(spark, net, history, root)
    return net, history, vocab, layout


def fit_demand_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the feed-forward regressor on the labelled feature vectors; returns its weights."""
    root = new_work_dir(spark, "demand_regressor")
    train_regressor(spark, staged_feature_table(spark, data_dir, root), root)
    log.info("regressor stored in %s", root)
    return models.load_weights(spark, root)


# A long training run: 100 epochs of 50,000 samples, 500 steps.
LONG_RUN = TR.SgdSettings(epochs=100)


def training_loss_moving_average(spark: SparkSession, data_dir: str, settings: TR.SgdSettings = LONG_RUN,
                                 window: int = LOSS_WINDOW) -> DataFrame:
    """Trailing mean of the per-minibatch loss over 100 steps of a long training run (full windows only)."""
    root = new_work_dir(spark, "demand_regressor")
    n, _, layout, net = prepare_training(spark, staged_feature_table(spark, data_dir, root), root, settings)
    if n == 0:
        return spark.createDataFrame([], "step bigint, moving_loss double")
    store_model(spark, *TR.train_sgd(spark, f"{root}/minibatches", net, _offsets(layout), settings), root)
    loss_log = spark.read.parquet(f"{root}/loss_log").withColumn("run", F.lit(root))
    return moving_average(loss_log, "loss", ["step"], ["run"], window, "moving_loss").select("step", "moving_loss")


def resume_regressor_training(spark: SparkSession, data_dir: str, settings: TR.SgdSettings = LONG_RUN,
                              samples: int = 500_000, stop_epoch: int = 56) -> DataFrame:
    """Stop a long training run during ``stop_epoch`` and finish it from its last checkpoint.

    Returns the loss of every epoch and the run, 1 or 2, that it comes from.
    Both runs use the minibatches that were planned and written once.
    """
    root = new_work_dir(spark, "resumed_regressor")
    schema = "epoch int, samples_seen bigint, run int, train_loss double"
    n, _, layout, net = prepare_training(spark, staged_feature_table(spark, data_dir, root), root, settings)
    if n == 0:
        return spark.createDataFrame([], schema)
    job = (spark, f"{root}/minibatches", net, _offsets(layout), settings, f"{root}/checkpoints", samples)
    TR.resume_sgd(*job, last_step=(stop_epoch - 1) * settings.steps_per_epoch + 1)
    net, history, start = TR.resume_sgd(*job)
    store_model(spark, net, history, root)
    return (spark.read.parquet(f"{root}/loss_log").groupBy("epoch")
            .agg(F.avg("loss").alias("train_loss"), F.max(F.when(F.col("step") > start, 2).otherwise(1)).alias("run"))
            .select("epoch", (F.col("epoch").cast("bigint") * settings.epoch_size).alias("samples_seen"), "run", "train_loss"))


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss and held-out error of the regressor after every epoch.

    Validation rows are scored where they live, by the broadcast model in a
    pandas UDF, and reduced with Spark aggregates.
    """
    root = new_work_dir(spark, "validation_history")
    train, test, _ = staged_splits(spark, data_dir, root)
    s = TR.SgdSettings()
    rows = []
    schema = "epoch int, samples_seen bigint, train_loss double, val_mse double, val_mae double, val_rmse double"
    state = {}

    def on_epoch(epoch, net, history, _state):
        enc, layout = state["val"]
        predict = mlp.slot_predictor(spark, net.astype("float32"), layout.weather_offset, layout.day_offset,
                                     layout.station_offset)
        scored = enc.withColumn("raw_prediction",
                                predict("p_slot", "d_slot", "s_slot", "n_temp", "n_humidity", "n_wind"))
        m = regression_metrics(scored, "demand", "raw_prediction").first()
        losses = [h["loss"] for h in history if h["epoch"] == epoch]
        rows.append((epoch, s.epoch_size * epoch, float(sum(losses) / max(1, len(losses))),
                     m["mse"], m["mae"], m["rmse"]))

    n, vocab, layout, net = prepare_training(spark, train, root, s)
    if n == 0:
        log.warning("no training rows before the test month; no epoch was trained")
        return spark.createDataFrame([], schema)
    val_enc, _ = encode_with_vocabulary(test.dropna(subset=["n_temp", "n_humidity", "n_wind"]), vocab)
    write_parquet(val_enc, f"{root}/validation_rows")
    state["val"] = (spark.read.parquet(f"{root}/validation_rows"), layout)
    TR.train_sgd(spark, f"{root}/minibatches", net, _offsets(layout), s, on_epoch=on_epoch)
    return spark.createDataFrame(rows, schema)


@dataclass
class CountClassifier:
    """A softmax network with its category lists and its classes ``(demand, class_idx)``."""
    network: mlp.Network
    vocabulary: DataFrame
    classes: DataFrame

    def errors(self, rows: DataFrame, layout: E.Layout) -> tuple[float, float]:
        """Mean cross-entropy and share of wrong rows over compact rows whose target ``y`` is the class."""
        predict = mlp.class_predictor(rows.sparkSession, self.network, layout.weather_offset, layout.day_offset, layout.station_offset)
        wanted = F.col("y").cast("int")
        found = rows.select(wanted.alias("wanted"), predict("p_slot", "d_slot", "s_slot", "t", "h", "w", wanted).alias("found"))
        return tuple(found.agg(F.avg("found.cross_entropy"), F.avg((F.col("found.predicted") != F.col("wanted")).cast("double"))).first())

    def classify(self, features: DataFrame) -> DataFrame:
        """Feature rows with ``class_idx`` (null if the demand is no class), ``predicted`` and ``cross_entropy``."""
        encoded, layout = encode_with_vocabulary(features, self.vocabulary)
        predict = mlp.class_predictor(features.sparkSession, self.network, layout.weather_offset, layout.day_offset, layout.station_offset)
        found = encoded.join(self.classes, "demand", "left").withColumn("found", predict("p_slot", "d_slot", "s_slot", *MEASURES, "class_idx"))
        return found.select(*features.columns, "class_idx", "found.*")


# Few steps are taken, and most classes are rare, so each weight gets a step size of its own.
CLASSIFIER = TR.SgdSettings(learner="adagrad")


def train_classifier(spark: SparkSession, features: DataFrame, root: str, settings: TR.SgdSettings = CLASSIFIER) -> CountClassifier | None:
    """Train the softmax classifier on feature rows and store it below ``root`` with its lists, classes and losses.

    The network starts with the share of each class as its answer to everything. After every
    epoch its cross-entropy and its share of wrong rows are taken over all training rows, and the
    state with the fewest wrong ones is kept. So it is never worse than always giving the most
    common class. Returns None without a row that has all measures.
    """
    known = features.dropna(subset=[*MEASURES, "demand"])
    models.save_vocabulary(E.fit_vocabulary(features), root)
    vocabulary = models.load_vocabulary(spark, root)
    classes, n_classes = E.one_hot_classes(features, "demand")
    models.save_table(classes, root, "classes")
    classes = spark.read.schema(classes.schema).parquet(f"{root}/classes")
    encoded, layout = encode_with_vocabulary(known, vocabulary)
    rows = compact_rows(encoded.join(classes, "demand").withColumn("demand", F.col("class_idx")))
    # The rows are few bytes but much work, so they are dealt to many files, which many tasks can read.
    n = write_parquet(rows.repartition(math.ceil((features.count() + 1) / ROWS_PER_FILE)), f"{root}/train_rows")
    if n == 0:
        return None
    rows = spark.read.parquet(f"{root}/train_rows")
    TR.plan_minibatches(rows, n, settings, f"{root}/minibatches")

    net = mlp.glorot_network([layout.width, *settings.hidden, n_classes], settings.seed)
    counts = np.ones(n_classes)
    for row in rows.groupBy("y").count().collect():
        counts[int(row["y"])] += row["count"]
    net.A[-1][:], net.b[-1][:] = 0.0, np.log(counts / counts.sum())
    best, log_rows = net, []

    def measure(epoch: int, net: mlp.Network, *_) -> None:
        nonlocal best
        found = CountClassifier(net, vocabulary, classes).errors(rows, layout)
        if not log_rows or found[1] < min(row[2] for row in log_rows):
            best = net
        log_rows.append((epoch, *found))

    measure(0, net)
    TR.train_sgd(spark, f"{root}/minibatches", net, _offsets(layout), settings, "softmax", n_classes, on_epoch=measure)
    models.save_weights(mlp.network_frame(spark, best), root)
    models.save_table(spark.createDataFrame(log_rows, "epoch int, cross_entropy double, classification_error double"), root, "loss_log")
    return CountClassifier(best, vocabulary, classes)


def fit_count_classifier(spark: SparkSession, data_dir: str, settings: TR.SgdSettings = CLASSIFIER) -> DataFrame:
    """Softmax classifier over demand counts (three hidden layers of 100), with per-class support and predictions."""
    root = new_work_dir(spark, "count_classifier")
    features = staged_feature_table(spark, data_dir, root)
    model = train_classifier(spark, features, root, settings)
    if model is None:
        classes, _ = E.one_hot_classes(features, "demand")
        return classes.select("demand", "class_idx", *(F.lit(0).cast("bigint").alias(name) for name in ("support", "predicted")))
    pairs = F.array(F.struct(F.col("class_idx"), F.lit(1).alias("support"), F.lit(0).alias("predicted")),
                    F.struct(F.col("predicted").alias("class_idx"), F.lit(0).alias("support"), F.lit(1).alias("predicted")))
    counts = (model.classify(features.dropna(subset=[*MEASURES, "demand"])).select(F.inline(pairs))
              .groupBy("class_idx").agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted")))
    return (model.classes.join(counts, "class_idx", "left")
            .select("demand", "class_idx", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("support", "predicted"))))


def evaluate_count_classifier(spark: SparkSession, data_dir: str, settings: TR.SgdSettings = CLASSIFIER) -> DataFrame:
    """Cross-entropy and share of wrong rows of the count classifier, on its training rows and on the last month.

    A demand that the training rows don't have is ``unseen``: it counts as wrong and is left out of
    the cross-entropy. ``baseline_error`` is that of always giving the most common demand of the
    training rows. The classifier is stored with its classes and lists. Without rows on either
    side the result is empty.
    """
    root = new_work_dir(spark, "count_classifier")
    train, test, _ = staged_splits(spark, data_dir, root)
    train, test = (rows.dropna(subset=MEASURES) for rows in (train, test))
    schema = "split string, rows bigint, unseen bigint, cross_entropy double, classification_error double, baseline_error double"
    if test.isEmpty() or (model := train_classifier(spark, train, root, settings)) is None:
        return spark.createDataFrame([], schema)
    common = train.groupBy("demand").count().orderBy(F.desc("count"), "demand").first()["demand"]
    rows = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    right = F.coalesce(F.col("predicted") == F.col("class_idx"), F.lit(False))
    return model.classify(rows).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("class_idx").isNull()).alias("unseen"), F.avg("cross_entropy").alias("cross_entropy"),
        F.avg((~right).cast("double")).alias("classification_error"), F.avg((F.col("demand") != common).cast("double")).alias("baseline_error"))


def standardized_demand_model(spark: SparkSession, data_dir: str, store: str | None = None, settings: TR.SgdSettings | None = None) -> DataFrame:
    """Train the regressor on standardized vectors and labels, and predict every example in trips.

    One mean and deviation over all values of all vectors scales the inputs, another pair the
    labels. Both are stored with the model, so that scoring undoes them. If all labels are equal,
    every prediction is their mean.
    """
    root = new_work_dir(spark, "standardized_regressor")
    s = settings or TR.SgdSettings()
    features = staged_feature_table(spark, data_dir, root)
    models.save_vocabulary(E.fit_vocabulary(features), root)
    vocabulary = models.load_vocabulary(spark, root)
    encoded, layout = encode_with_vocabulary(features.dropna(subset=MEASURES), vocabulary)
    rows, n = _stage_compact(spark, encoded, root, "train_rows")
    schema = "demand bigint, standardized_demand double, standardized_prediction double, prediction double"
    if n == 0:
        return spark.createDataFrame([], schema)
    label, spread = rows.agg(F.avg("y"), F.stddev_pop("y")).first()
    # A vector has a 1 per slot that is set, its three measures, and zeros.
    ones = sum(F.col(slot).isNotNull().cast("double") for slot in ("p_slot", "d_slot", "s_slot"))
    total, squares = rows.agg(F.sum(ones + F.col("t") + F.col("h") + F.col("w")),
                              F.sum(ones + F.col("t") ** 2 + F.col("h") ** 2 + F.col("w") ** 2)).first()
    mean = total / (n * layout.width)
    inputs, labels = (mean, max(squares / (n * layout.width) - mean * mean, 0.0) ** 0.5 or 1.0), (label, spread)
    standardized = F.lit(0.0) if spread == 0 else (F.col("y") - label) / spread
    TR.plan_minibatches(rows.withColumn("y", standardized), n, s, f"{root}/minibatches")
    off = dataclasses.replace(_offsets(layout), shift=inputs[0], scale=inputs[1])
    net, history = TR.train_sgd(spark, f"{root}/minibatches", mlp.glorot_network([layout.width, *s.hidden, 1], s.seed), off, s)
    store_model(spark, net, history, root)
    version = model_store.add_version(spark, store or f"{root}/store", "standardized", mlp.network_frame(spark, net),
                                      model_store.supplied_form(vocabulary), {"features": inputs, "label": labels})
    log.info("the regressor trained on standardized examples is version %s", version)
    predict = mlp.slot_predictor(spark, mlp.unscaled(net, inputs), layout.weather_offset, layout.day_offset, layout.station_offset)
    found = rows.withColumn("standardized_prediction", predict("p_slot", "d_slot", "s_slot", "t", "h", "w"))
    return found.select(F.col("y").cast("bigint").alias("demand"), standardized.alias("standardized_demand"), "standardized_prediction",
                        (F.col("standardized_prediction") * spread + label).alias("prediction"))


def weather_trip_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per two-hour bucket: the three scaled weather measures as ``features``, standardized trips as ``label``."""
    readings, trips = load_inputs(spark, data_dir)
    conditions, _ = D.condition_features(readings)
    demand = D.station_demand(trips).groupBy("bucket_start").agg(F.sum("trips").alias("trips"))
    rows, _ = standardize(conditions.join(demand, "bucket_start"), ["trips"])
    measures = list(D.SCALED_COLUMNS.values())
    return rows.dropna(subset=[*measures, "trips"]).select(F.array(*measures).alias("features"), F.array("trips").alias("label"))


def fit_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a bucket's trips from its weather with the small tanh network; returns the loss per round.

    Training ends when the loss is below its target or after the most steps. The
    examples, one per bucket, are written once and read in every round.
    """
    path = new_work_dir(spark, "small_network")
    write_parquet(weather_trip_examples(spark, data_dir), path)
    examples = spark.read.parquet(path)
    schema = "round int, steps bigint, loss double"
    if examples.isEmpty():
        return spark.createDataFrame([], schema)
    _, history = TR.local_sgd(spark, examples, "features", "label", len(D.SCALED_COLUMNS), 1, TR.LocalSgdSettings())
    return spark.createDataFrame([(h["round"], h["steps"], h["loss"]) for h in history], schema)
