"""Choosing the demand model: tests on held-out trips, and the store from which requests are scored."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import encoding as E
from ridecast.operators import mlp
from ridecast.operators import training as TR
from ridecast.plans.examples import encode_with_vocabulary
from ridecast.plans.features import MEASURES, staged_feature_table, staged_splits
from ridecast.plans.scoring import SCORE_COLUMNS, score_requests
from ridecast.plans.training import train_regressor
from ridecast.regressor import DemandRegressor
from ridecast.session import new_work_dir, read_table
from ridecast.sources import model_store
from ridecast.sources.files import write_parquet

log = logging.getLogger("ridecast")

FOLDS = 3


def lookup_network(layout: E.Layout, means: dict[tuple[int, int], float], overall: float) -> mlp.Network:
    """A table of means by (period slot, weekday slot) as a network, so that it is stored and served like any other.

    Each pair has one hidden unit, which is 1 if both slots are set and else 0. It adds what the
    pair's mean has over the ``overall`` one.
    """
    first = np.zeros((max(1, len(means)), layout.width))
    for unit, (period, day) in enumerate(means):
        first[unit, [period, layout.day_offset + day]] = 1.0
    last = np.zeros((1, len(first)))
    last[0, :len(means)] = [mean - overall for mean in means.values()]
    return mlp.Network([first, last], [np.full(len(first), -1.0), np.array([overall])])


def _predictor(spark: SparkSession, net: mlp.Network, layout: E.Layout):
    predict = mlp.slot_predictor(spark, net, layout.weather_offset, layout.day_offset, layout.station_offset)
    return predict("p_slot", "d_slot", "s_slot", *MEASURES)


def promote_demand_model(spark: SparkSession, data_dir: str, store: str | None = None, settings: TR.SgdSettings | None = None) -> DataFrame:
    """Retrain the regressor, compare it with the stored model and a plain average on the last month, and put the best into use.

    Returns the errors of each model over the same held-out rows, and which one was ``chosen``:
    that with the smallest mean squared error. On a tie the stored model stays, and the average
    goes before the retrained one. All candidates are trained on the months before. Without rows
    on either side nothing is tested, and the model in use stays.
    """
    root = new_work_dir(spark, "model_choice")
    store = store or f"{root}/store"
    train, test, scaling = staged_splits(spark, data_dir, root)
    schema = "model string, rows bigint, mse double, mae double, rmse double, chosen boolean"
    known, test = train.dropna(subset=MEASURES), test.dropna(subset=MEASURES)
    if known.isEmpty() or test.isEmpty():
        log.warning("no rows to train on or to test with; the model in use stays")
        return spark.createDataFrame([], schema)

    net, _, vocabulary, layout = train_regressor(spark, train, root, settings)
    lists = read_table(spark, data_dir, "category_lists")
    stored_weights = read_table(spark, data_dir, "model_weights")
    stored, (slots, stored_layout) = mlp.load_network(stored_weights), E.supplied_lists(spark, lists)

    pairs = known.groupBy("period", "weekday").agg(F.avg("demand").alias("average"))
    overall = known.agg(F.avg("demand")).first()[0]
    scored, _ = encode_with_vocabulary(test, vocabulary)
    scored = scored.withColumn("retrained", _predictor(spark, net, layout)).drop("p_slot", "d_slot", "s_slot")
    scored = E.attach_slots(scored, slots, F.col("period"), F.col("weekday"), F.col("station_id"), entries=stored_layout.entries)
    scored = (scored.withColumn("stored", _predictor(spark, stored, stored_layout))
              .join(pairs, ["period", "weekday"], "left").withColumn("average", F.coalesce("average", F.lit(overall))))
    candidates = ("stored", "average", "retrained")
    error = F.col("prediction") - F.col("demand")
    errors = {row["model"]: row for row in (
        scored.select("demand", F.inline(F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction")) for name in candidates])))
        .groupBy("model").agg(F.count(F.lit(1)).alias("rows"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae")).collect())}
    best = min(candidates, key=lambda name: errors[name]["mse"])

    if best == "stored":
        version = model_store.add_version(spark, store, best, stored_weights, lists)
    else:
        if best == "average":
            encoded, _ = encode_with_vocabulary(pairs.withColumn("station_id", F.lit(None).cast("bigint")), vocabulary)
            net = lookup_network(layout, {(row["p_slot"], row["d_slot"]): row["average"] for row in encoded.collect()}, overall)
        version = model_store.add_version(spark, store, best, mlp.network_frame(spark, net), model_store.supplied_form(vocabulary),
                                          {name: (low, None if low is None else high - low) for name, (low, high) in scaling.items()})
    model_store.promote(spark, store, version)
    log.info("version %s in %s is now in use", version, store)
    return spark.createDataFrame([(name, row["rows"], row["mse"], row["mae"], row["mse"] ** 0.5, name == best) for name, row in errors.items()], schema)


def score_with_current_model(spark: SparkSession, store: str, requests: DataFrame) -> DataFrame:
    """Score requests with the model in use and its own lists; fails if no model was promoted yet."""
    model = model_store.current_model(spark, store)
    if model is None:
        raise ValueError(f"no model in {store} was put into use yet")
    return score_requests(spark, requests, model.lists, model.network).select(*SCORE_COLUMNS)


def tune_demand_regressor(spark: SparkSession, data_dir: str, store: str | None = None, regressor: DemandRegressor | None = None) -> DataFrame:
    """Cross-validate the regressor with each learner, then train the best one on all rows and store it.

    Returns the errors per learner and fold. The learner with the smallest mean squared error over
    all folds together is ``chosen``, on a tie the first of ``LEARNERS``. A row's fold follows
    from its values, so equal rows are never on both sides. The trainings run side by side, as
    each is a chain of small jobs. If all rows fall into one fold, there is nothing to train on
    and the result is empty.
    """
    root = new_work_dir(spark, "learner_choice")
    store, regressor = store or f"{root}/store", regressor or DemandRegressor()
    schema = "learner string, fold int, rows bigint, mse double, mae double, chosen boolean"
    rows = staged_feature_table(spark, data_dir, root).dropna(subset=MEASURES)
    fold = (F.pmod(F.xxhash64(*rows.columns), F.lit(FOLDS)) + 1).cast("int")
    write_parquet(rows.withColumn("fold", fold), f"{root}/folds")
    rows = spark.read.parquet(f"{root}/folds")
    held = [k + 1 for k in range(FOLDS) if not rows.where(F.col("fold") == k + 1).isEmpty()]
    if len(held) < 2:
        return spark.createDataFrame([], schema)

    def measure(run: tuple[str, int]) -> tuple:
        learner, fold = run
        model = regressor.fit(rows.where(F.col("fold") != fold), {regressor.learner: learner})
        tested = model.transform(rows.where(F.col("fold") == fold))
        error = F.col("prediction") - F.col("demand")
        found = tested.agg(F.count(F.lit(1)), F.avg(error * error), F.avg(F.abs(error))).first()
        return learner, fold, *found

    runs = [(learner, k) for learner in TR.LEARNERS for k in held]
    with ThreadPoolExecutor(FOLDS) as pool:
        found = list(pool.map(inheritable_thread_target(spark)(measure), runs))
    total = {learner: sum(n * mse for name, _, n, mse, _ in found if name == learner) for learner in TR.LEARNERS}
    best = min(TR.LEARNERS, key=total.get)
    model = regressor.fit(rows, {regressor.learner: best})
    version = model_store.add_version(spark, store, best, mlp.network_frame(spark, model.network), model_store.supplied_form(model.vocabulary))
    log.info("the regressor trained with %s is version %s in %s", best, version, store)
    return spark.createDataFrame([(*row, row[0] == best) for row in found], schema)
