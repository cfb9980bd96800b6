"""The regressor as an estimator, its learners, and the choice of the model that scores requests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from ridecast.operators import mlp
from ridecast.operators import training as TR
from ridecast.operators.encoding import Layout
from ridecast.plans import examples, scoring, selection, training
from ridecast.regressor import DemandRegressor
from ridecast.session import read_table
from ridecast.sources import model_store

SHORT = {"hidden": [8], "batchSize": 500, "epochSize": 1000, "epochs": 2}


@pytest.fixture(scope="module")
def feature_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(f"{p}AM-{p + 2}AM", d, int(s), float(t), 0.5, 0.1, int(1 + 4 * t + s)) for p, d, s, t in
            zip(rng.choice([0, 2, 4], 900), rng.choice(["Mon", "Sun"], 900), rng.integers(1, 4, 900), rng.random(900))]
    rows += [("0AM-2AM", "Mon", None, 0.5, 0.5, 0.1, 3), ("0AM-2AM", "Mon", 1, None, 0.5, 0.1, 3)]
    rows = [(p.replace("0AM-", "12AM-", 1) if p.startswith("0AM") else p, *rest) for p, *rest in rows]
    return spark.createDataFrame(rows, "period string, weekday string, station_id long, n_temp double, n_humidity double, n_wind double, demand long").cache()


def test_learners_follow_their_formulas():
    g, state = np.array([1.0, -2.0]), np.array([3.0, 4.0])
    step, kept = TR.weight_change(TR.SgdSettings(), 0.1, g, state)
    assert step.tolist() == [-0.1, 0.2] and kept is state
    step, kept = TR.weight_change(TR.SgdSettings(learner="momentum_sgd", momentum=0.5), 0.1, g, state)
    assert kept.tolist() == [2.0, 1.0] and step == pytest.approx([-0.2, -0.1])
    step, kept = TR.weight_change(TR.SgdSettings(learner="adagrad"), 0.1, g, state)
    assert kept.tolist() == [4.0, 8.0] and step == pytest.approx([-0.05, 0.2 / 8 ** 0.5])
    with pytest.raises(ValueError, match="learner"):
        TR.weight_change(TR.SgdSettings(learner="other"), 0.1, g, state)


@pytest.mark.parametrize("learner", ["momentum_sgd", "adagrad"])
def test_a_stopped_run_keeps_its_learners_state(spark, scratch, learner):
    rng = np.random.default_rng(1)
    rows = [(k, int(rng.integers(0, 3)), 0, 0, *map(float, rng.random(3)), float(rng.random())) for k in range(600)]
    df = spark.createDataFrame(rows, "row_key long, p_slot int, d_slot int, s_slot int, t double, h double, w double, y double")
    s = TR.SgdSettings(hidden=(4,), batch_size=100, epoch_size=200, epochs=4, learner=learner, dropout=0.0)
    TR.plan_minibatches(df, 600, s, f"{scratch}/plan")
    off = TR.Offsets(day=3, weather=4, station=7, width=8)
    job = (spark, f"{scratch}/plan", mlp.glorot_network([8, 4, 1], 1), off, s)
    whole, history = TR.train_sgd(*job)
    TR.resume_sgd(*job, f"{scratch}/checkpoints", samples=400, last_step=5)
    resumed, again, start = TR.resume_sgd(*job, f"{scratch}/checkpoints", samples=400)
    assert start == 4 and [h["loss"] for h in again] == pytest.approx([h["loss"] for h in history], rel=1e-9)
    assert all(np.allclose(a, b) for a, b in zip(whole.A, resumed.A))


def test_saved_pipeline_predicts_the_same(spark, scratch, feature_rows):
    model = Pipeline(stages=[DemandRegressor(**SHORT)]).fit(feature_rows)
    model.write().overwrite().save(f"{scratch}/pipeline")
    columns = [*feature_rows.columns, "prediction"]
    found = model.transform(feature_rows)
    assert found.columns == columns
    again = PipelineModel.load(f"{scratch}/pipeline").transform(feature_rows)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, again.collect()))
    assert found.where("prediction IS NULL").count() == 1  # the row without a temperature
    DemandRegressor(learner="adagrad").save(f"{scratch}/estimator")
    assert DemandRegressor.load(f"{scratch}/estimator").settings().learner == "adagrad"


def test_cross_validation_of_the_learning_rate(spark, feature_rows):
    regressor = DemandRegressor(**SHORT)
    grid = ParamGridBuilder().addGrid(regressor.rate, [0.0, 0.05]).build()
    evaluator = RegressionEvaluator(labelCol="demand", metricName="mse")
    fitted = CrossValidator(estimator=regressor, estimatorParamMaps=grid, evaluator=evaluator, numFolds=2, seed=1).fit(feature_rows.dropna())
    assert fitted.avgMetrics[1] < fitted.avgMetrics[0]
    assert fitted.bestModel.getOrDefault("rate") == 0.05


def test_table_of_means_as_a_network():
    layout = Layout(periods=3, days=2, stations=2)
    net = selection.lookup_network(layout, {(0, 1): 5.0, (2, 0): 1.0}, 2.5)
    inputs = np.zeros((4, layout.width))
    for row, (period, day) in enumerate([(0, 1), (2, 0), (0, 0), (1, 1)]):
        inputs[row, [period, 3 + day, 8]] = 1
    assert mlp.forward(net, inputs)[:, 0].tolist() == [5.0, 1.0, 2.5, 2.5]


def test_best_model_is_put_into_use(spark, data_root, scratch):
    sf = f"{data_root}/sf0.01"
    found = {row.model: row for row in selection.promote_demand_model(
        spark, sf, scratch, TR.SgdSettings(hidden=(8,), batch_size=500, epoch_size=1000, epochs=2)).collect()}
    assert set(found) == {"stored", "average", "retrained"} and len({row.rows for row in found.values()}) == 1
    assert all(row.mae <= row.rmse and row.rmse == pytest.approx(row.mse ** 0.5) for row in found.values())
    best = min(found.values(), key=lambda row: row.mse)
    assert [row.model for row in found.values() if row.chosen] == [best.model]
    model = model_store.current_model(spark, scratch)
    assert model.version.startswith(best.model)

    requests = read_table(spark, sf, "score_requests")
    scored = selection.score_with_current_model(spark, scratch, requests)
    want = scoring.score_requests(spark, requests, model.lists, model.network)
    assert scored.count() == requests.count() and scored.where("error IS NULL").count() == want.where("error IS NULL").count() > 0

    other = model_store.add_version(spark, scratch, "stored", read_table(spark, sf, "model_weights"), read_table(spark, sf, "category_lists"))
    assert model_store.current_model(spark, scratch).version == model.version
    model_store.promote(spark, scratch, other)
    again = selection.score_with_current_model(spark, scratch, requests).agg(F.sum("raw_prediction")).first()[0]
    assert again == pytest.approx(scoring.score_request_batch(spark, sf).agg(F.sum("raw_prediction")).first()[0])


def test_nothing_is_put_into_use_without_a_training_month(spark, small_dir, scratch):
    assert selection.promote_demand_model(spark, small_dir, scratch).count() == 0
    with pytest.raises(ValueError, match="put into use"):
        selection.score_with_current_model(spark, scratch, read_table(spark, small_dir, "score_requests"))


def test_learners_are_compared_on_rows_they_did_not_see(spark, small_dir, scratch):
    found = selection.tune_demand_regressor(spark, small_dir, scratch, DemandRegressor(**SHORT)).collect()
    assert [(row.learner, row.fold) for row in found] == [(name, k) for name in TR.LEARNERS for k in (1, 2, 3)]
    rows = {name: sum(row.rows for row in found if row.learner == name) for name in TR.LEARNERS}
    assert len(set(rows.values())) == 1 and min(rows.values()) > 0
    total = {name: sum(row.rows * row.mse for row in found if row.learner == name) for name in TR.LEARNERS}
    assert {row.learner for row in found if row.chosen} == {min(total, key=total.get)}


def test_sparse_inputs_equal_dense_ones():
    rng = np.random.default_rng(3)
    net = mlp.glorot_network([9, 5, 3], 1)
    slots = [rng.integers(-1, 3, 40), np.where(rng.random(40) < 0.5, 7, -1)]
    inputs = mlp.SparseInputs(slots, rng.random((40, 3)), 3, shift=0.2, scale=0.7)
    dense = np.zeros((40, 9))
    dense[:, 3:6] = inputs.measures
    for column in slots:
        dense[np.flatnonzero(column >= 0), column[column >= 0]] = 1
    scaled = (dense - 0.2) / 0.7
    Y = np.eye(3)[rng.integers(0, 3, 40)]
    assert np.allclose(mlp.sparse_forward(net, inputs), mlp.forward(net, scaled))
    for loss in ("squared", "softmax"):
        sparse, full = mlp.sparse_gradients(net, inputs, Y, loss, 0.0, None), mlp.gradients(net, scaled, Y, loss, 0.0, None)
        assert sparse[2] == pytest.approx(full[2]) and all(np.allclose(a, b) for a, b in zip(sparse[0] + sparse[1], full[0] + full[1]))
    assert np.allclose(mlp.forward(mlp.unscaled(net, (0.2, 0.7), (5.0, 2.0)), dense), mlp.forward(net, scaled) * 2 + 5)


def test_classifier_is_never_worse_than_the_most_common_class(spark, feature_rows, scratch):
    s = TR.SgdSettings(hidden=(16,), batch_size=300, epoch_size=900, epochs=4, learner="adagrad", rate=0.05)
    model = training.train_classifier(spark, feature_rows, scratch, s)
    losses = spark.read.parquet(f"{scratch}/loss_log").orderBy("epoch").collect()
    assert [row.epoch for row in losses] == [0, 1, 2, 3, 4]
    found = model.classify(feature_rows.dropna(subset=["n_temp"])).agg(F.avg((F.col("predicted") != F.col("class_idx")).cast("double")), F.avg("cross_entropy")).first()
    assert found[0] == pytest.approx(min(row.classification_error for row in losses)) and found[0] < 0.95 * losses[0].classification_error
    assert 0 < found[1] < losses[0].cross_entropy
    never = model.classify(feature_rows.limit(3).withColumn("demand", F.lit(99))).collect()
    assert all(row.class_idx is None and row.cross_entropy is None and row.predicted is not None for row in never)


def test_classifier_errors_on_both_splits(spark, data_root, small_dir):
    s = TR.SgdSettings(hidden=(8,), batch_size=500, epoch_size=1000, epochs=2, learner="adagrad")
    found = {row.split: row for row in training.evaluate_count_classifier(spark, f"{data_root}/sf0.01", s).collect()}
    assert set(found) == {"train", "test"} and found["train"].unseen == 0
    assert found["train"].classification_error <= found["train"].baseline_error
    assert all(0 <= row.cross_entropy < float("inf") and row.rows > 0 for row in found.values())
    assert training.evaluate_count_classifier(spark, small_dir, s).count() == 0


def test_standardized_model_predicts_trips(spark, small_dir, scratch):
    rows = training.standardized_demand_model(spark, small_dir, scratch).collect()
    pairs = examples.raw_and_standardized_examples(spark, small_dir).collect()
    assert sorted((r.demand, round(r.standardized_demand, 4)) for r in rows) == sorted((int(r.rawlabels[0]), round(r.labels[0], 4)) for r in pairs)
    demand, prediction = (np.array([r[name] for r in rows]) for name in ("demand", "prediction"))
    assert np.mean((prediction - demand) ** 2) < demand.var()
    assert np.allclose([r.standardized_prediction * demand.std() + demand.mean() for r in rows], prediction)
    version = next(name for name in os.listdir(f"{scratch}/versions"))
    stored = model_store.load_version(spark, scratch, version)
    raw = mlp.forward(stored.network, np.array([r.rawfeatures for r in pairs]))[:, 0]
    assert np.allclose(np.sort(raw), np.sort(prediction), atol=1e-4)


def test_training_rows_of_the_classifier_are_dealt_to_files_and_scored_alike(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(training, "ROWS_PER_FILE", 200)
    features = examples.staged_feature_table(spark, small_dir, scratch)
    model = training.train_classifier(spark, features, scratch, TR.SgdSettings(hidden=(4,), batch_size=500, epoch_size=500, epochs=1, learner="adagrad"))
    assert len(spark.read.parquet(f"{scratch}/train_rows").inputFiles()) >= features.count() // 200 > 1
    found = model.classify(features.dropna(subset=training.MEASURES)).selectExpr("avg(cross_entropy)", "avg(int(predicted <> class_idx))").first()
    losses = spark.read.parquet(f"{scratch}/loss_log").collect()
    assert any(np.allclose((row.cross_entropy, row.classification_error), found) for row in losses)
