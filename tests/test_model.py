"""The feed-forward network: gradients, storage, prediction and distributed training."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridecast.operators import mlp
from ridecast.operators import training as TR
from ridecast.sources import models


def numeric_gradient(net, X, Y, loss, layer, i, j, eps=1e-6):
    def value(delta):
        A = [a.copy() for a in net.A]
        A[layer][i, j] += delta
        return mlp.gradients(mlp.Network(A, net.b, net.activation), X, Y, loss, 0.0, None)[2]
    return (value(eps) - value(-eps)) / (2 * eps)


@pytest.mark.parametrize("activation,loss", [("relu", "squared"), ("tanh", "squared"), ("sigmoid", "softmax")])
def test_gradients_match_finite_differences(activation, loss):
    rng = np.random.default_rng(0)
    net = mlp.glorot_network([6, 5, 4, 3], seed=2, activation=activation)
    net.b = [rng.normal(size=b.shape) * 0.1 for b in net.b]
    X = rng.normal(size=(20, 6))
    if loss == "squared":
        Y = rng.normal(size=(20, 3))
    else:
        Y = np.eye(3)[rng.integers(0, 3, size=20)]
    dA, _, _ = mlp.gradients(net, X, Y, loss, 0.0, None)
    for layer in range(3):
        for i, j in ((0, 0), (1, 2), (2, 3)):
            assert dA[layer][i, j] == pytest.approx(numeric_gradient(net, X, Y, loss, layer, i, j), rel=1e-4, abs=1e-7)


def test_weight_rows_round_trip_bit_for_bit(spark, scratch):
    net = mlp.glorot_network([7, 4, 1], seed=9).astype(np.float32)
    frame = mlp.network_frame(spark, net)
    assert frame.count() == 7 * 4 + 4 + 4 + 1
    models.save_weights(frame, scratch)
    loaded = models.load_weights(spark, scratch)
    key = lambda r: (r[0], r[1], -1 if r[2] is None else r[2])
    a = sorted((tuple(r) for r in frame.collect()), key=key)
    b = sorted((tuple(r) for r in loaded.collect()), key=key)
    assert a == b
    back = mlp.load_network(loaded)
    for x, y in zip(net.A + net.b, back.A + back.b):
        assert np.array_equal(x, y)


def test_vector_predictions_equal_a_local_forward_pass(spark):
    net = mlp.glorot_network([4, 3, 1], seed=4)
    rng = np.random.default_rng(1)
    X = rng.normal(size=(30, 4)).astype(np.float32)
    df = spark.createDataFrame([(i, [float(v) for v in X[i]]) for i in range(30)] + [(30, [1.0, 2.0]), (31, [1.0, None, 2.0, 3.0]), (32, None)],
                               "i int, f array<float>")
    pred = mlp.vector_predictor(spark, net)
    got = {r["i"]: r["p"] for r in df.select("i", pred(F.col("f")).alias("p")).collect()}
    want = mlp.forward(net.astype(np.float32), X)[:, 0]
    assert got[30] is None and got[31] is None and got[32] is None
    assert np.allclose([got[i] for i in range(30)], want, rtol=1e-6, atol=1e-6)


def compact_frame(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    p = rng.integers(0, 3, n)
    d = rng.integers(0, 2, n)
    s = rng.integers(0, 4, n)
    t, h, w = rng.random(n), rng.random(n), rng.random(n)
    y = 1.0 + 2.0 * p + 3.0 * t - d + 0.5 * s
    pdf = pd.DataFrame({"row_key": np.arange(n, dtype=np.int64), "p_slot": p, "d_slot": d, "s_slot": s,
                        "t": t, "h": h, "w": w, "y": y})
    return spark.createDataFrame(pdf), TR.Offsets(day=3, weather=5, station=8, width=12)


def test_step_gradient_does_not_depend_on_partitioning(spark):
    df, off = compact_frame(spark)
    net = mlp.glorot_network([off.width, 6, 1], seed=1)
    one = TR.step_gradient(spark, df.coalesce(1), net, off, "squared", 1, 0.0, 5, 0)
    many = TR.step_gradient(spark, df.repartition(5), net, off, "squared", 1, 0.0, 5, 0)
    assert one[2] == many[2] == 400
    assert np.allclose(one[0], many[0], rtol=1e-9, atol=1e-12)
    assert one[1] == pytest.approx(many[1], rel=1e-12)
    pdf = df.toPandas()
    dA, db, value = mlp.gradients(net, TR.dense_inputs(pdf, off), pdf[["y"]].to_numpy(), "squared", 0.0, None)
    assert np.allclose(one[0], TR._flatten(dA, db) * 400, rtol=1e-9, atol=1e-9)


def test_minibatch_training_beats_the_mean(spark, scratch):
    df, off = compact_frame(spark, n=2000, seed=3)
    s = TR.SgdSettings(hidden=(16,), dropout=0.0, rate=0.05, batch_size=250, epoch_size=500, epochs=12, seed=2)
    TR.plan_minibatches(df, 2000, s, f"{scratch}/plan")
    plan = df.sparkSession.read.parquet(f"{scratch}/plan")
    assert plan.groupBy("step").count().count() == s.steps
    net0 = mlp.glorot_network([off.width, 16, 1], seed=2)
    net, history = TR.train_sgd(spark, f"{scratch}/plan", net0, off, s)
    assert len(history) == s.steps
    pdf = df.toPandas()
    pred = mlp.forward(net, TR.dense_inputs(pdf, off))[:, 0]
    mse = float(np.mean((pred - pdf["y"]) ** 2))
    baseline = float(np.var(pdf["y"]))
    assert np.isfinite(mse) and mse < 0.5 * baseline


@pytest.mark.parametrize("n", [228, 1001, 2500])
def test_every_planned_step_is_a_full_minibatch_in_several_tasks(spark, scratch, n):
    df, _ = compact_frame(spark, n=n)
    s = TR.SgdSettings(batch_size=1000, epoch_size=5000, epochs=2)
    TR.plan_minibatches(df, n, s, f"{scratch}/plan")
    plan = spark.read.parquet(f"{scratch}/plan")
    sizes = [r["count"] for r in plan.groupBy("step").count().collect()]
    assert len(sizes) == s.steps and min(sizes) > 850 and max(sizes) < 1150
    assert abs(sum(sizes) - s.epochs * s.epoch_size) < 150
    assert plan.where("step = 3").rdd.getNumPartitions() > 1


def test_local_sgd_with_averaging_lowers_the_loss(spark):
    rng = np.random.default_rng(7)
    r = rng.integers(0, 999, size=3000)
    label = (r - 500) / 290.0
    rows = [([float(v)], [float(v), 0.0, 0.0]) for v in label]
    df = spark.createDataFrame(rows, "label array<double>, features array<double>").repartition(3)
    s = TR.LocalSgdSettings(max_steps=1000, steps_per_round=250, rate=0.01)
    _, history = TR.local_sgd(spark, df, "features", "label", 3, 1, s)
    assert history[-1]["loss"] < 0.5 * history[0]["loss"]
    assert history[-1]["steps"] <= s.max_steps


def test_rate_schedule_steps_down_by_epoch():
    s = TR.SgdSettings(rate=0.01, rate_schedule=[0.01, 0.001, 0.0001])
    assert [s.rate_at(e) for e in (0, 1, 2, 5)] == [0.01, 0.001, 0.0001, 0.0001]
    assert TR.SgdSettings(rate=0.05).rate_at(7) == 0.05
    assert TR.SgdSettings().steps == 50
