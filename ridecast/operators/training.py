"""Distributed training of the feed-forward network.

Minibatch SGD (the demand regressor): the examples of every planned step are
assigned once, with a seeded hash, and written partitioned by step to the
shared work area, in several files each. Each step then reads only its own
partition: every task computes the gradient of its slices with the broadcast
weights, Spark adds the gradients up, and the driver updates the weights with
the sum. Examples never reach the driver, and the written plan survives the
loss of an executor.

Local SGD with averaging (the small network): every round each
partition takes many small steps from the broadcast weights, and the driver
averages the partition models (parallel SGD in the style of Zinkevich et
al., 2010), stopping once the full-data loss falls below a threshold.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import mlp
from ridecast.session import ship_package

log = logging.getLogger("ridecast")

# Columns of a compact training row: slots within each feature, the measures and the target.
COMPACT = ["p_slot", "d_slot", "s_slot", "t", "h", "w", "y"]

# Parts of a minibatch whose gradients are computed side by side.
SLICES = 4


@dataclass
class SgdSettings:
    """Minibatch SGD settings (defaults: rate 0.01, batches of 10,000, 10 epochs of 50,000 samples)."""
    hidden: tuple[int, ...] = (100, 100, 100)
    dropout: float = 0.5
    rate: float = 0.01
    batch_size: int = 10_000
    epoch_size: int = 50_000
    epochs: int = 10
    seed: int = 11
    rate_schedule: list[float] = field(default_factory=list)
    learner: str = "sgd"
    momentum: float = 0.9

    @property
    def steps_per_epoch(self) -> int:
        return max(1, math.ceil(self.epoch_size / self.batch_size))

    @property
    def steps(self) -> int:
        return self.steps_per_epoch * self.epochs

    def rate_at(self, epoch: int) -> float:
        if self.rate_schedule:
            return self.rate_schedule[min(epoch, len(self.rate_schedule) - 1)]
        return self.rate


LEARNERS = ("sgd", "momentum_sgd", "adagrad")


def weight_change(s: SgdSettings, rate: float, gradient: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a step adds to the weights, and the learner's next ``state`` (a number per weight, 0 at first).

    ``sgd`` follows the gradient. ``momentum_sgd`` follows its running mean, in which older
    gradients fade by ``momentum``. ``adagrad`` divides each weight's gradient by the root of
    the sum of its squares so far.
    """
    if s.learner == "sgd":
        return -rate * gradient, state
    if s.learner == "momentum_sgd":
        state = s.momentum * state + (1 - s.momentum) * gradient
        return -rate * state, state
    if s.learner == "adagrad":
        state = state + gradient * gradient
        return -rate * gradient / (np.sqrt(state) + 1e-8), state
    raise ValueError(f"learner must be one of {', '.join(LEARNERS)}, not {s.learner!r}")


@dataclass
class Offsets:
    """Where each slot group starts in the input vector, its width, and the scaling of its values."""
    day: int
    weather: int
    station: int
    width: int
    shift: float = 0.0
    scale: float = 1.0


def dense_inputs(pdf: pd.DataFrame, off: Offsets, dtype=np.float64) -> np.ndarray:
    """Build input vectors from compact rows (slots and measures)."""
    n = len(pdf)
    X = np.zeros((n, off.width), dtype=dtype)
    rows = np.arange(n)
    for col, base in (("p_slot", 0), ("d_slot", off.day), ("s_slot", off.station)):
        v = pdf[col].to_numpy(dtype="float64", na_value=np.nan)
        m = ~np.isnan(v)
        X[rows[m], v[m].astype(np.int64) + base] = 1.0
    X[:, off.weather:off.weather + 3] = pdf[["t", "h", "w"]].to_numpy(dtype="float64", na_value=np.nan)
    return X


def slice_of(key: pd.Series) -> np.ndarray:
    """The slice of a minibatch, 0 to 3, that a row belongs to, from its key."""
    return key.to_numpy(dtype=np.int64) % SLICES


def plan_minibatches(examples: DataFrame, n_rows: int, s: SgdSettings, path: str, key: str = "row_key") -> None:
    """Assign examples to the planned steps and write them partitioned by ``step``.

    The sweeps over the data follow one another, each in its own seeded order,
    and every ``batch_size`` rows make a step. So each step holds about one batch
    of rows, whatever the number of rows is. It is written in one file per slice.
    """
    sweeps = max(1, math.ceil(s.steps * s.batch_size / n_rows))
    place = F.pmod(F.xxhash64(F.lit(s.seed), F.col("sweep"), F.col(key)), F.lit(1 << 40)) / float(1 << 40)
    planned = (examples.withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))))
               .withColumn("step", F.floor((F.col("sweep") + place) * (n_rows / s.batch_size)).cast("int"))
               .where(F.col("step") < s.steps))
    (planned.select("step", F.pmod(key, F.lit(SLICES)).alias("slice"), key, *COMPACT).repartition("step", "slice")
     .write.mode("overwrite").partitionBy("step", "slice").parquet(path))


def _flatten(dA: list, db: list) -> np.ndarray:
    return np.concatenate([x.ravel() for pair in zip(dA, db) for x in pair])


def _unflatten(vec: np.ndarray, net: mlp.Network) -> tuple[list, list]:
    dA, db, i = [], [], 0
    for a, bias in zip(net.A, net.b):
        dA.append(vec[i:i + a.size].reshape(a.shape))
        i += a.size
        db.append(vec[i:i + bias.size])
        i += bias.size
    return dA, db


def step_gradient(spark: SparkSession, batch: DataFrame, net: mlp.Network, off: Offsets, loss: str,
                  n_classes: int, dropout: float, seed: int, step: int, key: str = "row_key"):
    """Gradient sum over one minibatch; returns (flat gradient sum, loss sum, rows).

    Dropout is drawn per slice, so it does not depend on how Spark packs the
    slices into tasks. The loss sum and the number of rows are added up as two
    more entries behind the gradient. Weights of slots that no row sets have no
    gradient and aren't sent.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(net)

    def task(batches):
        frames = [pdf for pdf in batches if len(pdf)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(key, kind="stable")
        total = 0.0
        for part, rows in pdf.groupby(slice_of(pdf[key])):
            slots = [mlp.slot_positions(rows[col], base) for col, base in (("p_slot", 0), ("d_slot", off.day), ("s_slot", off.station))]
            inputs = mlp.SparseInputs(slots, rows[["t", "h", "w"]].to_numpy(dtype="float64"), off.weather, off.shift, off.scale)
            yv = rows["y"].to_numpy(dtype="float64")
            if loss == "squared":
                Y = yv.reshape(-1, 1)
            else:
                Y = np.zeros((len(yv), n_classes))
                Y[np.arange(len(yv)), yv.astype(np.int64)] = 1.0
            dA, db, value = mlp.sparse_gradients(bc.value, inputs, Y, loss, dropout, np.random.default_rng([seed, step, int(part)]))
            total = total + np.append(_flatten(dA, db), [value, 1.0]) * len(rows)
        entry = np.flatnonzero(total)
        yield pd.DataFrame({"entry": entry, "value": total[entry]})

    sums = batch.mapInPandas(task, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    bc.unpersist()
    if not sums.num_rows:
        return None, 0.0, 0
    out = np.zeros(sum(a.size + bias.size for a, bias in zip(net.A, net.b)) + 2)
    out[sums.column("entry").to_numpy()] = sums.column("value").to_numpy()
    return out[:-2], float(out[-2]), int(out[-1])


def train_sgd(spark: SparkSession, plan_path: str, net: mlp.Network, off: Offsets, s: SgdSettings,
              loss: str = "squared", n_classes: int = 1, on_epoch=None, history: list[dict] = (),
              last_step: int | None = None, state: np.ndarray | None = None) -> tuple[mlp.Network, list[dict]]:
    """Run the planned minibatch steps; returns the trained network and the per-step loss log.

    Goes on behind the steps in ``history``, with the learner's ``state`` after
    them, and stops early after ``last_step``. ``on_epoch`` is called with the
    epoch, the network, the loss log and the learner's state.
    """
    plan = spark.read.parquet(plan_path)
    history = list(history)
    weights = _flatten(net.A, net.b)
    state = np.zeros(len(weights)) if state is None else state
    for step in range(history[-1]["step"] if history else 0, s.steps if last_step is None else last_step):
        epoch = step // s.steps_per_epoch
        batch = plan.where(F.col("step") == step).drop("step", "slice")
        grad, loss_sum, n = step_gradient(spark, batch, net, off, loss, n_classes, s.dropout, s.seed, step)
        if n == 0:
            continue
        change, state = weight_change(s, s.rate_at(epoch), grad / n, state)
        weights = weights + change
        net = mlp.Network(*_unflatten(weights, net), net.activation)
        history.append({"step": step + 1, "epoch": epoch + 1, "rows": n, "loss": loss_sum / n})
        log.info("step %d epoch %d rows %d loss %.6f", step + 1, epoch + 1, n, loss_sum / n)
        if on_epoch is not None and (step + 1) % s.steps_per_epoch == 0:
            on_epoch(epoch + 1, net, history, state)
    return net, history


CHECKPOINT_SCHEMA = "weights array<double>, state array<double>, history array<struct<step int, epoch int, rows long, loss double>>"


def resume_sgd(spark: SparkSession, plan_path: str, net: mlp.Network, off: Offsets, s: SgdSettings, path: str,
               samples: int = 500_000, last_step: int | None = None) -> tuple[mlp.Network, list[dict], int]:
    """:func:`train_sgd` that can be stopped: it goes on from the last checkpoint in ``path``, if there is one.

    A checkpoint is one row with all weights, the learner's state and the loss
    log, so it is either complete or absent. One is stored at the end of an epoch after every
    ``samples`` samples. Also returns the step from which the run went on.
    """
    def store(rows: list[tuple]) -> None:
        spark.createDataFrame(rows, CHECKPOINT_SCHEMA).coalesce(1).write.mode("append").parquet(path)

    def on_epoch(epoch: int, net: mlp.Network, history: list[dict], state: np.ndarray) -> None:
        if epoch * s.epoch_size // samples > (epoch - 1) * s.epoch_size // samples:
            store([(_flatten(net.A, net.b).tolist(), state.tolist(), [(h["step"], h["epoch"], h["rows"], h["loss"]) for h in history])])

    store([])  # makes the folder, so that a first run can read it
    last = spark.read.schema(CHECKPOINT_SCHEMA).parquet(path).orderBy(F.size("history").desc()).first()
    history = [h.asDict() for h in last["history"]] if last else []
    if last:
        net = mlp.Network(*_unflatten(np.array(last["weights"]), net), net.activation)
    start = history[-1]["step"] if history else 0
    state = np.array(last["state"]) if last and last["state"] else None
    net, history = train_sgd(spark, plan_path, net, off, s, on_epoch=on_epoch, history=history, last_step=last_step, state=state)
    return net, history, start


# ---------------------------------------------------------------- local SGD with averaging


@dataclass
class LocalSgdSettings:
    """Small-network settings: 3-10-1 tanh, rate 0.001, batches of 120, stop at loss < 0.0015 or 10,000 steps."""
    hidden: tuple[int, ...] = (10,)
    activation: str = "tanh"
    rate: float = 0.001
    batch_size: int = 120
    tolerance: float = 0.0015
    max_steps: int = 10_000
    steps_per_round: int = 250
    seed: int = 5


def full_loss(spark: SparkSession, data: DataFrame, net: mlp.Network, feature_col: str, label_col: str) -> float:
    """Mean squared error of ``net`` over all rows (per-partition sums, reduced by Spark)."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast(net)

    def task(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.stack(pdf[feature_col].map(lambda v: np.asarray(v, dtype=np.float64)).to_list())
            Y = np.stack(pdf[label_col].map(lambda v: np.asarray(v, dtype=np.float64)).to_list())
            err = mlp.forward(bc.value, X) - Y
            yield pd.DataFrame({"se": [float(np.sum(err * err))], "n": [len(pdf)]})

    r = data.mapInPandas(task, "se double, n long").agg(F.sum("se").alias("se"), F.sum("n").alias("n")).first()
    bc.unpersist()
    return (r["se"] or 0.0) / max(1, r["n"] or 0)


def average_weights(parts: DataFrame, size: int) -> np.ndarray:
    """Row-weighted mean of per-partition weight vectors ``(w array<double>, n long)``.

    The mean is a Spark aggregate keyed by weight position, so the driver
    receives one value per weight however many partitions trained.
    """
    rows = (parts.select(F.posexplode("w").alias("i", "v"), "n")
            .groupBy("i").agg((F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("v"))
            .collect())
    out = np.zeros(size, dtype=np.float64)
    for r in rows:
        out[int(r["i"])] = r["v"]
    return out


def local_sgd(spark: SparkSession, data: DataFrame, feature_col: str, label_col: str, n_in: int, n_out: int,
              s: LocalSgdSettings) -> tuple[mlp.Network, list[dict]]:
    """Train by rounds of per-partition SGD steps and weight averaging until the loss target or step cap."""
    ship_package(spark)
    net = mlp.glorot_network([n_in, *s.hidden, n_out], s.seed, s.activation)
    history, steps, rnd = [], 0, 0
    while True:
        loss = full_loss(spark, data, net, feature_col, label_col)
        history.append({"round": rnd, "steps": steps, "loss": loss})
        log.info("round %d steps %d loss %.6f", rnd, steps, loss)
        if loss < s.tolerance or steps >= s.max_steps:
            return net, history
        k = min(s.steps_per_round, s.max_steps - steps)
        bc = spark.sparkContext.broadcast(net)
        seed, rate, bs = s.seed, s.rate, s.batch_size

        def task(batches, _k=k, _rnd=rnd):
            frames = list(batches)
            if not frames:
                return
            pdf = pd.concat(frames, ignore_index=True)
            if len(pdf) == 0:
                return
            model = bc.value
            X = np.stack(pdf[feature_col].map(lambda v: np.asarray(v, dtype=np.float64)).to_list())
            Y = np.stack(pdf[label_col].map(lambda v: np.asarray(v, dtype=np.float64)).to_list())
            rng = np.random.default_rng([seed, _rnd, len(pdf)])
            A = [a.copy() for a in model.A]
            b = [v.copy() for v in model.b]
            local = mlp.Network(A, b, model.activation)
            for _ in range(_k):
                idx = rng.integers(0, len(pdf), size=min(bs, len(pdf)))
                dA, db, _v = mlp.gradients(local, X[idx], Y[idx], "squared", 0.0, None)
                local = mlp.Network([a - rate * g for a, g in zip(local.A, dA)],
                                    [v - rate * g for v, g in zip(local.b, db)], local.activation)
            yield pd.DataFrame({"w": [_flatten(local.A, local.b).tolist()], "n": [len(pdf)]})

        parts = data.mapInPandas(task, "w array<double>, n long")
        avg = average_weights(parts, sum(a.size + v.size for a, v in zip(net.A, net.b)))
        bc.unpersist()
        A, b = _unflatten(avg, net)
        net = mlp.Network([a.copy() for a in A], [v.copy() for v in b], net.activation)
        steps += k
        rnd += 1
