"""Feed-forward network: weight tables, vectorised prediction and distributed minibatch training.

Weights are small (bounded by the layer sizes, not by the data) and travel as
a broadcast variable. Examples never leave the executors: prediction is an
Arrow-batched pandas UDF, and training tasks return only gradients.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.session import ship_package

WEIGHT_SCHEMA = "layer int, out_unit int, in_unit int, weight float"


@dataclass
class Network:
    """Layer matrices ``A[k]`` (out x in) and biases ``b[k]``; hidden layers use ``activation``."""
    A: list[np.ndarray]
    b: list[np.ndarray]
    activation: str = "relu"
    meta: dict = field(default_factory=dict)

    @property
    def input_width(self) -> int:
        return int(self.A[0].shape[1])

    def astype(self, dtype) -> "Network":
        return Network([a.astype(dtype) for a in self.A], [v.astype(dtype) for v in self.b],
                       self.activation, dict(self.meta))


# Rows that the classifier scores at once, so that what it holds of them stays in the processor's cache.
SCORED_ROWS = 500


def _act(name: str, z: np.ndarray) -> np.ndarray:
    if name == "relu":
        return np.maximum(z, 0)
    if name == "tanh":
        return np.tanh(z)
    if name == "sigmoid":
        return 1.0 / (1.0 + np.exp(-z))
    raise ValueError(name)


def forward(net: Network, X: np.ndarray) -> np.ndarray:
    """Outputs for rows ``X`` (n x in); no dropout. Computed in the network's dtype."""
    h = X.astype(net.A[0].dtype, copy=False)
    last = len(net.A) - 1
    for k, (a, bias) in enumerate(zip(net.A, net.b)):
        z = h @ a.T + bias
        h = z if k == last else _act(net.activation, z)
    return h


def network_from_rows(rows: list, activation: str = "relu") -> Network:
    """Build a network from ``(layer, out_unit, in_unit, weight)`` rows (null in_unit = bias)."""
    by_layer: dict[int, list] = {}
    for r in rows:
        by_layer.setdefault(int(r[0]), []).append(r)
    A, b = [], []
    for layer in sorted(by_layer):
        rs = by_layer[layer]
        n_out = max(int(r[1]) for r in rs) + 1
        n_in = max((int(r[2]) for r in rs if r[2] is not None), default=-1) + 1
        a = np.zeros((n_out, n_in), dtype=np.float32)
        bias = np.zeros(n_out, dtype=np.float32)
        for r in rs:
            if r[2] is None:
                bias[int(r[1])] = r[3]
            else:
                a[int(r[1]), int(r[2])] = r[3]
        A.append(a)
        b.append(bias)
    return Network(A, b, activation)


def load_network(weights: DataFrame, activation: str = "relu") -> Network:
    """Read a weight table to the driver (its size follows from the layers, not from the data)."""
    rows = weights.select("layer", "out_unit", "in_unit", "weight").distinct().collect()
    return network_from_rows([tuple(r) for r in rows], activation)


def network_rows(net: Network) -> list[tuple]:
    """The network as ``(layer, out_unit, in_unit, weight)`` rows, biases with null in_unit."""
    rows = []
    for k, (a, bias) in enumerate(zip(net.A, net.b), start=1):
        a32, b32 = a.astype(np.float32), bias.astype(np.float32)
        for o in range(a32.shape[0]):
            rows.extend((k, o, i, float(a32[o, i])) for i in range(a32.shape[1]))
            rows.append((k, o, None, float(b32[o])))
    return rows


def network_frame(spark: SparkSession, net: Network) -> DataFrame:
    """The network as a weight table in the stored layout.

    One row per output unit (its weight vector and bias) is shipped, and
    Spark expands the vectors into one row per weight.
    """
    units = []
    for k, (a, bias) in enumerate(zip(net.A, net.b), start=1):
        a32, b32 = a.astype(np.float32), bias.astype(np.float32)
        for o in range(a32.shape[0]):
            units.append((k, o, [float(x) for x in a32[o]], float(b32[o])))
    df = spark.createDataFrame(units, "layer int, out_unit int, w array<float>, bias float")
    weights = df.select("layer", "out_unit", F.posexplode("w").alias("in_unit", "weight"))
    biases = df.select("layer", "out_unit", F.lit(None).cast("int").alias("in_unit"), F.col("bias").alias("weight"))
    return weights.unionByName(biases).select(
        "layer", "out_unit", F.col("in_unit").cast("int"), F.col("weight").cast("float"))


# ---------------------------------------------------------------- prediction


def vector_predictor(spark: SparkSession, net: Network) -> Callable[[Column], Column]:
    """A function from a column of ``array<float>`` vectors to the network's first output (double).

    A vector of the wrong width, or one holding nulls, gives null. Spark sets these
    apart, so each batch of the others is one flat array, reshaped into a matrix.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(net.astype(np.float32))
    width = net.input_width

    @F.pandas_udf(T.DoubleType())
    def outputs(vecs: pd.Series) -> pd.Series:
        whole = vecs.notna().to_numpy()
        out = np.full(len(vecs), np.nan)
        if whole.any():
            matrix = np.concatenate(vecs[whole].to_numpy()).astype(np.float32).reshape(-1, width)
            out[whole] = forward(bc.value, matrix)[:, 0]
        return pd.Series(out).where(~np.isnan(out), None)

    def predict(vector: Column) -> Column:
        whole = (F.size(vector) == width) & F.forall(vector, lambda v: v.isNotNull())
        return outputs(F.when(whole, vector))

    return predict


def slot_predictor(spark: SparkSession, net: Network, weather_offset: int, day_offset: int,
                   station_offset: int):
    """A pandas UDF over slot indices and measures, building float32 vectors inside the batch.

    Arguments: period slot, day slot, station slot (within-feature, null for
    none) and the three measures. Rows with a null measure give null.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(net.astype(np.float32))

    @F.pandas_udf(T.DoubleType())
    def predict(p: pd.Series, d: pd.Series, s: pd.Series, t: pd.Series, h: pd.Series,
                w: pd.Series) -> pd.Series:
        model = bc.value
        n = len(p)
        X = np.zeros((n, model.input_width), dtype=np.float32)
        rows = np.arange(n)
        for slots, off in ((p, 0), (d, day_offset), (s, station_offset)):
            v = slots.to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(v)
            X[rows[m], v[m].astype(np.int64) + off] = 1.0
        meas = np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in (t, h, w)])
        X[:, weather_offset:weather_offset + 3] = meas.astype(np.float32)
        out = forward(model, X)[:, 0].astype(np.float64)
        out[np.isnan(meas).any(axis=1)] = np.nan
        return pd.Series(out).where(~np.isnan(out), None)

    return predict


def class_predictor(spark: SparkSession, net: Network, weather_offset: int, day_offset: int, station_offset: int):
    """Like :func:`slot_predictor` for a classifier, with the row's class (null if it has none) as last argument.

    Returns ``predicted``, the most probable class, and ``cross_entropy``, minus
    the log-probability of the row's class.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(net.astype(np.float32))

    @F.pandas_udf("predicted int, cross_entropy double")
    def predict(p: pd.Series, d: pd.Series, s: pd.Series, t: pd.Series, h: pd.Series, w: pd.Series, wanted: pd.Series) -> pd.DataFrame:
        slots = [slot_positions(column, offset) for column, offset in ((p, 0), (d, day_offset), (s, station_offset))]
        measures = np.column_stack([c.to_numpy(dtype="float32") for c in (t, h, w)])
        known = wanted.notna().to_numpy()
        classes = wanted.fillna(0).to_numpy(dtype=np.int64)
        best, logs = np.empty(len(p), np.int32), np.empty(len(p))
        for start in range(0, len(p), SCORED_ROWS):
            rows = slice(start, start + SCORED_ROWS)
            out = sparse_forward(bc.value, SparseInputs([column[rows] for column in slots], measures[rows], weather_offset))
            best[rows] = out.argmax(axis=1)
            scores = out.astype(np.float64)
            scores -= scores.max(axis=1, keepdims=True)
            own = scores[np.arange(len(scores)), classes[rows]]
            logs[rows] = np.log(np.exp(scores, out=scores).sum(axis=1)) - own
        return pd.DataFrame({"predicted": best, "cross_entropy": pd.Series(logs).where(known, None)})

    return predict


# ---------------------------------------------------------------- sparse inputs


def slot_positions(column: pd.Series, offset: int) -> np.ndarray:
    """Input positions of a column of slots, -1 for none."""
    slots = column.to_numpy(dtype="float64", na_value=np.nan)
    return np.where(np.isnan(slots), -1, slots + offset).astype(np.int64)


@dataclass
class SparseInputs:
    """Input vectors that hold a 1 at each of ``slots`` (-1 for none), the measures from ``weather_offset`` on, and zeros.

    Every value v of them, zeros included, enters the network as (v - shift) / scale.
    """
    slots: list[np.ndarray]
    measures: np.ndarray
    weather_offset: int
    shift: float = 0.0
    scale: float = 1.0

    def first_sums(self, net: Network) -> np.ndarray:
        """The first layer's sums. They add up the weights of what is set; the zeros cost nothing."""
        weights = net.A[0].T
        out = self.measures @ weights[self.weather_offset:self.weather_offset + self.measures.shape[1]]
        rows = np.append(weights, np.zeros((1, weights.shape[1]), weights.dtype), axis=0)  # the last one is that of slot -1
        for column in self.slots:
            out += rows[column]
        if self.shift:
            out -= self.shift * weights.sum(axis=0)
        return out / self.scale + net.b[0]

    def weight_gradient(self, g: np.ndarray, width: int) -> np.ndarray:
        """Gradient of the first layer's weights (units x inputs), from that of its sums."""
        first = np.zeros((width, g.shape[1]))
        first[self.weather_offset:self.weather_offset + self.measures.shape[1]] = self.measures.T @ g
        for column in self.slots:
            order = np.argsort(column, kind="stable")[np.count_nonzero(column < 0):]
            if len(order):
                starts = np.flatnonzero(np.diff(column[order], prepend=-1))
                first[column[order][starts]] += np.add.reduceat(g[order], starts)
        if self.shift:
            first -= self.shift * g.sum(axis=0)
        return first.T / self.scale


def sparse_forward(net: Network, inputs: SparseInputs) -> np.ndarray:
    """Outputs for sparse inputs; no dropout."""
    h = inputs.first_sums(net)
    for a, bias in zip(net.A[1:], net.b[1:]):
        h = _act(net.activation, h) @ a.T + bias
    return h


def sparse_gradients(net: Network, inputs: SparseInputs, Y: np.ndarray, loss: str, dropout: float,
                     rng: np.random.Generator | None) -> tuple[list, list, float]:
    """:func:`gradients` for sparse inputs: only the first-layer weights of slots that are set get a gradient."""
    g, dA, db, value = backpropagate(net, inputs.first_sums(net), Y, loss, dropout, rng)
    return [inputs.weight_gradient(g, net.input_width), *dA], db, value


def unscaled(net: Network, inputs: tuple[float, float] = (0.0, 1.0), outputs: tuple[float, float] = (0.0, 1.0)) -> Network:
    """A network that takes raw inputs and gives raw outputs, from one that was trained on scaled ones.

    Both are pairs of shift and scale. They are worked into the first and the last layer.
    """
    A, b = [a.astype(np.float64) for a in net.A], [v.astype(np.float64) for v in net.b]
    b[0] = b[0] - inputs[0] / inputs[1] * A[0].sum(axis=1)
    A[0] = A[0] / inputs[1]
    A[-1], b[-1] = A[-1] * outputs[1], b[-1] * outputs[1] + outputs[0]
    return Network(A, b, net.activation)


# ---------------------------------------------------------------- training


def glorot_network(sizes: list[int], seed: int, activation: str = "relu") -> Network:
    """Glorot-uniform weights and zero biases for layer sizes ``[in, h1, ..., out]``."""
    rng = np.random.default_rng(seed)
    A, b = [], []
    for n_in, n_out in zip(sizes[:-1], sizes[1:]):
        lim = math.sqrt(6.0 / (n_in + n_out))
        A.append(rng.uniform(-lim, lim, size=(n_out, n_in)).astype(np.float64))
        b.append(np.zeros(n_out))
    return Network(A, b, activation)


def gradients(net: Network, X: np.ndarray, Y: np.ndarray, loss: str, dropout: float,
              rng: np.random.Generator | None) -> tuple[list, list, float]:
    """Batch-mean loss gradients (dA, db) and the batch-mean loss.

    ``loss`` is ``squared`` (sum over outputs of squared error) or ``softmax``
    (cross-entropy of a softmax over outputs, Y one-hot). Inverted dropout
    with rate ``dropout`` is applied after the last hidden layer.
    """
    g, dA, db, value = backpropagate(net, X @ net.A[0].T + net.b[0], Y, loss, dropout, rng)
    return [g.T @ X, *dA], db, value


def backpropagate(net: Network, first: np.ndarray, Y: np.ndarray, loss: str, dropout: float,
                  rng: np.random.Generator | None) -> tuple[np.ndarray, list, list, float]:
    """Gradients above the first layer's weights, given that layer's sums ``first`` (rows x units).

    Returns the gradient by those sums, ``dA`` of the later layers, ``db`` of all layers and the
    loss. What the inputs look like is left to the caller, so they can be sparse.
    """
    n = first.shape[0]
    acts, pre = [None], [first]
    L = len(net.A)
    mask = None
    for k in range(1, L):
        h = _act(net.activation, pre[-1])
        if k == L - 1 and dropout > 0 and rng is not None:
            mask = (rng.random(h.shape) >= dropout) / (1.0 - dropout)
            h = h * mask
        acts.append(h)
        pre.append(h @ net.A[k].T + net.b[k])
    out = pre[-1]
    if loss == "squared":
        diff = out - Y
        value = float(np.mean(np.sum(diff * diff, axis=1)))
        g = 2.0 * diff / n
    else:
        logs = log_softmax(out)
        value = float(-np.mean(np.sum(Y * logs, axis=1)))
        g = (np.exp(logs) - Y) / n
    dA, db = [None] * L, [None] * L
    for k in range(L - 1, -1, -1):
        db[k] = g.sum(axis=0)
        if k > 0:
            dA[k] = g.T @ acts[k]
            g = g @ net.A[k]
            if k == L - 1 and mask is not None:
                g = g * mask
            if net.activation == "relu":
                g = g * (pre[k - 1] > 0)
            elif net.activation == "tanh":
                g = g * (1.0 - np.tanh(pre[k - 1]) ** 2)
            else:
                s = 1.0 / (1.0 + np.exp(-pre[k - 1]))
                g = g * s * (1 - s)
    return g, dA[1:], db, value


def log_softmax(out: np.ndarray) -> np.ndarray:
    """Logarithms of each row's class probabilities; finite for finite outputs."""
    z = out - out.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))
