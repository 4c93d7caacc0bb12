"""Batch scoring: dense projections, activations and whole layer stacks.

Small models (up to ``EXPRESSION_LIMIT`` weights) are compiled into plain
Column arithmetic, one projection per layer, so scoring runs in generated
JVM code with no Python worker.  Larger models run as one ``mapInArrow``
stage that multiplies Arrow batches with NumPy; either way each row is
scored independently, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.common import ACTIVATIONS
from . import nn

EXPRESSION_LIMIT = 1024


@dataclass
class Network:
    """A bias-free dense network: one ``(in, out)`` matrix and activation per layer."""
    weights: list
    activations: list

    @property
    def size(self) -> int:
        return int(sum(w.size for w in self.weights))

    @property
    def shapes(self) -> list:
        return [tuple(w.shape) for w in self.weights]

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [(k, int(i), int(j), float(w[i, j])) for k, w in enumerate(self.weights)
                for i in range(w.shape[0]) for j in range(w.shape[1])]
        return spark.createDataFrame(rows, "layer int, i int, j int, weight double")


def formula_network(sizes: list[int], activations: list[str]) -> Network:
    """The fixed test model: ``weight(l, i, j) = ((7i + 3j + 5l) mod 11 - 5) / 10``."""
    ws = []
    for k in range(len(sizes) - 1):
        i = np.arange(sizes[k])[:, None]
        j = np.arange(sizes[k + 1])[None, :]
        ws.append((((7 * i + 3 * j + 5 * k) % 11) - 5) / 10.0)
    return Network(ws, [a.lower() for a in activations])


def network_from_rows(rows, activations: list[str]) -> Network:
    """Build a network from collected ``(layer, i, j, weight)`` rows.

    Shapes follow the largest indexes seen per layer; missing entries are 0.
    """
    layers = {}
    for r in rows:
        layers.setdefault(r["layer"], []).append((r["i"], r["j"], r["weight"]))
    ws = []
    for k in sorted(layers):
        ent = layers[k]
        w = np.zeros((max(e[0] for e in ent) + 1, max(e[1] for e in ent) + 1))
        for i, j, v in ent:
            w[i, j] = v
        ws.append(w)
    return Network(ws, [a.lower() for a in activations])


def activation_column(name: str, x: Column) -> Column:
    """Element-wise activation as a Column; NULL stays NULL and NaN stays NaN."""
    name = name.lower()
    if name == "relu":
        return F.when(F.isnan(x), x).when(x > 0, x).when(x.isNotNull(), F.lit(0.0))
    if name == "sigmoid":
        lim = nn.SIGMOID_CLIP
        clipped = F.when(x < -lim, F.lit(-lim)).when(x > lim, F.lit(lim)).otherwise(x)
        return F.when(F.isnan(x), x).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(-clipped)))
    if name == "tanh":
        return F.tanh(x)
    if name == "linear":
        return x
    raise ValueError(f"unknown activation {name!r}")


def _linear(inputs: list[Column], w: np.ndarray, j: int) -> Column:
    z = None
    for i, x in enumerate(inputs):
        term = x * F.lit(float(w[i, j]))
        z = term if z is None else z + term
    return z


def dense_projection(df: DataFrame, inputs: list[str], w: np.ndarray,
                     out: str = "z") -> DataFrame:
    """``out = x @ w`` as an ARRAY<DOUBLE> column, without bias."""
    xs = [F.col(c).cast("double") for c in inputs]
    return df.withColumn(out, F.array(*[_linear(xs, w, j) for j in range(w.shape[1])]))


def activation_table(df: DataFrame, key: str, inputs: list[str]) -> DataFrame:
    """One row per (key, activation) with the activated input vector."""
    arr = F.array(*[F.col(c).cast("double") for c in inputs])
    def element_wise(name):
        return lambda x: activation_column(name, x)
    entries = [F.struct(F.lit(a).alias("activation"),
                        F.transform(arr, element_wise(a)).alias("values"))
               for a in ACTIVATIONS]
    return df.select(key, F.explode(F.array(*entries)).alias("e")).select(
        key, "e.activation", "e.values")


def score_expressions(df: DataFrame, inputs: list[str], net: Network,
                      out: str = "score") -> DataFrame:
    """Score with Column arithmetic, materialising each layer as its own projection."""
    cur = [F.col(c).cast("double") for c in inputs]
    tmp = []
    for k, (w, a) in enumerate(zip(net.weights, net.activations)):
        names = [f"_l{k}_{j}" for j in range(w.shape[1])]
        df = df.withColumns({n: activation_column(a, _linear(cur, w, j))
                             for j, n in enumerate(names)})
        tmp += names
        cur = [F.col(n) for n in names]
    df = df.withColumn(out, cur[0] if len(cur) == 1 else F.array(*cur))
    return df.drop(*tmp)


def score_arrow(df: DataFrame, inputs: list[str], net: Network, keep: list[str],
                out: str = "score") -> DataFrame:
    """Score with NumPy on Arrow batches (one Python stage, no shuffle)."""
    from ..session import ship_package
    ship_package(df.sparkSession)
    weights, acts = net.weights, net.activations
    width = weights[-1].shape[1]
    out_type = T.DoubleType() if width == 1 else T.ArrayType(T.DoubleType())
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(out, out_type)])
    sel = df.select(*keep, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(inputs)])
    d = len(inputs)

    def run(batches):
        with np.errstate(all="ignore"):
            yield from _run(batches)

    def _run(batches):
        for b in batches:
            x = np.column_stack([b.column(len(keep) + i).to_numpy(zero_copy_only=False)
                                 for i in range(d)]).astype(float)
            p = nn.predict(x, weights, acts)
            cols = [b.column(i) for i in range(len(keep))]
            col = pa.array(p[:, 0]) if width == 1 else pa.array(list(p))
            yield pa.RecordBatch.from_arrays(cols + [col], names=keep + [out])

    return sel.mapInArrow(run, schema)


def score(df: DataFrame, inputs: list[str], net: Network, keep: list[str],
          out: str = "score") -> DataFrame:
    """Raw model output per row; picks the JVM or Arrow path by model size."""
    if net.size <= EXPRESSION_LIMIT:
        return score_expressions(df.select(*keep, *[c for c in inputs if c not in keep]),
                                 inputs, net, out).select(*keep, out)
    return score_arrow(df, inputs, net, keep, out)


# ------------------------------------------------------- models as columns

def activation_by_name(name: Column, x: Column) -> Column:
    """Activation chosen per row by its (trimmed, any-case) name; unknown gives NULL."""
    n = F.lower(F.trim(name))
    out = None
    for a in ACTIVATIONS:
        out = (F.when(n == F.lit(a), activation_column(a, x)) if out is None
               else out.when(n == F.lit(a), activation_column(a, x)))
    return out


def model_rows(weights: DataFrame) -> DataFrame:
    """One row per run: ``(run_id, layers)`` with each dense layer as weight columns.

    ``layers`` is ordered by layer index; layer ``k`` is an array of its
    output units, each the array of that unit's input weights.  As with
    :func:`network_from_rows`, a layer's shape follows its largest ``i`` and
    ``j`` and missing cells are 0; repeated cells count once (the largest
    weight).  Rows with negative indexes are ignored.  Each group is one
    model layer, so its size is bounded by the architecture, never by the
    data; thousands of checkpoints are built in parallel and stay on the
    executors.
    """
    cells = (weights.where((F.col("layer") >= 0) & (F.col("i") >= 0) & (F.col("j") >= 0))
             .groupBy("run_id", "layer", "i", "j").agg(F.max("weight").alias("w")))
    per_layer = cells.groupBy("run_id", "layer").agg(
        (F.max("i") + 1).alias("n_in"), (F.max("j") + 1).alias("n_out"),
        F.map_from_entries(F.collect_list(F.struct(F.struct("i", "j"), "w"))).alias("m"))
    cols = F.transform(
        F.sequence(F.lit(0), F.col("n_out") - 1),
        lambda j: F.transform(F.sequence(F.lit(0), F.col("n_in") - 1),
                              lambda i: F.coalesce(
                                  F.try_element_at(F.col("m"), F.struct(i.alias("i"),
                                                                        j.alias("j"))),
                                  F.lit(0.0))))
    layer = F.struct(F.col("layer"), cols.alias("cols"))
    return (per_layer.groupBy("run_id")
            .agg(F.array_sort(F.collect_list(layer)).alias("_l"),
                 F.max("layer").alias("_top"))
            .select("run_id",
                    F.when(F.size("_l") == F.col("_top") + 1,
                           F.transform("_l", lambda l: l["cols"])).alias("layers")))


def stack_fits(layers: Column, activations: Column, inputs: Column) -> Column:
    """True when the layers chain from ``inputs`` features to one output and
    there is one activation per layer."""
    n = F.size(layers)
    ins = F.transform(layers, lambda l: F.size(F.element_at(l, 1)))
    outs = F.transform(layers, lambda l: F.size(l))
    chained = F.forall(F.zip_with(F.slice(ins, 2, F.greatest(n - 1, F.lit(0))),
                                  F.slice(outs, 1, F.greatest(n - 1, F.lit(0))),
                                  lambda a, b: a == b), lambda ok: ok)
    return F.coalesce(layers.isNotNull() & (n >= 1) & (F.size(activations) == n)
                      & (F.element_at(ins, 1) == inputs) & (F.element_at(outs, -1) == 1)
                      & chained, F.lit(False))


def forward(x: Column, layers: Column, activations: Column) -> Column:
    """Output of a per-row layer stack on the feature array ``x`` (JVM-side).

    Each layer maps ``h`` to ``act(h . column_j)`` for every output unit; the
    stack is folded with ``aggregate`` so models of any depth share one
    expression.  Returns the first output unit.
    """
    net = F.zip_with(layers, activations,
                     lambda c, a: F.struct(c.alias("cols"), a.alias("act")))

    def layer(h, lay):
        return F.transform(lay["cols"], lambda c: activation_by_name(
            lay["act"], F.aggregate(F.zip_with(h, c, lambda a, b: a * b), F.lit(0.0),
                                    lambda s, v: s + v)))
    return F.element_at(F.aggregate(net, x, layer), 1)
