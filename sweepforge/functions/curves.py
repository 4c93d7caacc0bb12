"""Array expressions over per-epoch loss histories (ARRAY<DOUBLE>).

Histories are short (one value per epoch), so each run's curve is processed
with higher-order array functions inside its own row: no window over the
whole table and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import col_, is_finite

# Convergence band: relative tolerance around the final loss, with a floor.
CONVERGENCE_RELATIVE_TOLERANCE = 0.01
CONVERGENCE_ABSOLUTE_FLOOR = 1e-4


def last_value(h) -> Column:
    """Last element of a history; NULL when the history is NULL or empty."""
    return F.try_element_at(col_(h), F.lit(-1))


def history_size(h) -> Column:
    """Number of elements; 0 for a NULL history."""
    return F.when(col_(h).isNull(), F.lit(0)).otherwise(F.size(col_(h)))


def min_finite(h) -> Column:
    """Least finite element (NULL when there is none)."""
    return F.array_min(F.filter(col_(h), lambda x: is_finite(x)))


def band_tolerance(final) -> Column:
    """Half-width of the convergence band around ``final``."""
    return F.greatest(F.lit(CONVERGENCE_ABSOLUTE_FLOOR),
                      F.lit(CONVERGENCE_RELATIVE_TOLERANCE) * F.abs(col_(final)))


def convergence_epoch(h) -> Column:
    """First 1-based epoch from which the loss stays within the final band.

    ``min(size, 1 + last epoch whose value is NaN or outside [f - tol, f + tol])``,
    1 when no epoch is outside; ``size`` when the final value is not finite;
    NULL for a NULL or empty history.
    """
    h = col_(h)
    f = last_value(h)
    tol = band_tolerance(f)
    n = F.size(h)
    last_out = F.array_max(F.transform(
        h, lambda x, i: F.when(F.isnan(x) | (x < f - tol) | (x > f + tol), i + 1).otherwise(0)))
    conv = F.least(n, F.lit(1) + F.coalesce(last_out, F.lit(0)))
    return (F.when(h.isNull() | (n == 0), F.lit(None).cast("int"))
            .when(~is_finite(f), n)
            .otherwise(conv)).cast("int")


#: State of the early-stopping rule: last epoch walked, best losses, stall counters and the stop, if any.
STOP_FOLD = T.StructType([
    T.StructField("e", T.IntegerType()), T.StructField("best", T.DoubleType()),
    T.StructField("best_epoch", T.IntegerType()), T.StructField("wait", T.IntegerType()),
    T.StructField("streak", T.IntegerType()), T.StructField("best_train", T.DoubleType()),
    T.StructField("stop", T.IntegerType())])


def stop_fold(val, train, patience, min_delta, guard, epochs=None, start=None) -> Column:
    """State of the early-stopping rule (a ``STOP_FOLD``) after a stretch of a run's history.

    Walks epochs in order, from the state ``start`` or, where that is missing,
    with ``best = +inf``.  Epoch ``e`` improves when
    ``val < best - min_delta`` (NaN never): best and best_epoch move and the
    stall counters reset.  Otherwise, within the warm-up guard the counters
    reset; after it ``wait`` grows and ``streak`` grows while training loss
    still improves.  The walk stops at the first ``e > guard`` with
    ``wait >= patience``; its state then stays as it is.

    Epoch numbers are the 1-based positions, or the values of ``epochs``
    (an array aligned with ``val``) when given, so logged curves with gaps
    keep their own epoch labels.
    """
    val = col_(val)
    train = col_(train)
    patience = F.lit(patience) if not isinstance(patience, Column) else patience
    min_delta = F.lit(float(min_delta)) if not isinstance(min_delta, Column) else min_delta
    guard = F.lit(guard) if not isinstance(guard, Column) else guard
    inf = F.lit(float("inf"))
    init = F.struct(
        F.lit(0).alias("e"), inf.alias("best"), F.lit(None).cast("int").alias("best_epoch"),
        F.lit(0).alias("wait"), F.lit(0).alias("streak"), inf.alias("best_train"),
        F.lit(None).cast("int").alias("stop"))
    train_arr = F.coalesce(train, F.array_repeat(F.lit(None).cast("double"), F.size(val)))
    if epochs is None:
        labels = F.when(F.size(val) > 0, F.sequence(F.lit(1), F.size(val))).otherwise(
            F.array().cast("array<int>"))
    else:
        labels = col_(epochs)
    pairs = F.arrays_zip(val.alias("v"), train_arr.alias("t"), labels.alias("ep"))

    def step(acc, p):
        e = p["ep"]
        v = p["v"]
        t = p["t"]
        stopped = acc["stop"].isNotNull()
        improves = v.isNotNull() & ~F.isnan(v) & (v < acc["best"] - min_delta)
        t_improves = t.isNotNull() & ~F.isnan(t) & (t < acc["best_train"] - min_delta)
        best_train = F.when(t_improves, t).otherwise(acc["best_train"])
        in_guard = e <= guard
        wait = (F.when(improves, 0).when(in_guard, 0).otherwise(acc["wait"] + 1))
        streak = (F.when(improves, 0).when(in_guard, 0)
                  .when(t_improves, acc["streak"] + 1).otherwise(0))
        best = F.when(improves, v).otherwise(acc["best"])
        best_epoch = F.when(improves, e).otherwise(acc["best_epoch"])
        stop = F.when((e > guard) & (wait >= patience), e)
        nxt = F.struct(e.alias("e"), best.alias("best"), best_epoch.alias("best_epoch"),
                       wait.alias("wait"), streak.alias("streak"),
                       best_train.alias("best_train"), stop.alias("stop"))
        return F.when(stopped, acc).otherwise(nxt)

    return F.aggregate(pairs, init if start is None else F.coalesce(start, init), step)


def stop_replay(val, train, patience, min_delta, guard, epochs=None) -> Column:
    """Early stopping replayed over a whole history; see :func:`stop_fold` for the rule.

    Returns a struct ``(stop_epoch, best_epoch, best_val, streak, improved)``
    where ``stop_epoch`` is NULL when the run never stops.
    """
    folded = stop_fold(val, train, patience, min_delta, guard, epochs)
    return F.struct(
        folded["stop"].alias("stop_epoch"),
        folded["best_epoch"].alias("best_epoch"),
        folded["best"].alias("best_val"),
        folded["streak"].alias("streak"),
        folded["best_epoch"].isNotNull().alias("improved"))
