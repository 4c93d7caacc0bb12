"""Small Column-expression helpers shared by the operators.

All helpers build JVM-side expressions, so the operators that use them stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical optimizer names and the aliases that mean momentum.
OPTIMIZERS = ["sgd", "momentum", "adabelief"]
MOMENTUM_ALIASES = ["momentum_sgd", "momentumsgd"]

ACTIVATIONS = ["relu", "sigmoid", "tanh", "linear"]
CLASSIFICATION_LOSSES = ["bce", "binary_crossentropy", "binary_cross_entropy"]
REGRESSION_LOSSES = ["mse", "mean_squared_error"]
TASKS = ["classification", "regression"]

POS_INF = float("inf")
NEG_INF = float("-inf")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """NULL or NaN (a missing value in a DOUBLE column)."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def is_finite(c) -> Column:
    """Neither NULL, NaN nor infinite."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(POS_INF)) & (c != F.lit(NEG_INF))


def norm_name(c) -> Column:
    """Names compare trimmed of spaces and in any case."""
    return F.lower(F.trim(col_(c)))


def canonical_optimizer(c) -> Column:
    """Trimmed, lower-cased optimizer name with the momentum aliases folded.

    Unknown names are returned trimmed and lower-cased.
    """
    n = norm_name(c)
    return F.when(n.isin(*MOMENTUM_ALIASES), F.lit("momentum")).otherwise(n)


def strict_optimizer(c) -> Column:
    """Like :func:`canonical_optimizer` but NULL for names outside the list."""
    n = canonical_optimizer(c)
    return F.when(n.isin(*OPTIMIZERS), n)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def order_hash(seed: int, salt: str, *keys) -> Column:
    """A 64-bit pseudo-random order value that depends only on the arguments.

    Used wherever rows need a reproducible shuffle: the value is the same on
    any partitioning and input order.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[col_(k) for k in keys])
