"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["banknote_scans", "building_surveys", "experiment_configs", "run_records",
          "epoch_log", "model_weights", "predictions"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("dict", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", v)
    if isinstance(v, float):
        f = float(v)
        if math.isnan(f):
            return ("nan", 0)
        return ("n", f)
    if v is None:
        return ("null", 0)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return ("o", str(v))


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = float(a[1]), float(b[1])
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= max(abs_, rel * max(abs(x), abs(y)))
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _key(row):
    # Sort on values rounded to 6 significant digits so float noise keeps the order.
    def k(x):
        if x[0] == "n" and isinstance(x[1], float):
            return ("n", float(f"{x[1]:.6g}"))
        if x[0] == "list":
            return ("list", tuple(k(y) for y in x[1]))
        return x
    return tuple(k(x) for x in row)


def assert_same_rows(spark_rows, duck_rows, columns):
    a = sorted((tuple(norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    b = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(columns, x, y):
            assert _close(u, v), f"row {i} column {c}: spark {u} vs sql {v}"
