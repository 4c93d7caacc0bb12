"""Intermediate tables in the shared work folder, and broadcasts of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepforge.session import work_path

#: A table is broadcast only in blocks of about this many bytes.
BROADCAST_BYTES = 32 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage, so later stages never recompute what lies before, also
    when an executor is lost.
    """
    path = work_path(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_blocks(table: DataFrame, row_bytes: Column, key: Column,
                     limit: int = BROADCAST_BYTES) -> list[DataFrame]:
    """Split ``table`` by a hash of ``key`` into blocks small enough to broadcast.

    The size is measured first. A small table gives one block; a larger one
    gives more blocks, and the caller unions one broadcast join per block.
    """
    total = table.agg(F.sum(row_bytes)).first()[0] or 0
    n = max(1, math.ceil(total / limit))
    if n == 1:
        return [F.broadcast(table)]
    return [F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(n)) == i)) for i in range(n)]
