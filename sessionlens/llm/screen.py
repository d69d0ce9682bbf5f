"""Screens: fixed-size bit maps that tell most rows without a match from the others.

A screen never changes a result. Rows that it lets through still meet in an
exact join; the others are spared the shuffle. Its size doesn't depend on
the data, so it can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26  # 8 MB


def build(rows: DataFrame, key: Column, bits: int = BITS) -> Broadcast:
    """Marks the upper ``bits`` bits of every 64-bit ``key``; the driver gets at most ``2**(bits - 6)`` words.

    They come as Arrow columns, of 16 bytes a word; as Python rows they would take ten times that.
    """
    slots = rows.select(F.shiftrightunsigned(key, 64 - bits).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("marks")).toArrow()
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[words["word"].to_numpy()] = words["marks"].to_numpy().view(np.uint64)
    return rows.sparkSession.sparkContext.broadcast(out)


def marked(screen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for keys (unsigned) that the screen can't rule out."""
    slot = keys >> np.uint64(58 - (len(screen).bit_length() - 1))
    return (screen[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _may_match(sent: Broadcast, column: str) -> Column:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(marked(sent.value, keys.to_numpy(np.int64).view(np.uint64)))

    return F.pandas_udf(run, "boolean")(F.xxhash64(column))


def split(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` that surely have no partner in ``keys`` (one column), and the others."""
    may_match = _may_match(build(keys, F.xxhash64(keys.columns[0])), column)
    return rows.where(~may_match), rows.where(may_match)


def without(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` isn't in ``keys`` (one column); rows with NULL there stay."""
    sure, others = split(rows, keys, column)
    gone = keys.toDF("__gone").distinct()
    return sure.unionByName(others.join(gone, F.col(column) == F.col("__gone"), "left_anti"))
