"""Python workers that give memory back when a task ends.

Spark keeps its Python workers between stages. What a task has freed stays
with the process, so the workers of a long chain of jobs would each hold the
most that any of their tasks has needed.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def release_memory() -> None:
    """Return freed memory to the system, where its C library can do that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``rows.mapInArrow(run, schema)``, with memory released after each task."""

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return rows.mapInArrow(tidy, schema)
