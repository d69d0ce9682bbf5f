"""Compare two keyed tables (for example two feature runs) column by column.

Rows of both sides are tagged and unioned, then grouped by key once: the
group carries each side's row count and row. A key is *shared* when it is
not NULL and occurs exactly once on each side; only shared keys are
compared cell by cell, while one-sided and repeated keys are reported on
their own. The grouping aggregates partially before its shuffle, so even
a heavily repeated key never reaches one task as raw rows.

Cells are equal when both are missing (NULL, or NaN in floating columns)
or both hold the same value; text compares exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.functions.printing import report_text
from sessionlens.schemas import KEY

# Text that stands for a missing value in some feature runs.
SENTINEL = "None"


def common_columns(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Columns present in both schemas with their SQL type names on each side."""
    a = {f.name: f.dataType.simpleString() for f in actual.schema.fields}
    rows = [(f.name, f.dataType.simpleString(), a[f.name]) for f in expected.schema.fields if f.name in a]
    schema = "column_name string, expected_type string, actual_type string"
    return expected.sparkSession.createDataFrame(rows, schema)


def shared_columns(expected: DataFrame, actual: DataFrame, key: str = KEY) -> list[str]:
    """Non-key columns present in both tables, in the expected table's order."""
    return [c for c in expected.columns if c in set(actual.columns) and c != key]


def _is_float(t: T.DataType) -> bool:
    return isinstance(t, (T.DoubleType, T.FloatType))


def _missing_as_null(c: Column, t: T.DataType) -> Column:
    return F.when(~F.isnan(c), c) if _is_float(t) else c


def paired_rows(expected: DataFrame, actual: DataFrame, columns: Sequence[str], key: str = KEY, nan_is_null: bool = True) -> DataFrame:
    """One row per key: row counts on each side and, for single rows, the rows.

    Output columns: key, ``n_expected``, ``n_actual``, ``e`` and ``a``
    (structs of ``columns``; taken from one of the key's rows). With
    ``nan_is_null`` NaN is read as a missing value, like NULL.
    """
    etypes = {f.name: f.dataType for f in expected.schema.fields}
    atypes = {f.name: f.dataType for f in actual.schema.fields}

    def row_of(types: dict) -> Column:
        if nan_is_null:
            return F.struct(*[_missing_as_null(F.col(c), types[c]).alias(c) for c in columns])
        return F.struct(*[F.col(c) for c in columns])

    def empty_row(types: dict) -> Column:
        return F.lit(None).cast(T.StructType([T.StructField(c, types[c]) for c in columns]))

    e = expected.select(F.col(key), F.lit(1).alias("_ne"), F.lit(0).alias("_na"), row_of(etypes).alias("e"), empty_row(atypes).alias("a"))
    a = actual.select(F.col(key), F.lit(0).alias("_ne"), F.lit(1).alias("_na"), empty_row(etypes).alias("e"), row_of(atypes).alias("a"))
    return e.unionByName(a).groupBy(key).agg(
        F.sum("_ne").alias("n_expected"), F.sum("_na").alias("n_actual"), F.max("e").alias("e"), F.max("a").alias("a")
    )


def _shared(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.where(F.col(key).isNotNull() & (F.col("n_expected") == 1) & (F.col("n_actual") == 1))


def _differs(e: Column, a: Column) -> Column:
    return ~e.eqNullSafe(a)


def diff_columns(expected: DataFrame, actual: DataFrame, key: str = KEY) -> DataFrame:
    """Shared columns that differ on any shared key, with the number of such keys."""
    cols = shared_columns(expected, actual, key)
    shared = _shared(paired_rows(expected, actual, cols, key), key)
    counts = shared.agg(*[F.count_if(_differs(F.col(f"e.{c}"), F.col(f"a.{c}"))).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "differing_rows")
    return long.where(F.col("differing_rows") > 0)


def diff_cells(expected: DataFrame, actual: DataFrame, columns: Sequence[str] | None = None, key: str = KEY) -> DataFrame:
    """Key, column and both values as text for every differing cell of shared keys."""
    shared_cols = shared_columns(expected, actual, key)
    cols = list(columns) if columns is not None else shared_cols
    unknown = set(cols) - set(shared_cols)
    if unknown:
        raise ValueError(f"columns not shared by both tables: {sorted(unknown)}")
    etypes = {f.name: f.dataType for f in expected.schema.fields}
    atypes = {f.name: f.dataType for f in actual.schema.fields}
    shared = _shared(paired_rows(expected, actual, cols, key), key)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                report_text(F.col(f"e.{c}"), etypes[c]).alias("expected"),
                report_text(F.col(f"a.{c}"), atypes[c]).alias("actual"),
                _differs(F.col(f"e.{c}"), F.col(f"a.{c}")).alias("d"),
            )
            for c in cols
        ]
    )
    return shared.select(F.col(key), F.inline(F.filter(cells, lambda x: x["d"]))).drop("d")


def hide_sentinel_pairs(cells: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Drop difference rows where each side is missing or the sentinel text."""
    def blank(c: Column) -> Column:
        return c.isNull() | (c == F.lit(sentinel))

    return cells.where(~(blank(F.col("expected")) & blank(F.col("actual"))))


def diff_ignoring_sentinel(expected: DataFrame, actual: DataFrame, key: str = KEY, sentinel: str = SENTINEL) -> DataFrame:
    """Differing cells over all shared columns, without missing-against-sentinel pairs."""
    return hide_sentinel_pairs(diff_cells(expected, actual, None, key), sentinel)


def align_tables(expected: DataFrame, actual: DataFrame, key: str = KEY, how: str = "inner") -> DataFrame:
    """Expected and actual values side by side per key, for the shared columns.

    ``inner`` keeps the shared keys (non-NULL, once on each side); ``full``
    keeps every key, with NULL values on a side that lacks it. Values are
    unchanged (NaN stays NaN); columns are ``expected_<c>`` and ``actual_<c>``.
    """
    cols = shared_columns(expected, actual, key)
    pairs = paired_rows(expected, actual, cols, key, nan_is_null=False)
    if how == "inner":
        pairs = _shared(pairs, key)
    elif how != "full":
        raise ValueError("how must be 'inner' or 'full'")
    return pairs.select(
        F.col(key), *[F.col(f"e.{c}").alias(f"expected_{c}") for c in cols], *[F.col(f"a.{c}").alias(f"actual_{c}") for c in cols]
    )


def diff_masked(expected: DataFrame, actual: DataFrame, key: str = KEY) -> DataFrame:
    """Every shared key and shared column side by side, with equal cells blanked.

    A cell pair is NULL on both sides where the values are equal (both
    missing counts as equal); where they differ both values are kept.
    """
    cols = shared_columns(expected, actual, key)
    shared = _shared(paired_rows(expected, actual, cols, key), key)
    out = [F.col(key)]
    for c in cols:
        differs = _differs(F.col(f"e.{c}"), F.col(f"a.{c}"))
        out += [F.when(differs, F.col(f"e.{c}")).alias(f"expected_{c}"), F.when(differs, F.col(f"a.{c}")).alias(f"actual_{c}")]
    return shared.select(*out)


def common_sessions(expected: DataFrame, actual: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct non-NULL keys present in both tables."""
    return expected.select(key).where(F.col(key).isNotNull()).intersect(actual.select(key))


def restrict_to_common_keys(expected: DataFrame, actual: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``expected`` whose key appears in ``actual``; NULL never matches."""
    # Keys are de-duplicated first, so a heavily repeated key on the actual
    # side does not multiply the join's build side.
    return expected.join(actual.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def key_counts(expected: DataFrame, actual: DataFrame, key: str = KEY) -> DataFrame:
    """Row counts of each key (NULL one key) on both sides."""
    e = expected.select(F.col(key), F.lit(1).alias("_ne"), F.lit(0).alias("_na"))
    a = actual.select(F.col(key), F.lit(0).alias("_ne"), F.lit(1).alias("_na"))
    return e.unionByName(a).groupBy(key).agg(F.sum("_ne").alias("n_expected"), F.sum("_na").alias("n_actual"))


def one_sided_keys(expected: DataFrame, actual: DataFrame, key: str = KEY) -> DataFrame:
    """Non-NULL keys found in only one table, with the side and its row count."""
    counts = key_counts(expected, actual, key).where(F.col(key).isNotNull())
    return counts.where((F.col("n_expected") == 0) | (F.col("n_actual") == 0)).select(
        F.col(key),
        F.when(F.col("n_actual") == 0, F.lit("expected")).otherwise(F.lit("actual")).alias("side"),
        F.greatest("n_expected", "n_actual").cast("bigint").alias("rows"),
    )


def _close(e: Column, a: Column, t: T.DataType, rel_tol: float) -> Column:
    if not _is_float(t):
        return e.eqNullSafe(a)
    both_missing = e.isNull() & a.isNull()
    # NaN compares equal to NaN in Spark, so the tolerance test is kept to
    # numbers; NaN matches only NaN through the null-safe equality.
    # An infinite value is close to itself alone.
    infinite = F.lit(float("inf"))
    numbers = ~F.isnan(e) & ~F.isnan(a) & (F.abs(e) != infinite) & (F.abs(a) != infinite)
    near = numbers & (F.abs(e - a) <= F.lit(rel_tol) * F.greatest(F.abs(e), F.abs(a)))
    return both_missing | F.coalesce(e.eqNullSafe(a) | near, F.lit(False))


def tables_match(expected: DataFrame, actual: DataFrame, key: str = KEY, rel_tol: float = 1e-5) -> DataFrame:
    """One row: whether the tables hold the same rows by key, and why not.

    Integer width is ignored by comparing values, floating values match
    within ``rel_tol`` relative error, NaN matches NaN and NULL matches
    NULL. The NULL key counts as one key.
    """
    etypes = {f.name: f.dataType for f in expected.schema.fields}
    cols = shared_columns(expected, actual, key)
    pairs = paired_rows(expected, actual, cols, key, nan_is_null=False)
    same = F.lit(True)
    for c in cols:
        same = same & _close(F.col(f"e.{c}"), F.col(f"a.{c}"), etypes[c], rel_tol)
    single = (F.col("n_expected") == 1) & (F.col("n_actual") == 1)
    summary = pairs.agg(
        F.count_if(F.col("n_actual") == 0).alias("missing_rows"),
        F.count_if(F.col("n_expected") == 0).alias("extra_rows"),
        F.count_if((F.col("n_expected") > 1) | (F.col("n_actual") > 1)).alias("repeated_keys"),
        F.count_if(single & ~same).alias("changed_rows"),
    )
    ok = (F.col("missing_rows") + F.col("extra_rows") + F.col("repeated_keys") + F.col("changed_rows")) == 0
    return summary.select(ok.alias("matches"), "missing_rows", "extra_rows", "repeated_keys", "changed_rows")


def compare_feature_runs(expected: DataFrame, actual: DataFrame, key: str = KEY, sentinel: str = SENTINEL) -> DataFrame:
    """Every differing cell of shared keys and columns, hiding missing-against-sentinel pairs."""
    return diff_ignoring_sentinel(expected, actual, key, sentinel)


def compare_job(expected: DataFrame, actual: DataFrame, out_path: str, key: str = KEY, sentinel: str = SENTINEL) -> dict[str, DataFrame]:
    """Write the difference report, the one-sided keys and the repeated keys.

    Three tables are written under ``out_path``: ``cells``, ``one_sided``
    and ``repeated``; they are returned read back from storage.
    """
    from sessionlens.operators.quality import duplicate_feature_keys

    outputs = {
        "cells": compare_feature_runs(expected, actual, key, sentinel),
        "one_sided": one_sided_keys(expected, actual, key),
        "repeated": duplicate_feature_keys({"expected": expected, "actual": actual}, key),
    }
    spark = expected.sparkSession
    result = {}
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_path}/{name}")
        result[name] = spark.read.parquet(f"{out_path}/{name}")
    return result
