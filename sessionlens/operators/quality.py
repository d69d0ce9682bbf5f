"""Data-quality checks on the attempt log and on stored feature tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.schemas import KEY, LEAVE_COUNT_COLUMNS, QUALITY_REASONS, SESSION_ATTRIBUTES

CHECKED_ATTRIBUTES = SESSION_ATTRIBUTES + QUALITY_REASONS


def _unpivot(df: DataFrame, ids: list[str], cols: list[str], name: str, value: str) -> DataFrame:
    return df.unpivot(ids, cols, name, value)


def sessions_with_conflicting_attributes(attempts: DataFrame, attributes: list[str] = CHECKED_ATTRIBUTES) -> DataFrame:
    """Sessions whose rows hold two or more distinct non-NULL values of an attribute.

    A first aggregation keeps the smallest and largest value and the NULL
    count of every attribute per session; only sessions where some
    smallest and largest differ are scanned again to count their distinct
    values exactly. Text compares exactly.
    """
    summary = attempts.groupBy(KEY).agg(
        *[F.count_if(F.col(a).isNull()).alias(f"{a}__nulls") for a in attributes],
        *[(F.min(a) != F.max(a)).alias(f"{a}__conflict") for a in attributes],
    )
    flagged = summary.select(
        KEY,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("attribute"), F.col(f"{a}__nulls").alias("null_rows"), F.col(f"{a}__conflict").alias("c"))
                    for a in attributes
                ]
            )
        ).alias("x"),
    ).where(F.col("x.c")).select(KEY, "x.attribute", "x.null_rows")
    sessions = flagged.select(KEY).distinct()
    rows = attempts.join(sessions, attempts[KEY].eqNullSafe(sessions[KEY]), "left_semi")
    texts = rows.select(KEY, *[F.col(a).cast("string").alias(a) for a in attributes])
    long = _unpivot(texts, [KEY], attributes, "attribute", "value")
    distinct = long.groupBy(KEY, "attribute").agg(F.count_distinct("value").alias("distinct_values")).alias("d")
    conflicts = flagged.select(F.col(KEY).alias("_k"), F.col("attribute").alias("_a"), F.col("null_rows")).alias("f")
    cond = F.col(f"d.{KEY}").eqNullSafe(F.col("f._k")) & (F.col("d.attribute") == F.col("f._a"))
    return distinct.join(conflicts, cond).select(
        F.col(f"d.{KEY}").alias(KEY), F.col("d.attribute"), F.col("d.distinct_values"), F.col("f.null_rows").cast("bigint").alias("null_rows")
    )


def repeated_attempt_rows(attempts: DataFrame) -> DataFrame:
    """Attempt rows that occur more than once, all columns equal (NULL equal to NULL)."""
    return (
        attempts.groupBy(*attempts.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("session_exercise_result_id", KEY, "copies")
    )


def _row_struct(df: DataFrame):
    return F.struct(*[F.col(c) for c in df.columns])


def duplicate_keys(df: DataFrame, table_name: str, key: str = KEY) -> DataFrame:
    """Keys carried by two or more rows of ``df``, with whether those rows are identical.

    Rows are identical when their smallest and largest whole-row values are
    equal; struct comparison treats NULL as equal to NULL and NaN as equal
    to NaN.
    """
    # A cheap count finds the repeated keys first; only their rows are
    # compared as whole rows. The NULL key is matched null-safely.
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    repeated = df.join(counts.select(F.col(key).alias("_k")), df[key].eqNullSafe(F.col("_k")), "left_semi")
    row = _row_struct(repeated)
    agg = repeated.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.select(
        F.lit(table_name).alias("table_name"), F.col(key), F.col("rows"), F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def duplicate_feature_keys(tables: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Repeated keys of several feature tables, one block per table name."""
    out = None
    for name, df in tables.items():
        part = duplicate_keys(df, name, key)
        out = part if out is None else out.unionByName(part)
    return out


COUNT_AND_SUM_COLUMNS = LEAVE_COUNT_COLUMNS + ["prescribed_repeats", "training_time", "number_exercises", "number_of_distinct_exercises"]


def feature_table_checks(features: DataFrame, key: str = KEY, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per feature row and failed check.

    Checks: ``null_key``, ``repeated_key`` (every row of a repeated key),
    ``reasons_exceed_exercises``, ``distinct_exceeds_exercises``,
    ``negative_value`` and ``ratio_nan``. NULL values fail no check except
    ``null_key``. Repeated keys are found with an aggregation and joined
    back, so a heavily repeated key is spread by the join's skew handling
    instead of sorted in one window task.
    """
    repeated = features.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    marked = features.join(repeated.select(key, F.lit(True).alias("_repeated")), key, "left")
    reasons_total = sum((F.col(c) for c in LEAVE_COUNT_COLUMNS[1:]), F.col(LEAVE_COUNT_COLUMNS[0]))
    negative = F.greatest(*[F.col(c) < 0 for c in COUNT_AND_SUM_COLUMNS])
    checks = [
        ("null_key", F.col(key).isNull()),
        ("repeated_key", F.col("_repeated").isNotNull()),
        ("reasons_exceed_exercises", reasons_total > F.col("number_exercises")),
        ("distinct_exceeds_exercises", F.col("number_of_distinct_exercises") > F.col("number_exercises")),
        ("negative_value", negative),
        ("ratio_nan", F.isnan("perc_correct_repeats")),
    ]
    names = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return marked.select(F.col(key), *keep, F.explode(names).alias("check_name"))


def feature_checks_job(features: DataFrame, quarantine_path: str, key: str = KEY) -> DataFrame:
    """Write the failing rows, whole and with their check names, to a quarantine table."""
    whole = features.withColumn("row", F.struct(*[F.col(c) for c in features.columns]))
    failed = feature_table_checks(whole, key, keep=("row",))
    failed.write.mode("overwrite").parquet(quarantine_path)
    return failed.sparkSession.read.parquet(quarantine_path)
