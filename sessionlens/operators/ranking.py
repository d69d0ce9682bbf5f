"""Numbering rows inside groups without sending a whole group to one task.

``Window.partitionBy(group)`` sorts each group inside one task, so a group
holding a third of all rows becomes a third of the job in one task.
``number_within_groups`` gives the same ``row_number`` without that:

1. Range-partition the rows on the full ordering (group columns, then the
   order columns, then tie-breakers). Range bounds come from a sample, so
   a hot group is split across many partitions; rows stay in global order.
2. Inside each partition the rows are sorted, and
   ``monotonically_increasing_id`` increases with that order, so the
   position of a row inside its (group, partition) run is its id minus the
   run's smallest id.
3. A small table of runs (one row per group and partition that holds it)
   gives each run the number of rows of its group in earlier partitions.
   It has at most ``groups + partitions`` rows, so the window over it is
   bounded by the partition count per group.

Partition ids and row ids are only stable within one evaluation, so the
placed rows are checkpointed to the session's checkpoint folder before
they are read twice; every later use sees the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.operators.features import KEY, NAME, ORDER, tie_break


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    out_col: str = "row_num",
    num_partitions: int | None = None,
    out_type: str = "int",
) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... inside each group in ``order_by`` order.

    NULL group values form their own group. Rows that tie on every
    ordering column take their numbers in an unspecified order. Groups of
    more than two billion rows need ``out_type`` "long".
    """
    groups = [F.col(c) for c in group_cols]
    ordering = [g.asc_nulls_first() for g in groups] + list(order_by)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Group values are compared null-safely through a struct key, so the
    # NULL group joins back to its own run.
    gkey = F.struct(*groups)
    runs = placed.groupBy(gkey.alias("_g"), F.col("_part")).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = placed.withColumn("_g", gkey).join(runs.select("_g", "_part", "_first", "_offset"), ["_g", "_part"])
    number = (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).cast(out_type)
    return joined.withColumn(out_col, number).drop("_g", "_part", "_pos", "_first", "_offset")


def rank_exercises_by_errors(attempts: DataFrame, tie_seed: int | None = None) -> DataFrame:
    """Number each session's exercises by total wrong repetitions, largest first.

    NULL totals come last; ties are ordered by name (NULL last) so reruns
    give the same numbers, or by a seeded hash with ``tie_seed``.
    """
    totals = attempts.groupBy(KEY, NAME).agg(F.sum("wrong_repeats").alias("total_wrong_repeats"))
    ranked = number_within_groups(
        totals,
        [KEY],
        [F.col("total_wrong_repeats").desc_nulls_last(), tie_break(tie_seed).asc(), F.col(NAME).asc_nulls_last()],
        out_col="rank_incorrect",
    )
    return ranked.select(KEY, NAME, "total_wrong_repeats", "rank_incorrect")


def rank_skipped_exercises(attempts: DataFrame) -> DataFrame:
    """Number each session's skipped attempts by exercise order, NULL order last."""
    skipped = attempts.where(F.col("leave_exercise").isNotNull()).select(KEY, "session_exercise_result_id", NAME, ORDER)
    ranked = number_within_groups(
        skipped,
        [KEY],
        [F.col(ORDER).asc_nulls_last(), F.col(NAME).asc_nulls_last(), F.col("session_exercise_result_id").asc_nulls_last()],
    )
    return ranked.select(KEY, "session_exercise_result_id", NAME, ORDER, "row_num")
