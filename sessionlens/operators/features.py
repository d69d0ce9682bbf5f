"""Session features: one row per session from the raw attempt log.

``session_features`` aggregates the log once per session, and once more per
(session, exercise) for the wrong repetitions alone, so that the session
attributes are shuffled only once; the two meet in a join by session.

Stored tables that grow by batches keep the same aggregates as partials:

1. ``exercise_partials`` has one row per session, with the wrong repetitions
   of each of its exercises in a list. Every other column is a sum, a
   count, a max or a min, so partials of the same session from different
   batches merge by aggregating again (``merge_partials``).
2. ``features_from_partials`` derives the ratio, the distinct count, the most
   incorrect exercise and the first skipped exercise row by row.

All stages aggregate partially before their shuffle, so a session that
holds a large share of all rows is combined inside each map task and
never reaches a single task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.schemas import FEATURE_COLUMNS, KEY, LEAVE_REASONS, QUALITY_REASONS, SESSION_ATTRIBUTES

NAME = "exercise_name"
ORDER = "exercise_order"
EXERCISES = "_exercises"  # a session's exercises: their names and wrong repetitions
CHANGED = "_changed"  # marks partials that the latest batch has touched
# Text that marks a session whose largest wrong-repetition total is 0.
NO_MISTAKES = "None"

_SUMS = ["prescribed_repeats", "training_time", "_correct", "_answered"]


def _summed(name: str) -> Column:
    """The per-row value that partial sum ``name`` adds up."""
    if name == "_correct":
        return F.col("correct_repeats")
    if name == "_answered":
        return F.col("correct_repeats") + F.col("wrong_repeats")
    return F.col(name)


def _skip_key(order: Column, name: Column) -> Column:
    """Ordering key for the first skip: smallest order, NULL order last, then name."""
    return F.struct(order.isNull().alias("order_null"), order.alias("order"), name.isNull().alias("name_null"), name.alias("name"))


def _row_aggregates(reasons: Sequence[str]) -> list[Column]:
    skipped = F.col("leave_exercise").isNotNull()
    return (
        [F.count(F.lit(1)).alias("_rows")]
        + [F.count_if(F.col("leave_exercise") == F.lit(r)).alias(f"leave_exercise_{r}") for r in reasons]
        + [F.sum(_summed(name)).alias(name) for name in _SUMS]
        + [F.max(c).alias(c) for c in SESSION_ATTRIBUTES + QUALITY_REASONS]
        + [F.min(F.when(skipped, _skip_key(F.col(ORDER), F.col(NAME)))).alias("_first_skip")]
    )


def _wrong_totals(attempts: DataFrame) -> DataFrame:
    """Wrong repetitions per (session, exercise name). Rows without a session key have no exercise values."""
    return attempts.where(F.col(KEY).isNotNull()).groupBy(KEY, NAME).agg(F.sum("wrong_repeats").alias("_wrong"))


def exercise_partials(attempts: DataFrame, reasons: Sequence[str] = LEAVE_REASONS) -> DataFrame:
    """Mergeable aggregates per session, with a list of its exercises; a NULL key forms a group."""
    exercise = F.struct(F.col(NAME).alias("name"), F.col("_wrong").alias("wrong"))
    exercises = _wrong_totals(attempts).groupBy(KEY).agg(F.collect_list(exercise).alias(EXERCISES))
    return attempts.groupBy(KEY).agg(*_row_aggregates(reasons)).join(exercises, KEY, "left")


def _added_up(exercises: Column) -> Column:
    """One entry for each exercise name, with the sum of its wrong repetitions (NULL if all are)."""

    def total(name: Column) -> Column:
        same = F.filter(exercises, lambda x: x["name"].eqNullSafe(name))
        return F.aggregate(same, F.lit(None).cast("bigint"), lambda n, x: F.coalesce(n + x["wrong"], n, x["wrong"]))

    names = F.array_distinct(F.transform(exercises, lambda x: x["name"]))
    return F.transform(names, lambda name: F.struct(name.alias("name"), total(name).alias("wrong")))


def merge_partials(partials: DataFrame, reasons: Sequence[str] = LEAVE_REASONS) -> DataFrame:
    """Combine partial rows of the same session."""
    aggs = (
        [F.sum("_rows").alias("_rows")]
        + [F.sum(f"leave_exercise_{r}").alias(f"leave_exercise_{r}") for r in reasons]
        + [F.sum(name).alias(name) for name in _SUMS]
        + [F.max(c).alias(c) for c in SESSION_ATTRIBUTES + QUALITY_REASONS]
        + [F.min("_first_skip").alias("_first_skip"), F.collect_list(EXERCISES).alias("_lists")]
    )
    if CHANGED in partials.columns:
        aggs.append(F.max(CHANGED).alias(CHANGED))
    lists = F.col("_lists")
    exercises = F.when(F.size(lists) > 1, _added_up(F.flatten(lists))).otherwise(F.get(lists, F.lit(0)))
    return partials.groupBy(KEY).agg(*aggs).withColumn(EXERCISES, exercises).drop("_lists")


def tie_break(seed: int | None, name: Column | None = None) -> Column:
    """Order among exercises tied on wrong repetitions.

    Without a seed ties go to the smallest name; with a seed to the
    smallest seeded hash of (session, name), a repeatable random pick that
    does not depend on row order or partitioning.
    """
    if seed is None:
        return F.lit(0).cast("bigint")
    return F.xxhash64(F.lit(seed), F.col(KEY), F.col(NAME) if name is None else name)


def _worst_key(name: Column, wrong: Column, tie_seed: int | None) -> Column:
    """Ordering key for the most incorrect exercise: largest total, NULL total last, then ties."""
    return F.struct(
        wrong.isNull().alias("total_null"),
        (-wrong).alias("neg_total"),
        tie_break(tie_seed, name).alias("tie"),
        name.isNull().alias("name_null"),
        name.alias("name"),
    )


def _exercise_aggregates(tie_seed: int | None) -> list[Column]:
    """What a session's exercises say, from one row per exercise with its total ``_wrong``."""
    name, wrong = F.col(NAME), F.col("_wrong")
    return [
        F.count(name).alias("number_of_distinct_exercises"),
        F.max(wrong).alias("_max_wrong"),
        F.min_by(name, _worst_key(name, wrong, tie_seed)).alias("_worst"),
    ]


def features_from_partials(
    partials: DataFrame, reasons: Sequence[str] = LEAVE_REASONS, no_mistakes: str = NO_MISTAKES, tie_seed: int | None = None
) -> DataFrame:
    """The 33-column feature row per session from its merged partial row."""
    exercises = F.col(EXERCISES)
    per_session = partials.withColumns(
        {
            "number_of_distinct_exercises": F.size(F.filter(exercises, lambda x: x["name"].isNotNull())).cast("bigint"),
            "_max_wrong": F.array_max(F.transform(exercises, lambda x: x["wrong"])),
            "_worst": F.array_min(F.transform(exercises, lambda x: _worst_key(x["name"], x["wrong"], tie_seed)))["name"],
        }
    )
    return _finished(per_session, reasons, no_mistakes)


def _finished(per_session: DataFrame, reasons: Sequence[str], no_mistakes: str) -> DataFrame:
    """Feature rows from one row of aggregates per session."""
    keyed = F.col(KEY).isNotNull()

    def metric(c: str) -> Column:
        # Rows without a session key are kept with their attributes, but
        # they describe no session, so their counts read 0 and their
        # derived values NULL.
        return F.when(keyed, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0))

    ratio = F.try_divide(F.col("_correct"), F.col("_answered")).cast("double")
    most_incorrect = F.when(F.col("_max_wrong") == 0, F.lit(no_mistakes)).otherwise(F.col("_worst"))
    return per_session.select(
        F.col(KEY),
        *[F.col(c) for c in SESSION_ATTRIBUTES + QUALITY_REASONS],
        *[metric(f"leave_exercise_{r}").alias(f"leave_exercise_{r}") for r in reasons],
        metric("prescribed_repeats").alias("prescribed_repeats"),
        metric("training_time").alias("training_time"),
        F.when(keyed, ratio).alias("perc_correct_repeats"),
        metric("_rows").alias("number_exercises"),
        metric("number_of_distinct_exercises").alias("number_of_distinct_exercises"),
        F.when(keyed, most_incorrect).alias("exercise_with_most_incorrect"),
        F.when(keyed, F.col("_first_skip.name")).alias("first_exercise_skipped"),
    )


def session_features(attempts: DataFrame, reasons: Sequence[str] = LEAVE_REASONS, tie_seed: int | None = None) -> DataFrame:
    """Roll attempts up into one feature row per session (33 columns).

    ``tie_seed`` picks among exercises tied for most wrong repetitions by a
    seeded hash instead of by smallest name.
    """
    sessions = attempts.groupBy(KEY).agg(*_row_aggregates(reasons))
    exercises = _wrong_totals(attempts).groupBy(KEY).agg(*_exercise_aggregates(tie_seed))
    # Rows without a session key have no exercise values, so they need no partner.
    out = _finished(sessions.join(exercises, KEY, "left"), reasons, NO_MISTAKES)
    if list(reasons) == list(LEAVE_REASONS):
        out = out.select(*FEATURE_COLUMNS)
    return out


# ---------------------------------------------------------------------------
# Single-purpose views of the same rules, for callers that need one block.
# ---------------------------------------------------------------------------


def session_attributes(attempts: DataFrame) -> DataFrame:
    """One non-NULL value per session for each of the ten session attributes.

    ``max`` is used as a repeatable "any non-NULL value": it skips NULLs,
    returns the shared value when rows agree and does not depend on row or
    partition order.
    """
    return attempts.groupBy(KEY).agg(*[F.max(c).alias(c) for c in SESSION_ATTRIBUTES])


def quality_reason_flags(attempts: DataFrame) -> DataFrame:
    """One non-NULL value per session for each quality-reason flag."""
    return attempts.groupBy(KEY).agg(*[F.max(c).alias(c) for c in QUALITY_REASONS])


def leave_reason_counts(attempts: DataFrame, reasons: Sequence[str] = LEAVE_REASONS) -> DataFrame:
    """Per session, attempts left for each known reason (exact text match)."""
    return attempts.groupBy(KEY).agg(
        *[F.count_if(F.col("leave_exercise") == F.lit(r)).alias(f"leave_exercise_{r}") for r in reasons]
    )


def session_training_summary(attempts: DataFrame) -> DataFrame:
    """Per session: prescribed repeats, training time, accuracy ratio and attempts."""
    return attempts.groupBy(KEY).agg(
        F.coalesce(F.sum("prescribed_repeats"), F.lit(0)).alias("prescribed_repeats"),
        F.coalesce(F.sum("training_time"), F.lit(0)).alias("training_time"),
        F.try_divide(F.sum("correct_repeats"), F.sum(F.col("correct_repeats") + F.col("wrong_repeats"))).cast("double").alias("perc_correct_repeats"),
        F.count(F.lit(1)).alias("number_exercises"),
    )


def distinct_exercises(attempts: DataFrame) -> DataFrame:
    """Per session, the number of distinct non-NULL exercise names (exact text)."""
    return attempts.groupBy(KEY).agg(F.count_distinct(NAME).alias("number_of_distinct_exercises"))


def wrong_repeats_by_exercise(attempts: DataFrame) -> DataFrame:
    """Wrong repetitions and attempts per (session, exercise name)."""
    return attempts.groupBy(KEY, NAME).agg(
        F.sum("wrong_repeats").alias("total_wrong_repeats"),
        F.count(F.lit(1)).alias("attempts"),
    )


def most_incorrect_exercise(attempts: DataFrame, no_mistakes: str = NO_MISTAKES, tie_seed: int | None = None) -> DataFrame:
    """Per session, the exercise with the largest wrong-repetition total.

    Ties go to the smallest name (NULL last), or to a seeded random pick
    with ``tie_seed``; a largest total of 0 gives the text ``'None'``;
    when every total is NULL the smallest name wins.
    """
    totals = attempts.groupBy(KEY, NAME).agg(F.sum("wrong_repeats").alias("t"))
    t, name = F.col("t"), F.col(NAME)
    key = F.struct(t.isNull(), -t, tie_break(tie_seed), name.isNull(), name)
    return totals.groupBy(KEY).agg(F.max(t).alias("max_total_wrong_repeats"), F.min_by(name, key).alias("_worst")).select(
        KEY,
        "max_total_wrong_repeats",
        F.when(F.col("max_total_wrong_repeats") == 0, F.lit(no_mistakes)).otherwise(F.col("_worst")).alias("exercise_with_most_incorrect"),
    )


def skipped_exercises(attempts: DataFrame) -> DataFrame:
    """Every attempt left before its end (any non-NULL leave reason)."""
    return attempts.where(F.col("leave_exercise").isNotNull()).select(
        KEY, "session_exercise_result_id", NAME, ORDER, "leave_exercise"
    )


def first_exercise_skipped(attempts: DataFrame) -> DataFrame:
    """Per session with a skip, the earliest skipped exercise and its order."""
    first = F.min(_skip_key(F.col(ORDER), F.col(NAME))).alias("s")
    return (
        attempts.where(F.col("leave_exercise").isNotNull())
        .groupBy(KEY)
        .agg(first)
        .select(KEY, F.col("s.order").alias("first_exercise_order"), F.col("s.name").alias("first_exercise_skipped"))
    )


def distinct_sessions(attempts: DataFrame) -> DataFrame:
    """Distinct session keys (NULL once) with their attempt counts."""
    return attempts.groupBy(KEY).agg(F.count(F.lit(1)).alias("attempts"))


def session_duration(attempts: DataFrame) -> DataFrame:
    """First and last attempt end per session and the whole seconds between."""
    agg = attempts.groupBy(KEY).agg(
        F.min("recorded_at").alias("first_recorded_at"), F.max("recorded_at").alias("last_recorded_at")
    )
    span = F.floor((F.unix_micros("last_recorded_at") - F.unix_micros("first_recorded_at")) / F.lit(1_000_000)).cast("bigint")
    return agg.withColumn("span_seconds", span)
