"""Reports over attempts, features and requests: therapies, patients, days, exercises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.prompts import is_nok
from sessionlens.operators.features import NAME, NO_MISTAKES
from sessionlens.operators.ranking import number_within_groups
from sessionlens.schemas import KEY, LEAVE_REASONS, QUALITY_REASONS

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_MICROS)).cast("bigint") * F.lit(_HOUR_MICROS))


def therapy_outcomes(features: DataFrame) -> DataFrame:
    """Per therapy: sessions, not-OK sessions, mean accuracy, mean pain, training time."""
    ratio = F.col("perc_correct_repeats")
    return features.groupBy("therapy_name").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("session_is_nok") == 1).alias("nok_sessions"),
        F.avg(F.when(~F.isnan(ratio), ratio)).alias("mean_accuracy"),
        F.avg(F.col("pain").cast("double")).alias("mean_pain"),
        F.sum("training_time").cast("bigint").alias("total_training_time"),
    )


def patient_rollup(attempts: DataFrame) -> DataFrame:
    """Per patient: distinct sessions, attempts, training time and active period."""
    return attempts.groupBy("patient_id").agg(
        F.count_distinct(KEY).alias("sessions"),
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.sum("training_time"), F.lit(0)).alias("training_time"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def patient_progress(attempts: DataFrame) -> DataFrame:
    """Each patient's sessions in order with the change from the previous session.

    Sessions count when their key is not NULL and their rows hold exactly
    one distinct non-NULL patient and session number. The previous session
    is the patient's largest smaller session number; a number shared by
    several sessions gives no single previous value, so changes from it are
    NULL. Numbering runs through the skew-safe group numbering, so a
    patient with very many sessions is not sorted in one task.
    """
    per_session = attempts.groupBy(KEY).agg(
        F.min("patient_id").alias("patient_id"),
        F.max("patient_id").alias("_pmax"),
        F.min("session_number").alias("session_number"),
        F.max("session_number").alias("_nmax"),
        F.coalesce(F.sum("training_time"), F.lit(0)).alias("training_time"),
        F.try_divide(F.sum("correct_repeats"), F.sum(F.col("correct_repeats") + F.col("wrong_repeats"))).cast("double").alias("perc_correct_repeats"),
    )
    sessions = per_session.where(
        F.col(KEY).isNotNull()
        & F.col("patient_id").isNotNull()
        & (F.col("patient_id") == F.col("_pmax"))
        & F.col("session_number").isNotNull()
        & (F.col("session_number") == F.col("_nmax"))
    ).select(KEY, "patient_id", "session_number", "training_time", "perc_correct_repeats")
    numbers = sessions.groupBy("patient_id", "session_number").agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.max("training_time").alias("_training_time"),
        F.max("perc_correct_repeats").alias("_accuracy"),
    )
    ranked = number_within_groups(numbers, ["patient_id"], [F.col("session_number").asc()], out_col="_rank")
    prev = ranked.select(
        F.col("patient_id").alias("_p"),
        (F.col("_rank") + 1).alias("_next_rank"),
        F.col("session_number").alias("previous_session_number"),
        F.col("_sessions").alias("_prev_sessions"),
        F.col("_training_time").alias("_prev_training_time"),
        F.col("_accuracy").alias("_prev_accuracy"),
    )
    linked = ranked.join(prev, (ranked["patient_id"] == prev["_p"]) & (ranked["_rank"] == prev["_next_rank"]), "left")
    per_number = linked.select(
        "patient_id", "session_number", "previous_session_number", "_prev_sessions", "_prev_training_time", "_prev_accuracy"
    )
    out = sessions.join(per_number, ["patient_id", "session_number"])
    single_prev = F.col("_prev_sessions") == 1
    return out.select(
        "patient_id",
        KEY,
        "session_number",
        "previous_session_number",
        F.when(single_prev, F.col("training_time") - F.col("_prev_training_time")).cast("bigint").alias("training_time_change"),
        F.when(single_prev, F.col("perc_correct_repeats") - F.col("_prev_accuracy")).cast("double").alias("accuracy_change"),
    )


def exercise_difficulty(attempts: DataFrame) -> DataFrame:
    """Per exercise name: attempts, sessions, wrong and correct repeats, accuracy, skips."""
    pairs = attempts.groupBy(NAME, KEY).agg(
        F.count(F.lit(1)).alias("a"),
        F.sum("wrong_repeats").alias("w"),
        F.sum("correct_repeats").alias("c"),
        F.sum(F.col("correct_repeats") + F.col("wrong_repeats")).alias("cw"),
        F.count("leave_exercise").alias("s"),
    )
    return pairs.groupBy(NAME).agg(
        F.sum("a").alias("attempts"),
        F.count(KEY).alias("sessions"),
        F.coalesce(F.sum("w"), F.lit(0)).alias("wrong_repeats"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("correct_repeats"),
        F.try_divide(F.sum("c"), F.sum("cw")).cast("double").alias("accuracy"),
        F.sum("s").alias("skips"),
    )


def skip_reason_breakdown(attempts: DataFrame, reasons: list[str] = LEAVE_REASONS) -> DataFrame:
    """Skipped attempts per (leave reason, exercise name), known reasons flagged."""
    return (
        attempts.where(F.col("leave_exercise").isNotNull())
        .groupBy("leave_exercise", NAME)
        .agg(F.count(F.lit(1)).alias("attempts"))
        .withColumn("known_reason", F.col("leave_exercise").isin(*reasons))
    )


def top_ranked(counts: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n (a top-k, no global sort)."""
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_incorrect_frequency(features: DataFrame, n: int = 10, no_mistakes: str = NO_MISTAKES) -> DataFrame:
    """The ``n`` exercise names most often named a session's most incorrect exercise."""
    name = F.col("exercise_with_most_incorrect")
    counts = features.where(name.isNotNull() & (name != F.lit(no_mistakes))).groupBy(name.alias(NAME)).agg(F.count(F.lit(1)).alias("sessions"))
    return top_ranked(counts, [F.col("sessions").desc(), F.col(NAME).asc()], n).select("rank", NAME, "sessions")


def nok_sessions_without_request(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Not-OK session keys that no request names exactly, with their smallest patient id."""
    nok = features.groupBy(KEY).agg(F.max(is_nok(features)).alias("_nok"), F.min("patient_id").alias("patient_id"))
    requested = requests.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    return nok.where(F.col("_nok")).join(requested, KEY, "left_anti").select(KEY, "patient_id")


def daily_activity(attempts: DataFrame) -> DataFrame:
    """Per UTC day: attempts, distinct sessions and patients, training time, skips."""
    base = attempts.where(F.col("recorded_at").isNotNull())
    per = base.groupBy(utc_day(F.col("recorded_at")).alias("day"), F.col(KEY), F.col("patient_id")).agg(
        F.count(F.lit(1)).alias("a"), F.sum("training_time").alias("t"), F.count("leave_exercise").alias("s")
    )
    return per.groupBy("day").agg(
        F.sum("a").alias("attempts"),
        F.count_distinct(KEY).alias("sessions"),
        F.count_distinct("patient_id").alias("patients"),
        F.coalesce(F.sum("t"), F.lit(0)).alias("training_time"),
        F.sum("s").alias("skips"),
    )


def quality_reason_rates(features: DataFrame, reasons: list[str] = QUALITY_REASONS) -> DataFrame:
    """Per therapy and quality reason: sessions with a value, flagged ones and the share."""
    long = features.select("therapy_name", *reasons).unpivot(["therapy_name"], reasons, "reason", "v")
    agg = long.groupBy("therapy_name", "reason").agg(
        F.count("v").alias("sessions"), F.count_if(F.col("v") == 1).alias("flagged")
    )
    return agg.withColumn("share", F.try_divide(F.col("flagged"), F.col("sessions")).cast("double"))


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Session keys requested two or more times, with first id and request period."""
    return (
        requests.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("request_id").alias("first_request_id"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .where(F.col("requests") >= 2)
    )


def message_funnel(requests: DataFrame, features: DataFrame, replies: DataFrame) -> DataFrame:
    """Per UTC day of request: requests, found keys, answered, failed and untried requests.

    A request is answered when a stored reply has status ``ok``, failed
    when it has replies but none ``ok``, and untried when it has none.
    Requests without a time form the NULL day.
    """
    keys = features.where(F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("_found", F.lit(True))
    calls = replies.dropDuplicates(["reply_id"]).groupBy("request_id").agg(F.max(F.col("status") == "ok").alias("_ok"))
    per = requests.join(keys, KEY, "left").join(calls, "request_id", "left")
    return per.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_found").isNotNull()).alias("found"),
        F.count_if(F.col("_ok")).alias("answered"),
        F.count_if(~F.col("_ok")).alias("failed"),
        F.count_if(F.col("_ok").isNull()).alias("untried"),
    )


def therapy_skip_rates(attempts: DataFrame) -> DataFrame:
    """Per therapy: sessions, attempts, skipped attempts, skip share and sessions left early."""
    per_session = attempts.groupBy("therapy_name", KEY).agg(
        F.count(F.lit(1)).alias("a"),
        F.count("leave_exercise").alias("s"),
        F.max(F.col("leave_session").isNotNull()).alias("early"),
    )
    agg = per_session.groupBy("therapy_name").agg(
        F.count(KEY).alias("sessions"),
        F.sum("a").alias("attempts"),
        F.sum("s").alias("skipped"),
        F.count_if(F.col(KEY).isNotNull() & F.col("early")).alias("sessions_left_early"),
    )
    return agg.withColumn("skip_share", (F.col("skipped") / F.col("attempts")).cast("double"))


def patient_adherence(attempts: DataFrame) -> DataFrame:
    """Per patient: share of prescribed repetitions done, and days between sessions.

    An attempt uploaded twice counts once. Repetitions count where all
    three numbers are known. A session's day is that of its first attempt.
    """
    counts = ["prescribed_repeats", "correct_repeats", "wrong_repeats"]
    # Copies agree in every column; a hash of the whole row stands for the columns not used here.
    whole = F.xxhash64(*attempts.columns, *[F.col(c).isNull() for c in attempts.columns])
    rows = attempts.where(F.col("patient_id").isNotNull()).select("patient_id", KEY, "recorded_at", *counts, whole.alias("_row")).distinct()
    known = F.col("prescribed_repeats").isNotNull() & F.col("correct_repeats").isNotNull() & F.col("wrong_repeats").isNotNull()
    sessions = rows.groupBy("patient_id", KEY).agg(
        F.min("recorded_at").alias("_start"),
        F.sum(F.when(known, F.col("prescribed_repeats"))).alias("prescribed"),
        F.sum(F.when(known, F.col("correct_repeats") + F.col("wrong_repeats"))).alias("done"),
    )
    day = F.when(F.col(KEY).isNotNull(), utc_day(F.col("_start"))).alias("day")
    days = sessions.groupBy("patient_id", day).agg(F.count(KEY).alias("sessions"), F.sum("prescribed").alias("prescribed"), F.sum("done").alias("done"))
    # A patient has one row per calendar day here, so the window stays small.
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("patient_id").orderBy("day")))
    out = days.withColumn("gap", gap).groupBy("patient_id").agg(
        F.sum("sessions").alias("sessions"),
        F.coalesce(F.sum("prescribed"), F.lit(0)).alias("prescribed_repeats"),
        F.coalesce(F.sum("done"), F.lit(0)).alias("done_repeats"),
        F.sum(F.when(F.col("day").isNotNull(), F.col("sessions"))).alias("_dated"),
        F.date_diff(F.max("day"), F.min("day")).alias("_span"),
        F.max("gap").alias("_longest"),
        F.max("day").alias("last_session_day"),
    )
    several = F.col("_dated") > 1
    return out.select(
        "patient_id",
        "sessions",
        "prescribed_repeats",
        "done_repeats",
        F.try_divide("done_repeats", "prescribed_repeats").cast("double").alias("share_done"),
        F.when(several, F.col("_span") / (F.col("_dated") - 1)).cast("double").alias("mean_gap_days"),
        F.when(several, F.coalesce("_longest", F.lit(0))).cast("bigint").alias("longest_gap_days"),
        "last_session_day",
    )
