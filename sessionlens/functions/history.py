"""Prompts that mention the patient's earlier sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.prompts import TEMPLATE_NAMES, scenario_column, user_prompt_column
from sessionlens.functions.templates import load_current_templates
from sessionlens.operators.neighbours import with_neighbours
from sessionlens.schemas import KEY

PAST = "array<struct<session_number:bigint,summary:string>>"


def _sessions(features: DataFrame, bodies: dict[str, str]) -> DataFrame:
    """One row per key: of repeated ones the largest number, then the smallest patient and summary, NULL last."""
    row = F.struct("patient_id", "session_number", "summary", "user_prompt")
    order = F.struct(
        F.col("session_number").isNull(), -F.col("session_number"), F.col("patient_id").isNull(), "patient_id", "summary", "user_prompt"
    )
    rendered = features.where(F.col(KEY).isNotNull()).select(
        KEY, "patient_id", F.col("session_number").cast("bigint"), scenario_column(features, bodies).alias("summary"), user_prompt_column(features, bodies).alias("user_prompt")
    )
    return rendered.groupBy(KEY).agg(F.min_by(row, order).alias("r")).select(KEY, "r.*")


def past_sessions(sessions: DataFrame, k: int) -> DataFrame:
    """``past_sessions`` of every patient and session number: the latest ``k`` with a smaller number.

    Sessions with equal numbers form one row of at most ``k``, so the ``k``
    rows before a number always hold enough.
    """
    known = sessions.where(F.col("patient_id").isNotNull() & F.col("session_number").isNotNull())
    tied = Window.partitionBy("patient_id", "session_number").orderBy(KEY)
    first = known.withColumn("_n", F.row_number().over(tied)).where(F.col("_n") <= k)
    listed = F.array_sort(F.collect_list(F.struct("_n", "session_number", "summary")))
    numbers = first.groupBy("patient_id", "session_number").agg(F.transform(listed, lambda s: F.struct(s["session_number"].alias("session_number"), s["summary"].alias("summary"))).alias("own"))
    places = {f"_before{step}": step for step in range(1, k + 1)}
    near = with_neighbours(numbers, ["patient_id"], [F.col("session_number").asc()], F.col("own"), places)
    lists = F.flatten(F.array(*[F.coalesce(c, F.array().cast(PAST)) for c in places]))
    return near.select("patient_id", "session_number", F.slice(lists, 1, k).alias("past_sessions"))


def prompts_with_history(requests: DataFrame, features: DataFrame, templates: DataFrame, k: int = 3) -> DataFrame:
    """The prompt of every found request, with summaries of the patient's latest ``k`` earlier sessions.

    Earlier sessions have a smaller session number; those with equal numbers
    stand in byte order of their keys. A session without a patient or a
    number has no earlier ones.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    sessions = _sessions(features, load_current_templates(templates, TEMPLATE_NAMES)).checkpoint()
    asked = requests.where(F.col(KEY).isNotNull()).select("request_id", KEY).join(sessions, KEY)
    patients = asked.select("patient_id").distinct()
    past = past_sessions(sessions.join(patients, "patient_id", "left_semi"), k)
    found = asked.join(past, ["patient_id", "session_number"], "left").withColumn("past_sessions", F.coalesce("past_sessions", F.array().cast(PAST)))
    lines = F.array_join(F.transform("past_sessions", lambda s: F.concat(F.lit("\n\nEarlier session "), s["session_number"].cast("string"), F.lit(":\n"), s["summary"])), "")
    return found.select("request_id", KEY, "past_sessions", F.concat("user_prompt", lines).alias("user_prompt"))
