"""Prompt construction from feature rows: context, scenario, user prompt, requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.functions.printing import prompt_text
from sessionlens.functions.templates import load_current_templates, render
from sessionlens.schemas import KEY

# Prompt fields and the value each takes when its column is absent from the
# feature table. A NULL or NaN value is printed as such, or replaced by the
# same text with ``fill_nulls``. session_number has no default value and prints as None.
PROMPT_FIELD_DEFAULTS = {
    "patient_name": "Unknown",
    "therapy_name": "Unknown Therapy",
    "session_number": "None",
    "pain": "0",
    "fatigue": "0",
    "quality": "5",
    "number_exercises": "0",
    "exercise_with_most_incorrect": "N/A",
    "first_exercise_skipped": "N/A",
    "leave_session": "No early leave",
    "number_of_distinct_exercises": "N/A",
    "perc_correct_repeats": "N/A",
}
# A table without session_is_nok is treated as not OK.
IS_NOK_DEFAULT = True

DEFAULT_MODEL = "chat-large-2024-04"
DEFAULT_TEMPERATURE = 0.7

SCENARIO_OK = "scenario_ok"
SCENARIO_NOK = "scenario_nok"
USER = "user"
SYSTEM = "system"
TEMPLATE_NAMES = [SYSTEM, USER, SCENARIO_OK, SCENARIO_NOK]


def is_nok(features: DataFrame, fill_nulls: bool = False) -> Column:
    """True exactly when ``session_is_nok`` equals 1 (1, 1.0 or true); with ``fill_nulls`` also when it is missing."""
    if "session_is_nok" not in features.columns:
        return F.lit(IS_NOK_DEFAULT)
    flag = F.col("session_is_nok").cast("double")
    found = flag.eqNullSafe(F.lit(1.0))
    return F.when(flag.isNull() | F.isnan(flag), F.lit(IS_NOK_DEFAULT)).otherwise(found) if fill_nulls else found


def printed_fields(features: DataFrame, defaults: Mapping[str, str] = PROMPT_FIELD_DEFAULTS, fill_nulls: bool = False) -> dict[str, Column]:
    """Every feature column as prompt text, plus defaults for absent prompt fields.

    With ``fill_nulls`` a prompt field that is NULL or NaN takes its default
    too; empty text and the text ``None`` are values.
    """
    fields = {f.name: prompt_text(F.col(f.name), f.dataType) for f in features.schema.fields}
    for name, value in defaults.items():
        if name not in fields:
            fields[name] = F.lit(value)
        elif fill_nulls:
            missing = F.col(name).isNull()
            if isinstance(features.schema[name].dataType, (T.DoubleType, T.FloatType)):
                missing |= F.isnan(name)
            fields[name] = F.when(missing, F.lit(value)).otherwise(fields[name])
    return fields


def session_context(features: DataFrame) -> DataFrame:
    """The twelve printed prompt fields of each feature row and its scenario flag."""
    fields = printed_fields(features)
    order = [
        "patient_name",
        "therapy_name",
        "session_number",
    ]
    rest = [
        "pain",
        "fatigue",
        "quality",
        "number_exercises",
        "exercise_with_most_incorrect",
        "first_exercise_skipped",
        "leave_session",
        "number_of_distinct_exercises",
        "perc_correct_repeats",
    ]
    return features.select(
        F.col(KEY),
        *[fields[c].alias(c) for c in order],
        is_nok(features).alias("is_nok"),
        *[fields[c].alias(c) for c in rest],
    )


def format_values(features: DataFrame, key: str = KEY) -> DataFrame:
    """Every non-key value of every row as prompt text, one row per value."""
    fields = {f.name: prompt_text(F.col(f.name), f.dataType) for f in features.schema.fields if f.name != key}
    texts = features.select(F.col(key), *[c.alias(n) for n, c in fields.items()])
    return texts.unpivot([key], list(fields), "column_name", "value_text")


def scenario_column(features: DataFrame, bodies: Mapping[str, str], fill_nulls: bool = False) -> Column:
    """The rendered OK or not-OK scenario text of each row."""
    fields = printed_fields(features, fill_nulls=fill_nulls)
    ok = render(bodies[SCENARIO_OK], fields, SCENARIO_OK)
    nok = render(bodies[SCENARIO_NOK], fields, SCENARIO_NOK)
    return F.when(is_nok(features, fill_nulls), nok).otherwise(ok)


def user_prompt_column(features: DataFrame, bodies: Mapping[str, str], fill_nulls: bool = False) -> Column:
    """The rendered user prompt of each row, its scenario included."""
    fields = printed_fields(features, fill_nulls=fill_nulls)
    fields["scenario_description"] = scenario_column(features, bodies, fill_nulls)
    return render(bodies[USER], fields, USER)


def scenario_prompt(features: DataFrame, templates: DataFrame) -> DataFrame:
    """Each session's scenario text, chosen by its OK or not-OK flag."""
    bodies = load_current_templates(templates, TEMPLATE_NAMES)
    return features.select(F.col(KEY), is_nok(features).alias("is_nok"), scenario_column(features, bodies).alias("scenario_description"))


def user_prompt(features: DataFrame, templates: DataFrame) -> DataFrame:
    """The full user prompt of each feature row."""
    bodies = load_current_templates(templates, TEMPLATE_NAMES)
    return features.select(F.col(KEY), user_prompt_column(features, bodies).alias("user_prompt"))


def render_templates(features: DataFrame, templates: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Every current template rendered from every feature row."""
    bodies = load_current_templates(templates)
    names = names or [n for n in TEMPLATE_NAMES if n in bodies] + sorted(set(bodies) - set(TEMPLATE_NAMES))
    fields = printed_fields(features)
    if SCENARIO_OK in bodies and SCENARIO_NOK in bodies:
        fields["scenario_description"] = scenario_column(features, bodies)
    rendered = F.array(*[F.struct(F.lit(n).alias("template_name"), render(bodies[n], fields, n).alias("rendered")) for n in names])
    return features.select(F.col(KEY), F.inline(rendered))


def resolved_model(model: Column, default_model: str = DEFAULT_MODEL) -> Column:
    """The request's model, or the default model when it is NULL."""
    return F.coalesce(model, F.lit(default_model))


def session_prompts(features: DataFrame, bodies: Mapping[str, str], fill_nulls: bool = False) -> DataFrame:
    """One user prompt per session key: for a repeated key, the prompt that sorts first."""
    prompts = features.where(F.col(KEY).isNotNull()).select(F.col(KEY), user_prompt_column(features, bodies, fill_nulls).alias("user_prompt"))
    return prompts.groupBy(KEY).agg(F.min("user_prompt").alias("user_prompt"))


def chat_messages(system: str, user_prompt: Column) -> Column:
    """The system and the user message of a chat request."""
    return F.array(
        F.struct(F.lit("system").alias("role"), F.lit(system).alias("content")),
        F.struct(F.lit("user").alias("role"), user_prompt.alias("content")),
    )


def chat_requests(
    requests: DataFrame,
    features: DataFrame,
    templates: DataFrame,
    default_model: str = DEFAULT_MODEL,
    default_temperature: float = DEFAULT_TEMPERATURE,
    fill_nulls: bool = False,
) -> DataFrame:
    """The chat request of every request whose session key is in the feature table.

    Keys match exactly; unfound requests give no row. With ``fill_nulls``
    missing feature values print as the defaults of their prompt fields.
    """
    bodies = load_current_templates(templates, TEMPLATE_NAMES)
    # Only sessions that were requested are rendered.
    requested = features.join(requests.select(KEY).where(F.col(KEY).isNotNull()).distinct(), KEY, "left_semi")
    prompts = session_prompts(requested, bodies, fill_nulls)
    joined = requests.join(prompts, KEY, "inner")
    return joined.select(
        "request_id",
        F.col(KEY),
        resolved_model(F.col("model"), default_model).alias("model"),
        F.coalesce(F.col("temperature"), F.lit(default_temperature)).cast("double").alias("temperature"),
        chat_messages(bodies[SYSTEM], F.col("user_prompt")).alias("messages"),
    )


def review_sample(features: DataFrame, templates: DataFrame, seed: int = 0) -> DataFrame:
    """One seeded random feature row per (therapy, OK or not OK), with its user prompt.

    The pick is the row with the smallest seeded hash of its whole content,
    taken by an aggregation, so the same seed gives the same rows on any
    partitioning and no group is sorted in one task.
    """
    bodies = load_current_templates(templates, TEMPLATE_NAMES)
    row = F.struct(*[F.col(c) for c in features.columns])
    score = F.struct(F.xxhash64(F.lit(seed), F.to_json(row)), F.to_json(row))
    picked = (
        features.withColumn("_therapy", F.col("therapy_name"))
        .withColumn("_is_nok", is_nok(features))
        .groupBy("_therapy", "_is_nok")
        .agg(F.min_by(row, score).alias("r"))
        .select("_therapy", "_is_nok", "r.*")
    )
    rows = picked.drop("_therapy", "_is_nok")
    return picked.select(
        F.col("_therapy").alias("therapy_name"),
        F.col("_is_nok").alias("is_nok"),
        F.col(KEY),
        user_prompt_column(rows, bodies).alias("user_prompt"),
    )
