"""Declared schemas and column groups of the session tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "session_group"

# Session attributes repeated on every attempt row, in table order.
SESSION_ATTRIBUTES = [
    "patient_id",
    "patient_name",
    "patient_age",
    "therapy_name",
    "session_number",
    "leave_session",
    "session_is_nok",
    "pain",
    "fatigue",
    "quality",
]

# The eight quality-reason flags, in table order.
QUALITY_REASONS = [
    "quality_reason_movement_detection",
    "quality_reason_my_self_personal",
    "quality_reason_other",
    "quality_reason_exercises",
    "quality_reason_tablet",
    "quality_reason_tablet_and_or_motion_trackers",
    "quality_reason_easy_of_use",
    "quality_reason_session_speed",
]

# The seven known reasons for leaving an exercise, matched exactly.
LEAVE_REASONS = [
    "system_problem",
    "other",
    "unable_perform",
    "pain",
    "tired",
    "technical_issues",
    "difficulty",
]

_STRING_ATTRIBUTES = {"patient_id", "patient_name", "therapy_name", "leave_session"}


def _attribute_type(name: str) -> T.DataType:
    return T.StringType() if name in _STRING_ATTRIBUTES else T.LongType()


ATTEMPT_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + [T.StructField(c, _attribute_type(c)) for c in SESSION_ATTRIBUTES]
    + [T.StructField(c, T.LongType()) for c in QUALITY_REASONS]
    + [
        T.StructField("session_exercise_result_id", T.LongType()),
        T.StructField("exercise_name", T.StringType()),
        T.StructField("exercise_order", T.LongType()),
        T.StructField("prescribed_repeats", T.LongType()),
        T.StructField("correct_repeats", T.LongType()),
        T.StructField("wrong_repeats", T.LongType()),
        T.StructField("training_time", T.LongType()),
        T.StructField("leave_exercise", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

LEAVE_COUNT_COLUMNS = [f"leave_exercise_{r}" for r in LEAVE_REASONS]

FEATURE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + [T.StructField(c, _attribute_type(c)) for c in SESSION_ATTRIBUTES]
    + [T.StructField(c, T.LongType()) for c in QUALITY_REASONS]
    + [T.StructField(c, T.LongType()) for c in LEAVE_COUNT_COLUMNS]
    + [
        T.StructField("prescribed_repeats", T.LongType()),
        T.StructField("training_time", T.LongType()),
        T.StructField("perc_correct_repeats", T.DoubleType()),
        T.StructField("number_exercises", T.LongType()),
        T.StructField("number_of_distinct_exercises", T.LongType()),
        T.StructField("exercise_with_most_incorrect", T.StringType()),
        T.StructField("first_exercise_skipped", T.StringType()),
    ]
)

FEATURE_COLUMNS = FEATURE_SCHEMA.fieldNames()

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("reply_text", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BILL_SCHEMA = T.StructType(
    [
        T.StructField("usage_id", T.LongType()),
        T.StructField("reply_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("input_tokens", T.LongType()),
        T.StructField("output_tokens", T.LongType()),
        T.StructField("billed_usd", T.DoubleType()),
        T.StructField("billed_at", T.TimestampType()),
    ]
)

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("input_usd_per_1k", T.DoubleType()),
        T.StructField("output_usd_per_1k", T.DoubleType()),
    ]
)

TEMPLATE_SCHEMA = T.StructType(
    [
        T.StructField("template_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.ArrayType(
    T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])
)

# Declared schemas of the stored tables, by table name.
TABLE_SCHEMAS = {
    "exercise_results": ATTEMPT_SCHEMA,
    "features_expected": FEATURE_SCHEMA,
    "message_requests": REQUEST_SCHEMA,
    "chat_replies": REPLY_SCHEMA,
    "chat_usage": BILL_SCHEMA,
    "chat_prices": PRICE_SCHEMA,
    "prompt_templates": TEMPLATE_SCHEMA,
}
