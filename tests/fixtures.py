"""Small attempt tables built by the tests."""

from __future__ import annotations

from sessionlens.schemas import ATTEMPT_SCHEMA

COLUMNS = ATTEMPT_SCHEMA.fieldNames()


def attempt(session_group="A", **values):
    """One attempt row as a dict, with session attributes defaulted."""
    row = {c: None for c in COLUMNS}
    row.update(
        session_group=session_group,
        patient_id="P1",
        patient_name="John Doe",
        patient_age=30,
        therapy_name="knee",
        session_number=1,
        session_is_nok=0,
        pain=2,
        fatigue=3,
        quality=4,
    )
    row.update(values)
    return row


def attempts_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], ATTEMPT_SCHEMA)


def three_rows(spark):
    """Two sessions, three attempts (the classic small case)."""
    flags_a = dict(
        quality_reason_movement_detection=1,
        quality_reason_my_self_personal=0,
        quality_reason_other=1,
        quality_reason_exercises=1,
        quality_reason_tablet=0,
        quality_reason_tablet_and_or_motion_trackers=0,
        quality_reason_easy_of_use=0,
        quality_reason_session_speed=0,
    )
    flags_b = dict(flags_a, quality_reason_other=0)
    rows = [
        attempt("A", session_exercise_result_id=1, exercise_name="squat", exercise_order=2, prescribed_repeats=10,
                correct_repeats=5, wrong_repeats=5, training_time=120, leave_exercise="pain", **flags_a),
        attempt("A", session_exercise_result_id=2, exercise_name="squat", exercise_order=1, prescribed_repeats=15,
                correct_repeats=15, wrong_repeats=5, training_time=150, leave_exercise="system_problem", **flags_a),
        attempt("B", patient_id="P2", patient_name="Jane Smith", patient_age=45, therapy_name="shoulder", session_number=2,
                leave_session="discomfort", session_is_nok=1, pain=5, fatigue=6, quality=3,
                session_exercise_result_id=3, exercise_name="lunges", exercise_order=1, prescribed_repeats=20,
                correct_repeats=10, wrong_repeats=1, training_time=300, **flags_b),
    ]
    return attempts_df(spark, rows)
