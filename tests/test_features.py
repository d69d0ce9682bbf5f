import pytest
from pyspark.sql import functions as F

from sessionlens.operators import features
from sessionlens.schemas import FEATURE_SCHEMA
from tests.fixtures import attempt, attempts_df, three_rows


def by_key(df):
    return {r["session_group"]: r for r in df.collect()}


def test_golden_three_rows(spark):
    out = features.session_features(three_rows(spark))
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in FEATURE_SCHEMA.fields]
    rows = by_key(out)
    a, b = rows["A"], rows["B"]
    assert (a.patient_id, a.patient_name, a.patient_age, a.therapy_name, a.session_number) == ("P1", "John Doe", 30, "knee", 1)
    assert (b.leave_session, b.session_is_nok, b.pain, b.fatigue, b.quality) == ("discomfort", 1, 5, 6, 3)
    assert (a.quality_reason_other, b.quality_reason_other) == (1, 0)
    assert (a.leave_exercise_pain, a.leave_exercise_system_problem, a.leave_exercise_tired) == (1, 1, 0)
    assert (a.prescribed_repeats, b.prescribed_repeats) == (25, 20)
    assert (a.training_time, b.training_time) == (270, 300)
    assert a.perc_correct_repeats == pytest.approx(20 / 30)
    assert b.perc_correct_repeats == pytest.approx(10 / 11)
    assert (a.number_exercises, b.number_exercises) == (2, 1)
    assert (a.number_of_distinct_exercises, b.number_of_distinct_exercises) == (1, 1)
    assert (a.exercise_with_most_incorrect, b.exercise_with_most_incorrect) == ("squat", "lunges")
    assert (a.first_exercise_skipped, b.first_exercise_skipped) == ("squat", None)


# (exercise_name, exercise_order, correct, wrong, leave_exercise) rows of one session,
# with the expected ratio, distinct count, most incorrect and first skipped.
EDGE_CASES = [
    ("no mistakes", [("a", 1, 4, 0, None), ("b", 2, 6, 0, None)], 1.0, 2, "None", None),
    ("zero denominator", [("a", 1, 0, 0, "pain")], None, 1, "None", "a"),
    ("sum before ranking", [("a", 1, 0, 3, None), ("a", 2, 0, 3, None), ("b", 3, 0, 5, None)], 0.0, 2, "a", None),
    ("tied maximum", [("b", 1, 2, 2, None), ("a", 2, 2, 2, None)], 0.5, 2, "a", None),
    ("all wrong counts NULL", [("b", 1, 3, None, None), ("a", 2, 3, None, None)], None, 2, "a", None),
    ("ratio above 1", [("a", 1, 9, None, None), ("b", 2, 1, 1, None)], 5.0, 2, "b", None),
    ("NULL name wins", [(None, 1, 0, 9, "pain"), ("a", 2, 10, 1, "tired")], 0.5, 1, None, None),
    ("unlisted reason", [("a", 2, 1, 1, "pain"), ("b", 1, 1, 1, "bored")], 0.5, 2, "a", "b"),
    ("NULL order is last", [("a", None, 1, 0, "pain"), ("b", 7, 1, 0, "pain")], 1.0, 2, "None", "b"),
    ("only a NULL order", [("a", None, 1, 0, "pain")], 1.0, 1, "None", "a"),
    ("tied order", [("b", 1, 1, 0, "pain"), ("a", 1, 1, 0, "other")], 1.0, 2, "None", "a"),
]


@pytest.mark.parametrize("case,rows,ratio,distinct,worst,first", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, case, rows, ratio, distinct, worst, first):
    df = attempts_df(
        spark,
        [attempt("S", exercise_name=n, exercise_order=o, correct_repeats=c, wrong_repeats=w, leave_exercise=l) for n, o, c, w, l in rows],
    )
    r = features.session_features(df).collect()[0]
    assert r.perc_correct_repeats == (pytest.approx(ratio) if ratio is not None else None)
    assert r.number_of_distinct_exercises == distinct
    assert r.exercise_with_most_incorrect == worst
    assert r.first_exercise_skipped == first


def test_null_key_row_keeps_attributes_and_zeroes_metrics(spark):
    df = attempts_df(spark, [attempt(None, exercise_name="a", correct_repeats=3, wrong_repeats=1, training_time=10, leave_exercise="pain"),
                             attempt("K", exercise_name="a", correct_repeats=1, wrong_repeats=1)])
    rows = by_key(features.session_features(df))
    n = rows[None]
    assert n.patient_id == "P1" and n.pain == 2
    assert (n.number_exercises, n.training_time, n.leave_exercise_pain, n.number_of_distinct_exercises) == (0, 0, 0, 0)
    assert n.perc_correct_repeats is None and n.exercise_with_most_incorrect is None and n.first_exercise_skipped is None
    assert rows["K"].number_exercises == 1


def test_null_on_first_row_never_wins(spark):
    df = attempts_df(spark, [attempt("A", pain=None, therapy_name=None), attempt("A", pain=4, therapy_name="hip")])
    r = features.session_features(df).collect()[0]
    assert (r.pain, r.therapy_name) == (4, "hip")


def test_empty_input(spark):
    df = attempts_df(spark, [])
    assert features.session_features(df).count() == 0


def test_reason_counts_are_exact_text(spark):
    reasons = ["pain", "Pain", " tired", "tired", "", "bored", None, "pain "]
    df = attempts_df(spark, [attempt("A", leave_exercise=r) for r in reasons])
    r = features.session_features(df).collect()[0]
    assert (r.leave_exercise_pain, r.leave_exercise_tired, r.leave_exercise_other) == (1, 1, 0)
    assert sum(r[c] for c in r.asDict() if c.startswith("leave_exercise_")) <= r.number_exercises


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from sessionlens.sources.tables import read_table

    att = read_table(spark, sf001, "exercise_results")
    one = features.session_features(att.coalesce(1))
    many = features.session_features(att.repartition(13, "patient_id"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_direct_build_equals_build_from_partials(spark, odd):
    from sessionlens.sources.tables import read_table

    att = read_table(spark, odd, "exercise_results")
    direct = features.session_features(att)
    stacked = features.features_from_partials(features.exercise_partials(att)).select(*direct.columns)
    assert direct.where("session_group is null").count() == att.where("session_group is null").limit(1).count()
    assert direct.exceptAll(stacked).count() == 0 and stacked.exceptAll(direct).count() == 0


def test_single_purpose_views_agree_with_full_build(spark, odd):
    from sessionlens.sources.tables import read_table

    att = read_table(spark, odd, "exercise_results")
    full = features.session_features(att)
    summary = features.session_training_summary(att)
    joined = full.alias("f").join(summary.alias("s"), F.col("f.session_group").eqNullSafe(F.col("s.session_group")))
    bad = joined.where(
        F.col("f.session_group").isNotNull()
        & (
            ~F.col("f.training_time").eqNullSafe(F.col("s.training_time"))
            | ~F.col("f.number_exercises").eqNullSafe(F.col("s.number_exercises"))
            | ~F.col("f.perc_correct_repeats").eqNullSafe(F.col("s.perc_correct_repeats"))
        )
    )
    assert bad.count() == 0


def test_seeded_tie_break_picks_a_tied_name(spark):
    rows = [attempt(f"S{i}", exercise_name=n, wrong_repeats=2) for i in range(40) for n in ("a", "b", "c")]
    df = attempts_df(spark, rows)
    picks = {r.session_group: r.exercise_with_most_incorrect for r in features.session_features(df, tie_seed=11).collect()}
    assert set(picks.values()) <= {"a", "b", "c"} and len(set(picks.values())) > 1
    again = {r.session_group: r.exercise_with_most_incorrect for r in features.session_features(df.repartition(5), tie_seed=11).collect()}
    assert picks == again
    plain = {r.exercise_with_most_incorrect for r in features.session_features(df).collect()}
    assert plain == {"a"}


def test_stored_query_gives_the_same_features(spark, odd):
    from sessionlens.plans.feature_job import stored_query_features
    from sessionlens.sources.tables import read_table

    att = read_table(spark, odd, "exercise_results")
    a = stored_query_features(spark, att)
    b = features.session_features(att)
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
