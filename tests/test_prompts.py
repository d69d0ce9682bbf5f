import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.functions import prompts
from sessionlens.functions.printing import prompt_text

TEMPLATES = [
    ("system", 1, "Be kind."),
    ("user", 1, "old {patient_name}"),
    ("user", 2, "Hi {patient_name}, session #{session_number}.\n{scenario_description}\nBye"),
    ("scenario_ok", 1, "OK {number_exercises} ex, ratio {perc_correct_repeats}, pain {pain}"),
    ("scenario_nok", 1, "NOK hardest {exercise_with_most_incorrect}, first skip {first_exercise_skipped}, left {leave_session}"),
]


def templates(spark, rows=TEMPLATES):
    return spark.createDataFrame(rows, "template_name string, version bigint, body string")


def features(spark):
    schema = "session_group string, patient_name string, session_number bigint, session_is_nok bigint, pain bigint, number_exercises bigint, perc_correct_repeats double, exercise_with_most_incorrect string, first_exercise_skipped string, leave_session string"
    # Names with braces and percent signs are made up for the test.
    return spark.createDataFrame(
        [
            ("a", "Ann {pain} 100%", 6, 0, 3, 4, 0.5, "squat", None, None),
            ("b", None, None, 1, None, 2, float("nan"), "None", None, "tired"),
            ("c", "Cy", 1, 2, 0, 1, 1.0, "x", "y", None),
            ("d", "Di", 2, None, 1, 1, None, "x", "y", None),
        ],
        schema,
    )


def test_user_prompt_matches_str_format(spark):
    out = {r.session_group: r.user_prompt for r in prompts.user_prompt(features(spark), templates(spark)).collect()}
    assert out["a"] == "Hi Ann {pain} 100%, session #6.\nOK 4 ex, ratio 0.5, pain 3\nBye"
    assert out["b"] == "Hi None, session #None.\nNOK hardest None, first skip None, left tired\nBye"
    # 2 and NULL are not 1, so those sessions read the OK scenario.
    assert out["c"].split("\n")[1].startswith("OK") and out["d"].split("\n")[1].startswith("OK")
    row = {"patient_name": "Ann {pain} 100%", "session_number": 6, "scenario_description": "S"}
    assert string.Formatter().format("{patient_name}|{session_number}|{scenario_description}", **row) == "Ann {pain} 100%|6|S"


def test_unknown_placeholder_fails_before_running(spark):
    bad = templates(spark, TEMPLATES + [("scenario_ok", 2, "{no_such_field}")])
    with pytest.raises(ValueError, match="no_such_field"):
        prompts.user_prompt(features(spark), bad)


def test_is_nok_rule(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "session_is_nok bigint")
    assert [r[0] for r in df.select(prompts.is_nok(df)).collect()] == [True, False, False, False]
    b = spark.createDataFrame([(True,), (False,)], "session_is_nok boolean")
    assert [r[0] for r in b.select(prompts.is_nok(b)).collect()] == [True, False]
    d = spark.createDataFrame([(1.0,), (float("nan"),)], "session_is_nok double")
    assert [r[0] for r in d.select(prompts.is_nok(d)).collect()] == [True, False]


def test_absent_columns_take_defaults_but_null_prints(spark):
    df = spark.createDataFrame([("k", None)], "session_group string, pain bigint")
    ctx = prompts.session_context(df).collect()[0]
    assert ctx.pain == "None"
    assert (ctx.patient_name, ctx.therapy_name, ctx.quality, ctx.leave_session) == ("Unknown", "Unknown Therapy", "5", "No early leave")
    assert ctx.is_nok is True


def test_printing_follows_python_text(spark):
    df = spark.createDataFrame([(6, 6.0, True, None, 1e-05, 12345678.5)], "i bigint, d double, b boolean, s string, small double, big double")
    texts = df.select(*[prompt_text(F.col(f.name), f.dataType) for f in df.schema.fields]).collect()[0]
    assert list(texts) == ["6", "6.0", "True", "None", "0.00001", "12345678.5"]


def test_render_template_has_one_row_per_template(spark):
    out = prompts.render_templates(features(spark), templates(spark))
    assert out.count() == 4 * 4
    sys_rows = [r.rendered for r in out.where("template_name = 'system'").collect()]
    assert set(sys_rows) == {"Be kind."}


def test_chat_requests_resolve_defaults(spark):
    reqs = spark.createDataFrame(
        [(1, "a", None, None), (2, "A", "m", 0.2), (3, None, None, None), (4, "c", "m2", None)],
        "request_id bigint, session_group string, model string, temperature double",
    )
    out = {r.request_id: r for r in prompts.chat_requests(reqs, features(spark), templates(spark)).collect()}
    assert set(out) == {1, 4}
    assert (out[1].model, out[1].temperature) == ("chat-large-2024-04", 0.7)
    assert [m.role for m in out[1].messages] == ["system", "user"]
    assert out[4].temperature == 0.7 and out[4].model == "m2"


def test_review_sample_is_seeded(spark, odd):
    from sessionlens.sources.tables import read_features, read_table

    f = read_features(spark, odd, "features_expected")
    t = read_table(spark, odd, "prompt_templates")
    one = sorted(map(tuple, prompts.review_sample(f, t, seed=7).collect()), key=repr)
    two = sorted(map(tuple, prompts.review_sample(f, t, seed=7).collect()), key=repr)
    assert one == two
    groups = f.select("therapy_name", prompts.is_nok(f).alias("n")).distinct().count()
    assert len(one) == groups


def test_prompt_rendering_runs_in_the_jvm(spark):
    plan = prompts.user_prompt(features(spark), templates(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
