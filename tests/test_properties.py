"""Random small attempt tables: the feature build against a recount in plain Python."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sessionlens.operators import features
from tests.fixtures import attempt, attempts_df


def maybe(strategy):
    return st.one_of(st.none(), strategy)


row = st.fixed_dictionaries(
    {
        "session_group": maybe(st.sampled_from(["a", "A", " a", "b"])),
        "exercise_name": maybe(st.sampled_from(["squat", "Squat", "lunge", "x"])),
        "exercise_order": maybe(st.integers(1, 3)),
        "correct_repeats": maybe(st.integers(0, 5)),
        "wrong_repeats": maybe(st.integers(0, 3)),
        "training_time": maybe(st.integers(0, 100)),
        "prescribed_repeats": maybe(st.integers(0, 10)),
        "leave_exercise": maybe(st.sampled_from(["pain", "tired", "bored", "", "Pain"])),
        "pain": maybe(st.integers(0, 10)),
        "patient_name": maybe(st.sampled_from(["Ann", "Bo", "Ann "])),
    }
)


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(row, min_size=1, max_size=12))
def test_features_match_a_plain_recount(spark, rows):
    df = attempts_df(spark, [attempt(r["session_group"], **{k: v for k, v in r.items() if k != "session_group"}) for r in rows])
    got = {r["session_group"]: r for r in features.session_features(df).collect()}
    assert set(got) == {r["session_group"] for r in rows}
    for key in set(got) - {None}:
        own, f = [r for r in rows if r["session_group"] == key], got[key]
        assert f["number_exercises"] == len(own)
        for reason in ("pain", "tired"):
            assert f[f"leave_exercise_{reason}"] == sum(r["leave_exercise"] == reason for r in own)
        for name in ("prescribed_repeats", "training_time"):
            assert (f[name] or 0) == sum(r[name] or 0 for r in own)
        assert f["pain"] == max((r["pain"] for r in own if r["pain"] is not None), default=None)
        skips = [r for r in own if r["leave_exercise"] is not None]
        order = [(r["exercise_order"] is None, r["exercise_order"] or 0, r["exercise_name"] is None, r["exercise_name"] or "") for r in skips]
        assert f["first_exercise_skipped"] == (skips[order.index(min(order))]["exercise_name"] if skips else None)
