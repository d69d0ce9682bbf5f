"""Jobs that look at a patient's earlier sessions, against plain recounts."""

import math

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.history import prompts_with_history
from sessionlens.functions.prompts import scenario_prompt, user_prompt
from sessionlens.operators.neighbours import with_neighbours
from sessionlens.operators.risk import next_session_risk
from tests.test_prompts import TEMPLATES


def test_neighbours_in_groups(spark):
    rows = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5)], "g string, n int")
    got = with_neighbours(rows, ["g"], [F.col("n")], F.col("n"), {"before": 1, "second": 2, "after": -1}).collect()
    assert sorted(map(tuple, got)) == [("a", 1, None, None, 2), ("a", 2, 1, None, 3), ("a", 3, 2, 1, None), ("b", 5, None, None, None)]


@pytest.mark.parametrize("k", [1, 3])
def test_prompts_name_the_latest_earlier_sessions(spark, k):
    numbers = [1, 1, 1, 1, 2, 4, 4, 5, 7, None]
    rows = [(f"s{i}", p, n, f"{p}{i}", i % 2, i) for p in ("x", "y") for i, n in enumerate(numbers)]
    rows = [(f"{p}-{key}", p, *rest) for key, p, *rest in rows]
    rows += [("lone", None, 3, "No one", 0, 1), (None, "x", 3, "No key", 0, 1), ("x-s8", "x", 3, "Older row", 0, 1), ("x-s7", None, 5, "No patient", 0, 1)]
    features = spark.createDataFrame(rows, "session_group string, patient_id string, session_number long, patient_name string, session_is_nok long, pain long")
    keys = sorted({r[0] for r in rows if r[0]})
    requests = spark.createDataFrame([*enumerate([*keys, "x-s8"]), (99, None), (100, "unknown")], "request_id long, session_group string")
    templates = spark.createDataFrame(TEMPLATES, "template_name string, version bigint, body string")

    chosen = {}
    for key, patient, number, name, *_ in rows:
        if key:
            rank = (number is None, -(number or 0), patient is None, patient or "")
            chosen[key] = min(chosen.get(key, (rank, patient, number, name)), (rank, patient, number, name), key=lambda x: x[0])
    texts = {(r["session_group"], r["patient_name"]): r for r in features.select("session_group", "patient_name").distinct().collect()}
    assert texts
    named = features.where("session_group is not null")
    summary = {(r[0], r[1]): r[2] for r in named.select("session_group", "patient_name").join(scenario_prompt(named, templates), "session_group").select("session_group", "patient_name", "scenario_description").collect() if r[0] not in ("x-s7", "x-s8")}
    single = named.where(F.col("patient_name").isin(*[c[3] for c in chosen.values()]))
    summary |= {(r[0], chosen[r[0]][3]): r[1] for r in scenario_prompt(single, templates).select("session_group", "scenario_description").collect()}
    prompt = {r[0]: r[1] for r in user_prompt(single, templates).select("session_group", "user_prompt").collect()}

    got = prompts_with_history(requests, features, templates, k).collect()
    assert sorted(r["request_id"] for r in got) == list(range(len(keys) + 1))
    for r in got:
        _, patient, number, _ = chosen[r["session_group"]]
        past = [(-n, key, name) for key, (_, p, n, name) in chosen.items() if patient and number is not None and p == patient and n is not None and n < number]
        expected = [(-n, summary[key, name]) for n, key, name in sorted(past)[:k]]
        assert [tuple(s) for s in r["past_sessions"]] == expected
        assert r["user_prompt"].startswith(prompt[r["session_group"]])
        at = len(prompt[r["session_group"]])
        for _, text in expected:
            at = r["user_prompt"].index(text, at) + len(text)


def _patients(n, later=0):
    """Made-up patients whose sessions tend to go like the one before; ``later`` changes the last one of patient 0."""
    rows = []
    for p in range(n):
        nok = p % 3 == 0
        for s in range(6):
            nok = nok != ((p * 7 + s * 5) % 11 < 2)
            rows.append((f"{p}-{s}", f"p{p}", s, int(nok) if (p, s) != (0, 5) else later, (p + s) % 9 if s % 4 else None, "tired" if nok and s % 2 else None))
    return rows


def test_risk_learns_from_other_patients_and_never_looks_ahead(spark):
    schema = "session_group string, patient_id string, session_number long, session_is_nok long, pain long, leave_session string"
    rows = _patients(400)
    extra = [("0-1", "p0", 9, 1, 1, None), ("twin-a", "p1", 7, 1, 1, None), ("twin-b", "p1", 7, 0, 1, None), (None, "p1", 8, 1, 1, None), ("none", None, 1, 1, 1, None)]
    got = {r["session_group"]: r for r in next_session_risk(spark.createDataFrame(rows + extra, schema)).collect()}
    assert set(got) == {r[0] for r in rows} - {"0-1"}
    nok = {r[0]: r[3] for r in rows}
    for key, r in got.items():
        p, s = map(int, key.split("-"))
        following = next((f"{p}-{t}" for t in range(s + 1, 6) if f"{p}-{t}" in got), None)
        assert r["next_is_nok"] == (nok[following] if following else None) and 0 < r["risk"] < 1
    known = [(r["risk"], r["next_is_nok"]) for r in got.values() if r["next_is_nok"] is not None]
    share = sum(y for _, y in known) / len(known)
    loss = -sum(math.log(p if y else 1 - p) for p, y in known) / len(known)
    assert abs(sum(p for p, _ in known) / len(known) - share) < 0.02
    assert loss < -share * math.log(share) - (1 - share) * math.log(1 - share)
    changed = next_session_risk(spark.createDataFrame(_patients(400, later=1) + extra, schema)).where("patient_id = 'p0' and session_number < 5").collect()
    assert all(r["risk"] == got[r["session_group"]]["risk"] for r in changed)
    assert next_session_risk(spark.createDataFrame(extra[:1], schema)).first()["risk"] == 0.5
