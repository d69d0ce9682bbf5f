import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sessionlens.plans.follow_up import follow_up_new_sessions
from tests.fixtures import attempt, attempts_df
from tests.test_prompts import TEMPLATES


def test_no_new_session(spark):
    empty = attempts_df(spark, [attempt("a")]).limit(0)
    templates = spark.createDataFrame(TEMPLATES, "template_name string, version bigint, body string")
    requests = spark.createDataFrame([(1, "a")], "request_id long, session_group string")
    out = follow_up_new_sessions(spark, empty, requests, templates, dict, dict, tempfile.mkdtemp(prefix="store-"))
    assert out.columns == ["session_group", "user_prompt", "status", "reviewed", "message"] and out.count() == 0


def test_batch_file_fills_missing_values(spark):
    from sessionlens.functions.batches import message_batch, write_message_batch

    schema = "session_group string, patient_name string, session_number bigint, session_is_nok bigint, pain bigint, number_exercises bigint, perc_correct_repeats double, exercise_with_most_incorrect string, first_exercise_skipped string, leave_session string"
    features = spark.createDataFrame(
        [("a", None, None, 0, None, None, float("nan"), None, None, None), ("b", "", 2, None, 1, 1, 0.5, "None", None, None), ("c", "Cy", 1, 1, 1, 1, 0.5, "x", "y", "tired"), ("c", "Al", 1, 1, 1, 1, 0.5, "x", "y", "tired")],
        schema,
    )
    requests = spark.createDataFrame(
        [(1, "a", None, None), (2, "b", "m", 0.1), (3, "c", None, None), (4, "c", None, None), (5, "zz", None, None), (6, None, None, None)],
        "request_id long, session_group string, model string, temperature double",
    )
    replies = spark.createDataFrame([(4, "ok"), (3, "timeout"), (4, "ok")], "request_id long, status string")
    path = tempfile.mkdtemp(prefix="batch-") + "/lines"
    templates = spark.createDataFrame(TEMPLATES, "template_name string, version bigint, body string")
    got = write_message_batch(message_batch(requests, replies, features, templates), path, requests_per_file=1)
    lines = [json.loads(line) for name in os.listdir(path) if name.endswith(".json") for line in open(f"{path}/{name}", encoding="utf-8")]
    by_id = {x["custom_id"]: x for x in lines}
    assert by_id == {r["custom_id"]: r.asDict(recursive=True) for r in got.collect()} and len(lines) == 3
    assert by_id["1"]["messages"][1]["content"] == "Hi Unknown, session #None.\nOK 0 ex, ratio N/A, pain 0\nBye"
    assert by_id["2"]["messages"][1]["content"] == "Hi , session #2.\nNOK hardest None, first skip N/A, left No early leave\nBye"
    assert by_id["3"]["messages"][1]["content"].startswith("Hi Al") and by_id["3"]["messages"][0] == {"role": "system", "content": "Be kind."}
    assert (by_id["2"]["model"], by_id["2"]["temperature"], by_id["1"]["temperature"], by_id["1"]["max_tokens"]) == ("m", 0.1, 0.7, 400)


def test_whole_bill_is_kept(spark, odd):
    from sessionlens.plans import from_tables

    rows = from_tables.reconcile_chat_bill(spark, odd)
    bill = spark.read.parquet(f"{odd}/chat_usage.parquet").dropDuplicates(["usage_id"]).agg(F.sum("billed_usd")).first()[0]
    assert rows.agg(F.sum("billed_usd")).first()[0] == pytest.approx(bill)
