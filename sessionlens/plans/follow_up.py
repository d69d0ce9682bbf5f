"""Reviewed follow-up messages for sessions that nobody has requested one for.

Features are built from the attempt log and stored, prompts are rendered
from them, and every reply goes to a reviewer. A rejected reply is generated
anew, a bounded number of times. Replies and verdicts of each round are
stored before the next one starts, so a rerun goes on where a stopped job
ended and sends nothing for sessions with an accepted message.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.prompts import DEFAULT_MODEL, DEFAULT_TEMPERATURE, SYSTEM, TEMPLATE_NAMES, chat_messages, user_prompt
from sessionlens.functions.templates import load_current_templates
from sessionlens.operators.features import session_features
from sessionlens.plans.messaging import RetryPolicy, final_replies, read_reply_store, send_pending, with_request_hash
from sessionlens.schemas import KEY
from sessionlens.session import path_exists

ROUNDS = 3
VERDICTS = "session_group string, accepted boolean"


def new_sessions(attempts: DataFrame, requests: DataFrame) -> DataFrame:
    """Attempts of sessions that no request names exactly; those without a key are left out."""
    named = requests.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return attempts.where(F.col(KEY).isNotNull()).join(named, KEY, "left_anti")


def review(spark: SparkSession, replies: DataFrame, reviewer_factory: Callable[[], Callable[[str, str], bool]], folder: str) -> DataFrame:
    """The stored verdict on each reply; only replies without one are reviewed.

    ``replies`` has the session key, ``user_prompt`` and ``message``.
    """
    path = f"{folder}/verdicts"
    if path_exists(spark, path):
        replies = replies.join(spark.read.schema(VERDICTS).parquet(path).select(KEY), KEY, "left_anti")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accepts = reviewer_factory()
        for rows in batches:
            verdicts = [bool(accepts(p, m)) for p, m in zip(rows["user_prompt"], rows["message"], strict=True)]
            yield pd.DataFrame({KEY: rows[KEY], "accepted": pd.Series(verdicts, dtype=bool)})

    replies.select(KEY, "user_prompt", "message").mapInPandas(run, VERDICTS).write.mode("append").parquet(path)
    return spark.read.schema(VERDICTS).parquet(path)


def follow_up_new_sessions(
    spark: SparkSession,
    attempts: DataFrame,
    requests: DataFrame,
    templates: DataFrame,
    client_factory: Callable[[], object],
    reviewer_factory: Callable[[], Callable[[str, str], bool]],
    store: str,
    policy: RetryPolicy | None = None,
    max_in_flight: int = 4,
    max_tasks: int = 32,
    options: dict | None = None,
    on_error: str = "record",
    rounds: int = ROUNDS,
) -> DataFrame:
    """One row per new session: its prompt, how many replies were reviewed, and the accepted message.

    ``reviewer_factory`` is called once per task and returns a function that
    takes the prompt and the reply and says whether the reply may be sent.
    ``status`` is ``accepted``, ``rejected``, or how the session's last call
    failed. ``options`` go to the client with every call; ``on_error``
    "raise" ends the job when a call fails.
    """
    run = uuid.uuid4().hex
    bodies = load_current_templates(templates, TEMPLATE_NAMES)
    session_features(new_sessions(attempts, requests)).write.parquet(f"{store}/features/run={run}")
    features = spark.read.parquet(f"{store}/features/run={run}")
    user_prompt(features, templates).write.parquet(f"{store}/prompts/run={run}")
    prompts = spark.read.parquet(f"{store}/prompts/run={run}")
    chat = prompts.select(
        F.col(KEY).alias("request_id"),
        F.lit(DEFAULT_MODEL).alias("model"),
        F.lit(DEFAULT_TEMPERATURE).alias("temperature"),
        chat_messages(bodies[SYSTEM], F.col("user_prompt")).alias("messages"),
    )
    todo, outcome = with_request_hash(chat), None
    for number in range(1, rounds + 1):
        folder = f"{store}/round={number}"
        send_pending(spark, todo, client_factory, folder, policy, max_in_flight, max_tasks, options, on_error=on_error)
        stored = read_reply_store(spark, folder)
        if stored is None:  # there is no session to write to
            break
        replies = final_replies(stored.join(todo.select("request_id"), "request_id", "left_semi")).withColumnRenamed("request_id", KEY)
        verdicts = review(spark, replies.where("status = 'ok'").join(prompts, KEY), reviewer_factory, folder)
        judged = replies.join(verdicts, KEY, "left").select(KEY, F.lit(number).alias("round"), "status", "accepted", "message")
        outcome = judged if outcome is None else outcome.unionByName(judged)
        rejected = verdicts.where("not accepted").select(F.col(KEY).alias("request_id"))
        todo = todo.join(rejected, "request_id", "left_semi")
    if outcome is None:
        return prompts.select(KEY, "user_prompt", F.lit("").alias("status"), F.lit(0).alias("reviewed"), F.lit("").alias("message"))
    last = outcome.groupBy(KEY).agg(F.max_by(F.struct("status", "accepted", "message"), "round").alias("r"), F.count("accepted").cast("int").alias("reviewed"))
    accepted = F.col("r.accepted")
    status = F.when(accepted, "accepted").when(~accepted, "rejected").otherwise(F.col("r.status"))
    return prompts.join(last, KEY).select(KEY, "user_prompt", status.alias("status"), "reviewed", F.when(accepted, F.col("r.message")).otherwise("").alias("message"))
