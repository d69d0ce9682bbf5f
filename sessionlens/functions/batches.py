"""Unanswered message requests as batch files for the chat provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.prompts import chat_requests

REQUESTS_PER_FILE = 50_000


def message_batch(requests: DataFrame, replies: DataFrame, features: DataFrame, templates: DataFrame, max_tokens: int = 400) -> DataFrame:
    """The chat request of every found request without a successful reply, in the shape of a batch line.

    ``custom_id`` is the request id as text; ``max_tokens`` limits the reply.
    Missing feature values print as the defaults of their prompt fields.
    """
    answered = replies.where(F.col("status") == "ok").select("request_id").distinct()
    chat = chat_requests(requests.join(answered, "request_id", "left_anti"), features, templates, fill_nulls=True)
    return chat.select(F.col("request_id").cast("string").alias("custom_id"), "model", "temperature", F.lit(max_tokens).alias("max_tokens"), "messages")


def write_message_batch(batch: DataFrame, path: str, requests_per_file: int = REQUESTS_PER_FILE) -> DataFrame:
    """Write one JSON object per line and request, in files under ``path`` of at most ``requests_per_file`` lines; returns them read back."""
    batch.write.option("maxRecordsPerFile", requests_per_file).option("ignoreNullFields", "false").json(path)
    return batch.sparkSession.read.schema(batch.schema).json(path)
