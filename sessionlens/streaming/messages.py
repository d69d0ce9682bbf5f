"""Answer message requests as they arrive on a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.prompts import DEFAULT_MODEL, chat_requests
from sessionlens.plans.messaging import RetryPolicy, message_results, send_pending, store_chat_requests, with_request_hash
from sessionlens.schemas import REQUEST_SCHEMA
from sessionlens.session import path_exists
from sessionlens.streaming.tables import file_stream


def streaming_message_generation(
    spark: SparkSession,
    requests_dir: str,
    features: DataFrame,
    templates: DataFrame,
    prices: DataFrame,
    client_factory: Callable[[], object],
    encoding: str,
    store: str,
    checkpoint: str,
    policy: RetryPolicy | None = None,
    max_in_flight: int = 4,
    max_tasks: int = 32,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    default_model: str = DEFAULT_MODEL,
    options: dict | None = None,
) -> DataFrame:
    """Answer each micro-batch of requests and keep one result row per request.

    Replies are stored in ``store`` before the micro-batch's results are
    written, and requests that already have a stored successful reply are
    not sent again, so a micro-batch replayed after a restart makes no
    repeat paid calls for them. Results are written per micro-batch id,
    replacing any earlier attempt at the same micro-batch. ``options`` go to
    the client with every call.
    """

    def answer(batch: DataFrame, batch_id: int) -> None:
        chat = store_chat_requests(spark, with_request_hash(chat_requests(batch, features, templates, default_model)), store)
        send_pending(spark, chat, client_factory, store, policy, max_in_flight, max_tasks, options)
        out = message_results(spark, batch, templates, prices, chat, store, encoding)
        out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{store}/results/batch={batch_id}")

    stream = file_stream(spark, requests_dir, REQUEST_SCHEMA, file_glob, max_files_per_trigger)
    query = stream.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return latest_results(spark, store)


def latest_results(spark: SparkSession, store: str) -> DataFrame:
    """One row per request: its result from the latest micro-batch that answered it."""
    path = f"{store}/results"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "request_id bigint")
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c not in ("batch_id", "batch")]
    latest = rows.groupBy("request_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return latest.select("r.*")
