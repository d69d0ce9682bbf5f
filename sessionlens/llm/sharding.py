"""Shards of near-equal size by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie side by
side. A sample in which large records are likelier gives the borders of
many small key ranges; ranges that turn out overfull, such as one text
with very many copies, are divided again. The exact sizes of the ranges
then say where each shard begins, so shards differ by about one record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 20


def record_size(text_col: str = "text", overhead: int = 8):
    """Bytes that a record takes: its text in UTF-8 (NULL: none) and a fixed overhead."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + overhead


def splitters(sized: DataFrame, ranges: int, total: int, seed: int) -> np.ndarray:
    """Borders of ``ranges`` key ranges of about equal size, from a size-weighted sample of keys.

    The expected sample is ``ranges * SAMPLES_PER_RANGE`` keys, whatever the input.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.col("size") * (wanted / max(total, 1))
    # A record larger than the step between samples is drawn several times.
    draws = (F.floor(chance) + (F.rand(seed) < chance - F.floor(chance)).cast("long")).alias("draws")
    drawn = sized.select("key", draws).where("draws > 0").toPandas()
    keys = np.sort(np.repeat(drawn["key"].to_numpy(np.int64), drawn["draws"].to_numpy(np.int64)))
    if len(keys) == 0:
        return keys
    return np.unique(keys[(np.arange(1, ranges) * len(keys)) // ranges])


def assign_shards(docs: DataFrame, shards: int = 24, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every record into one of ``shards`` shards whose sizes are as equal as whole records allow.

    Returns one row for each input row: the id column, ``size``,
    ``text_crc32``, ``shard`` and ``slot`` (position in the shard, without
    gaps from 0). NULL texts count as empty. Repeated rows are records of
    their own.
    """
    text = F.coalesce(text_col, F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("__id"), record_size(text_col).alias("size"), F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("key")
    ).checkpoint()
    total = sized.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    borders = splitters(sized, ranges, total, seed)

    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(np.searchsorted(borders, keys.to_numpy(), side="left").astype(np.int32))

    ranged = sized.withColumn("range", F.pandas_udf(place, "int")("key")).checkpoint()
    # Each range holds about 1/ranges of all bytes, unless copies of one text fill it.
    step = max(1.0, 2 * total / ranges)
    full = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > step)
    pieces = full.select("range", F.ceil(F.col("bytes") / step * 2).alias("pieces"))
    piece = F.pmod(F.xxhash64("__id", "size", F.lit(seed)), F.coalesce("pieces", F.lit(1))).cast("int")
    # At most one row for each range, so the table of pieces is small by construction.
    cut = ranged.join(F.broadcast(pieces), "range", "left").withColumn("piece", piece).drop("pieces")
    parts = sorted(cut.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect())
    before, rows, start = [], 0, 0
    for p in parts:
        before.append((p["range"], p["piece"], start, rows))
        start, rows = start + p["bytes"], rows + p["n"]
    offsets = docs.sparkSession.createDataFrame(before, "range int, piece int, bytes_before long, rows_before long")
    inside = Window.partitionBy("range", "piece").orderBy("key", "__id", "size")
    running = cut.select(
        "*",
        F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("until"),
        F.row_number().over(inside).alias("nth"),
    ).join(F.broadcast(offsets), ["range", "piece"])
    middle = F.col("bytes_before") + F.col("until") - F.col("size") / 2
    placed = running.select(
        "__id",
        "size",
        "crc",
        F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("nth") - 1).alias("place"),
    ).checkpoint()
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("__id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 24, id_col: str = "doc_id") -> None:
    """Write whole records as Parquet, a folder for each shard; ids must be unique."""
    placed = assign_shards(docs, shards, id_col=id_col).select(id_col, "shard", "slot")
    docs.join(placed, id_col).repartition(F.col("shard"), F.floor(F.col("slot") / 100_000)).write.partitionBy("shard").parquet(path)
