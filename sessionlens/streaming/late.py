"""Attempt rows that arrive late: well after rows with later times have arrived.

A row is late when its ``recorded_at`` lies more than the allowed lateness
before the latest ``recorded_at`` that arrived earlier; a stream with a
watermark may drop such rows. Arrival order is the order of the files
(modification time, then path) and of the rows inside each file.

The running maximum is taken in three levels: over files, over blocks of
rows inside a file, and over the rows of a block. A window so sees one row
per file, one row per block of a file, or one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.schemas import KEY

BLOCK_ROWS = 100_000  # rows of a file that one window sorts; the result doesn't depend on it


def with_arrival(raw: DataFrame) -> DataFrame:
    """Add arrival coordinates from the file metadata of a Parquet read."""
    return raw.select(
        "*",
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def late_attempts(raw: DataFrame, allowed_lateness: str = "1 hour", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every attempt row with the latest time that arrived before it, a late flag and the seconds beyond the allowance.

    ``raw`` must be a Parquet read of the attempt files, so that file
    metadata gives each row's arrival position. Rows without a time are
    never late.
    """
    rows = with_arrival(raw).select(
        "session_exercise_result_id", KEY, "recorded_at", "_file_time", "_file", "_row", F.floor(F.col("_row") / F.lit(block_rows)).alias("_block")
    )
    file_keys = ["_file_time", "_file"]
    block_keys = [*file_keys, "_block"]

    def earlier(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    blocks = rows.groupBy(*block_keys).agg(F.max("recorded_at").alias("_latest"))
    files = blocks.groupBy(*file_keys).agg(F.max("_latest").alias("_latest"))
    files = files.select(*file_keys, F.max("_latest").over(earlier(Window.orderBy(*file_keys))).alias("_before_file"))
    blocks = blocks.select(*block_keys, F.max("_latest").over(earlier(Window.partitionBy(*file_keys).orderBy("_block"))).alias("_before_block"))
    placed = rows.join(blocks.join(files, file_keys), block_keys)
    in_block = F.max("recorded_at").over(earlier(Window.partitionBy(*block_keys).orderBy("_row")))
    seen = placed.withColumn("latest_before", F.greatest("_before_file", "_before_block", in_block))
    limit = F.col("latest_before") - F.expr(f"INTERVAL {allowed_lateness}")
    late = F.coalesce(F.col("recorded_at") < limit, F.lit(False))
    beyond = F.floor((F.unix_micros(limit) - F.unix_micros("recorded_at")) / F.lit(1_000_000)).cast("bigint")
    return seen.select("session_exercise_result_id", KEY, "recorded_at", "latest_before", late.alias("is_late"), F.when(late, beyond).alias("seconds_beyond_allowance"))
