"""Load raw attempt files into the attempt table with its declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.schemas import ATTEMPT_SCHEMA


# Column of a raw line that is no complete record; NULL for all others.
BROKEN = "broken_line"


def read_raw(spark: SparkSession, paths: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read raw files without type inference.

    Parquet keeps its stored types; CSV and JSON read every field as text
    so that a value which does not fit its declared type is caught by the
    typing step instead of silently guessed. A cut-off JSON line, or a CSV
    line with too few or too many fields, is kept in ``broken_line``.
    """
    if fmt not in ("csv", "json"):
        return spark.read.format(fmt).load(paths)
    reader = spark.read.format(fmt).option("columnNameOfCorruptRecord", BROKEN)
    names = ATTEMPT_SCHEMA.fieldNames()
    if fmt == "csv":
        # Files whose columns stand in another order fail instead of giving wrong values.
        reader = reader.option("header", "true").option("enforceSchema", "false")
        names = spark.read.option("header", "true").csv(paths).columns  # reads the header line only
    return reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in [*names, BROKEN]])).load(paths)


def type_rows(raw: DataFrame, schema: T.StructType = ATTEMPT_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Cast raw rows to the declared schema; split off rows that do not fit.

    Returns ``(table, quarantine)``. The table has exactly the declared
    columns: absent columns are NULL, extra columns are dropped and text is
    kept unchanged. A row goes to the quarantine, with the raw values as
    text and a ``reason`` naming the columns that failed, when any non-NULL
    raw value cannot be read as its declared type, or when its line was broken.
    """
    present = set(raw.columns)
    typed: list[Column] = []
    failures: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        if raw.schema[field.name].dataType == field.dataType:
            value = src
        else:
            value = src.try_cast(field.dataType)
            failures.append(F.when(src.isNotNull() & value.isNull(), F.lit(field.name)))
        typed.append(value.alias(field.name))
    if BROKEN in present:
        failures.append(F.when(F.col(BROKEN).isNotNull(), F.lit("the whole line")))
    reason = F.concat_ws(",", *failures) if failures else F.lit("")
    staged = raw.select(*typed, reason.alias("_reason"), *[F.col(c).cast("string").alias(f"_raw_{c}") for c in raw.columns])
    table = staged.where(F.col("_reason") == "").select(*schema.fieldNames())
    quarantine = staged.where(F.col("_reason") != "").select(
        *[F.col(f"_raw_{c}").alias(c) for c in raw.columns],
        F.concat(F.lit("not readable as declared type: "), F.col("_reason")).alias("reason"),
    )
    return table, quarantine


def ingest_exercise_results(raw: DataFrame) -> DataFrame:
    """The attempt table: every readable raw row, typed as declared."""
    return type_rows(raw, ATTEMPT_SCHEMA)[0]


def ingest_job(spark: SparkSession, paths: str | list[str], table_out: str, quarantine_out: str, fmt: str = "parquet") -> None:
    """Type raw attempt files and write the attempt table and the quarantine."""
    table, quarantine = type_rows(read_raw(spark, paths, fmt), ATTEMPT_SCHEMA)
    table.write.mode("overwrite").parquet(table_out)
    quarantine.write.mode("overwrite").parquet(quarantine_out)
