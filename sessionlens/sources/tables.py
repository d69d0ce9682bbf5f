"""Table access: declared-schema reads, SQL names, stored queries and sinks."""

from __future__ import annotations

import os
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.schemas import KEY, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table with its declared schema.

    Columns named by the schema but absent from the files read as NULL and
    extra file columns are not read, so the scan stays pruned to what the
    job needs. Tables with no declared schema use the stored one.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_features(spark: SparkSession, root: str, name: str = "features_expected") -> DataFrame:
    """Read a feature table with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames under SQL names as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def stored_query_text(path: str) -> str:
    """Text of a stored SQL query file."""
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def run_stored_query(
    spark: SparkSession,
    path: str,
    args: Mapping[str, object] | None = None,
    **frames: DataFrame,
) -> DataFrame:
    """Run a stored SQL query over the given frames.

    ``{name}`` placeholders in the text name DataFrames passed as keyword
    arguments; values are bound as named parameters (``:name``) rather
    than spliced into the text.
    """
    text = stored_query_text(path)
    fields = {f for _, f, _, _ in string.Formatter().parse(text) if f}
    missing = fields - set(frames)
    if missing:
        raise ValueError(f"stored query {os.path.basename(path)} names unknown tables: {sorted(missing)}")
    return spark.sql(text, args=dict(args or {}), **frames)


def write_table(df: DataFrame, path: str, sort_within_by: str | None = KEY, range_partition: bool = False) -> None:
    """Write a table as Parquet, replacing earlier output.

    Rows are sorted by the key inside each output file so that Parquet row
    group statistics let later key lookups skip most of the file. With
    ``range_partition`` the rows are first range-partitioned by the key,
    so files hold disjoint key ranges and a lookup skips whole files; use
    it for tables with about one row per key, where no key can overload a
    partition.
    """
    out = df
    if sort_within_by and sort_within_by in df.columns:
        if range_partition:
            out = out.repartitionByRange(F.col(sort_within_by).asc_nulls_last())
        out = out.sortWithinPartitions(sort_within_by)
    out.write.mode("overwrite").parquet(path)


def feature_records(features: DataFrame, key: str = KEY) -> DataFrame:
    """Each row as a name-to-value JSON object; NULL and NaN become null."""
    cols: list[Column] = []
    for f in features.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    record = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return features.select(F.col(key), record.alias("record"))
