"""Key lookups, de-duplication and ordering of feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.schemas import KEY


def session_lookup(features: DataFrame, key: str | None) -> DataFrame:
    """Rows whose key equals ``key`` exactly; a NULL ``key`` matches nothing.

    The equality reaches the Parquet scan as a pushed filter, so row groups
    whose key range excludes ``key`` are skipped.
    """
    if key is None:
        return features.where(F.lit(False))
    return features.where(F.col(KEY) == F.lit(key))


def lookup_keys(features: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Feature rows of every key listed in ``keys`` (exact match)."""
    return features.join(keys.select(key).distinct(), key, "left_semi")


def lookup_requests(requests: DataFrame, features: DataFrame, key: str = KEY) -> DataFrame:
    """Every request with whether its key is in the feature table and how often."""
    counts = features.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_matches"))
    joined = requests.join(counts, key, "left")
    matches = F.coalesce(F.col("_matches"), F.lit(0)).cast("bigint")
    return joined.select("request_id", F.col(key), (matches > 0).alias("found"), matches.alias("matches"))


def _whole_row(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def first_record_per_session(features: DataFrame, order_by: Sequence[Column] | None = None, key: str = KEY) -> DataFrame:
    """One whole row per key (NULL once).

    With ``order_by`` (value columns compared in ascending order; negate a
    numeric column to prefer large values) the row that comes first is
    kept; without it the row that is smallest as a whole, which is
    repeatable. Done as an
    aggregation, so repeated keys are combined before the shuffle.
    """
    row = _whole_row(features)
    if order_by:
        picked = features.groupBy(key).agg(F.min_by(row, F.struct(*order_by, row)).alias("_r"))
    else:
        picked = features.groupBy(key).agg(F.min(row).alias("_r"))
    return picked.select("_r.*")


def sort_by_session(features: DataFrame, key: str = KEY) -> DataFrame:
    """All rows ordered by key in UTF-8 byte order, NULL last.

    A hash of the whole row follows the key in the sort so that range
    partitioning can split a heavily repeated key across tasks; rows with
    equal keys have no defined order anyway.
    """
    return features.orderBy(F.col(key).asc_nulls_last(), F.xxhash64(*[F.col(c) for c in features.columns]))


def latest_session_per_patient(features: DataFrame) -> DataFrame:
    """Per patient, the row with the largest session number.

    Ties go to the smallest session key (NULL last) and then to the
    smallest whole row, so the pick is repeatable.
    """
    row = _whole_row(features)
    order = F.struct(
        (-F.col("session_number")).alias("n"), F.col(KEY).isNull().alias("kn"), F.col(KEY).alias("k"), row.alias("r")
    )
    kept = features.where(F.col("patient_id").isNotNull() & F.col("session_number").isNotNull())
    return kept.groupBy("patient_id").agg(F.min(order).alias("_o")).select("_o.r.*")
