"""Secrets in text, told apart by who else holds them.

Candidates are found by pattern in every whole text. Each candidate's hash
is then counted over the corpus: in how many repositories and under how
many owners it occurs. A value that several owners hold is a copied
example; one that a single owner holds and that looks random is probably
live. All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "live")  # in the order that spans with one start take
LEAST_VALUE = 6
LIVE_LENGTH = 16
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your|test|xxxx|1234567|abcdef"


def _found(text: Column, kind: int, pattern: str, group: int = 0) -> Column:
    """Spans of all matches, leftmost first, from the lengths of the matches and of the text between them.

    Each has the span's borders in code points, the secret value, and where the value ends.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.arrays_zip(matches.alias("m"), values.alias("v")), F.slice(between, 1, F.size(matches)), lambda mv, gap: F.struct(mv["m"].alias("m"), mv["v"].alias("v"), F.length(gap).alias("gap")))
    empty = F.lit(None).cast("array<struct<start:int,kind:int,end:int,value:string>>")
    begin = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")).alias("spans"))

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + s["gap"]
        end = start + F.length(s["m"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), s["v"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(steps, begin, step, lambda done: done["spans"])).otherwise(begin["spans"])


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    id_col: str = "doc_id",
    text_col: str = "text",
    copied_owners: int = 2,
) -> DataFrame:
    """Find credentials in every text and tell copied examples from owner-specific ones.

    Returns one row for each input row: the id column and ``spans``, an
    array of (start, kind, end, value, owners, repositories), ordered by
    start and kind. ``kind`` is a position in ``KINDS``. Borders are code
    points, end exclusive. ``assign``, ``access`` and ``hex`` are matches of
    the three patterns; a ``live`` span marks the value itself where fewer
    than ``copied_owners`` owners hold it and it looks random. NULL texts
    have no spans. A NULL owner or repository counts as one of its own.
    """
    text = F.coalesce(text_col, F.lit(""))
    assigned = F.filter(_found(text, 0, ASSIGN, 1), lambda s: F.length(s["value"]) >= LEAST_VALUE)
    spans = F.concat(assigned, _found(text, 1, ACCESS), _found(text, 2, HEX))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("__id"), F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"), spans.alias("spans")
    ).checkpoint()
    each = found.where(F.size("spans") > 0).select("row", "owner", "repository", F.explode("spans").alias("span")).withColumn("key", F.sha2("span.value", 256))
    # A value in very many documents is reduced to its repositories, then to its owners, before one task sees it.
    held = each.groupBy("key", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("key", "owner").agg(F.count("*").alias("repositories"))
    held = held.groupBy("key").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    value = F.col("span.value")
    random_looking = (F.length(value) >= LIVE_LENGTH) & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(PLACEHOLDER) & (F.size(F.array_distinct(F.split(value, ""))) >= 8)

    def span(kind: Column, start: Column) -> Column:
        return F.struct(start.alias("start"), kind.alias("kind"), F.col("span.end").alias("end"), value.alias("value"), "owners", "repositories")

    base = span(F.col("span.kind"), F.col("span.start"))
    live = span(F.lit(3), F.col("span.end") - F.length(value))
    judged = each.join(held, "key").select("row", F.when((F.col("owners") < copied_owners) & random_looking, F.array(base, live)).otherwise(F.array(base)).alias("spans"))
    judged = judged.groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("judged"))
    none = F.array().cast(judged.schema["judged"].dataType)
    return found.select("row", "__id").join(judged, "row", "left").select(F.col("__id").alias(id_col), F.coalesce("judged", none).alias("spans"))
