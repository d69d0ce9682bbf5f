"""Corpus preparation: from raw documents to token ids, one stage after the other.

Each stage reads what the stage before it has written and returns the
documents that it keeps, with their columns unchanged. The last one
returns token ids. Toxic documents and benchmark leaks go with all rows that
share their id, but copies of a row are told apart: the first one stays. Rows
without an id go only when line dedup leaves no word of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import decontamination, language, linededup, piece_codec, screen, simhash, toxicity
from sessionlens.session import ensure_checkpoints, remove_own, scratch_path

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text the toxicity models don't reject."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(language.fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return screen.without(docs, scored.where(F.col("score") >= TOXIC).select("doc_id"), "doc_id")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents of which a word is left without the lines that an earlier document or line has; ``n_chars`` follows the text."""
    kept = linededup.drop_repeated_lines(docs, drop_emptied=True)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document, by id, of each group of near duplicates; rows that share an id count by themselves."""
    keyed = linededup.with_row_keys(docs, "doc_id")
    groups = simhash.near_duplicates(keyed, shingle_words=4, max_bits=4, id_col="__row")
    return screen.without(keyed, groups.where("__row <> component_id").select("__row").checkpoint(), "__row").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontamination.contained_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return screen.without(docs, found.select("doc_id").checkpoint(), "doc_id")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return piece_codec.encode_documents(docs, piece_codec.default_model()).select("doc_id", "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents under ``tables``, with a written table between two stages."""
    ensure_checkpoints(spark)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    root = scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
        if k:
            remove_own(spark, f"{root}/{k - 1}")
    return docs
