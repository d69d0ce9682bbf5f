"""Jobs over the tables of a corpus folder, one function each.

Every function reads whole tables under ``tables`` and takes the settings
used in production; the operators they call have wider interfaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import alignment, decontamination, html_text, language, linededup, merkle, piece_codec, quality, secrets, sharding, simhash, topk, toxicity
from sessionlens.session import ensure_checkpoints


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    ensure_checkpoints(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in each document, with their owners over the corpus; a source is an owner, a document a repository."""
    found = secrets.scan_secrets(_read(spark, tables, "documents"))
    kind = F.array(*map(F.lit, secrets.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind[s["kind"]], s["start"], s["end"])), ",")

    def count(k: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")

    copied = F.size(F.filter("spans", lambda s: (s["kind"] < 3) & (s["owners"] > 1))).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(3).alias("n_live"),
        copied.alias("n_copied"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others, over components in 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _read(spark, tables, "embeddings").where(finite).select("vec_id", whole.alias("embedding"))
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most four differing bits."""
    found = simhash.near_duplicates(_read(spark, tables, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of near-equal size in bytes."""
    placed = sharding.assign_shards(_read(spark, tables, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    coded = piece_codec.encode_documents(_read(spark, tables, "documents"), piece_codec.default_model())
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "corrected",
    )


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that a document is of good quality; one fifth of the labels is held out."""
    fold = language.fold("doc_id", 5)
    described = quality.describe(_read(spark, tables, "documents")).checkpoint()
    labels = _read(spark, tables, "labels").where(fold != 0).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(described.join(labels, "doc_id"))
    scored = quality.score_quality(described, model)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_language(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document; one quarter of the documents is held out."""
    docs, fold = _read(spark, tables, "documents"), language.fold("doc_id", 4)
    found = language.predict(docs, language.fit(docs.where(fold != 2)))
    return found.select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score")


def text_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that a document is toxic; one fifth of the labels is held out."""
    fold = language.fold("doc_id", 5)
    labels = _read(spark, tables, "labels").where(fold != 0).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(_read(spark, tables, "documents"), labels)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, without lines that repeat a line of an earlier document or an earlier line of their own."""
    return linededup.drop_repeated_lines(_read(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with other values."""
    return decontamination.contained_items(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """A Merkle proof for each document, checked against a copy in which half of the documents have lost their line breaks."""
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    copy = F.when(altered, merkle.digest([*values[:-1], F.replace("text", F.lit("\n"), F.lit(""))]))
    found = merkle.manifest(
        _read(spark, tables, "documents"), merkle.digest(values), F.col("source"), F.col("doc_id"), {"doc_id": F.col("doc_id"), "copy": copy}
    )
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    checked = found.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), merkle.fold(F.coalesce("copy", "leaf"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary correspond in each document."""
    models = alignment.default_models()
    aligned = alignment.align_documents(_read(spark, tables, "documents"), *models)
    scored = alignment.score_links(aligned, alignment.piece_count(models[1]))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each web page."""
    found = html_text.extract_text(_read(spark, tables, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
