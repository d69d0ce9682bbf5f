"""Exact top-k search by inner product, block by block.

Vectors are treated as documents whose terms are the components. They are
laid out so that alike vectors stand together and cut into ranges. Each
range is a block that keeps its components (a forward index) and, for each
term, the largest and smallest weight. For one query, the summed term
maxima bound every score in a block; blocks are scored in the order of
their bounds, until a bound falls below the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 128  # vectors whose maxima are summed together
PACK = 32  # blocks that travel as one row
QUERIES = 512  # queries that travel as one row
PIVOTS = 64
SAMPLE = 4096  # vectors that give each query a first lower bound of its k-th score
EXACT = 2.0**53

_PACKS = "pack long, ids array<long>, width int, weights binary"


def _valid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x`` of the rows that take part: no NULL, NaN or infinite component."""
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    x = F.col(vector_col).cast("array<double>").alias("x")
    return vectors.select(F.col(id_col).alias("id"), x).where(F.col("id").isNotNull() & F.col("x").isNotNull() & (F.size("x") > 0) & finite)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _packed(vectors: DataFrame, rows: int, width: int) -> DataFrame:
    """Consecutive rows of each partition as one row: their ids and the matrix of their weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([0], pa.int64()),
                        pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                        pa.array([width], pa.int32()),
                        pa.array([_matrix(part.column(1), width).astype("<f8").tobytes()], pa.binary()),
                    ],
                    names=["pack", "ids", "width", "weights"],
                )

    return vectors.select("id", "x").mapInArrow(run, _PACKS)


def _scores(q: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Integer inner products; through floating point only where that is exact."""
    if q.size and d.size and np.abs(q).max() * np.abs(d).max() * q.shape[1] < EXACT:
        return (q @ d.T).astype(np.int64)
    return q.astype(np.int64) @ d.T.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores, ties to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= kth)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def search_pack(
    queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, docs: np.ndarray, doc_ids: np.ndarray, k: int
) -> tuple[list[tuple[int, int, int]], int]:
    """Best matches of each query in one pack of blocks, and how many blocks were scored.

    ``floors`` are lower bounds of each query's k-th best score over all
    rows; matches below them are left out.
    """
    starts = np.arange(0, len(docs), BLOCK)
    high, low = np.maximum.reduceat(docs, starts), np.minimum.reduceat(docs, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    # Rounding must not push a bound under a score that reaches it.
    bounds += np.abs(bounds) * 1e-9
    order = np.argsort(-bounds, axis=1, kind="stable")
    floors = floors.copy()
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    scored, active = 0, np.arange(len(queries))
    for turn in range(len(starts)):
        active = active[bounds[active, order[active, turn]] >= floors[active]]
        if not len(active):
            break
        scored += len(active)
        turn_blocks = order[active, turn]
        for block in np.unique(turn_blocks).tolist():
            rows = active[turn_blocks == block]
            span = slice(starts[block], starts[block] + BLOCK)
            scores = _scores(queries[rows], docs[span])
            for i, q in enumerate(rows.tolist()):
                good = (scores[i] >= floors[q]) & (doc_ids[span] != query_ids[q])
                if good.any():
                    s = np.concatenate([found[q][0], scores[i][good]])
                    d = np.concatenate([found[q][1], doc_ids[span][good]])
                    at = _best(s, d, k)
                    found[q] = s[at], d[at]
                    if len(at) == k:
                        floors[q] = max(floors[q], s[at[-1]])
    return [(int(query_ids[q]), d, s) for q, (ss, ds) in enumerate(found) for s, d in zip(ss.tolist(), ds.tolist(), strict=True)], scored


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with every other row, ties to the smaller id.

    Components must be whole numbers and all vectors equally long. Returns
    ``query_id``, ``rank`` (from 1), the id column and ``score``. Rows whose
    id or vector is NULL, or whose vector holds NULL, NaN or infinity, take
    no part. A row is never compared with rows of its own id; of queries
    that repeat an id, the smallest vector counts.
    """
    spark = vectors.sparkSession
    rows = _valid(vectors, id_col, vector_col)
    width = rows.agg(F.max(F.size("x"))).first()[0] or 1
    result = f"query_id long, {id_col} long, score long"
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    known, known_ids = np.array(sample["x"].tolist(), np.float64), sample["id"].to_numpy(np.int64)
    pivots = known[:PIVOTS]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the pivot with the largest inner product: vectors that share it are alike."""
        for batch in batches:
            cell = (_matrix(batch.column(1), width) @ pivots.T).argmax(axis=1) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], names=["id", "x", "cell"])

    laid_out = rows.mapInArrow(nearest, "id long, x array<double>, cell int").repartitionByRange("cell", F.xxhash64("id")).sortWithinPartitions("cell", "id")
    packs = _packed(laid_out, BLOCK * PACK, width).withColumn("pack", F.monotonically_increasing_id()).checkpoint()
    # Packs are numbered from 0 within each partition; one row for each partition says how many there are.
    held = packs.groupBy(F.shiftright("pack", 33).alias("part")).agg(F.max("pack").alias("last")).collect()
    numbers = F.flatten(F.array(*[F.sequence(F.lit(r["part"] << 33), F.lit(r["last"])) for r in held]))

    asked = _valid(queries, id_col, vector_col).groupBy("id").agg(F.min("x").alias("x"))
    asked = _packed(asked, QUERIES, width).drop("pack").withColumnsRenamed({"ids": "query_ids", "weights": "query_weights"}).drop("width")
    # Every block of queries goes to every pack of documents.
    everywhere = asked.withColumn("pack", F.explode(numbers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                q = np.frombuffer(r["query_weights"], "<f8").reshape(-1, width)
                q_ids, d_ids = np.array(r["query_ids"], np.int64), np.array(r["ids"], np.int64)
                first = np.where(q_ids[:, None] == known_ids, np.iinfo(np.int64).min, _scores(q, known))
                floors = np.partition(first, -k, axis=1)[:, -k] if len(known) >= k else np.full(len(q), np.iinfo(np.int64).min)
                found, _ = search_pack(q, q_ids, floors, np.frombuffer(r["weights"], "<f8").reshape(-1, width), d_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ([], [], []))], names=["query_id", id_col, "score"])

    met = everywhere.join(packs, "pack").select("query_ids", "query_weights", "ids", "weights").mapInArrow(run, result)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), id_col)
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
