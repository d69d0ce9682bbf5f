"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics. Every
class has a mean and a covariance, shrunk towards the covariance that the
classes share and towards its diagonal. The score compares the two
Gaussian log-densities, from Mahalanobis distances that use Cholesky
factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.llm.bytewords import Block, distinct_per_doc, sum_per_doc, text_blocks, words

SHARED = 0.1  # weight of the classes' common covariance
DIAGONAL = 0.05  # weight of the diagonal
FLOOR = 1e-4  # least variance of a statistic


def _marks(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_UPPER = _marks(bytes(range(ord("A"), ord("Z") + 1)))
_DIGIT = _marks(b"0123456789")
_SENTENCE = _marks(b".,;:?'\"()-")
_SYMBOL = _marks(bytes(c for c in range(33, 127) if not chr(c).isalnum())) & ~_SENTENCE
_NEWLINE = _marks(b"\n")

STATISTICS = ("characters", "word length", "upper case", "digits", "punctuation", "symbols", "line length", "different words", "long words")


def statistics(block: Block) -> np.ndarray:
    """The transformed statistics of each document in the block, a row each."""
    n = np.diff(block.offsets)
    found = words(block)
    count = np.bincount(found.docs, minlength=len(n))
    sizes = found.ends - found.starts
    letters = np.bincount(found.docs, sizes, len(n))
    long = np.bincount(found.docs, sizes > 12, len(n))

    def share(table: np.ndarray) -> np.ndarray:
        return np.sqrt(sum_per_doc(table[block.data], block.offsets) / np.maximum(n, 1))

    lines = sum_per_doc(_NEWLINE[block.data], block.offsets) + 1
    return np.stack(
        [
            np.log1p(n),
            np.log1p(letters / np.maximum(count, 1)),
            share(_UPPER),
            share(_DIGIT),
            share(_SENTENCE),
            share(_SYMBOL),
            np.log1p(n / lines),
            # The number of different words grows more slowly than the text.
            np.log((distinct_per_doc(found, len(n)) + 1) / (count + 1) ** 0.85),
            np.sqrt(long / np.maximum(count, 1)),
        ],
        axis=1,
    )


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``statistics`` of every row; NULL counts as an empty text."""
    narrow = docs.select(F.col(id_col), F.col(text_col).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros((0, len(STATISTICS))), *map(statistics, text_blocks(batch.column(1)))])
            borders = np.arange(len(found) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(borders), pa.array(found.ravel()))], names=[id_col, "statistics"])

    return narrow.mapInArrow(run, T.StructType([narrow.schema[0], T.StructField("statistics", T.ArrayType(T.DoubleType()))]))


class Discriminant(NamedTuple):
    """For class 0 and class 1: mean, inverse Cholesky factor, half log-determinant and log-share of the class."""

    means: np.ndarray
    whiten: np.ndarray
    half_logdet: np.ndarray
    log_share: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        logs = [self.log_share[c] - self.half_logdet[c] - 0.5 * (((x - self.means[c]) @ self.whiten[c].T) ** 2).sum(axis=1) for c in (0, 1)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(labelled: DataFrame) -> Discriminant:
    """Fit to all rows of ``statistics`` and ``label`` (0 or 1); tasks only send sums of products to the driver."""
    width = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width + 1, width + 1))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, width)
            x = np.column_stack([np.ones(len(x)), x])
            y = batch.column(1).to_numpy()
            for c in (0, 1):
                total[c] += x[y == c].T @ x[y == c]
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], names=["sums"])

    known = labelled.where("statistics is not null and label in (0, 1)").select("statistics", F.col("label").cast("int"))
    parts = known.mapInArrow(sums, "sums array<double>").select(F.posexplode("sums").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("v")).collect()
    total = np.zeros(2 * (width + 1) ** 2)
    for r in parts:
        total[r["at"]] = r["v"]
    total = total.reshape(2, width + 1, width + 1)
    n = total[:, 0, 0]
    means = total[:, 0, 1:] / np.maximum(n, 1)[:, None]
    spread = [total[c, 1:, 1:] - n[c] * np.outer(means[c], means[c]) for c in (0, 1)]
    pooled = sum(spread) / max(n.sum() - 2, 1)
    whiten, logdet = [], []
    for c in (0, 1):
        own = spread[c] / (n[c] - 1) if n[c] > width else pooled
        cov = (1 - SHARED) * own + SHARED * pooled
        cov = (1 - DIAGONAL) * cov + DIAGONAL * np.diag(np.diag(cov)) + FLOOR * np.eye(width)
        factor = np.linalg.cholesky(cov)
        whiten.append(np.linalg.inv(factor))
        logdet.append(np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(logdet), np.log((n + 1) / (n.sum() + 2)))


def score_quality(described: DataFrame, model: Discriminant) -> DataFrame:
    """All columns of ``described`` but ``statistics``, and ``score``, the probability of label 1."""
    kept = [f for f in described.schema if f.name not in ("statistics", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(model.score(x))], names=[*(f.name for f in kept), "score"])

    return described.mapInArrow(run, T.StructType([*kept, T.StructField("score", T.DoubleType())]))
