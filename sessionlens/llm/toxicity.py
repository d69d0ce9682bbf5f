"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary text.

Both models predict a word from the word before it. Where a pair of words
is rare, a model backs off to how many different words come before the
word in its class, and from there to how often the word occurs in the
whole corpus. That last count is shared: expressions too rare to differ
between the classes beyond chance are smoothed through it alone and say
nothing about the class. A text is scored by the difference of its two
log-likelihoods for each word. Counts are of documents, so a text that
repeats itself has no more say than another.

Tasks send word and pair counts of all texts through a shuffle. A word is
kept for scoring if the labelled texts have it a few times, however rare it
is in the corpus, and a pair if its counts differ beyond chance. The number
of labelled texts thus bounds what is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.llm.bytewords import Block, distinct, plain_words, text_blocks
from sessionlens.llm.workers import map_batches

LEAST_USES = 3  # of a word in labelled texts; the others count as one rare word
LEAST_PAIRS = 4  # labelled texts with a pair of words
DISCOUNT = 0.75
CHANCE = 20.0  # least log-likelihood ratio (G) of counts that differ between the classes
LABELLED = 50_000  # labelled texts that the class counts are taken from, at most
PENDING = 1 << 19  # keys that a task combines at a time; Spark combines them further


class WordPairs(NamedTuple):
    """Log-likelihood differences, toxic less ordinary: ``pairs`` by key, for all other pairs ``single`` of the second word."""

    words: np.ndarray
    keys: np.ndarray
    pairs: np.ndarray
    single: np.ndarray


def _numbered(block: Block, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word, the key of the pair it forms with the word before it, and its document. 0 is a rare word, 1 a text's start."""
    found = plain_words(block)
    at = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
    number = np.where(known[at] == found.hashes, at + 2, 0)
    before = np.concatenate([[1], number[:-1]])
    before[np.concatenate([[True], found.docs[1:] != found.docs[:-1]])[: len(before)]] = 1
    return before[: len(number)] * (len(known) + 2) + number, found.docs


def _once(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Each key once for every document that has it; keys are below 2**48."""
    return distinct((keys.astype(np.uint64) << np.uint64(16)) | docs.astype(np.uint64)) >> np.uint64(16)


def _beyond_chance(ordinary: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """True where the two counts differ more than chance explains, if ``share`` of all counts are toxic."""
    n = ordinary + toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        g = sum(np.where(k > 0, k * np.log(k / (n * part)), 0) for k, part in ((ordinary, 1 - share), (toxic, share)))
    return 2 * g > CHANCE


class _Counter:
    """Counts whole numbers, settling them whenever many are waiting."""

    def __init__(self) -> None:
        self.keys, self.n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> None:
        self.waiting.append(keys.astype(np.uint64))
        if sum(map(len, self.waiting)) > PENDING:
            self.settle()

    def settle(self) -> None:
        if self.waiting:
            new, n = np.unique(np.concatenate(self.waiting), return_counts=True)
            self.waiting = []
            both, at = np.unique(np.concatenate([self.keys, new]), return_inverse=True)
            self.keys, self.n = both, np.bincount(at, np.concatenate([self.n, n]), len(both)).astype(np.int64)

    def batches(self, label: int) -> Iterator[pa.RecordBatch]:
        self.settle()
        for k in range(0, len(self.keys), 1 << 17):
            keys, n = self.keys[k : k + (1 << 17)], self.n[k : k + (1 << 17)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), label, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)], names=["label", "key", "n"])
        self.keys, self.n = self.keys[:0], self.n[:0]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _Counter()
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            counter.add(plain_words(block).hashes)
            if len(counter.keys) > PENDING:
                yield from counter.batches(0)
    yield from counter.batches(0)


def fit(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> WordPairs:
    """Shared counts from all of ``docs``; class counts from all rows of ``labelled`` (``label`` 1: toxic, 0: ordinary)."""
    counts = "label int, key long, n long"
    words = map_batches(docs.select(text_col), _count_words, counts).groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    total = words.agg(F.sum("n")).first()[0] or 1
    rows = labelled.where("label in (0, 1)").select(F.col("label").cast("int"), F.col(text_col).alias("text"))
    seen = map_batches(rows.select("text"), _count_words, counts).groupBy("key").agg(F.sum("n").alias("uses")).where(F.col("uses") >= LEAST_USES)
    common = words.join(seen.select("key"), "key").toArrow().to_pandas()
    hashes, n = common["key"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.float64)
    order = np.argsort(hashes)
    known, n = (hashes[order], n[order]) if len(order) else (np.zeros(1, np.uint64), np.zeros(1))
    size = len(known) + 2
    shared = np.concatenate([[max(total - n.sum(), 1), 1], n + 1])
    shared /= shared.sum()

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = _Counter(), _Counter()
        for batch in batches:
            labels = batch.column(0).to_numpy()
            for label in (0, 1):
                for block in text_blocks(batch.column(1).filter(pa.array(labels == label))):
                    counters[label].add(_once(*_numbered(block, known)))
                    if len(counters[label].keys) > PENDING:
                        yield from counters[label].batches(label)
        for label in (0, 1):
            yield from counters[label].batches(label)

    pairs = map_batches(rows, count_pairs, counts).groupBy("label", "key").agg(F.sum("n").alias("n")).checkpoint()
    first, second = F.floor(F.col("key") / size).alias("word"), (F.col("key") % size).alias("word")
    after = _by_class(pairs.groupBy("label", first).agg(F.sum("n").alias("n")), size)
    before = _by_class(pairs.groupBy("label", second).agg(F.sum("n").alias("n")), size)
    contexts = _by_class(pairs.groupBy("label", second).agg(F.count("*").alias("n")), size)
    uses = before.sum(axis=1)
    if not uses.all():  # a class without any text: nothing tells the two apart
        return WordPairs(known, np.zeros(0, np.int64), np.zeros(0), np.zeros(size))
    either = pairs.groupBy("key").agg(*[F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)])
    share = float(uses[1] / uses.sum())
    n = F.col("n0") + F.col("n1")
    g = sum(F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) / (n * part))).otherwise(0.0) for k, part in (("n0", 1 - share), ("n1", share)))
    kept = either.where((n >= LEAST_PAIRS) & (2 * g > CHANCE)).toArrow().to_pandas().sort_values("key")
    keys, counts = kept["key"].to_numpy(np.int64), kept[["n0", "n1"]].to_numpy(np.float64).T
    prior, word = keys // size, keys % size

    single, pair = [], []
    for c in (0, 1):
        total_contexts = contexts[c].sum()
        left = DISCOUNT * (contexts[c] > 0).sum() / total_contexts
        single.append(np.maximum(contexts[c] - DISCOUNT, 0) / total_contexts + left * shared)
        held = np.maximum(counts[c] - DISCOUNT, 0) / np.maximum(after[c][prior], 1)
        backoff = np.clip(1 - np.bincount(prior, held, size), 1e-3, 1)
        pair.append(held + backoff[prior] * single[c][word])
    differs = _beyond_chance(*before, share)
    differs[:2] = False  # the rare word and the start of a text
    return WordPairs(known, keys, np.log(pair[1] / pair[0]), np.where(differs, np.log(single[1] / single[0]), 0.0))


def _by_class(counted: DataFrame, size: int) -> np.ndarray:
    """Counts by class and word number; the table has a row for each of both at most."""
    rows, out = counted.toArrow().to_pandas(), np.zeros((2, size))
    out[rows["label"].to_numpy(np.int64), rows["word"].to_numpy(np.int64)] = rows["n"]
    return out


def differences(docs: DataFrame, model: WordPairs, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``words`` and ``difference`` (for each word; 0 without words) of every row."""
    narrow = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([narrow.schema[0], T.StructField("words", T.LongType()), T.StructField("difference", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, keys, pairs, single = sent.value
        for batch in batches:
            count, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for block in text_blocks(batch.column(1)):
                found, docs = _numbered(block, known)
                value = single[found % (len(known) + 2)]
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                    value = np.where(keys[at] == found, pairs[at], value)
                n = len(block.offsets) - 1
                count[block.first : block.first + n] = np.bincount(docs, minlength=n)
                total[block.first : block.first + n] = np.bincount(docs, value, n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count), pa.array(total / np.maximum(count, 1))], names=[id_col, "words", "difference"])

    return map_batches(narrow, run, schema)


def calibrate(scored: DataFrame) -> tuple[float, float]:
    """Slope and offset of the logistic curve from ``difference`` to the probability of ``label`` 1.

    Fitted to counts in steps of 0.002 between -4 and 4, so the driver gets
    at most 8,000 rows.
    """
    step = F.round(F.greatest(F.lit(-4.0), F.least(F.lit(4.0), "difference")) / 0.002).cast("int").alias("step")
    rows = scored.where("words > 0").groupBy(step, "label").count().toPandas()
    x, y, w = rows["step"].to_numpy(float) * 0.002, rows["label"].to_numpy(float), rows["count"].to_numpy(float)
    if len(set(y.tolist())) < 2:
        return 1.0, (4.0 if len(y) and y[0] else -4.0)
    middle, spread = np.average(x, weights=w), max(np.sqrt(np.cov(x, aweights=w)), 1e-6)
    z = np.column_stack([(x - middle) / spread, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(50):  # Newton's steps, with a small ridge for classes that don't overlap
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        slope = z.T @ (w * (y - p)) - 0.01 * beta
        beta += np.linalg.solve((z * (w * p * (1 - p))[:, None]).T @ z + 0.01 * np.eye(2), slope)
    return float(beta[0] / spread), float(beta[1] - beta[0] * middle / spread)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, calibration_share: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Probability that each text is toxic, learnt from ``labels`` (the id column and ``label``).

    The class counts come from up to ``LABELLED`` rows of ``labels``,
    chosen by a hash of the id; the shared counts from all texts. One in
    ``calibration_share`` of the labelled rows, by a hash of the id, only
    fits the curve from likelihoods to probabilities. Returns the id column and ``score`` of every row. Texts without words, NULL included,
    get the score of a text that speaks for neither class.
    """
    known = labels.where(F.col("label").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("label").alias("label"))
    aside = F.pmod(F.xxhash64(F.col(id_col)), F.lit(calibration_share)) == 0
    chosen = known.where(~aside).orderBy(F.xxhash64(id_col, F.lit(1)), id_col).limit(LABELLED)
    model = fit(docs, docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col)
    scored = differences(docs, model, id_col, text_col).checkpoint()
    slope, offset = calibrate(scored.join(known.where(aside), id_col))
    return scored.select(id_col, (1 / (1 + F.exp(-(F.col("difference") * slope + offset)))).alias("score"))
