"""Language of a text by bit-sliced Bloom filters over n-grams.

Each language has a Bloom filter of its frequent byte n-grams. The filters
are stored slice by slice: one slot holds one bit of every language, so a
single lookup returns all languages that contain an n-gram. The bits are
counted over a text for each language, freed of the hits that the filter's
fill makes by chance, and the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.llm.bytewords import Block, mix, text_blocks

GRAM = 5  # bytes
SLOT_BITS = 20
HASHES = 3
LEAST_SHARE = 2e-5  # of a language's n-grams; so a language adds at most 50,000 to its filter
LEAST_RATIO = 0.1  # of the n-gram's share in the language where it is most frequent
UNKNOWN = "und"

_LETTER = np.full(256, ord(" "), np.uint8)
_LETTER[128:] = np.arange(128, 256)
for _c in range(26):
    _LETTER[ord("a") + _c] = _LETTER[ord("A") + _c] = ord("a") + _c


class Filters(NamedTuple):
    """``slots``: one bit for each language, in the order of ``languages``; ``chance``: rate of false hits of each."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of letters and single spaces as a whole number, and its document; texts begin and end with a space."""
    data = np.insert(_LETTER[block.data], block.offsets, ord(" "))
    borders = block.offsets + np.arange(len(block.offsets))
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    packed = np.zeros(n, np.uint64)
    for i in range(GRAM):
        packed = (packed << np.uint64(8)) | data[i : i + n]
    space = data == ord(" ")
    doubled = np.concatenate([[0], np.cumsum(space[1:] & space[:-1])])
    whole = doubled[GRAM - 1 :][:n] == doubled[:n]
    at = np.flatnonzero(whole)
    docs = np.searchsorted(borders, at, side="right") - 1
    inside = at + GRAM - 1 <= borders[np.minimum(docs + 1, len(borders) - 1)]
    return packed[at[inside]], docs[inside]


def _slots(found: np.ndarray) -> list[np.ndarray]:
    hashed = mix(found)
    return [((hashed >> np.uint64(i * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for i in range(HASHES)]


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Filters:
    """Filters of every language in ``docs``, from all n-grams of all its texts; rows without a language are left out."""
    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def settle(lang: str) -> None:
            old, n = seen.get(lang, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            new, m = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            both, at = np.unique(np.concatenate([old, new]), return_inverse=True)
            seen[lang] = both, np.bincount(at, np.concatenate([n, m]), len(both)).astype(np.int64)

        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs.tolist()):
                for block in text_blocks(batch.column(1).filter(pa.array(langs == lang))):
                    waiting.setdefault(lang, []).append(grams(block)[0])
                    if sum(map(len, waiting[lang])) > 1 << 22:
                        settle(lang)
        for lang in list(waiting):
            settle(lang)
        for lang, (found, n) in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counted = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counted.join(F.broadcast(totals), "lang").where(F.col("n") >= LEAST_SHARE * F.col("total")).withColumn("share", F.col("n") / F.col("total"))
    rows = shares.select("lang", "gram", "share").toPandas()
    # The most common language comes first and so takes ties.
    languages = [r["lang"] for r in totals.orderBy(F.col("total").desc(), "lang").collect()]
    if len(languages) > 64:
        raise ValueError(f"{len(languages)} languages; a slot has bits for 64")
    rows = rows[rows["share"] >= LEAST_RATIO * rows.groupby("gram")["share"].transform("max")]
    slots, chance = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(len(languages))
    for bit, lang in enumerate(languages):
        for at in _slots(rows.loc[rows["lang"] == lang, "gram"].to_numpy(np.int64).astype(np.uint64)):
            slots[at] |= np.uint64(1 << bit)
        chance[bit] = np.mean((slots >> np.uint64(bit)) & np.uint64(1)) ** HASHES
    return Filters(languages, slots, chance)


def shares(block: Block, filters: Filters) -> np.ndarray:
    """For each document and language, the share of n-grams that the language contains, without chance hits."""
    found, docs = grams(block)
    masks = np.bitwise_and.reduce([filters.slots[at] for at in _slots(found)]) if len(found) else found
    n = len(block.offsets) - 1
    total = np.maximum(np.bincount(docs, minlength=n), 1)
    hits = np.stack([np.bincount(docs[(masks >> np.uint64(b)) & np.uint64(1) == 1], minlength=n) for b in range(len(filters.languages))], axis=1)
    return np.clip((hits / total[:, None] - filters.chance) / (1 - filters.chance), 0, 1)


def predict(docs: DataFrame, filters: Filters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``lang_pred`` and ``score`` of every row.

    ``score`` is the share of the language among all languages' hits. A
    text that is NULL or has no letter gets ``und`` and 0.
    """
    narrow = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    schema = T.StructType([narrow.schema[0], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    model = docs.sparkSession.sparkContext.broadcast(filters)
    names = np.array([*filters.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for block in text_blocks(batch.column(1)) if len(names) > 1 else ():
                part = slice(block.first, block.first + len(block.offsets) - 1)
                found = shares(block, model.value)
                top, total = found.argmax(axis=1), found.sum(axis=1)
                best[part] = top
                score[part] = np.where(total > 0, found.max(axis=1) / np.maximum(total, 1e-12), 1 / found.shape[1])
                low = np.add.reduceat(np.append((_LETTER[block.data] >= ord("a")) & (block.data < 128), 0), block.offsets[:-1]) * np.diff(block.offsets)
                for i in np.flatnonzero(low == 0).tolist():  # no a-z: look for other letters
                    if not any(map(str.isalpha, batch.column(1)[block.first + i].as_py() or "")):
                        best[block.first + i], score[block.first + i] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], names=[id_col, "lang_pred", "score"])

    return narrow.mapInArrow(run, schema)


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
