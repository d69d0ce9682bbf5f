"""Near-duplicate documents by SimHash, found through deletion-variant signatures.

A 64-bit fingerprint is cut into three segments. Two fingerprints that
differ in at most four bits differ in at most one bit of some segment, so
each segment is indexed once for every one of its bits, with that bit
blanked. Fingerprints that share a blanked segment meet in an equality
join and are verified bit by bit. Equal fingerprints are joined as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.llm.components import components
from sessionlens.llm.workers import map_batches

HASH_SEED = 42


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint of one text, as a signed 64-bit integer.

    Words are runs without ASCII white space, A-Z lower-cased. A bit is
    set when it is set in over half of the shingle hashes (XXH64, repeats
    included). A text with fewer words is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)],
        np.uint64,
    )
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return _signed(sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist()))


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``fingerprint`` (long) of every row."""
    narrow = docs.select(F.col(id_col), F.col(text_col).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[id_col, "fingerprint"])

    return map_batches(narrow, run, T.StructType([narrow.schema[0], T.StructField("fingerprint", T.LongType())]))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First and last-but-one bit of the fewest segments of which one differs in at most one bit."""
    count = max_bits // 2 + 1
    borders = [64 * i // count for i in range(count + 1)]
    return list(zip(borders[:-1], borders[1:], strict=True))


def _mask(first: int, end: int) -> int:
    return (1 << end) - (1 << first)


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints that differ in at most ``max_bits`` bits, each pair once.

    ``prints`` has one column, ``fingerprint``, without repeats.
    """
    parts = segments(max_bits)
    # For each bit: what stays of its segment, and the segment.
    variants = [(bit, _signed(_mask(*part) & ~(1 << bit)), k) for k, part in enumerate(parts) for bit in range(*part)]
    blanked = F.array(*[F.struct(F.lit(b).alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(keep)).alias("rest")) for b, keep, _ in variants])
    index = prints.select("fingerprint", F.explode(blanked).alias("v")).select("fingerprint", "v.bit", "v.rest")
    left, right = index.alias("l"), index.alias("r")
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    bit = F.col("l.bit")

    def met_first() -> Column:
        """True for the first variant that a pair shares, so that it is reported once."""
        out = F.lit(False)
        for first, end in reversed(parts):
            inside = differing.bitwiseAND(F.lit(_signed(_mask(first, end))))
            here = F.when(inside == 0, bit == first).otherwise((bit >= first) & (bit < end))
            out = F.when(F.bit_count(inside) <= 1, here).otherwise(out)
        return out

    near = (F.col("l.fingerprint") < F.col("r.fingerprint")) & (F.bit_count(differing) <= max_bits) & met_first()
    same = (F.col("l.bit") == F.col("r.bit")) & (F.col("l.rest") == F.col("r.rest"))
    return left.join(right, same & near).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row for each input row: the id column, ``fingerprint`` and
    ``component_id``, the smallest id of the group. NULL, empty and blank
    texts share fingerprint 0 and so one group. NULL ids get the group of
    their text but never name it.
    """
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")).checkpoint()
    pairs = links(first.select("fingerprint"), max_bits)
    for side in ("a", "b"):
        named = first.select(F.col("fingerprint").alias(side), F.col("first").alias(f"{side}_id"))
        pairs = pairs.join(named, side)
    grouped = components(pairs.select("a_id", "b_id"))
    named = first.join(grouped, first["first"] == grouped["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
