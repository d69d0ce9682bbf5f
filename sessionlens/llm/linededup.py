"""Repeated lines across documents, by an exact set-similarity join.

A line is the set of its five-word runs; one of fewer words is a single run,
so it has to match word for word. The runs are ordered by rarity,
so the first few of a line, its prefix, are unlikely to occur elsewhere;
two lines with a Jaccard similarity of at least the threshold must share a
run of their prefixes. Lines that do are filtered by length, by the
position of the shared run and by a sketch of 128 bits, then compared in
full. Of lines that match, the first in the order of document id and line
number stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.llm import screen
from sessionlens.llm.bytewords import Block, distinct, mix, text_blocks, words
from sessionlens.llm.workers import map_batches

RUN_WORDS = 5
SIMILARITY = 0.8
COUNT_BITS = 20  # counters that tell common runs from rare ones; runs may share one, which only costs speed
COUNT_PARTS = 64  # rows in which tasks exchange them
RUN_SCREEN_BITS = 27  # 16 MB
PENDING = 1 << 21  # prefix runs that a task combines at a time

_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)

_HALF = np.uint64(32)


def _runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every five-word run of every line as a 64-bit number, its line in the block, and where the lines start.

    A line of one to four words is one run.
    """
    found = words(block)
    starts = np.sort(np.concatenate([block.offsets[:-1], np.flatnonzero(block.data == ord("\n")) + 1]))
    line = np.searchsorted(starts, found.starts, side="right") - 1
    n = max(len(line) - RUN_WORDS + 1, 0)
    whole = line[:n] == line[RUN_WORDS - 1 :]
    run = sum(found.hashes[k : k + n] * _STEPS[k] for k in range(RUN_WORDS))
    first = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(first, append=len(line))
    place = np.arange(len(line)) - np.repeat(first, sizes)
    short = np.repeat(sizes < RUN_WORDS, sizes)
    parts = found.hashes[short] * _STEPS[place[short]]
    short_run = np.add.reduceat(parts, np.flatnonzero(place[short] == 0))
    return mix(np.concatenate([run[whole], short_run])), np.concatenate([line[:n][whole], line[first[sizes < RUN_WORDS]]]), starts


def _by_part(counts: np.ndarray) -> pa.RecordBatch:
    """The counters in ``COUNT_PARTS`` rows of equal length."""
    size = len(counts) // COUNT_PARTS
    borders = np.arange(COUNT_PARTS + 1, dtype=np.int32) * np.int32(size)
    return pa.RecordBatch.from_arrays([pa.array(np.arange(COUNT_PARTS, dtype=np.int32)), pa.ListArray.from_arrays(pa.array(borders), pa.array(counts))], names=["part", "n"])


def run_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How many runs of all documents fall to each of ``2**COUNT_BITS`` counters, which the upper bits of a run choose."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                np.add.at(counts, (_runs(block)[0] >> np.uint64(64 - COUNT_BITS)).view(np.int64), 1)
        if counts.any():
            yield _by_part(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, n in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + n.values.to_numpy()
        for part, n in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), pa.array(n))], names=["part", "n"])

    schema = "part int, n array<long>"
    counts = np.zeros((COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS), np.int64)
    summed = map_batches(map_batches(docs.select(text_col), count, schema).repartition("part"), add, schema).toArrow()
    for part, n in zip(summed["part"].to_pylist(), summed["n"], strict=True):
        counts[part] = n.values.to_numpy()
    return counts.ravel()


def run_ranks(counts: np.ndarray) -> np.ndarray:
    """How common the runs of each counter are, from 0 (as most or rarer) to 63, in quarters of a doubling."""
    return np.clip(4 * np.log2((counts + 1) / (np.median(counts) + 1)), 0, 63).astype(np.uint8)


class Lines(NamedTuple):
    """Lines with at least one run: their different runs, rarest first, bordered by ``first``; where each line stands.

    ``sketches`` has two numbers for each line. A run flips one of their 128
    bits, so two lines differ in at least as many runs as sketch bits.
    """

    runs: np.ndarray
    first: np.ndarray
    sets: np.ndarray
    sketches: tuple[np.ndarray, np.ndarray]
    docs: np.ndarray
    numbers: np.ndarray


def _lines(block: Block, ranks: np.ndarray) -> Lines:
    """``ranks`` says how common the runs of each counter are (0 to 63)."""
    found, line, starts = _runs(block)
    half = found >> _HALF
    rank = ranks[(half >> np.uint64(33 - len(ranks).bit_length())).view(np.int64)].astype(np.uint64)
    key = (line.astype(np.uint64) << np.uint64(38)) | (rank << _HALF) | half
    order = np.argsort(key)
    key = key[order]
    new = np.append(True, key[1:] != key[:-1])[: len(key)]
    found, line = found[order][new], (key[new] >> np.uint64(38)).astype(np.int64)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    sets, sketches = found, (found, found)
    if len(found):
        sets = np.add.reduceat(mix((found >> _HALF) + np.uint64(1)), first)
        # The upper half of a single run is too short to tell all lines apart.
        sets = mix(np.where(np.diff(first, append=len(found)) == 1, found[first], sets))
        bit, upper = np.uint64(1) << (found & np.uint64(63)), (found & np.uint64(64)) > 0
        sketches = tuple(np.bitwise_xor.reduceat(np.where(upper == k, bit, np.uint64(0)), first) for k in (False, True))
    docs = np.searchsorted(block.offsets, starts[line[first]], side="right") - 1
    numbers = line[first] - np.searchsorted(starts, block.offsets[docs], side="right") + 1
    return Lines(found, np.append(first, len(found)), sets, sketches, docs, numbers)


def _prefix_runs(lines: Lines, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The runs of which similar lines share one (all but the least overlap, and one more), and their lines.

    A line with so few runs that one more makes it another line has none: only equal sets match it.
    """
    sizes = np.diff(lines.first)
    prefix = sizes - np.ceil(sizes * similarity - 1e-9).astype(np.int64) + 1
    prefix[sizes < similarity * (sizes + 1) - 1e-9] = 0
    owner = np.repeat(np.arange(len(sizes)), prefix)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(prefix) - prefix, prefix) + lines.first[owner]
    return lines.runs[at], owner


def _ends(keys: list[np.ndarray]) -> pa.RecordBatch:
    """Of the halves of run and set packed into one number, the least and the greatest set of each run."""
    both = distinct(np.concatenate(keys))
    run = both >> _HALF
    new = np.diff(run, prepend=run[:1] + np.uint64(1)) != 0
    edge = new | np.append(new[1:], len(new) > 0)[: len(new)]
    return pa.RecordBatch.from_arrays([pa.array(both[edge].view(np.int64))], names=["key"])


def shared_runs(docs: DataFrame, ranks: np.ndarray, similarity: float, text_col: str) -> DataFrame:
    """``run``, the upper half of every run that stands in the prefixes of two different lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                lines = _lines(block, ranks)
                runs, owner = _prefix_runs(lines, similarity)
                waiting.append((runs >> _HALF << _HALF) | (lines.sets[owner] >> _HALF))
                if sum(map(len, waiting)) > PENDING:
                    yield _ends(waiting)
                    waiting = []
        if waiting:
            yield _ends(waiting)

    # The tasks have combined their rows, so only the packed number goes through the shuffle.
    run_of = F.shiftrightunsigned("key", 32)
    keys = map_batches(docs.select(text_col), run, "key long").repartition(run_of)
    return keys.groupBy(run_of.alias("run")).agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least <> most").select("run")


def line_sets(
    docs: DataFrame, ranks: np.ndarray, shared: Broadcast, similarity: float, id_col: str, text_col: str
) -> DataFrame:
    """``doc``, ``line`` (from 0), ``set`` (a hash of its runs), ``n`` (their number) and the sketch of each line with a run.

    ``runs`` are those of its prefix that another set may share too, and
    ``places`` their places in it.
    """
    narrow = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    types = {"line": T.IntegerType(), "set": T.LongType(), "n": T.IntegerType(), "low": T.LongType(), "high": T.LongType(), "runs": T.ArrayType(T.LongType()), "places": T.ArrayType(T.IntegerType())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                lines = _lines(block, ranks)
                if not len(lines.sets):
                    continue
                runs, owner = _prefix_runs(lines, similarity)
                hit = screen.marked(shared.value, runs)
                borders = pa.array(np.append(0, np.cumsum(np.bincount(owner[hit], minlength=len(lines.sets)))).astype(np.int32))
                places = (np.arange(len(owner)) - np.searchsorted(owner, owner))[hit].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(block.first + lines.docs)),
                        pa.array(lines.numbers.astype(np.int32)),
                        pa.array(lines.sets.view(np.int64)),
                        pa.array(np.diff(lines.first).astype(np.int32)),
                        *[pa.array(part.view(np.int64)) for part in lines.sketches],
                        pa.ListArray.from_arrays(borders, pa.array(runs[hit].view(np.int64))),
                        pa.ListArray.from_arrays(borders, pa.array(places)),
                    ],
                    names=["doc", *types],
                )

    return map_batches(narrow, run, T.StructType([narrow.schema[0], *(T.StructField(k, v) for k, v in types.items())]))


def _all_runs(docs: DataFrame, wanted: Broadcast, text_col: str) -> DataFrame:
    """``set`` and the upper halves of all its ``runs``, once for each set that ``wanted`` marks."""
    alike = np.zeros(1, np.uint8)  # the order doesn't matter here

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                lines = _lines(block, alike)
                kept = screen.marked(wanted.value, lines.sets)
                sizes = np.diff(lines.first)
                runs = (lines.runs[np.repeat(kept, sizes)] >> _HALF).astype(np.uint32).view(np.int32)
                borders = np.append(0, np.cumsum(sizes[kept])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(lines.sets[kept].view(np.int64)), pa.ListArray.from_arrays(pa.array(borders), pa.array(runs))], names=["set", "runs"])

    return map_batches(docs.select(text_col), run, "set long, runs array<int>").groupBy("set").agg(F.first("runs").alias("runs"))


def _matched(prefix: DataFrame, docs: DataFrame, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """``set`` of every set that an earlier one matches.

    ``prefix`` has ``set``, ``first`` (where it first stands), ``n``, its
    sketch, ``place`` and ``run`` of runs that several sets share, and
    ``holders``, their number.
    """

    def verified(met: DataFrame) -> DataFrame:
        """Of the joined rows ``a`` and ``b``, the sets of ``a`` that match in full."""
        pairs = met.select("a.set", F.col("b.set").alias("other"), F.array("a.first.doc", "b.first.doc").alias("docs")).distinct().checkpoint()
        _, holders = screen.split(docs, pairs.select(F.explode("docs")), id_col)
        wanted = screen.build(pairs.select(F.explode(F.array("set", "other")).alias("set")), F.col("set"))
        sets = _all_runs(holders, wanted, text_col).checkpoint()
        # Both sides read the same columns under the same names, so that they share one shuffle.
        a, b = sets.alias("a"), sets.alias("b")
        both = pairs.alias("p").join(a, F.col("p.set") == F.col("a.set")).join(b, F.col("p.other") == F.col("b.set"))
        common = F.size(F.array_intersect("a.runs", "b.runs"))
        alike = common >= similarity * (F.size("a.runs") + F.size("b.runs") - common) - 1e-9
        return both.where(alike).select("p.set").distinct().checkpoint()

    n, m = F.col("a.n"), F.col("b.n")
    left = F.least(n - F.col("a.place"), m - F.col("b.place")) + F.least("a.place", "b.place")
    differing = sum(F.bit_count(F.col(f"a.{part}").bitwiseXOR(F.col(f"b.{part}"))) for part in ("low", "high"))
    may_match = (
        (F.col("b.first") < F.col("a.first"))
        & (F.least(n, m) >= similarity * F.greatest(n, m) - 1e-9)
        & (left >= similarity / (1 + similarity) * (n + m) - 1e-9)  # what can still be shared from the shared run on
        & (differing <= (1 - similarity) / (1 + similarity) * (n + m) + 1e-9)
    )
    # Most lines of a group of near copies match the group's first line, which spares all other pairs.
    leads = prefix.groupBy("run").agg(F.min(F.struct("first", "set", "n", "place", "low", "high")).alias("lead")).select("run", "lead.*")
    early = verified(prefix.alias("a").join(leads.alias("b"), "run").where(may_match))
    # A run with two holders has no other pair.
    more = prefix.where("holders > 2")
    rest = more.join(early, "set", "left_anti")
    return early.union(verified(rest.alias("a").join(more.alias("b"), "run").where(may_match)))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``removed``, the sorted numbers (from 0) of lines that repeat an earlier one, of documents with any.

    Earlier means a smaller document id, or a smaller line number in the
    same document. Lines without a word are never removed.
    Documents without an id are left alone. All other ids must differ;
    ``drop_repeated_lines`` also takes rows that share one.
    """
    if not 0 < similarity <= 1 or math.isnan(similarity):
        raise ValueError(f"similarity {similarity} is not in (0, 1]")
    known = docs.where(F.col(id_col).isNotNull())
    ranks = run_ranks(run_counts(known, text_col))
    shared = screen.build(shared_runs(known, ranks, similarity, text_col), F.shiftleft("run", 32), RUN_SCREEN_BITS)
    lines = line_sets(known, ranks, shared, similarity, id_col, text_col).checkpoint()
    place = F.struct("doc", "line").alias("first")
    firsts = lines.groupBy("set").agg(F.min("doc").alias("doc")).alias("f")
    near = lines.where(F.size("runs") > 0).groupBy("set", "n", "low", "high").agg(F.min(place).alias("first"), F.first(F.arrays_zip("places", "runs")).alias("marks"))
    prefix = near.select("set", "first", "n", "low", "high", F.inline("marks").alias("place", "run")).checkpoint()
    several = prefix.groupBy("run").agg(F.count("*").alias("holders")).where("holders > 1")
    prefix = prefix.join(several, "run").checkpoint()
    matched = _matched(prefix, known, similarity, id_col, text_col).withColumn("matched", F.lit(True))
    # The first document of a set keeps the first of its lines; a set that an earlier one matches keeps none.
    judged = lines.select("set", "doc", "line").join(firsts.select("set", F.col("doc").alias("first_doc")), "set").join(matched, "set", "left")
    own = judged.where("doc = first_doc and matched is null").groupBy("set", "doc").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    later = own.where(F.size("lines") > 1).select("doc", F.explode(F.slice("lines", 2, F.size("lines") - 1)).alias("line"))
    gone = judged.where("doc > first_doc or matched").select("doc", "line").union(later)
    return gone.groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("removed")).withColumnRenamed("doc", id_col)


def with_row_keys(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with ``__row``, different for all rows with an id and ordered by it: the id, with a row number where some ids repeat."""
    repeated = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col).checkpoint()
    if repeated.isEmpty():
        return docs.withColumn("__row", F.col(id_col))

    def keyed(rows: DataFrame, number: Column) -> DataFrame:
        return rows.withColumn("__row", F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), number.alias("number"))))

    single, others = screen.split(docs, repeated, id_col)
    # Written down, as the numbers must be the same whenever the rows are read.
    return keyed(single, F.lit(0).cast("long")).unionByName(keyed(others, F.monotonically_increasing_id()).checkpoint())


def drop_repeated_lines(
    docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text", drop_emptied: bool = False
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text; all rows and columns stay, NULL texts too.

    Rows may share an id. They count as documents of their own, in the
    order in which they are read. With ``drop_emptied``, rows that lose all
    their words go; those that never had any stay.
    """
    keyed = with_row_keys(docs, id_col)
    found = repeated_lines(keyed, similarity, "__row", text_col).select(F.col("__row").alias("__doc"), F.col("removed").alias("__removed")).checkpoint()
    whole, others = screen.split(keyed, found.select("__doc"), "__row")
    kept = F.filter(F.split(text_col, "\n", -1), lambda line, i: ~F.array_contains("__removed", i))
    text = F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    joined = others.join(found, F.col("__row") == F.col("__doc"), "left")
    if drop_emptied:
        joined = joined.where(F.col("__removed").isNull() | text.rlike(r"\S"))
    return whole.select(*docs.columns).unionByName(joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns]))
