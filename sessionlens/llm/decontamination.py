"""Benchmark questions in documents, also with other numbers, names and units.

Documents and benchmark items become templates: numbers, names and units
are replaced by a placeholder of their kind. Windows of five template words
are joined by their hash. An item counts as contained when a passage of
about its length has most of its windows with consistent values: each name of
the item has one counterpart, and so has each place of a number or unit.
Passages are judged by themselves, so a document may ask one question several
times with different values. An
item that is scattered over a document counts when every value of it was
replaced in one way only.

Capitals don't tell whether the first word of a sentence is a name. All texts
are therefore read twice, with these words as they stand and as names. In the
second reading a word may only stand for another if the corpus hardly ever
has either in lower case.

Items too short or too full of numbers for a window are looked up word for
word, with their values and the symbols between the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.llm import screen as screens
from sessionlens.llm.bytewords import ASCII_SPACE, FOLDED, Block, mix, plain_words, span_hashes, text_blocks
from sessionlens.llm.workers import map_batches

WINDOW = 5
LEAST_WORDS = 3  # words in a window that are no placeholders
COVERAGE = 0.8
ORDINARY = 0.1  # share of lower-case uses from which a word is no name
SLOT_BITS = 23  # of the map of benchmark windows that documents are screened with; only the speed depends on it

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs ms kmh mph kwh kw w v a hz khz mhz ghz "
    "percent dollars euros pounds cents meters metres kilometers kilometres miles feet inches grams kilograms "
    "liters litres seconds minutes hours days weeks months years degrees"
).split()
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))

_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[list(ASCII_SPACE)] = False
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?:;\n\"")] = True


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    return np.sort(span_hashes(data, np.append(0, ends[:-1] + 1), ends, FOLDED))


UNIT_HASHES = _unit_hashes()


def _capitals(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for words that begin with A-Z, or À-Þ in UTF-8."""
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    return ((first >= ord("A")) & (first <= ord("Z"))) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))


def templates(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words (a hash, or the number of a placeholder), the words' own hashes, their documents, and which may be names.

    A name is a capitalised word that doesn't begin a sentence; one that
    does may be a name.
    """
    found = plain_words(block)
    data, starts = block.data, found.starts
    if not len(starts):
        return found.hashes, found.hashes, found.docs, np.zeros(0, bool)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    number = digits[found.ends] - digits[starts] == found.ends - starts
    after_number = np.concatenate([[False], number[:-1] & (found.docs[1:] == found.docs[:-1])])
    unit = after_number & (UNIT_HASHES[np.minimum(np.searchsorted(UNIT_HASHES, found.hashes), len(UNIT_HASHES) - 1)] == found.hashes)
    capital = _capitals(data, starts)
    stops = np.concatenate([[0], np.cumsum(_SENTENCE_END[data])])
    opens = np.concatenate([[True], (stops[starts[1:]] > stops[found.ends[:-1]]) | (found.docs[1:] != found.docs[:-1])])
    out = np.where(capital & ~opens, NAME, found.hashes | np.uint64(4))
    return np.where(number, NUMBER, np.where(unit, UNIT, out)), found.hashes, found.docs, capital & opens & ~unit


def windows(texts: DataFrame, id_col: str, text_col: str, screen: np.ndarray | None = None) -> DataFrame:
    """``id``, ``window`` (hash of the template), ``at`` (its first word's place) and ``slots`` (hashes of the replaced words) of all windows.

    Each text has two sets of windows. In those that are ``named``, the first
    words of sentences are names if capitalised; ``openers`` has their hashes
    in the order of ``slots``, and 0 for the other replaced words. ``roles``
    has four times the place of each replaced word in the text, plus its kind.

    With ``screen``, a bit for each slot, only windows whose slot is marked.
    """
    narrow = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sent = None if screen is None else texts.sparkSession.sparkContext.broadcast(np.packbits(screen))
    schema = T.StructType([narrow.schema[0], T.StructField("window", T.LongType()), T.StructField("at", T.LongType()), T.StructField("slots", T.ArrayType(T.LongType())), T.StructField("openers", T.ArrayType(T.LongType())), T.StructField("roles", T.ArrayType(T.LongType())), T.StructField("named", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = None if sent is None else np.unpackbits(sent.value).view(bool)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                plain, own, docs, opener = templates(block)
                n = len(plain) - WINDOW + 1
                if n <= 0:
                    continue
                for named in (False, True):
                    template = np.where(opener, NAME, plain) if named else plain
                    replaced = np.concatenate([[0], np.cumsum(template < 4)])
                    good = (docs[:n] == docs[WINDOW - 1 :]) & (replaced[WINDOW:] - replaced[:n] <= WINDOW - LEAST_WORDS)
                    window = mix(sum(template[k : k + n] * _STEPS[k] for k in range(WINDOW)) + np.uint64(named))
                    if marked is not None:
                        good &= marked[(window >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
                    at = np.flatnonzero(good)
                    inside = at[:, None] + np.arange(WINDOW)
                    slots = template[inside] < 4
                    borders = pa.array(np.append(0, np.cumsum(slots.sum(axis=1))).astype(np.int32))
                    openers = np.where(opener & named, own, np.uint64(0))
                    place = at - np.searchsorted(docs, docs[at])
                    roles = 4 * (place[:, None] + np.arange(WINDOW)) + template[inside].astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(block.first + docs[at])),
                            pa.array(window[at].view(np.int64)),
                            pa.array(place),
                            pa.ListArray.from_arrays(borders, pa.array(own[inside][slots].view(np.int64))),
                            pa.ListArray.from_arrays(borders, pa.array(openers[inside][slots].view(np.int64))),
                            pa.ListArray.from_arrays(borders, pa.array(roles[slots])),
                            pa.array(np.full(len(at), named)),
                        ],
                        names=["id", "window", "at", "slots", "openers", "roles", "named"],
                    )

    return map_batches(narrow, run, schema)


def _sequences(texts: DataFrame, id_col: str, text_col: str, lengths: list[int] | None = None, wanted: Broadcast | None = None) -> DataFrame:
    """``id``, ``words`` (their number) and ``sequence`` (a hash) of whole texts, or of all runs of ``lengths`` words that ``wanted`` marks."""
    narrow = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([narrow.schema[0], T.StructField("words", T.LongType()), T.StructField("sequence", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = plain_words(block)
                if lengths is None:
                    first = np.flatnonzero(np.diff(found.docs, prepend=-1))
                    last = np.append(first[1:], len(found.docs))[: len(first)] - 1
                else:
                    first = np.concatenate([np.arange(max(len(found.docs) - n + 1, 0)) for n in lengths])
                    last = first + np.repeat(lengths, [max(len(found.docs) - n + 1, 0) for n in lengths]) - 1
                    inside = found.docs[first] == found.docs[last]
                    first, last = first[inside], last[inside]
                # Symbols count, spaces only as borders of words.
                solid = _NOT_SPACE[block.data]
                place = np.concatenate([[0], np.cumsum(solid)])
                written = span_hashes(block.data[solid], place[found.starts[first]], place[found.ends[last]], FOLDED)
                sequence = mix(written + mix(span_hashes(np.arange(len(found.docs)), first, last + 1, found.hashes)))
                kept = np.ones(len(first), bool) if wanted is None else screens.marked(wanted.value, sequence)
                ids = batch.column(0).take(pa.array(block.first + found.docs[first[kept]]))
                yield pa.RecordBatch.from_arrays([ids, pa.array((last - first + 1)[kept]), pa.array(sequence[kept].view(np.int64))], names=["id", "words", "sequence"])

    return map_batches(narrow, run, schema)


def _word_for_word(docs: DataFrame, items: DataFrame, id_col: str, item_col: str, text_col: str) -> DataFrame | None:
    """Pairs of a document and one of ``items`` that it has unchanged; None if no item has a word."""
    asked = _sequences(items, item_col, text_col).withColumnRenamed("id", "item").distinct().checkpoint()
    lengths = [r["words"] for r in asked.select("words").distinct().collect()]
    if not lengths:
        return None
    found = _sequences(docs, id_col, text_col, lengths, screens.build(asked, F.col("sequence"))).distinct()
    return found.join(asked, ["words", "sequence"]).select("id", "item", F.lit(1.0).alias("coverage"), F.lit(False).alias("changed")).distinct()


def _ordinary(texts: DataFrame, words: DataFrame, text_col: str) -> DataFrame:
    """Those of ``words`` (one column of hashes) that ``texts`` have in lower case more than now and then."""
    asked = screens.build(words, F.col("word"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found = plain_words(block)
                kept = screens.marked(asked.value, found.hashes)
                word, at = np.unique(found.hashes[kept], return_inverse=True)
                lower = np.bincount(at, ~_capitals(block.data, found.starts[kept]), len(word)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(lower), pa.array(np.bincount(at, minlength=len(word)))], names=["word", "lower", "n"])

    uses = map_batches(texts.select(text_col), run, "word long, lower long, n long").groupBy("word").agg(F.sum("lower").alias("lower"), F.sum("n").alias("n"))
    return uses.where(F.col("lower") >= ORDINARY * F.col("n")).select("word").join(words, "word")


def _without_ordinary(met: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """``met`` without windows in which an ordinary word at the start of a sentence stands for another."""
    met = met.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    pairs = F.filter(F.arrays_zip("asked", "slots", "openers", "asked_openers"), lambda p: p["asked"] != p["slots"])
    words = F.flatten(F.transform(pairs, lambda p: F.array(p["openers"], p["asked_openers"])))
    doubts = met.where("named").select("row", F.explode(words).alias("word")).where("word <> 0").checkpoint()
    gone = doubts.join(_ordinary(docs, doubts.select("word").distinct(), text_col), "word").select("row").distinct()
    return met.join(gone, "row", "left_anti").checkpoint()


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    coverage: float = COVERAGE,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns the two id columns, ``coverage`` (share of the item's different
    windows found in the document) and ``changed`` (true when the document
    has other numbers, names or units than the item). Items without a
    window of five words, three of them no placeholders, are found only
    unchanged; NULL texts and ids have no pairs.
    """
    asked = windows(benchmark.where(F.col(item_col).isNotNull()), item_col, text_col).distinct().withColumn("id", F.struct("id", "named")).checkpoint()
    slot = F.shiftrightunsigned("window", 64 - SLOT_BITS)
    screen = np.zeros(1 << SLOT_BITS, bool)
    screen[asked.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True  # 2**23 slots at most
    found = windows(docs.where(F.col(id_col).isNotNull()), id_col, text_col, screen).drop("roles").distinct()
    sizes = asked.groupBy("id").agg(F.count_distinct("window").alias("windows"), (F.max("at") + WINDOW).alias("words"))
    items = asked.join(sizes, "id").select(F.col("id").alias("item"), "windows", "words", "window", F.col("at").alias("place"), F.col("slots").alias("asked"), "roles", F.col("openers").alias("asked_openers"))
    met = _without_ordinary(found.join(items, "window"), docs, text_col)
    both = _passages(met, coverage).unionByName(_scattered(met, coverage))
    best = both.groupBy("id", F.col("item.id").alias("item")).agg(F.max(F.struct("coverage", (~F.col("changed")).alias("same"))).alias("best"))
    pairs = best.select("id", "item", "best.coverage", (~F.col("best.same")).alias("changed"))
    short = benchmark.where(F.col(item_col).isNotNull()).join(asked.select(F.col("id.id").alias("__item")).distinct(), F.col(item_col) == F.col("__item"), "left_anti")
    exact = _word_for_word(docs.where(F.col(id_col).isNotNull()), short, id_col, item_col, text_col)
    pairs = pairs if exact is None else pairs.unionByName(exact)
    return pairs.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "changed")


def _passages(met: DataFrame, coverage: float) -> DataFrame:
    """Items that one passage of a document has, by where the item would begin there.

    Beginnings are dealt to overlapping ranges as wide as the item, so words
    may be added or left out on the way, but two copies never share a range.
    Within a passage a name of the item has one counterpart, the commonest,
    and each number or unit has one at its place. Windows with another value
    don't count, and a name that has another counterpart alone at some place
    rules the passage out.
    """
    half = F.greatest(F.lit(1), F.floor(F.col("words") / 2))
    part = F.floor((F.col("at") - F.col("place")) / half)
    role = F.when(F.col("v.roles") % 4 == int(NAME), F.xxhash64("v.asked")).otherwise(F.col("v.roles"))
    passage = ["id", "item", "part"]
    near = met.select("id", "item", "windows", "window", "place", F.arrays_zip("roles", "asked", "slots").alias("values"), (F.col("asked") == F.col("slots")).alias("same"), F.explode(F.array(part, part - 1)).alias("part"))
    values = near.select(*passage, "window", F.explode("values").alias("v")).select(*passage, "window", role.alias("role"), F.col("v.roles").alias("at"), F.col("v.slots").alias("value"))
    votes = values.groupBy(*passage, "role", "value").agg(F.count(F.lit(1)).alias("n"), F.collect_set("at").alias("at"), F.collect_set("window").alias("wrong"))
    chosen = votes.groupBy(*passage, "role").agg(F.max_by(F.struct("value", "at"), F.struct("n", "value")).alias("best"), F.collect_list(F.struct("value", "at", "wrong")).alias("all"))
    others = F.filter("all", lambda v: v["value"] != F.col("best.value"))
    alone = F.exists(others, lambda v: F.size(F.array_except(v["at"], F.col("best.at"))) > 0)
    doubts = chosen.where(F.size("all") > 1).select(*passage, alone.alias("alone"), F.flatten(F.transform(others, lambda v: v["wrong"])).alias("wrong"))
    doubts = doubts.groupBy(*passage).agg(F.max("alone").alias("alone"), F.array_distinct(F.flatten(F.collect_list("wrong"))).alias("wrong"))
    near = near.groupBy(*passage, "windows", "window", "place").agg(F.max("same").alias("same"))
    near = near.groupBy(*passage, "windows").agg(F.collect_set("window").alias("found"), F.min("same").alias("same")).join(doubts, passage, "left")
    n = F.size(F.when(F.col("wrong").isNull(), F.col("found")).otherwise(F.array_except("found", "wrong")))
    judged = near.where("not coalesce(alone, false)").select("id", "item", (n / F.col("windows")).alias("coverage"), (~F.col("same")).alias("changed"))
    return judged.where(F.col("coverage") >= coverage)


def _scattered(met: DataFrame, coverage: float) -> DataFrame:
    """Items whose windows stand anywhere in a document, each value with one counterpart."""
    shares = met.groupBy("id", "item", "windows").agg(F.count_distinct("window").alias("n"))
    shares = shares.select("id", "item", (F.col("n") / F.col("windows")).alias("coverage")).where(F.col("coverage") >= coverage)
    values = met.where(F.size("slots") > 0).select("id", "item", F.explode(F.arrays_zip("asked", "slots")).alias("v"))
    values = values.groupBy("id", "item", "v.asked").agg(F.min("v.slots").alias("least"), F.max("v.slots").alias("most"), F.max((F.col("v.asked") == F.col("v.slots")).cast("int")).alias("same"))
    # A value that also stands unchanged is a coincidence of windows, not a second replacement.
    slots = values.groupBy("id", "item").agg(
        F.max(((F.col("least") != F.col("most")) & (F.col("same") == 0)).cast("int")).alias("mixed"), F.min("same").alias("same")
    )
    judged = shares.join(slots, ["id", "item"], "left").where("coalesce(mixed, 0) = 0")
    return judged.select("id", "item", "coverage", (F.coalesce("same", F.lit(1)) == 0).alias("changed"))
