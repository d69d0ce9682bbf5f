"""Alignment of two tokenizers over the same texts.

A byte-level BPE vocabulary (A) and a SentencePiece vocabulary (B) cut each
text into tokens. Byte offsets where tokens of both end cut the text into
the smallest groups that stand for the same bytes in both. They are found by
divide and conquer: the common end nearest to the middle of a stretch splits
it in two, and a stretch without one is a group.

Tokens whose bytes overlap are linked. The number of documents in which two
ids are linked tells how well they translate each other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

SPACE = "▁"
BLOCK_CHARS = 1 << 20
KEPT_WORDS = 600_000  # per worker; only the speed depends on it
LINE_WORDS = 100  # new words that are encoded as one text
KNOWN_LINKS = 1 << 20  # most frequent id pairs that every task gets; the others are joined


# A single space between two other characters: no token of either vocabulary goes on over it.
_BORDER = re.compile(r" (?<=\S )(?=\S)")


class Aligned(NamedTuple):
    """What several texts have: a value for each text, and the different links of all texts one after the other.

    A link is a 64-bit integer: the A id times the size of B, plus the B id.
    ``uses`` tells how often its text has it; ``borders`` parts the texts."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups_sha256: list[str]
    links: np.ndarray
    uses: np.ndarray
    borders: np.ndarray


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """The two tokenizers, and the bytes of all their tokens."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        value = _byte_values()
        added = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        entries = [(i, self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        self.a_bytes = [added[i] if i in added else bytes(map(value.__getitem__, t)) for i, t in entries]
        self.b_bytes = []
        for i in range(len(self.b)):
            piece = self.b.id_to_piece(i)
            self.b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode())
        self.a_sizes, self.b_sizes = (np.array(list(map(len, side))) for side in (self.a_bytes, self.b_bytes))
        # Ids as text, followed by a comma or, for the last one of a group, by the other mark.
        self.a_names = np.array([b"%d%c" % (i, mark) for mark in b",|" for i in range(len(self.a_bytes))], object)
        self.b_names = np.array([b"%d%c" % (i, mark) for mark in b",;" for i in range(len(self.b_bytes))], object)
        self.forget()

    def forget(self) -> None:
        """Know no words. A word has a number, under which the groups' text (with a last semicolon), counts and links are found."""
        self.words: dict[str, int] = {}
        self.lost: set[str] = set()  # words that a vocabulary can't give back
        self.groups: list[bytes] = []
        self.counts = np.zeros((4, 0), np.int64)  # tokens of A, tokens of B, groups, links
        self.links = np.zeros(0, np.int64)

    def _given_back(self, text: str, a: list[int], b: list[int]) -> bool:
        """True if the tokens of both sides stand for the bytes of ``text`` after a space."""
        return b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b]) == b" " + text.encode()

    def learn(self, words: set[str]) -> None:
        """Align the words not known yet; each stands for itself after a space."""
        if len(self.words) + len(self.lost) > KEPT_WORDS:
            self.forget()
        new = words.difference(self.words, self.lost)
        # The space between two words is a border only if no other white space is next to it.
        joined = [w for w in new if w == w.strip()]
        self._encode([joined[i : i + LINE_WORDS] for i in range(0, len(joined), LINE_WORDS)] + [[w] for w in new.difference(joined)])

    def _encode(self, lines: list[list[str]]) -> None:
        """Encode the words of each line together, or one by one if they don't all come back."""
        texts = [" ".join(line) for line in lines]
        ours = [x.ids for x in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        theirs = self.b.encode(texts, num_threads=1)
        good = list(map(self._given_back, texts, ours, theirs))
        if any(good):
            self._add(*(list(chain.from_iterable(compress(x, good))) for x in (lines, ours, theirs)))
        bad = [line for line, g in zip(lines, good, strict=True) if not g]
        self.lost.update(line[0] for line in bad if len(line) == 1)
        if apart := [[w] for line in bad if len(line) > 1 for w in line]:
            self._encode(apart)

    def _add(self, words: list[str], ours: list[int], theirs: list[int]) -> None:
        """Find groups and links of words whose tokens are laid end to end."""
        a, b = np.array(ours), np.array(theirs)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        a_first, b_first = (np.append(0, np.searchsorted(ends, word_ends) + 1) for ends in (a_ends, b_ends))
        i, k, j, m = groups = shared_groups(a_ends, b_ends, np.stack([a_first[:-1], a_first[1:], b_first[:-1], b_first[1:]]))

        # The text of a group has its tokens of A, then those of B.
        parts = np.empty(len(a) + len(b), object)
        for names, ids, ends, place in ((self.a_names, a, k, np.repeat(j, k - i)), (self.b_names, b, m, np.repeat(k, m - j))):
            last = np.zeros(len(ids), np.int64)
            last[ends - 1] = len(names) // 2
            parts[np.arange(len(ids)) + place] = names[ids + last]
        parts = parts.tolist()
        text, text_ends = b"".join(parts), np.append(0, np.cumsum(list(map(len, parts))))
        borders = text_ends[a_first + b_first].tolist()

        # A token of A overlaps those of B from the one that goes on after its start to the one that reaches its end.
        first = np.searchsorted(b_ends, a_ends - self.a_sizes[a], side="right")
        count = np.searchsorted(b_ends, a_ends, side="left") - first + 1
        links = np.repeat(a * len(self.b_bytes), count) + b[_places(first, count)]
        link_ends = np.append(0, np.cumsum(count))

        self.words.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        self.groups.extend(map(text.__getitem__, map(slice, borders, borders[1:])))
        self.counts = np.append(self.counts, np.diff(np.stack([a_first, b_first, np.searchsorted(groups[0], a_first), link_ends[a_first]])), axis=1)
        self.links = np.append(self.links, links)

    def align(self, texts: list[str]) -> Aligned:
        """Tokens, groups and links of each whole text; nothing if it is empty or a vocabulary can't give its bytes back."""
        split = [_BORDER.split(t) if t else [] for t in texts]
        self.learn(set().union(*split))
        if self.lost:
            split = [words if self.lost.isdisjoint(words) else [] for words in split]
        numbers = list(map(self.words.__getitem__, chain.from_iterable(split)))
        ends = np.cumsum(list(map(len, split)))
        groups = [b"".join(map(self.groups.__getitem__, numbers[i:k])) for i, k in pairwise([0, *ends.tolist()])]

        at = np.array(numbers, np.int64)
        counts = self.counts[:, at]
        totals = np.diff(np.pad(np.cumsum(counts, axis=1), ((0, 0), (1, 0)))[:, np.append(0, ends)])
        links = self.links[_places((np.cumsum(self.counts[3]) - self.counts[3])[at], counts[3])]
        # With the text's place before the link, one sort finds the different links of all texts.
        span = len(self.a_bytes) * len(self.b_bytes)
        links, uses = np.unique(np.repeat(np.arange(len(texts)), totals[3]) * span + links, return_counts=True)
        borders = np.searchsorted(links, np.arange(len(texts) + 1) * span)
        return Aligned(*totals[:3], [sha256(g[:-1]).hexdigest() if g else "" for g in groups], links % span, uses, borders)


def _places(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each pair ``count`` places in a row, from ``first`` on."""
    ends = np.cumsum(count)
    return np.arange(count.sum()) + np.repeat(first - ends + count, count)


def shared_groups(a: np.ndarray, b: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """Cut stretches of tokens at every byte offset where tokens of both end.

    ``a`` and ``b`` are the ends of all tokens. A stretch is a column: first
    token and end in ``a``, first token and end in ``b``; it ends at the same
    offset in both. All stretches of a depth are halved side by side. The
    groups come back in the same form, in order.
    """
    groups = []
    while stretches.shape[1]:
        cut_a, cut_b = _middle_cuts(a, b, stretches)
        groups.append(stretches[:, cut_a < 0])
        halved = cut_a >= 0
        (i, k, j, m), x, y = stretches[:, halved], cut_a[halved] + 1, cut_b[halved] + 1
        stretches = np.concatenate([np.stack([i, x, j, y]), np.stack([x, k, y, m])], axis=1)
    found = np.concatenate(groups, axis=1)
    return found[:, np.argsort(found[0])]


def _middle_cuts(a: np.ndarray, b: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch the tokens of ``a`` and ``b`` with the common end nearest to its middle; -1 if only its own end is common."""
    i, k, j, m = stretches
    cut_a, cut_b = np.full((2, len(i)), -1)
    middle = (i + k - 1) // 2
    left = np.flatnonzero((k - i > 1) & (m - j > 1))
    step = 0
    while len(left):
        for at in (middle[left] + step, middle[left] - step):
            inside = (at >= i[left]) & (at < k[left] - 1)
            end = a[np.where(inside, at, 0)]
            place = np.searchsorted(b, end)  # bisection
            hit = inside & (b[place] == end)
            cut_a[left[hit]], cut_b[left[hit]] = at[hit], place[hit]
        step += 1
        left = left[(cut_a[left] < 0) & ((middle[left] - step >= i[left]) | (middle[left] + step < k[left] - 1))]
    return cut_a, cut_b


@lru_cache(maxsize=1)
def _pair(a_path: str, b_path: str) -> TokenizerPair:
    return TokenizerPair(a_path, b_path)


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for t in texts:
        block.append(t)
        size += len(t)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def align_documents(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text twice and align the tokens.

    Returns for each row the id column, ``n_a``, ``n_b`` and ``n_groups``,
    ``groups_sha256`` (of the groups' ids as text), and its different links
    as ``links`` with the number of times each occurs in ``uses``. Texts that
    are NULL, empty or not given back by both vocabularies have zeros, an
    empty text and no links. Rows may repeat or share an id; other columns
    aren't read.
    """
    narrow = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    kinds = {"n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(), "groups_sha256": T.StringType(), "links": T.ArrayType(T.LongType()), "uses": T.ArrayType(T.IntegerType())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(a_path, b_path)
        for batch in batches:
            at = 0
            for block in _blocks([t or "" for t in batch.column(1).to_pylist()]):
                *plain, links, uses, borders = pair.align(block)
                lists = [pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(x.astype(t))) for x, t in ((links, np.int64), (uses, np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(block)), *map(pa.array, plain), *lists], names=[id_col, *kinds])
                at += len(block)
        # The worker lives on, maybe with other work that needs the memory.
        pair.forget()

    return narrow.mapInArrow(run, T.StructType([narrow.schema[0], *(T.StructField(k, t) for k, t in kinds.items())]))


def link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``link``, ``n`` (documents that have it) and ``best``: whether no other link of its A id is in more documents."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).withColumn("a", F.expr(f"link div {b_size}")).checkpoint()
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # a row for each id of A at most
    return counts.join(most, "a").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links that are the best of their A id) and ``count_sum`` instead of the links.

    The ``KNOWN_LINKS`` most frequent links are looked up in the tasks, the
    rarer ones through a join, so the table of all links may have any size.
    """
    rows = aligned.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    counts = link_counts(rows, b_size).checkpoint()
    known = counts.orderBy(F.col("n").desc(), "link").limit(KNOWN_LINKS).toPandas().sort_values("link")
    sent = rows.sparkSession.sparkContext.broadcast((known["link"].to_numpy(np.int64), known["n"].to_numpy(np.int64), known["best"].to_numpy(bool)))
    found = "row long, n_links long, n_best long, count_sum long, rare array<long>, rare_uses array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = sent.value
        for batch in batches:
            lists = [batch.column(k) for k in (1, 2)]
            links, uses = (x.flatten().to_numpy(zero_copy_only=False) for x in lists)
            row = np.repeat(np.arange(batch.num_rows), lists[0].value_lengths().to_numpy(zero_copy_only=False))
            at = np.minimum(np.searchsorted(link, links), max(len(link) - 1, 0))
            hit = link[at] == links if len(link) else np.zeros(len(links), bool)

            def total(values: np.ndarray, row: np.ndarray = row, size: int = batch.num_rows) -> pa.Array:
                out = np.zeros(size, np.int64)
                np.add.at(out, row, values)
                return pa.array(out)

            borders = pa.array(np.append(0, np.cumsum(np.bincount(row[~hit], minlength=batch.num_rows))).astype(np.int32))
            rare = [pa.ListArray.from_arrays(borders, pa.array(x[~hit])) for x in (links, uses)]
            sums = [total(uses), total(uses * (hit & best[at])), total(uses * np.where(hit, n[at], 0))] if len(link) else [total(uses)] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *sums, *rare], names=["row", "n_links", "n_best", "count_sum", "rare", "rare_uses"])

    scored = rows.select("__row", "links", "uses").mapInArrow(run, found).checkpoint()
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "rare_uses")).alias("x")).select("row", F.col("x.rare").alias("link"), F.col("x.rare_uses").alias("uses"))
    more = rare.join(counts, "link").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("more_best"), F.sum(F.col("uses") * F.col("n")).alias("more_sum"))
    scored = scored.drop("rare", "rare_uses").join(more, "row", "left").select(
        F.col("row").alias("__row"),
        "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
    )
    return rows.drop("links", "uses").join(scored, "__row").drop("__row")


def default_models() -> tuple[str, str]:
    """The two vocabulary files in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def piece_count(b_path: str) -> int:
    """Size of a SentencePiece vocabulary."""
    return len(sentencepiece.SentencePieceProcessor(model_file=b_path))
