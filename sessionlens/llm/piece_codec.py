"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Adjacent symbol pairs wait in an agenda ordered by the score of the piece
they would form, leftmost first among equals; the best pair is merged and
its new neighbours join the agenda. No piece holds a space mark after
another character, so a text falls apart at its spaces: each distinct
space-led chunk is merged once per worker, compared with the
``sentencepiece`` library in the same Arrow batch, and kept for later
texts. Should the two ever differ, the library's ids are used and the
difference is counted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.llm.workers import map_batches

SPACE = "▁"
KEPT_CHUNKS = 100_000  # per worker and generation; only the speed depends on it
WIDTHS = (4, 7, 10, 13, 17, 24, 40)  # chunks are merged side by side in rows of these lengths; longer ones one by one
PADDING = "\U0010ffff"  # no character; fills rows up
BLOCK_CHARS = 3 << 19

_CHUNK = re.compile(" +[^ ]*")
_CODECS: dict[str, PieceCodec] = {}


class PieceCodec:
    """Encoder and decoder for one model file; raises ValueError for models whose chunks can't be merged apart."""

    def __init__(self, model_path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        lib = self.library
        if lib.encode("a  b") != lib.encode("a") + lib.encode("  b")[1:] and lib.decode(lib.encode(" a  b ")) != " a  b ":
            raise ValueError(f"{model_path}: the model changes white space, which this codec doesn't")
        if not lib.is_byte(lib.piece_to_id("<0x00>")):
            raise ValueError(f"{model_path}: the model has no byte pieces for unknown characters")
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ids: dict[str, int] = {}
        surfaces: list[bytes] = []
        penalties = np.zeros(len(lib))
        for i in range(len(lib)):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                surfaces.append(bytes([int(piece[3:5], 16)]))
            elif lib.is_control(i) or lib.is_unknown(i):
                surfaces.append(b"" if lib.is_control(i) else lib.decode([i]).encode())
            else:
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"{model_path}: piece {piece!r} spans a space")
                self.ids[piece] = i
                penalties[i] = -lib.get_score(i)
                surfaces.append(piece.replace(SPACE, " ").encode())
        if not all(c in self.ids for piece in self.ids for c in piece):
            raise ValueError(f"{model_path}: a piece has a character that is no piece")
        self.surfaces = surfaces
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_sizes = np.array([len(x) for x in surfaces])
        self.surface_starts = np.cumsum(self.surface_sizes) - self.surface_sizes
        # Every way in which two pieces form a third one, by the pair's key.
        splits = {
            self.ids[p[:k]] * (len(lib) + 1) + self.ids[p[k:]]: i
            for p, i in self.ids.items()
            for k in range(1, len(p))
            if p[:k] in self.ids and p[k:] in self.ids
        }
        self.pair_keys = np.array(sorted(splits), np.int64)
        self.pair_merged = np.array([splits[k] for k in self.pair_keys.tolist()], np.int32)
        self.pair_penalty = penalties[self.pair_merged]
        # The id of each character; -1 for those that take several byte pieces.
        self.letters = np.full(0x110000, -1, np.int32)
        self.letters[:128] = self.byte_ids[:128]
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.letters[ord(" ")] = self.ids[SPACE]
        self.letters[ord(PADDING)] = len(lib)
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.corrected = 0

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair forms and its penalty, infinite where it forms none."""
        keys = left.astype(np.int64) * (len(self.surfaces) + 1) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return self.pair_merged[at], np.where(self.pair_keys[at] == keys, self.pair_penalty[at], np.inf)

    def merge(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many chunks, a padded row each.

        A row of ``agenda`` holds the penalties of the chunk's adjacent
        pairs; each pass merges the best pair of every row, leftmost first
        among equals, until no pair forms a piece. Returns the flat ids and
        their number in each row.
        """
        rows, width = symbols.shape
        symbols = symbols.copy()
        after = np.tile(np.arange(1, width + 1, dtype=np.int16), (rows, 1))
        before = np.tile(np.arange(-1, width - 1, dtype=np.int16), (rows, 1))
        forms = np.zeros((rows, width), np.int32)
        agenda = np.full((rows, width), np.inf, np.float32)
        if width > 1:
            forms[:, :-1], agenda[:, :-1] = self._pairs(symbols[:, :-1], symbols[:, 1:])
        row = np.flatnonzero((agenda < np.inf).any(axis=1))
        while len(row):
            left = agenda[row].argmin(axis=1)
            live = agenda[row, left] < np.inf
            row, left = row[live], left[live]
            merged, right = forms[row, left], after[row, left]
            follower = after[row, right]
            symbols[row, left], symbols[row, right] = merged, -1
            agenda[row, left] = agenda[row, right] = np.inf
            after[row, left] = follower
            has = follower < width
            r, x, y = row[has], left[has], follower[has]
            before[r, y] = x
            forms[r, x], agenda[r, x] = self._pairs(merged[has], symbols[r, y])
            leader = before[row, left]
            has = leader >= 0
            r, x = row[has], leader[has]
            forms[r, x], agenda[r, x] = self._pairs(symbols[r, x], merged[has])
        kept = (symbols >= 0) & (symbols < len(self.surfaces))
        return symbols[kept], kept.sum(axis=1)

    def merge_long(self, text: str) -> bytes:
        """The same for one chunk of any length and any characters, with the agenda as a heap."""
        symbols: list[str] = list(text.replace(" ", SPACE))
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def rank(pair: str) -> float:
            return -self.library.get_score(self.ids[pair])

        agenda = [(rank(pair), i, pair) for i in range(n - 1) if (pair := symbols[i] + symbols[i + 1]) in self.ids]
        heapify(agenda)
        while agenda:
            _, left, merged = heappop(agenda)
            right = after[left]
            if not symbols[left] or right >= n or symbols[left] + symbols[right] != merged:
                continue  # one of the two has been merged otherwise
            symbols[left], symbols[right] = merged, ""
            after[left] = follower = after[right]
            if follower < n:
                before[follower] = left
                if (pair := merged + symbols[follower]) in self.ids:
                    heappush(agenda, (rank(pair), left, pair))
            if (leader := before[left]) >= 0 and (pair := symbols[leader] + merged) in self.ids:
                heappush(agenda, (rank(pair), leader, pair))
        out: list[int] = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            out.extend([known] if known is not None else [self.byte_ids[b] for b in symbol.encode()])
        return np.array(out, np.int32).tobytes()

    def learn(self, chunks: set[str]) -> None:
        """Merge chunks not met lately, and compare all of them with the library in one call."""
        if len(self.chunks) > KEPT_CHUNKS:
            self.older, self.chunks = self.chunks, {}
        new = chunks.difference(self.chunks)
        fresh = sorted(new.difference(self.older), key=len)
        self.chunks.update((c, self.older[c]) for c in new.difference(fresh))
        sizes = np.fromiter(map(len, fresh), np.int64, len(fresh))
        borders = np.searchsorted(sizes, WIDTHS, side="right").tolist()
        for width, first, last in zip(WIDTHS, [0, *borders], borders, strict=False):
            group = fresh[first:last]
            padded = "".join([c.ljust(width, PADDING) for c in group]).encode("utf-32-le")
            symbols = self.letters[np.frombuffer(padded, np.uint32)].reshape(len(group), width)
            known = (symbols >= 0).all(axis=1)
            self.chunks.update((group[i], self.merge_long(group[i])) for i in np.flatnonzero(~known).tolist())
            flat, counts = self.merge(symbols[known])
            flat, ends = flat.astype(np.int32).tobytes(), (4 * np.cumsum(counts)).tolist()
            merged = map(flat.__getitem__, map(slice, [0, *ends[:-1]], ends))
            self.chunks.update(zip(compress(group, known.tolist()), merged, strict=True))
        self.chunks.update((c, self.merge_long(c)) for c in fresh[borders[-1] :])
        # A lone space would reach the library as an empty text, for which it returns nothing.
        asked = [c for c in fresh if c != " "]
        theirs = self.library.encode([c[1:] for c in asked], num_threads=1)
        ours = list(map(self.chunks.__getitem__, asked))
        same = list(map(len, theirs)) == [len(x) // 4 for x in ours]
        if not same or np.fromiter(chain.from_iterable(theirs), np.int32).tobytes() != b"".join(ours):
            for c, ids in zip(asked, theirs, strict=True):
                if (right := np.array(ids, np.int32).tobytes()) != self.chunks[c]:
                    self.corrected += 1
                    self.chunks[c] = right

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text as 32-bit integers, without control ids."""
        split = [_CHUNK.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of many encoded texts and their borders; ``offsets`` borders the texts in ``ids``.

        Control ids vanish, and so does the space that encoding puts first.
        """
        sizes, starts = self.surface_sizes[ids], self.surface_starts[ids]
        first = offsets[:-1][offsets[1:] > offsets[:-1]]
        first = first[(sizes[first] > 0) & (self.surface_bytes[np.minimum(starts[first], len(self.surface_bytes) - 1)] == 32)]
        starts[first] += 1
        sizes[first] -= 1
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])
        return self.surface_bytes[at], ends[offsets]


def codec(model_path: str) -> PieceCodec:
    """The codec of a model file, loaded once per Python worker."""
    if model_path not in _CODECS:
        _CODECS[model_path] = PieceCodec(model_path)
    return _CODECS[model_path]


def _text_groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= BLOCK_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text.

    Returns one row for each input row: the id column, ``ids`` (pieces and
    the end id), ``decoded`` (the text those ids stand for) and
    ``corrected`` (chunks of its batch where the library was followed
    instead; 0 unless the two disagree). NULL and empty texts have the end
    id alone. Other columns of ``docs`` are not read.
    """
    narrow = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    schema = T.StructType(
        [
            narrow.schema[0],
            T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
            T.StructField("decoded", T.StringType()),
            T.StructField("corrected", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_path)
        for batch in batches:
            at = 0
            for group in _text_groups([t or "" for t in batch.column(1).to_pylist()]):
                had = own.corrected
                end_id = np.array([own.library.eos_id()], np.int32).tobytes()
                encoded = [ids + end_id for ids in own.encode(group)]
                offsets = np.zeros(len(encoded) + 1, np.int64)
                np.cumsum([len(ids) // 4 for ids in encoded], out=offsets[1:])
                ids = np.frombuffer(b"".join(encoded), np.int32)
                text, borders = own.decode(ids, offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(group)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                        pa.StringArray.from_buffers(len(group), pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(text)),
                        pa.array([own.corrected - had] * len(group), pa.int64()),
                    ],
                    names=[id_col, "ids", "decoded", "corrected"],
                )
                at += len(group)
        # The worker lives on, maybe with other work that needs the memory.
        own.chunks, own.older = {}, {}

    return map_batches(narrow, run, schema)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
