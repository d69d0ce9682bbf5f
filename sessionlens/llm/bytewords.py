"""Words of whole Arrow text columns as numpy arrays.

Texts stay in their UTF-8 buffers: word borders and 64-bit word hashes are
computed for a block of documents at once, so a task spends no Python
step on a single word. Hashes depend on the bytes of a word alone and are
equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
ASCII_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


class Block(NamedTuple):
    """UTF-8 bytes of consecutive documents; ``offsets`` borders them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word borders (end exclusive), their document in the block, and hashes."""

    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    hashes: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of about ``block_bytes`` and at most 65,536 texts; a longer text is a block of its own. NULL counts as empty."""
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, first + (1 << 16), len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """Different values in order, by sorting."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """One hash for each byte span; equal bytes (after ``values``) hash alike wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def fold_case(values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Byte values under which A-Z equal a-z."""
    folded = values.copy()
    folded[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return folded


FOLDED = fold_case()
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[list(ASCII_SPACE)] = False
_LETTER_OR_DIGIT = np.zeros(256, bool)
_LETTER_OR_DIGIT[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_LETTER_OR_DIGIT[128:] = True


def words(block: Block, inside: np.ndarray = _NOT_SPACE) -> Words:
    """Runs of bytes marked in ``inside``, hashed with A-Z as a-z; no word crosses two documents."""
    data, offsets = block.data, block.offsets
    n = len(data)
    part = np.zeros(n + 2, bool)
    part[1:-1] = inside[data]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(part[1:] & (~part[:-1] | border))
    ends = np.flatnonzero(part[:-1] & (~part[1:] | border))
    docs = np.searchsorted(offsets, starts, side="right") - 1
    return Words(starts, ends, docs, span_hashes(data, starts, ends, FOLDED))


def plain_words(block: Block) -> Words:
    """Runs of letters and digits; punctuation and symbols separate words."""
    return words(block, _LETTER_OR_DIGIT)


def distinct_per_doc(words: Words, docs: int) -> np.ndarray:
    """Number of different words in each document of the block."""
    keys = np.sort((words.hashes & ~np.uint64(0xFFFF)) | words.docs.astype(np.uint64))
    new = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return np.bincount((new & np.uint64(0xFFFF)).astype(np.int64), minlength=docs)


def sum_per_doc(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of per-byte values over each document."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
