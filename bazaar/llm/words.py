"""Words of text columns and their hashes, computed with numpy over Arrow buffers.

Texts are scanned as UTF-8 bytes, a block of documents at a time. Both word
rules used here separate words only at ASCII characters, so bytes of 0x80 and
above always belong to a word and no text needs decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text bytes handled at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
U64 = np.uint64


class WordRule(NamedTuple):
    """Which bytes form words, and what each byte is replaced by before hashing."""

    is_word: np.ndarray
    folded: np.ndarray


def _rule(is_word, fold_case: bool) -> WordRule:
    codes = np.arange(256, dtype=np.uint8)
    folded = np.where(fold_case & (codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint8)
    return WordRule(np.array([is_word(int(c)) for c in folded]), folded)


# Runs of anything but ASCII white space, unchanged.
SPACED = _rule(lambda c: not (c == 32 or 9 <= c <= 13), fold_case=False)
# Runs of digits, letters and non-ASCII characters, with A-Z in lower case.
ALNUM = _rule(lambda c: 48 <= c <= 57 or 97 <= c <= 122 or c >= 128, fold_case=True)
# Runs of anything but blanks and sentence punctuation, with A-Z in lower case.
PUNCTUATED = _rule(lambda c: c not in b" \t.,;:!?\n\v\f\r", fold_case=True)


class Words(NamedTuple):
    """Words of a block of documents.

    ``bounds[i]:bounds[i + 1]`` are the words of document ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``, as are ``edges``, where documents begin.
    """

    first_row: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    edges: np.ndarray

    @property
    def documents(self) -> int:
        return len(self.bounds) - 1

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.documents), np.diff(self.bounds))

    def room(self) -> np.ndarray:
        """For each word, how many words its document has from there on."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.starts))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i up to n."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        x = np.full(n + 1, b, dtype=U64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=U64))
    return out[0], out[1]


def _sized_powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, 1 << max(20, int(n).bit_length()))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_STEP))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Hash of every ``values[starts[i]:ends[i]]``, from one running sum."""
    up, down = _sized_powers(base, len(values))
    total = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def window_hashes(hashes: np.ndarray, starts: np.ndarray, length: int, base: int = _BASE) -> np.ndarray:
    """Hash of the ``length`` words from each of ``starts`` on."""
    return span_hashes(hashes, starts, starts + length, base)


def _blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def words_of(texts: pa.Array, rule: WordRule) -> Iterator[Words]:
    """The words of each document of ``texts``, in blocks; NULL has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    for first, last in _blocks(offsets):
        part = data[offsets[first] : offsets[last]]
        edges = offsets[first : last + 1] - offsets[first]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = rule.is_word[part]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        cuts = edges[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(part))]
        begins[cuts] = inside[cuts + 1]
        stops[cuts - 1] = inside[cuts]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes = span_hashes(_BYTE_VALUES[rule.folded[part]], starts, ends)
        yield Words(first, part, np.searchsorted(starts, edges), starts, ends, hashes, edges)
