"""Word and shingle hashes of many texts at once, with numpy.

Texts are joined into one byte buffer. A word's hash is a polynomial of its bytes; as sums of
neighbouring terms can be taken from one running total, all words of a buffer are hashed in a
few vector operations. Buffers are cut at spaces into pieces of bounded size, so a very long
text needs no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

PIECE = 1 << 20
_SPACES = b" \t\n\x0b\f\r"
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, PIECE + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PIECE + 1)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[list(_SPACES)] = True
# Everything in ASCII but letters and digits; bytes of other characters belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _pieces(buffer: bytes) -> Iterator[bytes]:
    """The buffer in pieces that end at white space, unless a single word is longer than a piece."""
    at = 0
    while len(buffer) - at > PIECE:
        cut = max(buffer.rfind(bytes([c]), at, at + PIECE) for c in _SPACES)
        cut = cut + 1 if cut > at else at + PIECE
        yield buffer[at:cut]
        at = cut
    yield buffer[at:]


def word_hashes(buffer: bytes, separators: np.ndarray = WHITE_SPACE,
                stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (uint64) and start offsets of the words of a buffer, or of their first ``stem`` bytes."""
    hashes, starts, offset = [], [], 0
    for piece in _pieces(buffer):
        a = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(a) + 2, np.int8)
        inside[1:-1] = ~separators[a]
        edges = np.diff(inside)
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        end = end if stem is None else np.minimum(end, begin + stem)
        total = np.zeros(len(a) + 1, np.uint64)
        np.cumsum(_BYTE[a] * _UP[:len(a)], out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * _DOWN[begin] + (end - begin).astype(np.uint64)))
        starts.append(begin + offset)
        offset += len(piece)
    return np.concatenate(hashes), np.concatenate(starts)


def text_words(texts: Iterable[str | None], separators: np.ndarray = WHITE_SPACE,
               stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and the n + 1 positions at which texts begin and end.

    A-Z are read as lower case; null is read as empty.
    """
    parts = [("" if t is None else t).encode("utf-8", "surrogatepass").lower() for t in texts]
    hashes, starts = word_hashes(b"\n".join(parts) + b"\n", separators, stem)
    edges = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return hashes, np.searchsorted(starts, edges)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words inside each text, and their n + 1 bounds.

    A text of fewer words is one shingle of its own; one without words has none.
    """
    n = np.diff(bounds)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(count)])
    first = np.repeat(bounds[:-1], count) + np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1], count)
    length = np.repeat(np.minimum(n, width), count)
    h = np.zeros(len(first), np.uint64)
    for k in range(width):
        there = length > k
        # In short texts, places beyond the end count as no word.
        w = np.where(there, words[np.minimum(first + k, max(len(words) - 1, 0))], np.uint64(0)) if len(words) else h
        h = mix(h * np.uint64(3) + w + np.uint64(k))
    return h, out_bounds


def batches(frames: Iterator[pd.DataFrame], characters: int = 4 << 20, column: str = "text") -> Iterator[pd.DataFrame]:
    """The same rows in frames whose texts have about ``characters`` in all, or a single row."""
    for frame in frames:
        size = frame[column].str.len().fillna(0).to_numpy().cumsum()
        group = (size // characters).astype(np.int64)
        for _, rows in frame.groupby(group, sort=True):
            yield rows
