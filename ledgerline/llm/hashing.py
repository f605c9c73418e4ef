"""Words, shingles and character n-grams of many texts at once, as hashes in numpy arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

# Texts are handled in groups of about this many characters, which bounds memory.
CHUNK = 1 << 20
_WORD_BASE, _SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@cache
def _word_characters() -> np.ndarray:
    """For each code point, whether it can stand in a word: letters, marks, digits."""
    return np.fromiter((unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)), bool, 0x110000)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: Iterable[str | None], most: int = CHUNK) -> Iterator[tuple[int, list[str]]]:
    """Groups of texts of about ``most`` characters with the position of the first; null becomes empty, and no text is cut."""
    group, size, first = [], 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > most:
            yield first, group
            group, size, first = [], 0, i
        group.append(text or "")
        size += len(text or "")
    if group:
        yield first, group


@cache
def _lower_case() -> np.ndarray:
    """The lower-case code point of each code point, itself where that takes more than one."""
    table = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x110000):
        low = chr(c).lower()
        if len(low) == 1:
            table[c] = ord(low)
    return table


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by a newline, and where each text starts."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)


def lowered(codes: np.ndarray) -> np.ndarray:
    return _lower_case()[codes]


def word_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one position of each word."""
    edges = np.diff(_word_characters()[codes].astype(np.int8), prepend=np.int8(0))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def run_hashes(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the characters of each run."""
    lengths = last - first
    if not len(lengths):
        return np.zeros(0, np.uint64)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max(), _WORD_BASE))
    values = (codes[np.repeat(first, lengths) + place].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mixed(np.add.reduceat(values, np.cumsum(lengths) - lengths))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, case ignored, and where each text's words start (one entry more than texts)."""
    codes, starts = code_points(texts)
    first, last = word_runs(codes)
    return run_hashes(lowered(codes), first, last), np.searchsorted(first, starts)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in a text; fewer words make one shingle, none make none."""
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for i, factor in enumerate(np.cumprod(np.full(width, _SHINGLE_BASE))):
        total += np.where(left > i, padded[i: i + len(words)], np.uint64(0)) * factor
    kept = (left >= width) | (place == 0)
    return mixed(total[kept]), np.concatenate([[0], np.cumsum(kept)])[starts]
