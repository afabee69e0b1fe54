"""Vectorised 64-bit hashing of words and n-grams over batches of texts."""

import unicodedata
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_CACHED_POWERS = 1 << 20

# Scripts that are written without spaces: Thai and Lao, kana, and the Han ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. The hashes of text i are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def tokenize_whitespace(texts: Iterable[bytes]) -> HashedWords:
    """Split byte strings on ASCII whitespace and hash each word."""
    texts = list(texts)
    code_units = np.frombuffer(b" ".join(texts), np.uint8)
    in_word = (code_units != 0x20) & ((code_units < 0x09) | (code_units > 0x0D))
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    return _hash_words(
        (code_units + np.uint16(1)) * in_word, np.flatnonzero(is_word_start), texts
    )


def tokenize_alphanumeric(texts: Iterable[str | None]) -> HashedWords:
    """Split texts into alphanumeric words and hash them, after NFKC normalisation and case folding.

    In scripts written without spaces, each character is treated as a word.
    """
    texts = [unicodedata.normalize("NFKC", text or "").casefold() for text in texts]
    code_units = np.frombuffer(" ".join(texts).encode("utf-32-le"), np.uint32)
    char_classes = _character_classes().take(code_units)
    is_word_start = char_classes > 0
    is_word_start[1:] &= (char_classes[1:] != 1) | (char_classes[:-1] != 1)
    return _hash_words(
        code_units * (char_classes > 0), np.flatnonzero(is_word_start), texts
    )


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any slice of a sequence."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _compute_powers(_BASE, len(values)), out=self._sums[1:])
        self._inverses = _compute_powers(_INVERSE_BASE, len(values))

    def runs(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` values, indexed by start offset."""
        num_windows = max(len(self._sums) - length, 0)
        return (self._sums[length:] - self._sums[:num_windows]) * self._inverses[
            :num_windows
        ]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def hash_windows(values: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every sliding window of ``length`` values, indexed by start offset."""
    return RollingHash(values).runs(length)


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum hash in each sliding window, comparing the upper 32 bits."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered = covered + step
    return (packed & 0xFFFFFFFF).view(np.int64)


def search_sorted_keys(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in a sorted table, and the first table index of each key found."""
    indices = np.searchsorted(table, keys)
    found = indices < len(table)
    found[found] = table[indices[found]] == keys[found]
    return found, indices[found]


class BitmapFilteredIndex:
    """Sorted hash index for lookups with a low hit rate. A bitmap rejects most misses before the binary search."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = min(24, len(keys).bit_length() + 6)
        self._shift = 64 - bits
        self._bitmap = np.zeros(1 << bits, bool)
        self._bitmap[keys >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes, and the index of the first matching key for each."""
        candidates = np.flatnonzero(
            self._bitmap.take((probes >> self._shift).view(np.int64))
        )
        found, key_indices = search_sorted_keys(self.keys, probes[candidates])
        return candidates[found], key_indices


def _hash_words(
    code_units: np.ndarray, word_starts: np.ndarray, texts: list
) -> HashedWords:
    """Hash the words at ``word_starts`` in the concatenated texts. Code units outside words must be 0."""
    sums = np.add.reduceat(
        code_units * _compute_powers(_BASE, len(code_units)), word_starts
    )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return HashedWords(
        mix64(sums * _compute_powers(_INVERSE_BASE, len(code_units))[word_starts]),
        np.searchsorted(word_starts, text_starts),
    )


def _compute_powers(base: int, count: int) -> np.ndarray:
    if count <= _CACHED_POWERS:
        return _cached_powers(base)[:count]
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _cached_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_CACHED_POWERS, base, np.uint64))


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table by code point: 0 for separators, 1 for word characters, 2 for single-character words."""
    char_classes = np.strings.isalnum(
        np.arange(0x110000, dtype=np.uint32).view("U1")
    ).astype(np.uint8)
    for start, end in _UNSPACED_SCRIPT_RANGES:
        char_classes[start:end] *= 2
    return char_classes
