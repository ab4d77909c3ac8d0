"""A task-local minimal perfect hash function that maps n distinct 64-bit keys to slots 0 to n - 1.

It is a cascade of bit arrays (Limasset et al., 2017). A key sets the bit it hashes to in the first
level where it has no collision, and its slot is that bit's rank (the number of set bits before it).
A lookup probes fewer than two levels on average, regardless of n.
"""

from collections.abc import Callable

import numpy as np

# One 64-bit word of the bit arrays, with the number of set bits in all preceding words.
WORD_DTYPE = np.dtype([("bits", "<u8"), ("rank", "<u4")])

_BITS_PER_KEY = 2

# The constants of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def build_perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the hash function, returning the word count of each level and the concatenated words of all levels."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("a perfect hash function needs distinct keys")
    levels = []
    while len(keys):
        n_words = -(-len(keys) * _BITS_PER_KEY // 64)
        positions = _places(keys, len(levels), n_words)
        is_unique = np.bincount(positions, minlength=64 * n_words) == 1
        levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
        keys = keys[~is_unique[positions]]
    words = np.zeros(sum(map(len, levels)), WORD_DTYPE)
    words["bits"] = np.concatenate([np.empty(0, "<u8"), *levels])
    words["rank"][1:] = np.cumsum(np.bitwise_count(words["bits"]))[:-1]
    return np.array(list(map(len, levels)), "<u4"), words


def lookup_slots(
    keys: np.ndarray,
    level_sizes: np.ndarray,
    read_words: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return each key's slot. A key outside the original key set gets -1 or another key's slot."""
    slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    word_offset = 0
    for level, n_words in enumerate(level_sizes.tolist()):
        if not len(pending):
            break
        positions = _places(keys[pending], level, n_words)
        words = read_words(word_offset + positions // 64)
        mask = np.uint64(1) << (positions % 64).astype(np.uint64)
        is_set = words["bits"] & mask != 0
        slots[pending[is_set]] = (
            words["rank"] + np.bitwise_count(words["bits"] & (mask - 1))
        )[is_set]
        pending = pending[~is_set]
        word_offset = word_offset + n_words
    return slots


def _places(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = keys.astype(np.uint64) + (level + 1) * _STEP % 2**64
    hashes = (hashes ^ hashes >> 30) * _FIRST_FACTOR
    hashes = (hashes ^ hashes >> 27) * _SECOND_FACTOR
    return ((hashes ^ hashes >> 31) % (64 * n_words)).astype(np.int64)
