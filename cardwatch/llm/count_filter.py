"""Log-frequency Bloom filter (Talbot and Osborne, 2007) for approximate counts without storing keys.

Each count is quantized to its bit length, and the key is inserted once per level up to that length.
A lookup probes successive levels until the first miss. The level is never underestimated, and is
overestimated by one in about 1% of lookups. All bits of an entry are stored in one 64-bit word.
"""

import numpy as np

from cardwatch.llm.arrays import GOLDEN_GAMMA, mix64

BITS_PER_ENTRY, BITS_SET = 12, 5
MAX_LEVEL = 62
# Estimated count for each level: the geometric mean of the level's minimum and maximum counts.
COUNT_BY_LEVEL = np.sqrt(
    2.0 ** np.arange(-1, MAX_LEVEL) * (2.0 ** np.arange(MAX_LEVEL + 1) - 1)
)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and return its 64-bit words."""
    _, levels = np.frexp(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_get_word_and_mask(keys, level, np.uint64(len(words))))
    return words


def probe_filters(
    words: np.ndarray, offsets: np.ndarray, filter_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if absent. `offsets` splits `words` into filters, indexed by `filter_ids`."""
    levels = np.zeros(len(keys), np.uint8)
    starts = offsets[filter_ids]
    sizes = np.diff(offsets).astype(np.uint64)[filter_ids]
    active_indices = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        word_indices, mask = _get_word_and_mask(
            keys[active_indices], level, sizes[active_indices]
        )
        active_indices = active_indices[
            words[starts[active_indices] + word_indices] & mask == mask
        ]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def _get_word_and_mask(
    keys: np.ndarray, level: int, sizes: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key at the given level."""
    hashes = mix64(keys * GOLDEN_GAMMA + level)
    mask = np.zeros(len(keys), np.uint64)
    for bit in range(BITS_SET):
        mask |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * sizes >> 32).view(np.int64), mask
