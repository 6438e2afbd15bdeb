"""Split a batch of texts into words and shingles. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwatch.llm.arrays import GOLDEN_GAMMA, hash_strings, mix64, lengths_to_offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts and the per-text offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `split_words`, but return the hash of each word after ASCII lowercasing."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return hash_strings(words), offsets


def hash_shingles(
    word_hashes: np.ndarray, shingle_size: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the `shingle_size` consecutive word hashes at each of `starts`, or at every position by default."""
    n_shingles = (
        max(len(word_hashes) - shingle_size + 1, 0) if starts is None else len(starts)
    )
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(shingle_size):
        shingles *= GOLDEN_GAMMA
        shingles += (
            word_hashes[offset : offset + n_shingles]
            if starts is None
            else word_hashes[starts + offset]
        )
    return mix64(shingles)
