"""Task-local helpers to build, sketch and compare a bounded number of word shingle sets."""

from dataclasses import dataclass
from itertools import count

import numpy as np
import xxhash

from cardwatch.llm.arrays import mix64, lengths_to_offsets, offsets_to_segment_ids
from cardwatch.llm.words import hash_shingles

TOKEN_DTYPE = np.uint16
MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Spans:
    """Word spans in a batch of texts, each with its `row`, its `start` index in `words` and its `length`.

    `words` holds the word hashes of all texts, and `offsets` marks where each text starts.
    """

    words: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray


@dataclass(frozen=True)
class ShingleSets:
    """Sets of sorted, distinct shingle hashes, delimited by `offsets`. Equal sets have equal `ids`."""

    ids: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(spans: Spans, width: int) -> ShingleSets:
    """Build each span's shingle set. A span shorter than `width` words has one shingle, and an empty span has none."""
    all_shingles = hash_shingles(spans.words, width)
    sets = []
    for start, length in zip(spans.start.tolist(), spans.length.tolist(), strict=True):
        if length >= width:
            sorted_shingles = np.sort(all_shingles[start : start + length - width + 1])
            sets.append(
                sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            )
        else:
            sets.append(
                hash_shingles(spans.words[start : start + length], max(length, 1))
            )
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64, len(sets)).view(
        np.int64
    )
    return ShingleSets(
        ids,
        np.concatenate([all_shingles[:0], *sets]),
        lengths_to_offsets([len(shingles) for shingles in sets]),
    )


def compute_minhashes(sets: ShingleSets, num_hashes: int) -> np.ndarray:
    """Return one row of 16-bit MinHash tokens per set. A token's match probability is the sets' Jaccard similarity."""
    values = (sets.shingles >> 32).astype(np.uint32)
    non_empty = np.diff(sets.offsets) > 0
    starts = sets.offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    minhashes = np.zeros((num_hashes, len(non_empty)), np.uint64)
    for i, multiplier in enumerate(
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        minhashes[i, non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return mix64(minhashes).astype(TOKEN_DTYPE).T


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components connected by each edge (`a`, `b`). A component's label is its minimum index."""
    while (is_unmerged := labels[a] != labels[b]).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def label_by_sketches(
    sketches: np.ndarray, offsets: np.ndarray, min_matches: int
) -> np.ndarray:
    """Within each segment, connect sketches with at least `min_matches` equal tokens, and return component labels.

    Pairs that are already connected are skipped, so a segment of near-duplicates is cheap to process.
    """
    labels = left = np.arange(len(sketches))
    segment_ends = offsets[1:][offsets_to_segment_ids(offsets)]
    for distance in count(1):
        left = left[left + distance < segment_ends[left]]
        if not len(left):
            return labels
        unmerged = left[labels[left] != labels[left + distance]]
        similar = unmerged[
            np.count_nonzero(
                sketches[unmerged] == sketches[unmerged + distance], axis=1
            )
            >= min_matches
        ]
        labels = merge_labels(labels, similar, similar + distance)


def label_by_sets(
    shingles: np.ndarray, offsets: np.ndarray, percent: int
) -> np.ndarray:
    """Connect all sets whose exact Jaccard similarity is at least `percent`, and return component labels."""
    sizes = np.diff(offsets)
    intersections = _intersection_sizes(shingles, offsets)
    adjacency = 100 * intersections >= percent * (
        sizes[:, None] + sizes - intersections
    )
    return merge_labels(np.arange(len(sizes)), *np.nonzero(adjacency))


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Multiply the sets' incidence matrix by its transpose in column chunks, skipping shingles unique to one set."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    equals_previous = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = offsets_to_segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    sizes = np.zeros((num_sets, num_sets), np.int64)
    start = 0
    while start < len(columns):
        stop = np.searchsorted(columns, columns[start] + MAX_MATRIX_CELLS // num_sets)
        chunk = np.zeros((num_sets, columns[stop - 1] - columns[start] + 1), np.float32)
        chunk[rows[start:stop], columns[start:stop] - columns[start]] = 1
        sizes += (chunk @ chunk.T).astype(np.int64)
        start = stop
    return sizes
