"""Count tokens under a unigram tokenizer (Kudo, 2018) using Viterbi segmentation over a trie.

The best segmentation of a prefix depends only on that prefix. Each task therefore inserts its distinct
pre-tokens into a trie, computes one forward score per node, and stores a token count at each terminal
node. A document's count is the sum over its pre-tokens, so no shuffle is needed.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cardwatch.llm.arrays import (
    from_blobs,
    find_in_sorted,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    slice_text_batches,
    to_blobs,
)
from cardwatch.llm.documents import configure_small_batches, select_key_and_text
from cardwatch.llm.vocabularies import read_vocabulary

# SentencePiece's space marker, and its penalty for an unknown character relative to the lowest piece score.
SPACE_MARK, UNKNOWN_PENALTY = "▁", 10.0
TEXT_BYTES_PER_TRIE = 8 << 20
CODE_POINTS = 0x110000
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = 0x80, 0x800, 0x10000


@dataclass(frozen=True)
class VocabularyAutomaton:
    """A finite automaton that matches vocabulary pieces. `edges` is sorted, and `edges[i]` leads to `targets[i]`.

    An edge is encoded as `state * CODE_POINTS + character`. Non-accepting states have a score of negative infinity.
    """

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    unknown_score: float
    byte_fallback: bool


def count_tokens(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return `doc_id`, `n_pretokens`, `n_tokens` and the best segmentation's `log_probability` for each row.

    `vocabulary_path` is a SentencePiece model file. For a unigram model, the counts match SentencePiece's. A BPE
    model has ranks instead of probabilities, so its pieces are assigned Zipf probabilities by rank. The counts
    then come from the resulting unigram tokenizer and only approximate those of the BPE merges.

    Null and empty texts have no tokens. Rows are counted independently, regardless of id. Ties between
    segmentations go to the longest last piece. Other columns are ignored, and empty input gives empty output.
    """
    spark = documents.sparkSession
    model = read_vocabulary(spark, vocabulary_path)
    model_bc = spark.sparkContext.broadcast(
        (model, vars(_build_automaton(SentencePieceProcessor(model_proto=model))))
    )

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model_bc.value[0])
        automaton = VocabularyAutomaton(**model_bc.value[1])
        for batch in slice_text_batches(batches, TEXT_BYTES_PER_TRIE):
            pretokens, offsets = _pretokenize(batch["text"], processor)
            encoded = pc.dictionary_encode(pretokens)
            token_counts, scores = _segment_pretokens(encoded.dictionary, automaton)
            indices = encoded.indices.to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pretokens": np.diff(offsets),
                    "n_tokens": segment_sums(token_counts[indices], offsets),
                    "log_probability": segment_sums(scores[indices], offsets),
                }
            )

    texts = configure_small_batches(select_key_and_text(documents))
    return texts.mapInArrow(
        count_partition_tokens,
        "doc_id long, n_pretokens long, n_tokens long, log_probability double",
    )


def get_piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the natural log probability of each piece that can match text."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(processor.get_score(ids))
    if (scores == np.round(scores)).all():
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return dict(zip(processor.id_to_piece(ids), scores.tolist(), strict=True))


def _build_automaton(processor: SentencePieceProcessor) -> VocabularyAutomaton:
    piece_scores = get_piece_scores(processor)
    transitions, accepting_states = {}, []
    for piece in piece_scores:
        if re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece):
            raise ValueError(
                f"the piece {piece!r} spans two words, so words can't be counted one by one"
            )
        state = 0
        for character in piece.replace(SPACE_MARK, " "):
            state = transitions.setdefault(
                state * CODE_POINTS + ord(character), len(transitions) + 1
            )
        accepting_states.append(state)
    scores = np.full(len(transitions) + 1, -np.inf)
    scores[accepting_states] = list(piece_scores.values())
    edges, targets = np.array(sorted(transitions.items())).T.copy()
    byte_fallback = any(map(processor.is_byte, range(len(processor))))
    return VocabularyAutomaton(
        edges,
        targets,
        scores,
        min(piece_scores.values()) - UNKNOWN_PENALTY,
        byte_fallback,
    )


def _pretokenize(
    texts: pa.Array, processor: SentencePieceProcessor
) -> tuple[pa.Array, np.ndarray]:
    """Normalize the texts and split before each run of spaces. Return the pre-tokens and per-text offsets."""
    normalized = [
        processor.normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
    ]
    data, offsets = from_blobs(pa.array(normalized, pa.string()), np.uint8)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_blobs(data, boundaries).cast(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _segment_pretokens(
    pretokens: pa.Array, automaton: VocabularyAutomaton
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each pre-token, building and scoring the trie level by level.

    A `match` is a candidate piece in progress at a node. It holds its automaton state and the best score and
    token count of its start node. Matches are ordered by node, then by earliest start.
    """
    characters = np.frombuffer(
        from_blobs(pretokens, np.uint8)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    offsets = lengths_to_offsets(pc.utf8_length(pretokens).to_numpy())
    terminal_counts = np.zeros(len(pretokens), np.int64)
    terminal_scores = np.zeros(len(pretokens))

    active = np.arange(len(pretokens))
    active_nodes = np.zeros(len(pretokens), np.int64)
    scores = np.zeros(1)
    counts = np.zeros(1, np.int64)
    is_unknown = np.zeros(1, bool)
    match_offsets = np.array([0, 1])
    match_states = np.zeros(1, np.int64)
    match_scores = scores
    match_counts = counts
    for depth in count():
        if not len(active):
            return terminal_counts, terminal_scores
        nodes, active_nodes = np.unique(
            active_nodes * CODE_POINTS + characters[offsets[active] + depth],
            return_inverse=True,
        )
        parent, character = np.divmod(nodes, CODE_POINTS)

        # Extend the parent's matches with each node's character.
        n_inherited = np.diff(match_offsets)[parent]
        match = concat_ranges(match_offsets[parent], n_inherited)
        node = np.repeat(np.arange(len(nodes)), n_inherited)
        edge = find_in_sorted(
            automaton.edges, match_states[match] * CODE_POINTS + character[node]
        )
        match = match[edge >= 0]
        node = node[edge >= 0]
        state = automaton.targets[edge[edge >= 0]]

        # The forward score is the maximum over the pieces ending at this node and the unknown-character fallback.
        fallback_counts = (
            1 + np.searchsorted(UTF8_LENGTH_BOUNDARIES, character, "right")
            if automaton.byte_fallback
            else ~is_unknown[parent]
        )
        scores = scores[parent] + automaton.unknown_score
        counts = counts[parent] + fallback_counts
        candidate_scores = match_scores[match] + automaton.scores[state]
        np.maximum.at(scores, node, candidate_scores)
        best = np.flatnonzero(candidate_scores == scores[node])
        best = best[np.diff(node[best], prepend=-1) > 0]
        counts[node[best]] = match_counts[match[best]] + 1
        is_unknown = np.bincount(node[best], minlength=len(nodes)) == 0

        # A new piece may begin after any node.
        match_ends = np.cumsum(np.bincount(node, minlength=len(nodes)))
        match_states = np.insert(state, match_ends, 0)
        match_scores = np.insert(match_scores[match], match_ends, scores)
        match_counts = np.insert(match_counts[match], match_ends, counts)
        match_offsets = np.append(0, match_ends) + np.arange(len(nodes) + 1)

        done = offsets[active] + depth + 1 == offsets[active + 1]
        terminal_counts[active[done]] = counts[active_nodes[done]]
        terminal_scores[active[done]] = scores[active_nodes[done]]
        active = active[~done]
        active_nodes = active_nodes[~done]
