import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_slots,
)
from cardwatch.llm.queries import PACKING_VOCABULARY, packed_pieces
from cardwatch.llm.word_encoder import WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    create_df,
    read_sample_rows,
)
from tests.support import to_multiset

FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x0c\r\u00a0\u0301'sΣ1.", "<|endoftext|>"]
) | st.text(max_size=3)


def tokenizer(name=PACKING_VOCABULARY):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def compute_expected_pieces(rows, capacity, tokenizer_name=PACKING_VOCABULARY):
    encodings = tokenizer(tokenizer_name).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        ids = np.array([*encoding.ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def get_validated_sequence_lengths(slots):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_packing_plan_matches_best_fit_decreasing(histogram):
    slots = [
        (
            sequence_id + slot // per_sequence,
            offset + slot % per_sequence * length,
            length,
        )
        for length, _, num_pieces, per_sequence, sequence_id, offset in plan_slots(
            histogram, 24
        )
        for slot in range(num_pieces)
    ]
    assert get_validated_sequence_lengths(slots) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_packing_plan_size_is_bounded_for_100_billion_pieces():
    assert (
        len(
            plan_slots(
                {length: 10**10 // length + length for length in range(1, 4097)}, 4096
            )
        )
        < 20_000
    )


@pytest.fixture(scope="module")
def encoders():
    return WordEncoder(tokenizer().to_str().encode()), tokenizer()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    word_encoder, reference_tokenizer = encoders
    ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    assert word_encoder.by_word
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert (
            ids[start:stop].tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_packs_every_token_of_edge_case_documents_exactly_once(
    spark, no_broadcast, name
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(seed, generate_text(seed, seed % 40)) for seed in range(150)],
        *[(200, "a " * 511)] * 2,
    ]
    rows += [(doc_id, "the same length") for doc_id in range(300, 600)]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows), name, end_id=1, capacity=512
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            dict.fromkeys(["offset", "salt", "rank", "row"], F.lit("extra"))
        ),
        512,
    )
    actual = packed_df.collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        compute_expected_pieces(rows, 512, name)
    )
    sequence_lengths = get_validated_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert sequence_lengths == best_fit_decreasing([row.length for row in actual], 512)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_sample_packs_into_near_minimal_sequence_count(spark, data_root):
    actual = packed_pieces(spark, data_root / "sf0.001").collect()
    expected = compute_expected_pieces(read_sample_rows(data_root / "sf0.001"), 4096)
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    sequence_lengths = get_validated_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, []), PACKING_VOCABULARY, 1, 8),
        8,
    ).isEmpty()


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_df(
                spark,
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, piece int, length long",
            ),
            8,
        )
