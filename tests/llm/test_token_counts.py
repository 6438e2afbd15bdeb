import os
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from cardwatch.llm.queries import TOKEN_COUNT_VOCABULARY, token_counts
from cardwatch.llm.token_counts import count_tokens, get_piece_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_executed_plan,
    read_sample_rows,
)
from tests.support import to_multiset

# Values of SentencePiece's piece type enum.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def build_unigram_model(
    piece_scores: dict[str, float], byte_fallback: bool, keep_spaces: bool
) -> bytes:
    """Serialize a unigram model with the given pieces in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *[(piece, score, NORMAL) for piece, score in piece_scores.items()],
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback]
    encoded_pieces = [
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    ]
    trainer_spec = bytes([0x18, 1, 0x98, 0x02, byte_fallback])
    normalizer_spec = bytes([0x20, not keep_spaces])
    return (
        b"".join(encoded_pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


def count_tokens_with_sentencepiece(model: bytes, rows):
    processor = SentencePieceProcessor(model_proto=model)
    return to_multiset(
        (doc_id, len(processor.encode(text or ""))) for doc_id, text in rows
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_counts_match_sentencepiece(spark, tmp_path, byte_fallback):
    piece_scores = {
        "▁": -2.5,
        "▁▁": -3.25,
        "a": -2.25,
        "b": -2.75,
        "ab": -3.5,
        "aba": -9.5,
    }
    piece_scores |= {"▁w": -1.5, "zz": -4.5, "xy": -6.5}
    model = build_unigram_model(piece_scores, byte_fallback, keep_spaces=byte_fallback)
    (tmp_path / "small.model").write_bytes(model)
    rows = [*EDGE_CASE_ROWS, (1, "ab aba abab   ababa b▁a "), (2, "x xy xyx xxyy é😀a")]
    counts_df = count_tokens(
        create_documents_df(spark, rows), str(tmp_path / "small.model")
    )
    assert to_multiset(
        counts_df.select("doc_id", "n_tokens")
    ) == count_tokens_with_sentencepiece(model, rows)


def test_bpe_vocabulary_counts_match_unigram_model_and_approximate_bpe(
    spark, data_root
):
    bpe_processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_COUNT_VOCABULARY)
    )
    rows = read_sample_rows(data_root / "sf0.001")
    counts_df = token_counts(spark, data_root / "sf0.001")
    actual = to_multiset(counts_df.select("doc_id", "n_tokens"))
    assert actual == count_tokens_with_sentencepiece(
        build_unigram_model(
            get_piece_scores(bpe_processor), byte_fallback=True, keep_spaces=True
        ),
        rows,
    )
    bpe_token_count = sum(len(bpe_processor.encode(text)) for _, text in rows)
    assert sum(n_tokens for _, n_tokens in actual) == pytest.approx(
        bpe_token_count, rel=0.05
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_rejects_pieces_spanning_word_boundaries(spark, tmp_path):
    (tmp_path / "phrases.model").write_bytes(
        build_unigram_model({"of▁the": -1.5}, False, False)
    )
    with pytest.raises(ValueError, match="spans two words"):
        count_tokens(
            create_documents_df(spark, []), (tmp_path / "phrases.model").as_uri()
        )


def test_handles_empty_input_and_null_text(spark):
    assert count_tokens(
        create_documents_df(spark, []), TOKEN_COUNT_VOCABULARY
    ).isEmpty()
    assert to_multiset(
        count_tokens(create_documents_df(spark, [(1, None)]), TOKEN_COUNT_VOCABULARY)
    ) == to_multiset([(1, 0, 0, 0.0)])
