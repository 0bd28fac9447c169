import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gaugeline.llm.arrays import RaggedArray
from gaugeline.llm.double_array import DoubleArrayTrie
from gaugeline.llm.pieces import SPACE_MARKER, Vocabulary
from gaugeline.llm.tokenization import decode_tokens, encode_texts
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    table,
)

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]


def make_ragged(texts):
    return RaggedArray.of_texts(pa.array(texts, pa.binary()))


@settings(deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=4)), st.lists(st.binary(max_size=6)))
def test_trie_search_matches_brute_force(keys, texts):
    key_to_id = {key: key_id for key_id, key in enumerate(keys)}
    texts = [*texts, b"".join(keys)]
    batch = make_ragged(texts)
    matches = {
        pair
        for _, starts, key_ids in DoubleArrayTrie.build(key_to_id).find_all(batch)
        for pair in zip(starts, key_ids)
    }
    assert matches == {
        (offset + position, key_id)
        for text, offset in zip(texts, batch.offsets)
        for position in range(len(text))
        for key, key_id in key_to_id.items()
        if text.startswith(key, position)
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé ", min_size=1, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("abé 😀", max_size=14)),
)
def test_segmentation_maximizes_score(scores, texts):
    vocab = Vocabulary.of(
        BYTE_PIECES
        + [(piece.replace(" ", SPACE_MARKER), score) for piece, score in scores.items()]
    )

    @cache
    def compute_best_score(text):
        if not text:
            return 0
        candidate_scores = [
            score + compute_best_score(text[len(piece) :])
            for piece, score in scores.items()
            if text.startswith(piece)
        ]
        return max(
            [
                *candidate_scores,
                vocab.scores[0] * len(text[0].encode()) + compute_best_score(text[1:]),
            ]
        )

    token_ids = vocab.encode(make_ragged(texts))
    total_scores = [vocab.scores[row].sum() for row in token_ids.to_lists().to_pylist()]
    assert total_scores == [compute_best_score(text and f" {text}") for text in texts]
    assert vocab.decode(token_ids).to_binary().to_pylist() == [
        text.encode() for text in texts
    ]


def test_token_ids_match_sentencepiece_with_same_scores(vocabulary):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(piece_id, piece_bytes, score):
        piece_type = 1
        text = piece_bytes.replace(b" ", SPACE_MARKER.encode())
        if piece_id in vocabulary.byte_ids:
            piece_type, text = 6, b"<0x%02X>" % piece_bytes[0]
        elif not piece_bytes:
            piece_type = 3 if piece_id else 2
            text = b"<%d>" % piece_id
        return encode_field(
            1,
            encode_field(1, text)
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    # Build a SentencePiece model protobuf from these pieces: unigram, byte fallback enabled, all whitespace preserved.
    pieces = map(
        serialize_piece,
        range(len(vocabulary)),
        vocabulary.spellings.to_binary().to_pylist(),
        vocabulary.scores,
    )
    model_proto = (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    )
    texts = [generate_text(seed, 30) for seed in range(40)] + [
        "The quick brown fox, 42 times.\n\tGrüße 😀 𝔘 漢字",
        "",
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert vocabulary.encode(make_ragged(texts)).to_lists().to_pylist() == expected


def test_encode_decode_round_trip(spark, vocabulary):
    texts = [*ODD_TEXTS, "<s> <0x41> <unk>", generate_text(1, 300_000)]
    encoded_df = encode_texts(make_documents(spark, texts), vocabulary, verify=True)
    decoded_rows = collect_sorted_by_id(
        decode_tokens(
            encoded_df, vocabulary, carry=["doc_id", "n_tokens", "round_trip"]
        )
    )
    assert [row.text for row in decoded_rows] == [text or "" for text in texts]
    assert [row.n_tokens > 0 for row in decoded_rows] == list(map(bool, texts))
    assert all(row.round_trip for row in decoded_rows)


def test_decode_handles_invalid_token_ids(spark, vocabulary):
    letter_id, invalid_utf8_id = vocabulary.byte_ids[[ord("A"), 0xFF]].tolist()
    rows = enumerate([None, [], [1, None, -5, 10**6, letter_id], [invalid_utf8_id]])
    tokens_df = table(
        spark, {"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())}, rows
    )
    assert [
        row.text for row in collect_sorted_by_id(decode_tokens(tokens_df, vocabulary))
    ] == ["", "", "A", "\ufffd"]


def test_vocabulary_requires_all_byte_pieces():
    with pytest.raises(ValueError, match="0xFF"):
        Vocabulary.of(BYTE_PIECES[:-1])
