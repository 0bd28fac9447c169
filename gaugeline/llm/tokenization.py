"""Encode a corpus to SentencePiece token IDs and decode it back, in a single pass with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeline.llm.arrays import RaggedArray, lengths_to_offsets
from gaugeline.llm.batches import DOC_ID, ModelBroadcast, map_column
from gaugeline.llm.pieces import Vocabulary


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str] = DOC_ID,
    verify: bool = False,
) -> DataFrame:
    """Tokenize `text`, returning `token_ids`, `n_tokens` and `n_byte_tokens` (the byte-fallback token count).

    Null or empty text yields no tokens. Encoding is lossless: whitespace is preserved, and literal marker
    characters are encoded as byte tokens. With `verify`, the IDs are also decoded, and `round_trip`
    indicates whether the result matches the input.
    """
    broadcast_vocab = ModelBroadcast(docs.sparkSession, vocabulary)

    def encode_batch(column: pa.Array) -> dict:
        texts = RaggedArray.of_texts(column)
        ids = broadcast_vocab.value.encode(texts)
        return {
            "n_tokens": ids.lengths,
            "n_byte_tokens": ids.count(
                np.isin(ids.values, broadcast_vocab.value.byte_ids)
            ),
            "token_ids": ids.to_lists(),
            "round_trip": (
                pc.equal(
                    broadcast_vocab.value.decode(ids).to_binary(), texts.to_binary()
                )
                if verify
                else None
            ),
        }

    output_schema = (
        "n_tokens bigint, n_byte_tokens bigint, token_ids array<int>"
        + ", round_trip boolean" * verify
    )
    return map_column(docs, "text", encode_batch, output_schema, carry)


def decode_tokens(
    tokens: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = DOC_ID
) -> DataFrame:
    """Decode each row's `token_ids` to `text`.

    A null or empty list decodes to an empty string. Null, control and out-of-vocabulary IDs are
    skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_vocab = ModelBroadcast(tokens.sparkSession, vocabulary)

    def decode_batch(column: pa.Array) -> dict:
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        ids = RaggedArray(
            column.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )
        texts = broadcast_vocab.value.decode(
            ids.where((ids.values >= 0) & (ids.values < len(broadcast_vocab.value)))
        )
        return {
            "text": [
                text.decode(errors="replace") for text in texts.to_binary().to_pylist()
            ]
        }

    return map_column(tokens, "token_ids", decode_batch, "text string", carry)
