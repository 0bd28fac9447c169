"""A SentencePiece vocabulary with Viterbi tokenization, which finds the most probable segmentation of each text."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gaugeline.llm.arrays import UTF8_CONTINUATION, RaggedArray, concat_ranges
from gaugeline.llm.double_array import DoubleArrayTrie

SPACE_MARKER = "\u2581"
DEFAULT_MODEL = "piece_bpe_32k.model"

_FALLBACK_PENALTY = 10.0
_SPACE = ord(" ")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with log scores. `spellings` maps each id to its bytes, with `SPACE_MARKER` replaced by a space."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    spellings: RaggedArray
    byte_ids: np.ndarray
    _may_precede_space: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[tuple[str, float]]) -> Vocabulary:
        """Build a vocabulary with ids from 0. Pieces must include `<0x00>` to `<0xFF>`; an empty piece reserves its id."""
        piece_to_id = {piece: piece_id for piece_id, (piece, _) in enumerate(pieces)}
        try:
            byte_ids = np.array(
                [piece_to_id.pop(f"<0x{byte:02X}>") for byte in range(256)], np.int32
            )
        except KeyError as missing:
            raise ValueError(f"Byte fallback needs the piece {missing}") from None
        bytes_to_id = {
            piece.replace(SPACE_MARKER, " ").encode(): piece_id
            for piece, piece_id in piece_to_id.items()
            if piece
        }
        id_to_bytes = {piece_id: key for key, piece_id in bytes_to_id.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())
        }
        scores = np.array([score for _, score in pieces], np.float64)
        scores[byte_ids] = (
            scores[list(bytes_to_id.values())].min(initial=0.0) - _FALLBACK_PENALTY
        )
        may_precede_space = np.zeros(256, bool)
        may_precede_space[
            [
                byte
                for key in bytes_to_id
                for byte, next_byte in zip(key, key[1:])
                if next_byte == _SPACE
            ]
        ] = True
        piece_bytes = RaggedArray.of_texts(
            pa.array(
                [id_to_bytes.get(piece_id, b"") for piece_id in range(len(pieces))]
            )
        )
        return cls(
            DoubleArrayTrie.build(bytes_to_id),
            scores,
            piece_bytes,
            byte_ids,
            may_precede_space,
        )

    @classmethod
    def load(cls, model_file: str | os.PathLike | None = None) -> Vocabulary:
        """Load the vocabulary from a model file, by default `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

        Unigram scores are log probabilities and are used unchanged. BPE scores are integers that only
        rank the merges, so they are converted to log probabilities using Zipf's law. The model's
        normalisation rules are not applied, so that text round-trips losslessly.
        """
        from sentencepiece import SentencePieceProcessor

        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = SentencePieceProcessor(os.fspath(model_file))
        ids = list(range(len(model)))
        reserved_mask = np.any(
            [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)], axis=0
        )
        scores = np.array(model.get_score(ids))
        normal_ids = np.flatnonzero(~reserved_mask & ~np.array(model.is_byte(ids)))
        if np.all(scores == np.round(scores)):
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids[np.argsort(-scores[normal_ids], kind="stable")]] = np.log(
                zipf_weights / zipf_weights.sum()
            )
        pieces = (
            "" if is_reserved else piece
            for piece, is_reserved in zip(model.id_to_piece(ids), reserved_mask)
        )
        return cls.of(list(zip(pieces, scores)))

    def __len__(self) -> int:
        return len(self.scores)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text as piece ids. Non-empty texts get a leading space to mark the first word.

        Texts are split before spaces that no piece can span, and identical chunks are segmented only once.
        """
        non_empty = texts.lengths > 0
        data = np.insert(texts.values, texts.offsets[:-1][non_empty], _SPACE)
        offsets = texts.offsets + np.append(0, np.cumsum(non_empty))
        space_positions = np.flatnonzero(data == _SPACE)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[
            space_positions[~self._may_precede_space[data[space_positions - 1]]]
        ] = True
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        chunks = RaggedArray(data, split_offsets).to_binary().dictionary_encode()
        ids = self.segment(RaggedArray.of_texts(chunks.dictionary)).take(
            chunks.indices.to_numpy()
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(split_offsets, offsets)]
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of ids to bytes, without the leading space. Reserved ids produce no output."""
        decoded = self.spellings.take(ids.values)
        offsets = decoded.offsets[ids.offsets]
        row_starts = offsets[:-1][np.diff(offsets) > 0]
        leading_spaces = row_starts[decoded.values[row_starts] == _SPACE]
        return RaggedArray(
            np.delete(decoded.values, leading_spaces),
            offsets - np.searchsorted(leading_spaces, offsets),
        )

    def segment(self, texts: RaggedArray) -> RaggedArray:
        """Return the highest-scoring segmentation of each text, breaking ties in favour of the longer last piece.

        Uses a vectorised Viterbi algorithm. The lattice is split into independent sections at positions
        that no piece spans, and all sections advance together, one byte per step.
        """
        n_bytes = len(texts.values)
        if not n_bytes:
            return RaggedArray(np.zeros(0, np.int32), texts.offsets)
        starts, ids, max_ends = self._lattice(texts)
        is_boundary = np.append(
            True, np.maximum.accumulate(max_ends) == np.arange(1, n_bytes + 1)
        )
        boundaries = np.flatnonzero(is_boundary)
        steps = np.arange(n_bytes) - np.repeat(boundaries[:-1], np.diff(boundaries))
        steps = steps.astype(np.min_scalar_type(steps.max())).take(starts)
        edge_order = np.argsort(steps, kind="stable")

        piece_lengths = self.spellings.lengths
        best_scores = np.full(n_bytes + 1, -np.inf)
        last_piece = np.zeros(n_bytes + 1, np.int32)
        n_processed = 0
        for n_edges in np.bincount(steps).tolist():
            edges = edge_order[n_processed : n_processed + n_edges]
            edge_starts = starts.take(edges)
            piece_ids = ids.take(edges)
            ends = edge_starts + piece_lengths.take(piece_ids)
            path_scores = self.scores.take(piece_ids) + (
                best_scores.take(edge_starts) if n_processed else 0.0
            )
            improved = (path_scores > best_scores.take(ends)).nonzero()[0]
            ends = ends.take(improved)
            best_scores[ends], last_piece[ends] = path_scores.take(
                improved
            ), piece_ids.take(improved)
            n_processed += n_edges

        is_end = np.zeros(n_bytes + 1, bool)
        ends = boundaries[1:]
        while len(ends):
            is_end[ends] = True
            ends = ends - piece_lengths.take(last_piece.take(ends))
            ends = ends[~is_boundary.take(ends)]
        return RaggedArray(last_piece[1:], texts.offsets).where(is_end[1:])

    def _lattice(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset and id of every matching piece, and the maximum end offset from each byte.

        Characters with no piece of their own get byte-fallback edges.
        """
        n_bytes = len(texts.values)
        is_char_start = np.append(~texts.is_in(UTF8_CONTINUATION), True)
        is_char_start[texts.offsets] = True
        char_offsets = np.flatnonzero(is_char_start)
        unknown_lengths = np.zeros(n_bytes, np.int32)
        unknown_lengths[char_offsets[:-1]] = np.diff(char_offsets)
        max_ends = np.arange(1, n_bytes + 1)
        all_starts, all_ids = [], []
        for length, starts, ids in self.trie.find_all(texts):
            max_ends[starts] = starts + length
            if length <= 4:
                unknown_lengths[starts[unknown_lengths.take(starts) == length]] = 0
            all_starts.append(starts)
            all_ids.append(ids)
        unknown_starts = np.flatnonzero(unknown_lengths)
        fallback_positions = concat_ranges(
            unknown_starts, unknown_lengths[unknown_starts]
        )
        starts = np.concatenate([*all_starts, fallback_positions])
        return (
            starts,
            np.concatenate([*all_ids, self.byte_ids[texts.values[fallback_positions]]]),
            max_ends,
        )
