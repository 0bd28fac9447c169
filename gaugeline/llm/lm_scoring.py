"""Score every document with a causal attention model trained on the corpus itself.

Text is tokenised by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
The attention model consumes the subword IDs of those words. A word unigram model with exact counts
scores the same words as a baseline. Both are trained on all documents outside a 10% held-out split.

The corpus is scanned to count words, draw the warm-up sample, train and score. Document text is never
shuffled; only word counts, weight deltas and each document's rare words are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, aggregate_by
from gaugeline.llm.arrays import NOT_SPACE, RaggedArray, WordSpans, lengths_to_offsets
from gaugeline.llm.attention import Architecture, AttentionModel
from gaugeline.llm.batches import (
    DOC_ID,
    ModelBroadcast,
    passthrough_columns,
    map_column,
    pack_columns,
    slice_batches,
)
from gaugeline.llm.pieces import Vocabulary
from gaugeline.operators.lookup import join_lookup
from gaugeline.operators.sample import sample_distinct_rows
from gaugeline.storage.scratch import Scratch, MaterializedRows

HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 10 = 0, true)"
SMOOTHING = 0.1
WARM_UP_DOCS = 1000
WARM_UP_DOC_BYTES = 16 << 10

# Only words above this fraction of all tokens are broadcast, so there are fewer than 1 / _FREQUENT_SHARE of them.
_FREQUENT_SHARE = 2**-21
_FREQUENT_WORD_BYTES = 32
_WARM_UP_BATCH = 256
_SLICE_SIZE = 2 << 20
_END_TOKEN = b""
_RESULT_COLUMNS = (
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "n_pieces",
    "perplexity",
)


@dataclass(frozen=True)
class _Lexicon:
    """Frequent words with their counts and precomputed subword IDs."""

    vocabulary: Vocabulary
    words: pa.Array
    counts: np.ndarray
    pieces: RaggedArray

    def read(self, column: pa.Array) -> tuple[RaggedArray, RaggedArray, pa.Array]:
        """Return each text's subword IDs, its words' lexicon indices (-1 if absent), and the out-of-lexicon words."""
        words, offsets = _split_words(column)
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        rare_words = words.filter(indices < 0)
        rare_pieces = _encode_words(self.vocabulary, rare_words)
        piece_lookup = RaggedArray(
            np.concatenate([self.pieces.values, rare_pieces.values]),
            np.concatenate(
                [
                    self.pieces.offsets[:-1],
                    rare_pieces.offsets + len(self.pieces.values),
                ]
            ),
        )
        ids = piece_lookup.take(
            np.where(indices < 0, len(self.words) - 1 + np.cumsum(indices < 0), indices)
        )
        return (
            RaggedArray(ids.values, ids.offsets[offsets]),
            RaggedArray(indices, offsets),
            rare_words,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by `train_language_model`. `word_counts` stays a table because it grows with the corpus."""

    network: AttentionModel
    word_counts: MaterializedRows
    _lexicon: _Lexicon

    def score(
        self, docs_df: DataFrame, passthrough: Sequence[str] = DOC_ID
    ) -> DataFrame:
        """Score each row of a DataFrame with `doc_id` and `text` columns.

        `score` is the attention model's log10 probability of the `n_pieces` subwords, and `perplexity` is
        per subword. `base_score` is the sum of log10((c + 0.1) / (N + 0.1 (V + 1))) over the `n_tokens` words,
        where c is the token's training count, N is `train_tokens` and V is the number of distinct training
        tokens. `n_known` counts the tokens with c > 0. Both `n_pieces` and `n_tokens` include the end token.

        Null or blank text is scored as just the end token. A row with a null ID is `held_out`.
        """
        spark = docs_df.sparkSession
        df = docs_df.selectExpr(
            pack_columns(passthrough_columns(passthrough, _RESULT_COLUMNS)),
            f"{HELD_OUT} AS held_out",
            "text",
        )
        result_schema = "n_words bigint, n_frequent bigint, gain double, rare array<binary>, n_pieces bigint, score double"
        score_batch = partial(
            _score_texts, ModelBroadcast(spark, (self._lexicon, self.network))
        )
        scored_df = map_column(
            df, "text", score_batch, result_schema, ["carried", "held_out"], _SLICE_SIZE
        )
        scored_df = (
            Scratch(spark)
            .store(with_columns(scored_df, row_id="monotonically_increasing_id()"))
            .rows
        )

        matched_df = join_lookup(
            scored_df.selectExpr("row_id", "explode(rare) AS word"),
            self.word_counts,
            ["word"],
        )
        rare_stats_df = aggregate_by(
            matched_df,
            ["row_id"],
            n_rare="count(1)",
            rare_gain=f"sum(log10(1 + count / {SMOOTHING}D))",
        )
        n_train_tokens = self.word_counts.measured["tokens"]
        n_end_tokens = self.word_counts.measured["ends"]
        oov_log_prob = math.log10(
            SMOOTHING / (n_train_tokens + SMOOTHING * (self.word_counts.count + 1))
        )
        return scored_df.join(rare_stats_df, "row_id", "left").selectExpr(
            "carried.*",
            "held_out",
            "n_words + 1 AS n_tokens",
            f"n_frequent + coalesce(n_rare, 0) + {int(n_end_tokens > 0)} AS n_known",
            f"{n_train_tokens}L AS train_tokens",
            f"(n_words + 1) * {oov_log_prob}D + gain + coalesce(rare_gain, 0) + {_log_likelihood_ratio(n_end_tokens)}D AS base_score",
            "score",
            "n_pieces",
            "pow(10, -score / n_pieces) AS perplexity",
        )


def train_language_model(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    architecture: Architecture = Architecture(),
    warm_up_docs: int = WARM_UP_DOCS,
) -> LanguageModel:
    """Train on every (`doc_id`, `text`) row that isn't `HELD_OUT`. Rows are not deduplicated.

    The network is initialised from exact subword counts, then warmed up on at most `warm_up_docs` texts
    of up to `WARM_UP_DOC_BYTES`, so that all tasks start from the same reasonable weights. Each task then
    trains a replica on its partition, and the replicas are averaged, weighted by their window counts.
    The weights therefore depend slightly on the partitioning. With no training rows, all IDs are equally likely.
    """
    spark = docs_df.sparkSession
    train_df = docs_df.where(f"NOT {HELD_OUT}").select("text")
    counts = Scratch(spark).store(
        aggregate_by(
            train_df.mapInArrow(_count_words, "word binary, count bigint"),
            ["word"],
            count="sum(count)",
        ),
        tokens="coalesce(sum(count), 0)",
        ends="coalesce(sum(IF(length(word) = 0, count, 0)), 0)",
    )
    threshold = max(int(counts.measured["tokens"] * _FREQUENT_SHARE), 2)
    frequent = counts.rows.where(
        f"count > {threshold} AND length(word) BETWEEN 1 AND {_FREQUENT_WORD_BYTES}"
    ).toArrow()
    words = frequent["word"].combine_chunks().cast(pa.binary())
    lexicon = _Lexicon(
        vocabulary,
        words,
        frequent["count"].to_numpy(),
        _encode_words(vocabulary, words),
    )

    piece_counts = counts.rows.where("length(word) > 0").select("count", "word")
    piece_counts = _sum_vectors(
        piece_counts,
        partial(_count_pieces, ModelBroadcast(spark, vocabulary)),
        len(vocabulary),
    )
    network = AttentionModel(
        np.append(piece_counts, counts.measured["ends"]), architecture
    )
    _warm_up(network, lexicon, train_df, warm_up_docs, counts.measured["ends"])

    sizes = [weights.size for weights in network.weights.values()]
    sums = _sum_vectors(
        train_df,
        partial(_train_replica, ModelBroadcast(spark, (lexicon, network))),
        sum(sizes) + 1,
    )
    *deltas, (n_windows,) = np.split(sums, np.cumsum(sizes))
    for weights, delta in zip(network.weights.values(), deltas):
        weights += delta.reshape(weights.shape) / max(n_windows, 1)
    return LanguageModel(network, counts, lexicon)


def _warm_up(
    network: AttentionModel,
    lexicon: _Lexicon,
    train_df: DataFrame,
    max_docs: int,
    total_docs: int,
) -> None:
    short_docs_df = train_df.where(f"octet_length(text) <= {WARM_UP_DOC_BYTES}")
    sample = [
        row.text
        for row in sample_distinct_rows(short_docs_df, max_docs, total_docs).collect()
    ]
    windows = network.windows(lexicon.read(pa.array(sample, pa.string()))[0]).values
    network.train(windows, np.random.default_rng(0), _WARM_UP_BATCH)


def _sum_vectors(df: DataFrame, vector_fn: partial, size: int) -> np.ndarray:
    """Sum the vectors of length `size` that `vector_fn` computes from each partition's batches."""

    def emit_nonzero_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = vector_fn(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "value": vector[indices].astype(np.float64)}
        )

    sums = aggregate_by(
        df.mapInArrow(emit_nonzero_entries, "place bigint, value double"),
        ["place"],
        value="sum(value)",
    ).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)


def _split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into it."""
    texts = RaggedArray.of_texts(column).lowered()
    words = WordSpans.find(texts)
    return (
        RaggedArray(
            texts.values[texts.is_in(NOT_SPACE)], lengths_to_offsets(words.sizes)
        ).to_binary(),
        words.starts.offsets,
    )


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> RaggedArray:
    return vocabulary.segment(RaggedArray.of_texts(words).with_first(ord(" ")))


def _log_likelihood_ratio(count: int | np.ndarray) -> float | np.ndarray:
    """Return the log10 likelihood ratio of a token with this count to an out-of-vocabulary token."""
    return np.log10(1 + count / SMOOTHING)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 4 * _SLICE_SIZE):
        yield pa.record_batch(
            _split_words(batch["text"])[0].value_counts().flatten(), ["word", "count"]
        )
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})


def _count_pieces(
    vocabulary: ModelBroadcast, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    counts = np.zeros(len(vocabulary.value))
    for batch in slice_batches(batches):
        ids = _encode_words(vocabulary.value, batch["word"])
        counts += np.bincount(
            ids.values, np.repeat(batch["count"].to_numpy(), ids.lengths), len(counts)
        )
    return counts


def _train_replica(
    start: ModelBroadcast, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Train on one partition and return the weight deltas scaled by the window count, with that count appended."""
    lexicon, network = start.value
    initial_weights = np.concatenate(list(network.weights.values()), axis=None)
    rng, n_windows = np.random.default_rng(0), 0
    for batch in slice_batches(batches, _SLICE_SIZE):
        windows = network.windows(lexicon.read(batch["text"])[0]).values
        network.train(windows, rng)
        n_windows += len(windows)
    return (
        np.append(
            np.concatenate(list(network.weights.values()), axis=None) - initial_weights,
            1.0,
        )
        * n_windows
    )


def _score_texts(model: ModelBroadcast, column: pa.Array) -> dict:
    lexicon, network = model.value
    ids, indices, rare_words = lexicon.read(column)
    frequent_indices = indices.where(indices.values >= 0)
    log_ratios = _log_likelihood_ratio(lexicon.counts)[frequent_indices.values]
    return {
        "n_words": indices.lengths,
        "n_frequent": frequent_indices.lengths,
        "gain": np.bincount(
            frequent_indices.row_numbers(), log_ratios, len(column)
        ).astype(np.float64),
        "rare": pa.ListArray.from_arrays(
            (indices.offsets - frequent_indices.offsets).astype(np.int32), rare_words
        ),
        "n_pieces": ids.lengths + 1,
        "score": network.score(ids) / math.log(10),
    }
