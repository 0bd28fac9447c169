"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Texts are tokenised into words (runs of letters, digits and non-ASCII characters), with A to Z
lowercased. The automaton contains every word n-gram of every benchmark item. Each document is
scanned once, without a shuffle, and its matches are mapped back to the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, quoted_list, aggregate_by, union_all
from gaugeline.llm.arrays import UTF8_CONTINUATION, RaggedArray, WordSpans, byte_class
from gaugeline.llm.batches import DOC_ID, passthrough_columns, map_column, pack_columns
from gaugeline.operators.lookup import join_lookup
from gaugeline.storage.scratch import Scratch

WINDOW = 10
# An automaton uses up to 80 bytes of memory per byte of n-gram text.
AUTOMATON_BYTES = 4 << 20

_WORD_BYTES = byte_class(rb"[a-z0-9\x80-\xFF]")
_NON_WORD_TO_SPACE = bytes(
    byte if _WORD_BYTES[byte] else ord(" ") for byte in range(256)
)
_SPAN_TYPE = "struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>"
_MATCH_SCHEMA = f"n_words bigint, spans array<{_SPAN_TYPE}>, item_ids array<string>"
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW,
    carry: Sequence[str] = DOC_ID,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` for each document's `text`.

    `benchmark` has `item_id` and the text columns in `fields`, such as a question and an answer. Each
    field is split into n-grams of `window` words. A shorter field is a single n-gram, and a field with
    no words matches nothing. A word is a hit if it is part of a matched n-gram. `spans` are the runs
    of consecutive hits, given as offsets in the original text and as word indices. `item_ids` are
    distinct and sorted as strings; items with a null id produce hits but are not listed. A null or
    empty document has no words and is not contaminated.

    The benchmark's size is checked before it is broadcast. If its n-grams exceed `automaton_bytes`, it
    is split into blocks, each with its own automaton and scan. This does not change the result.
    """
    items = benchmark.selectExpr(
        "CAST(item_id AS string)", f"explode(array({quoted_list(fields)})) AS text"
    )
    sc = docs.sparkSession.sparkContext
    first_scanner, *extra_scanners = (
        _Scanner(sc.broadcast(block), window)
        for block in _iter_blocks(
            items.where("text != ''").distinct(), max(automaton_bytes // window, 1)
        )
    )
    df = docs.selectExpr(
        pack_columns(passthrough_columns(carry, _RESULT_COLUMNS)),
        "text",
        "unhex(sha2(text, 256)) AS digest",
    )
    matches = map_column(
        df,
        "text",
        first_scanner,
        _MATCH_SCHEMA,
        ["carried", "digest"] if extra_scanners else ["carried"],
    )
    if extra_scanners:
        matches = _merge_hits(
            matches,
            union_all(
                map_column(df, "text", scanner, _MATCH_SCHEMA, ["digest"])
                for scanner in extra_scanners
            ),
        )
    return matches.selectExpr(
        "carried.*",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word) AS n_hit",
        "item_ids",
        "spans",
        "size(spans) > 0 AS contaminated",
    )


def _iter_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield one or more blocks of items. Only a single-item block can exceed `block_bytes`."""
    total_bytes = items.selectExpr("sum(octet_length(text))").first()[0] or 0
    block, size = [], 0
    for item_id, text in items.repartition(
        total_bytes // max(block_bytes, 1 << 20) + 1
    ).toLocalIterator():
        if block and size + len(text.encode()) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text.encode())
    yield block


def _merge_hits(matches: DataFrame, extra_matches: DataFrame) -> DataFrame:
    """Combine the first automaton's hits with those of the others, merging overlapping or adjacent spans."""
    hits = extra_matches.where("size(spans) > 0").distinct()
    hits_by_digest = aggregate_by(
        hits,
        ["digest"],
        more="flatten(collect_list(spans))",
        ids="flatten(collect_list(item_ids))",
    )
    last_span = "try_element_at(runs, -1)"
    extended_span = f"""named_struct('start', {last_span}.start, 'end', greatest({last_span}.end, span.end),
        'first_word', {last_span}.first_word, 'end_word', greatest({last_span}.end_word, span.end_word))"""
    merged_spans = f"""aggregate(array_sort(concat(spans, more)), CAST(array() AS array<{_SPAN_TYPE}>), (runs, span) ->
        IF(span.first_word <= {last_span}.end_word,
           array_append(slice(runs, 1, size(runs) - 1), {extended_span}), array_append(runs, span)))"""
    return with_columns(
        join_lookup(
            matches,
            Scratch(matches.sparkSession).store(hits_by_digest),
            ["digest"],
            "left",
        ),
        spans=f"coalesce({merged_spans}, spans)",
        item_ids="coalesce(array_sort(array_union(item_ids, ids)), item_ids)",
    )


@dataclass
class _Scanner:
    """Scans slices of texts for one block of benchmark items, building the automaton once per task."""

    items: Broadcast
    window: int

    @cached_property
    def _windows(self) -> tuple[ahocorasick.Automaton, np.ndarray, list[set[str]]]:
        """The automaton, plus word counts and benchmark item ids indexed by n-gram id."""
        items_by_ngram = defaultdict(set)
        for item_id, text in self.items.value:
            words = text.encode().lower().translate(_NON_WORD_TO_SPACE).split()
            for start in range(max(len(words) - self.window, 0) + 1 if words else 0):
                items_by_ngram[b" ".join(words[start : start + self.window])].add(
                    item_id
                )
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, words in enumerate(items_by_ngram):
            automaton.add_word(f" {words.decode('latin-1')} ", ngram_id)
        automaton.make_automaton()
        ngram_lengths = np.array(
            [words.count(b" ") + 1 for words in items_by_ngram], np.int64
        )
        return (
            automaton,
            ngram_lengths,
            [item_ids - {None} for item_ids in items_by_ngram.values()],
        )

    def __call__(self, column: pa.Array) -> dict:
        automaton, ngram_lengths, items_by_ngram = self._windows
        words = WordSpans.find(RaggedArray.of_texts(column).lowered(), _WORD_BYTES)
        normalised, word_ends = _normalise(words)
        matches = np.fromiter(
            automaton.iter(normalised) if items_by_ngram else (),
            np.dtype((np.int64, 2)),
        )
        last_words = np.searchsorted(word_ends, matches[:, 0])
        ngram_ids = matches[:, 1]
        rows = np.searchsorted(words.starts.offsets, last_words, "right") - 1

        item_ids = [set() for _ in range(len(column))]
        for row, ngram_id in set(zip(rows.tolist(), ngram_ids.tolist())):
            item_ids[row] |= items_by_ngram[ngram_id]
        return {
            "n_words": words.counts,
            "spans": _merge_spans(
                words, rows, last_words + 1 - ngram_lengths[ngram_ids], last_words + 1
            ),
            "item_ids": [sorted(ids) for ids in item_ids],
        }


def _normalise(words: WordSpans) -> tuple[str, np.ndarray]:
    """Join words with one space and texts with several. Also return the offset of the space after each word."""
    gaps = 1 + np.diff(words.starts.row_numbers(), prepend=0)
    ends = np.cumsum(words.sizes + gaps)
    is_word_byte = np.repeat(
        np.tile([False, True], len(gaps)), np.column_stack([gaps, words.sizes]).ravel()
    )
    joined = np.full(len(is_word_byte) + 1, ord(" "), np.uint8)
    joined[:-1][is_word_byte] = words.texts.values[words.texts.is_in(_WORD_BYTES)]
    return joined.tobytes().decode("latin-1"), ends


def _merge_spans(
    words: WordSpans, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent word ranges within each text and map them to the original character offsets."""
    order = np.argsort(starts, kind="stable")
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]

    continuations = np.flatnonzero(words.texts.is_in(UTF8_CONTINUATION))
    byte_offsets = np.stack(
        [words.texts.offsets[rows], words.starts.values[starts], words.ends[ends - 1]]
    )
    text_start, char_start, char_end = byte_offsets - np.searchsorted(
        continuations, byte_offsets
    )
    word_offsets = words.starts.offsets[rows]
    spans = pa.StructArray.from_arrays(
        [
            char_start - text_start,
            char_end - text_start,
            starts - word_offsets,
            ends - word_offsets,
        ],
        ["start", "end", "first_word", "end_word"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(words.texts) + 1)).astype(np.int32), spans
    )
