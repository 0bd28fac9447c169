"""Rule-based quality filtering: compute metrics once, record failed rules in a bitmask, and apply policies later.

The metrics table is small and contains no text. Once it is materialized, a new policy or an ablation
is a bitwise operation on it and never rescans the corpus.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, literal, aggregate_by
from gaugeline.llm.arrays import (
    UTF8_CONTINUATION,
    NOT_SPACE,
    RaggedArray,
    WordSpans,
    byte_class,
    coverage_mask,
    hash_spans,
    hash_windows,
)
from gaugeline.llm.batches import DOC_ID, map_column

REPEAT_WINDOW = 5

# Common English insults; callers pass their own list for other languages or standards.
DEFAULT_BLOCK_LIST = frozenset(
    "clown disgusting idiot imbecile jerk loser moron pathetic scum stupid trash worthless".split()
)

METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a five-word window that occurs more than once",
    "n_lines": "lines with a word",
    "n_doubled_words": "words that equal the word before them",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_marks": "ASCII punctuation",
    "n_exclamations": "exclamation marks",
    "n_controls": "control characters other than white space",
    "n_listed_words": "words on the block list, in any case and without punctuation",
}

_COUNTED_BYTES = {
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_marks": byte_class(rb"[!-/:-@\[-`{-~]"),
    "n_exclamations": byte_class(rb"!"),
    "n_controls": byte_class(rb"[\x00-\x08\x0E-\x1F\x7F]"),
}
_LETTERS = byte_class(rb"[a-z0-9\x80-\xFF]")


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on `METRICS` that is true when a text fails. Stored bitmasks depend on `bit`: never reuse one."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 10"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 10 * n_words AND n_symbols > 3"),
    Rule(3, "capitals", "100 * n_capitals > 40 * word_chars"),
    Rule(4, "exclamations", "100 * n_exclamations > 40 * n_words"),
    Rule(5, "digits", "100 * n_digits > 60 * word_chars"),
    Rule(6, "punctuation", "100 * n_marks > 30 * word_chars"),
    Rule(7, "word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule(8, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(9, "control_characters", "100 * n_controls > 2 * word_chars"),
    Rule(10, "doubled_words", "100 * n_doubled_words > 35 * n_words"),
    Rule(11, "listed_words", "n_listed_words > 0"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A text is rejected if it fails any of them."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    @property
    def rejects(self) -> str:
        return f"(failure_bits & {self.mask}L) != 0"


MINIMAL = Policy("minimal-1", RULES[:2])
STANDARD = Policy("standard-1", RULES[:11])
STRICT = Policy("strict-1", RULES[:12])


def compute_quality_metrics(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    block_list: Collection[str] = DEFAULT_BLOCK_LIST,
    carry: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Compute the `METRICS` and `failure_bits` for each `text` in a single pass, without a shuffle.

    Null or empty text has 0 for every metric and fails only `too_short`. A value exactly at a rule's
    threshold passes. Lines and n-grams are compared by 64-bit hashes.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62")
    blocked_hashes = (
        WordSpans.find(
            RaggedArray.of_texts(pa.array(sorted(block_list), pa.string())).lowered(),
            _LETTERS,
        )
        .hashes()
        .values
    )
    schema = ", ".join(f"{name} bigint" for name in METRICS)
    metrics = map_column(
        docs, "text", partial(_measure_texts, blocked_hashes), schema, carry
    )
    failure_exprs = (f"IF({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in rules)
    return with_columns(metrics, failure_bits=" | ".join(["0L", *failure_exprs]))


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add `kept`, `policy` (the policy version) and `rejected_by` (the names of the policy's failed rules)."""
    failed_rule_exprs = (
        f"IF(bit_get(failure_bits, {rule.bit}) = 1, {literal(rule.name)}, NULL)"
        for rule in policy.rules
    )
    return with_columns(
        metrics,
        kept=f"NOT ({policy.rejects})",
        policy=literal(policy.version),
        rejected_by=f"CAST(array_compact(array({', '.join(failed_rule_exprs)})) AS array<string>)",
    )


def ablate_rules(
    metrics: DataFrame, policies: Sequence[Policy] = (MINIMAL, STANDARD, STRICT)
) -> DataFrame:
    """Report, per policy and rule, how many documents the rule rejects and how many would be kept without it.

    The metrics are pre-aggregated to one row per distinct `failure_bits` value.
    """
    bitmask_counts = aggregate_by(
        metrics, ["failure_bits"], docs="count(1)", words="sum(n_words)"
    )
    rule_structs = ", ".join(
        f"({literal(policy.version)}, {literal(rule.name)}, {1 << rule.bit}L, failure_bits & {policy.mask}L)"
        for policy in policies
        for rule in policy.rules
    )
    return aggregate_by(
        bitmask_counts.selectExpr(
            "docs",
            "words",
            f"inline(array({rule_structs})) AS (policy, rule, own, failed)",
        ),
        ["policy", "rule"],
        docs_failing="sum(IF(failed & own != 0, docs, 0))",
        docs_failing_alone="sum(IF(failed = own, docs, 0))",
        words_failing_alone="sum(IF(failed = own, words, 0))",
        docs_kept="sum(IF(failed = 0, docs, 0))",
        docs_kept_without="sum(IF(failed & ~own = 0, docs, 0))",
    )


def _measure_texts(listed: np.ndarray, column: pa.Array) -> dict[str, np.ndarray]:
    texts = RaggedArray.of_texts(column)
    words = WordSpans.find(texts)
    word_hashes = words.hashes()
    normalised_hashes = WordSpans.find(texts.lowered(), _LETTERS).hashes()
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": texts.lengths
        - texts.count(~texts.is_in(NOT_SPACE) | texts.is_in(UTF8_CONTINUATION)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(word_hashes),
        "n_lines": n_lines,
        "n_doubled_words": word_hashes.count(
            np.append(False, np.diff(_salt_hashes_by_row(word_hashes)) == 0)
        ),
        "n_listed_words": normalised_hashes.count(
            _is_in(normalised_hashes.values, listed)
        ),
        **{
            name: texts.count(texts.is_in(table))
            for name, table in _COUNTED_BYTES.items()
        },
    }


def _count_lines(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    texts = words.texts
    newlines = np.flatnonzero(texts.values == ord("\n"))
    starts = np.sort(np.concatenate([texts.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([texts.offsets[1:], newlines]))
    has_words = np.searchsorted(words.starts.values, starts) < np.searchsorted(
        words.starts.values, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    row_ids = np.searchsorted(texts.offsets, starts, "right") - 1
    _, first_indices = np.unique(
        hash_spans(texts.values, starts, ends) + row_ids.astype(np.uint64),
        return_index=True,
    )
    return np.bincount(row_ids, minlength=len(texts)), np.bincount(
        row_ids[first_indices], minlength=len(texts)
    )


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    ngram_hashes, ngram_starts = hash_windows(word_hashes, REPEAT_WINDOW)
    keys = _salt_hashes_by_row(ngram_hashes)
    sorted_keys = np.sort(keys)
    repeat_starts = ngram_starts[
        _is_in(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ]
    return word_hashes.count(
        coverage_mask(
            len(word_hashes.values), repeat_starts, repeat_starts + REPEAT_WINDOW
        )
    )


def _salt_hashes_by_row(hashes: RaggedArray) -> np.ndarray:
    """Salt hashes with their row number so that they match only within the same text."""
    return hashes.values + hashes.row_numbers().astype(np.uint64)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
