import random
import re
from collections import Counter

import pytest

from gaugeline.llm.quality import (
    MINIMAL,
    RULES,
    STANDARD,
    STRICT,
    Policy,
    Rule,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    tokens = [
        "a ",
        "a ",
        "b ",
        "A",
        "é#",
        "\n",
        "\r\n",
        "abcdefghi ",
        "abcdefghj ",
        "w" * 30 + " ",
    ]
    texts = ODD_TEXTS + [
        "".join(rng.choices(tokens, k=rng.randrange(120))) for _ in range(400)
    ]
    actual = collect_sorted_by_id(compute_quality_metrics(make_documents(spark, texts)))
    assert [tuple(row[1:6]) for row in actual] == [
        reference_quality_metrics(text or "") for text in texts
    ]


def test_each_rule_rejects_violating_text(spark):
    clean_words = generate_text(1, 40).split()
    # Synthetic test texts, corrupted on purpose.
    cases = {
        " ".join(clean_words): [],
        " ".join(clean_words[:10]): [],
        " ".join(clean_words[:9]): ["too_short"],
        None: ["too_short"],
        " ".join([*clean_words, "p", "q", "r", "s", "t", *clean_words[:5]]): [],
        " ".join([*clean_words, "p", "q", "r", "s", *clean_words[:5]]): [
            "repeated_phrases"
        ],
        "# ".join(clean_words): ["symbols"],
        " ".join(clean_words).upper(): ["capitals"],
        "! ".join(clean_words): ["exclamations"],
        " ".join(map(str, range(1000, 1040))): ["digits"],
        ".,;:- ".join(clean_words): ["punctuation"],
        " ".join("abcdefghijklm"): ["word_length"],
        "home page\n" * 3: ["too_short", "repeated_lines"],
        "\x01 ".join(clean_words): ["control_characters"],
        " ".join(f"{word} {word}" for word in clean_words[:20]): ["doubled_words"],
        " ".join([*clean_words, "Idiot,"]): ["listed_words"],
    }
    metrics_df = compute_quality_metrics(make_documents(spark, list(cases)))
    assert [
        row.rejected_by
        for row in collect_sorted_by_id(apply_policy(metrics_df, STRICT))
    ] == list(cases.values())
    expected_kept = [reasons in ([], ["listed_words"]) for reasons in cases.values()]
    assert [
        row.kept for row in collect_sorted_by_id(apply_policy(metrics_df))
    ] == expected_kept


def test_policies_and_ablations_use_stored_failure_bitmask(spark):
    metrics_df = spark.sql(
        "SELECT * FROM VALUES (0L, 10), (1L, 3), (1L, 4), (5L, 2), (4L, 50) AS t(failure_bits, n_words)"
    )
    assert [row.kept for row in apply_policy(metrics_df, MINIMAL).collect()] == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert all(
        row.kept for row in apply_policy(metrics_df, Policy("none", ())).collect()
    )
    ablations = {
        row[:2]: row[2:]
        for row in ablate_rules(metrics_df, [MINIMAL, STANDARD]).collect()
    }
    assert ablations["minimal-1", "too_short"] == (3, 3, 9, 2, 5)
    assert ablations["standard-1", "too_short"] == (3, 2, 7, 1, 3)
    assert ablations["standard-1", "symbols"] == (2, 1, 50, 1, 2)
    assert ablations["standard-1", "digits"] == (0, 0, 0, 1, 1)


def test_duplicate_rule_bit_raises(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        compute_quality_metrics(
            make_documents(spark, []), [*RULES, Rule(0, "again", "true")]
        )
