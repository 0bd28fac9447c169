import random
import re
from itertools import groupby

import pytest

from gaugeline.llm.decontamination import find_contamination
from tests.llm.corpus import ODD_TEXTS, collect_sorted_by_id, make_documents, table

WORD_PATTERN = re.compile(r"[A-Za-z0-9\x80-\U0010FFFF]+")
ITEM_SCHEMA = {"item_id": "int64", "text": "string"}


def reference_contamination(text, items, width):
    word_matches = list(WORD_PATTERN.finditer(text or ""))
    words = [match[0].encode().lower() for match in word_matches]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [
            word.encode().lower() for word in WORD_PATTERN.findall(item_text or "")
        ]
        ngram_size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (word_matches[run[0]].start(), word_matches[run[-1]].end(), run[0], run[-1] + 1)
        for run in runs
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        spans,
        bool(hit_positions),
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 500])
def test_matches_brute_force_search_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(2)

    def make_random_text(num_words):
        words = rng.choices(["a", "B", "b", "é", "É", "😀c", "7"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "\n_"]) for word in words)

    items = [(item_id, make_random_text(rng.randint(2, 9))) for item_id in range(5, 20)]
    items += [
        (1, None),
        (2, " ,"),
        (None, "one"),
        (3, "again and"),
        (3, "same"),
        items[0],
    ]
    texts = ODD_TEXTS + [make_random_text(rng.randrange(80)) for _ in range(200)]
    docs_df = make_documents(spark, texts)
    benchmark_df = table(spark, ITEM_SCHEMA, items)
    result_df = find_contamination(
        docs_df, benchmark_df, window=3, automaton_bytes=automaton_bytes
    )
    assert [tuple(row[1:]) for row in collect_sorted_by_id(result_df)] == [
        reference_contamination(text, items, 3) for text in texts
    ]


def test_ngrams_respect_field_word_and_document_boundaries(spark):
    schema = {"item_id": "string", "question": "string", "answer": "string"}
    benchmark_df = table(spark, schema, [("q1", "What is red?", "A ripe tomato")])
    texts = [
        "Ünïcode: WHAT -- is\nred!",
        "red a ripe",
        "what is",
        "red",
        "somewhat is red",
        "a ripe tomatoes",
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, texts).coalesce(1),
            benchmark_df,
            ["question", "answer"],
        )
    )
    assert [row.contaminated for row in rows] == [True] + [False] * 5
    assert texts[0][rows[0].spans[0].start : rows[0].spans[0].end] == "WHAT -- is\nred"


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_contamination(
        make_documents(spark, ["some words"]), table(spark, ITEM_SCHEMA, [])
    )
    assert result_df.collect() == [(0, 2, 0, [], [], False)]
