import random
from itertools import combinations

import pyarrow as pa

from gaugeline.llm import forest
from gaugeline.llm.minhash import shingle_sets, sign
from gaugeline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from gaugeline.operators import lookup
from tests.compare import collect_rows
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    words,
)


def set_of(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def reference_duplicate_pairs(texts):
    pairs = combinations(enumerate(map(set_of, texts)), 2)
    return [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in pairs
        if shingles_a
        and 100 * len(shingles_a & shingles_b) >= 75 * len(shingles_a | shingles_b)
    ]


def reference_clusters(texts):
    labels = list(range(len(texts)))
    for a, b in reference_duplicate_pairs(texts):
        min_label, max_label = sorted((labels[a], labels[b]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(set_of(text)), label, doc_id == label)
        for doc_id, (text, label) in enumerate(zip(texts, labels))
    ]


def replace_random_words(rng, text, count):
    positions = rng.sample(range(len(text)), count)
    return [
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(text)
    ]


def make_adversarial_corpus(seed, group_size):
    """Generate exact duplicates, variants of one text, sliding windows, borderline pairs and texts with a shared prefix."""
    rng = random.Random(seed)
    base = words(rng, 120)
    shared_prefix = words(rng, 64)
    chain = words(rng, 400)
    texts = [shared_prefix] * (seed % 2) + [base[:50]] * group_size
    for _ in range(group_size):
        texts.append(replace_random_words(rng, base, rng.randint(1, 5)))
        texts.append(shared_prefix + words(rng, rng.randint(4, 30)))
    texts += [chain[start : start + 100] for start in range(0, 300, 12)]
    for _ in range(10):
        tokens = words(rng, 45)
        texts += [tokens[:34], tokens[: rng.choice([44, 45])]]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_clusters_match_brute_force(spark):
    texts = [
        *make_adversarial_corpus(0, 250),
        *ODD_TEXTS,
        *ODD_TEXTS,
        "a b c d",
        "a b c d e",
        "A\tb  c d",
    ]
    assert collect_sorted_by_id(
        find_near_duplicates(make_documents(spark, texts))
    ) == reference_clusters(texts)


def test_clusters_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    texts = make_adversarial_corpus(1, 20)
    assert collect_sorted_by_id(
        find_near_duplicates(make_documents(spark, texts))
    ) == reference_clusters(texts)


def test_candidate_pair_count_is_bounded_for_dense_cluster(spark, scratch):
    texts = [f"{generate_text(1, 200)} {i}" for i in range(1500)]
    signatures_df = spark.createDataFrame(
        pa.table({"node": range(1500), **sign(pa.array(texts), 5)})
    )
    pairs_df = forest.find_neighbour_pairs(
        forest.build_lsh_forest(signatures_df, scratch), 75
    ).cache()
    assert pairs_df.selectExpr("explode(array(a, b))").distinct().count() == 1500
    assert pairs_df.count() < 1500 * 60


def compute_prefixes(spark, scratch, texts, components):
    shingles = shingle_sets(pa.array(texts), 5).to_lists()
    nodes_df = spark.createDataFrame(
        pa.table(
            {"node": range(len(texts)), "component": components, "shingles": shingles}
        )
    )
    return forest.build_prefix_index(nodes_df, 75, scratch).rows.join(
        nodes_df.select("node", "component"), "node"
    )


def test_exact_search_finds_all_cross_component_edges(spark, scratch):
    texts = make_adversarial_corpus(2, 60)
    components = [0 if node % 3 else node for node in range(len(texts))]
    candidate_pairs = set(
        collect_rows(
            forest.possible_links(
                compute_prefixes(spark, scratch, texts, components), 75, scratch
            ),
            "a",
            "b",
        )
    )
    assert candidate_pairs >= {
        (a, b)
        for a, b in reference_duplicate_pairs(texts)
        if components[a] != components[b]
    }
    assert all(components[a] != components[b] for a, b in candidate_pairs)


def test_variants_pair_with_original_without_all_pairs_comparison(spark, scratch):
    rng = random.Random(8)
    original = generate_text(1, 100).split()
    variants = [replace_random_words(rng, original, 2) for _ in range(500)]
    prefixes_df = compute_prefixes(
        spark, scratch, list(map(" ".join, [*variants, original])), range(501)
    )
    candidate_pairs = set(
        collect_rows(forest.central_links(prefixes_df, 75, scratch), "a", "b")
    )
    assert candidate_pairs >= {(variant_id, 500) for variant_id in range(500)}
    assert len(candidate_pairs) < 1500


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    texts = [text, text, text.replace(" ", "\n"), other_text, None, None, other_text]
    docs_df = make_documents(spark, texts, ids=[4, 4, 9, 5, 6, 7, None])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (4, text),
        (5, other_text),
        (6, None),
        (7, None),
        (None, other_text),
    ]
