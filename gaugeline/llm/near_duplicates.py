"""Near-duplicate detection: generate candidates with a MinHash LSH forest, then verify exact Jaccard similarity.

Identical shingle sets are deduplicated first, so a cluster of exact duplicates costs as much as one
document. Candidate pairs are verified only while their nodes are in different components, so a cluster
of near-duplicates costs about one comparison per member. The probability that a pair shares no root
bucket is 5e-6 at the default threshold and 6e-11 at 85% similarity. There are no other false negatives:
buckets too large for the forest to generate every pair fall back to an exact search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, aggregate_by
from gaugeline.llm import forest
from gaugeline.llm.batches import DOC_ID, passthrough_columns, map_column, pack_columns
from gaugeline.llm.minhash import SIGNATURE_SCHEMA, shingle_sets, sign
from gaugeline.operators.graph import connected_components
from gaugeline.operators.lookup import join_lookup
from gaugeline.storage.scratch import Scratch, MaterializedRows

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# Up to this many pairs per set, comparing them all is cheaper than another round of pruning.
_PAIRS_PER_SET = 4
_PAIRS_PER_COPY = 512
_RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def find_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    carry: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each row of `doc_id` and `text`.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds the 64-bit hashes of
    its distinct `width`-word n-grams; a shorter text is a single shingle. Two documents match if their
    Jaccard similarity is at least `threshold_pct` percent. `component_id` is the minimum id in the
    connected component, and that document is marked `kept`.

    Text that is null or has no words never matches. A row with a null id never matches, has a null
    component and is kept. Rows with duplicate ids each get a result, and may share their matches.
    """
    packed = docs.selectExpr(
        pack_columns(passthrough_columns(carry, _RESULT_COLUMNS)), "doc_id", "text"
    )
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.store(
            map_column(
                packed,
                "text",
                partial(sign, width=width),
                SIGNATURE_SCHEMA,
                ["carried", "doc_id"],
            )
        )
        nodes = _group_identical_sets(signatures.rows, scratch)
        leaves = forest.build_lsh_forest(
            nodes.where("node = doc_id AND n_shingles > 0"), scratch
        )
        candidates = scratch.store(
            with_columns(
                forest.find_neighbour_pairs(leaves, threshold_pct), low="a", high="b"
            )
        )
        large_bucket_leaves = forest.find_large_bucket_leaves(leaves)

        candidate_nodes = candidates.rows.selectExpr(
            "explode(array(a, b)) AS node"
        ).union(large_bucket_leaves.select("node"))
        components = _Components(
            _recompute_shingle_sets(candidate_nodes, docs, width, scratch),
            threshold_pct,
            scratch,
        )
        components.confirm(candidates)
        components.settle(large_bucket_leaves)
        labelled = components.label(nodes, "node", "component_id").select(
            "carried", "doc_id", "n_shingles", "component_id"
        )
        result = Scratch(docs.sparkSession).store(labelled).rows
    return result.selectExpr(
        "carried.*", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first.
    """
    labelled = find_near_duplicates(docs, threshold_pct, width).where(
        "doc_id IS NOT NULL"
    )
    id_status = aggregate_by(
        labelled, DOC_ID, kept="bool_or(kept)", repeats="count(1) - 1"
    )
    flagged_ids = Scratch(docs.sparkSession).store(
        id_status.where("NOT kept OR repeats > 0"), repeated="count_if(kept)"
    )
    packed = docs.selectExpr("doc_id", pack_columns(docs.columns))
    deduplicated = join_lookup(packed, flagged_ids, DOC_ID, "left_anti")
    if flagged_ids.measured["repeated"]:
        duplicates = join_lookup(
            packed,
            replace(flagged_ids, rows=flagged_ids.rows.where("kept")),
            DOC_ID,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            aggregate_by(
                duplicates, DOC_ID, carried="min_by(carried, struct(carried.text))"
            )
        )
    return deduplicated.select("carried.*")


def _group_identical_sets(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `node`, the minimum id among the documents with the same shingle set."""
    groups = aggregate_by(
        signatures.where("n_shingles > 0"),
        ["fingerprint"],
        first_id="min(doc_id)",
        last_id="max(doc_id)",
    )
    joined = join_lookup(
        signatures,
        scratch.store(groups.where("first_id < last_id").drop("last_id")),
        ["fingerprint"],
        "left",
    )
    return with_columns(joined, node="IF(first_id < doc_id, first_id, doc_id)")


def _recompute_shingle_sets(
    nodes: DataFrame, docs: DataFrame, width: int, scratch: Scratch
) -> MaterializedRows:
    """Recompute the shingle sets of `nodes`. Storing every set up front would take more space than the corpus."""

    def compute_shingles(column: pa.Array) -> dict:
        return {"shingles": shingle_sets(column, width).to_lists()}

    texts = join_lookup(
        docs.selectExpr("doc_id AS node", "text"),
        scratch.store(nodes.distinct()),
        ["node"],
        "left_semi",
    )
    return scratch.store(
        map_column(
            texts.distinct(),
            "text",
            compute_shingles,
            "shingles array<bigint>",
            ["node"],
        )
    )


class _Components:
    """Tracks the connected components of the matches verified so far."""

    def __init__(
        self, sets: MaterializedRows, threshold_pct: int, scratch: Scratch
    ) -> None:
        self._sets = sets
        self._percent = threshold_pct
        self._scratch = scratch
        self._labels: MaterializedRows | None = None

    def label(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the component id of each node in `node_col`."""
        if self._labels is None:
            return with_columns(df, **{output_col: node_col})
        labels = replace(
            self._labels, rows=self._labels.rows.toDF(node_col, output_col)
        )
        return with_columns(
            join_lookup(df, labels, [node_col], "left"),
            **{output_col: f"coalesce({output_col}, {node_col})"},
        )

    def confirm(self, pending: MaterializedRows) -> None:
        """Verify the candidate pairs (`a`, `b`) between components `low` and `high` until none remain.

        While there are many candidates, verify only the closest pair per node, then the closest per
        pair of components. The resulting merges prune most of the other candidates.
        """
        for group_keys in (["b"], ["low", "high"]):
            if pending.count > _PAIRS_PER_SET * self._sets.count:
                closest = aggregate_by(
                    pending.rows,
                    group_keys,
                    pair="min(struct(distance, a, b, low, high))",
                ).select("pair.*")
                unverified = pending.rows.join(
                    self._link(closest), ["a", "b"], "left_anti"
                )
                pending = self._between_components(unverified)
        if pending.count:
            self._link(pending.rows)

    def settle(self, large_bucket_leaves: DataFrame) -> None:
        """Find the remaining matches in large root buckets that still span multiple components."""
        members = self.label(large_bucket_leaves, "node", "component")
        roots = aggregate_by(
            members, ["root"], mixed=forest.HAS_MULTIPLE_COMPONENTS
        ).where("mixed")
        if not (unresolved_roots := self._scratch.store(roots)).count:
            return
        unresolved_members = join_lookup(
            members, unresolved_roots, ["root"], "left_semi"
        )
        nodes = self._scratch.store(
            unresolved_members.select("node", "component").distinct()
        )
        prefix_index = forest.build_prefix_index(
            join_lookup(self._sets.rows, nodes, ["node"]), self._percent, self._scratch
        )
        if prefix_index.count:
            for find_candidates in (forest.central_links, forest.possible_links):
                pairs = find_candidates(
                    self.label(prefix_index.rows, "node", "component"),
                    self._percent,
                    self._scratch,
                )
                self.confirm(self._between_components(pairs))

    def _between_components(self, pairs: DataFrame) -> MaterializedRows:
        cross_component_pairs = self.label(
            self.label(pairs, "a", "of_a"), "b", "of_b"
        ).where("of_a != of_b")
        component_exprs = ("least(of_a, of_b) AS low", "greatest(of_a, of_b) AS high")
        return self._scratch.store(
            cross_component_pairs.selectExpr("a", "b", "distance", *component_exprs)
        )

    def _link(self, pairs: DataFrame) -> DataFrame:
        """Merge the components of pairs that meet the Jaccard threshold, and return all compared pairs."""
        is_similar = forest.meets_jaccard_threshold(
            self._percent,
            "size(array_intersect(a_set, b_set))",
            "size(a_set) + size(b_set)",
        )
        flagged_pairs = self._with_sets(pairs).selectExpr(
            "a", "b", "low", "high", f"{is_similar} AS similar"
        )
        compared = self._scratch.store(flagged_pairs, links="count_if(similar)")
        if compared.measured["links"]:
            new_labels = self._scratch.store(
                connected_components(
                    compared.rows.where("similar").select("low", "high"), self._scratch
                )
            )
            previous_labels, self._labels = self._labels, new_labels
            if previous_labels:
                relabelled = self.label(
                    previous_labels.rows.toDF("node", "before"), "before", "component"
                ).drop("before")
                self._labels = self._scratch.store(
                    new_labels.rows.unionByName(relabelled)
                )
        return compared.rows.select("a", "b")

    def _with_sets(self, pairs: DataFrame) -> DataFrame:
        """Add `a_set` and `b_set`. Only referenced sets are shuffled, and hot keys are salted to reduce skew."""
        endpoints = pairs.selectExpr("explode(array(a, b)) AS node")
        salt_counts = self._scratch.store(
            aggregate_by(
                endpoints, ["node"], copies=f"ceil(count(1) / {_PAIRS_PER_COPY})"
            )
        )
        sets = join_lookup(self._sets.rows, salt_counts, ["node"])
        sets = sets.selectExpr("node", "explode(sequence(0L, copies - 1))", "shingles")
        for side in "ab":
            pairs = join_lookup(
                pairs,
                replace(salt_counts, rows=salt_counts.rows.toDF(side, "copies")),
                [side],
            )
            pairs = with_columns(
                pairs, **{f"{side}_copy": "pmod(xxhash64(a, b), copies)"}
            ).drop("copies")
        for side in "ab":
            pairs = pairs.join(
                sets.toDF(side, f"{side}_copy", f"{side}_set").hint("merge"),
                [side, f"{side}_copy"],
            )
        return pairs
