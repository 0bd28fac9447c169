"""Generate candidate pairs of similar sets with an LSH forest, and exact prefix filtering for unresolved cases.

Each pair is a unique row of `a`, `b` and `distance`, with `a < b`. A smaller distance means a more likely match.
See Bawa, Condie and Ganesan, "LSH Forest" (2005), and Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, aggregate_by
from gaugeline.llm.minhash import DIGIT_BITS, NUM_HASHES, PATH_DIGITS
from gaugeline.operators.lookup import join_lookup
from gaugeline.storage.scratch import Scratch, MaterializedRows

# A region is a subtree of at most this many sets.
REGION_SIZE = 8
# Whether a group of rows spans several components.
HAS_MULTIPLE_COMPONENTS = "min(component) < max(component)"

_PROBE = "struct(node, component, size, rest)"
_SORT_GROUP_SIZE = 512
_SKETCH_SIGMAS = 6


def build_lsh_forest(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one leaf per `node` and tree, with its root's bucket size as `members`. Singleton buckets are dropped."""
    leaves = signatures.selectExpr(
        "node",
        "n_shingles",
        "sketch",
        "inline(arrays_zip(roots, paths)) AS (root, path)",
    )
    bucket_sizes = aggregate_by(
        signatures.selectExpr("explode(roots) AS root"), ["root"], members="count(1)"
    )
    return scratch.store(
        join_lookup(leaves, scratch.store(bucket_sizes.where("members > 1")), ["root"])
    ).rows


def find_large_bucket_leaves(leaves: DataFrame) -> DataFrame:
    """Return `root` and `node` for leaves in buckets too large for all-pairs comparison."""
    return leaves.where(f"members > {REGION_SIZE}").select("root", "node")


def find_neighbour_pairs(leaves: DataFrame, percent: int) -> DataFrame:
    """Pair each leaf with the leaves that share its longest prefixes.

    These are the next few leaves in signature order. Each leaf's path is followed from the root until
    the subtree fits in a region, so the depth adapts to the local density of the tree. The leaf is
    paired with the rest of that region and with its immediate successor. Large buckets are salted and
    sorted in separate partitions. Pairs are dropped if their set sizes rule out a similarity of
    `percent`, or if their sketches miss it by more than six standard deviations.
    """
    window_spec = "PARTITION BY root, part ORDER BY path, n_shingles, node"
    df = with_columns(
        leaves, part=f"pmod(xxhash64(root, node), ceil(members / {_SORT_GROUP_SIZE}))"
    )
    df = with_columns(
        df,
        far=f"lead(path, {REGION_SIZE}) OVER ({window_spec})",
        leaf="struct(node, n_shingles, sketch, path)",
    )
    df = with_columns(
        df,
        depth=f"coalesce(max({_common_prefix_length('path', 'far')}) OVER ({window_spec} ROWS {REGION_SIZE} PRECEDING) + 1, 0)",
        ahead=f"collect_list(leaf) OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND {REGION_SIZE - 1} FOLLOWING)",
    )
    mismatch_prob = (100 - percent) / 200
    max_distance = NUM_HASHES * mismatch_prob + _SKETCH_SIGMAS * math.sqrt(
        NUM_HASHES * mismatch_prob * (1 - mismatch_prob)
    )
    hamming_distance = " + ".join(
        f"bit_count(sketch[{word}] ^ other.sketch[{word}])"
        for word in range(NUM_HASHES // 64)
    )
    pairs = (
        df.selectExpr("leaf.*", "depth", "posexplode(ahead) AS (gap, other)")
        .where(f"gap = 0 OR {_common_prefix_length('path', 'other.path')} >= depth")
        .where(
            f"100 * least(n_shingles, other.n_shingles) >= {percent} * greatest(n_shingles, other.n_shingles)"
        )
        .selectExpr(
            "least(node, other.node) AS a",
            "greatest(node, other.node) AS b",
            f"{hamming_distance} AS distance",
        )
    )
    return aggregate_by(
        pairs.where(f"a < b AND distance <= {math.ceil(max_distance)}"),
        ["a", "b"],
        distance="min(distance)",
    )


def build_prefix_index(
    sets: DataFrame, percent: int, scratch: Scratch
) -> MaterializedRows:
    """Return each set's prefix: the shingles that could be the first it shares with a similar set in another component.

    `sets` has `node`, `component` and `shingles`. Only shingles that occur in multiple components are
    considered. With shingles ordered rarest first, the overlap of two sets is at most `rest`, the number
    of shingles from the first shared one onward. This prunes most texts that only share a passage.
    """
    postings = sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = aggregate_by(
        postings,
        ["shingle"],
        frequency="count(1)",
        smallest="min(size)",
        mixed=HAS_MULTIPLE_COMPONENTS,
    )
    ranked = with_columns(
        join_lookup(postings, scratch.store(shingle_stats.where("mixed")), ["shingle"]),
        rest="row_number() OVER (PARTITION BY node ORDER BY frequency DESC, shingle)",
    )
    prefixes = ranked.where(f"100L * rest >= {percent}L * size").where(
        meets_jaccard_threshold(percent, "rest", "size + smallest")
    )
    return scratch.store(prefixes.select("shingle", "node", "size", "rest"))


def central_links(heads: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pair each set with the most representative set for each of its prefix shingles.

    `heads` is the output of `build_prefix_index` with a `component` column added. In linear time, this
    finds the original of near-duplicates that are too dissimilar to be linked to each other.
    """
    representative_expr = f"max_by({_PROBE}, struct(rest / size, -size, -node))"
    representatives = aggregate_by(
        heads, ["shingle"], probe=representative_expr, mixed=HAS_MULTIPLE_COMPONENTS
    ).where("mixed")
    joined = join_lookup(heads, scratch.store(representatives), ["shingle"])
    return _candidate_pairs(joined.where("component != probe.component"), percent)


def possible_links(heads: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Like `central_links`, but return every cross-component pair that could meet the similarity threshold.

    The largest component for each shingle is never compared with itself.
    """
    component_counts = aggregate_by(heads, ["shingle", "component"], share="count(1)")
    largest = aggregate_by(
        component_counts,
        ["shingle"],
        largest="max(struct(share, component)).component",
        rivals="count(1)",
    )
    shared_postings = join_lookup(
        heads, scratch.store(largest.where("rivals > 1")), ["shingle"]
    )
    probes = shared_postings.where("component != largest").selectExpr(
        "shingle", f"{_PROBE} AS probe"
    )
    joined = join_lookup(shared_postings, scratch.store(probes), ["shingle"])
    return _candidate_pairs(
        joined.where("component = largest OR component < probe.component"), percent
    )


def meets_jaccard_threshold(percent: int, overlap: str, total_size: str) -> str:
    """Return a SQL predicate for Jaccard similarity of at least `percent`, given two sets' overlap and summed sizes."""
    return f"{100 + percent}L * {overlap} >= {percent}L * ({total_size})"


def _candidate_pairs(joined: DataFrame, percent: int) -> DataFrame:
    candidates = joined.where(
        meets_jaccard_threshold(percent, "least(rest, probe.rest)", "size + probe.size")
    )
    pairs = candidates.selectExpr(
        "least(node, probe.node) AS a", "greatest(node, probe.node) AS b"
    )
    return aggregate_by(pairs, ["a", "b"], distance="-count(1)")


def _common_prefix_length(left: str, right: str) -> str:
    prefix_matches = (
        f"int(shiftrightunsigned({left} ^ {right}, {DIGIT_BITS * i}) = 0)"
        for i in range(PATH_DIGITS)
    )
    return f"({' + '.join(prefix_matches)})"
