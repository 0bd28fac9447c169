"""Secret scanning in pure Spark SQL, using ownership counts to tell live credentials from copied examples.

Regex patterns extract candidates, and distinct repositories and owners are counted per candidate hash
across the corpus. A value shared by many owners is treated as a documentation example, while a
high-entropy value with few owners is probably live. The corpus is read once, and only candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, literal, quoted, aggregate_by
from gaugeline.llm.batches import DOC_ID, passthrough_columns, pack_columns
from gaugeline.operators.lookup import join_lookup
from gaugeline.storage.scratch import Scratch

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5
LIVE_ENTROPY_BITS = 3.0
MASK = "[REDACTED]"

# Substrings that identify a value as a placeholder.
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{6}|0{8}"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose group 1 captures the secret and ends the match. Secrets shorter than `min_length` are dropped.

    Matches of a `certain` pattern are always reported. Others are reported only if the verdict is `live`.
    """

    name: str
    pattern: str
    min_length: int = 1
    certain: bool = False


KINDS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        certain=True,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", certain=True),
    SecretPattern("hex", r"([0-9a-f]{24,})", certain=True),
    SecretPattern(
        "vendor",
        r"(?<![\w-])((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[\w-]{16,})",
    ),
    SecretPattern("jwt", r"(eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,})"),
    SecretPattern("bearer", r"Bearer ([\w.~+/=-]{20,})"),
    SecretPattern("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)"),
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{31,}[A-Za-z0-9+/=])",
    ),
)


@dataclass(frozen=True)
class SecretScan:
    """The result of `scan_secrets`.

    `ownership` has one row per `secret_sha256`, with `n_owners`, `n_repositories`, `n_occurrences`
    and a `verdict`. In order of precedence, that is `example` (widely copied), `live` (looks random) or `weak`.
    """

    ownership: DataFrame
    _rows: DataFrame
    _findings: DataFrame

    def spans(self) -> DataFrame:
        """Return the passthrough columns and a `spans` array, sorted by start offset and then by pattern order.

        Each span has `kind`, `start`, `end`, `verdict` and `secret_sha256`. Spans of different kinds may overlap.
        `match_start` is the offset of the full match, including any prefix such as `token=`.
        """
        passthrough = passthrough_columns(
            self._rows.schema["carried"].dataType.names, ["spans"]
        )
        span_expr = """struct(s.kind AS kind, s.start AS start, s.end AS end, s.verdict AS verdict,
            s.secret_sha256 AS secret_sha256, s.match_start AS match_start)"""
        return self._with_spans().selectExpr(
            *(f"carried.{quoted(name)}" for name in passthrough),
            f"transform(spans, s -> {span_expr}) AS spans",
        )

    def redacted(self, mask: str = MASK) -> DataFrame:
        """Return the passthrough columns, replacing each group of overlapping spans in `text` with one `mask`."""
        segment_expr = f"IF(s.start >= s.reach, substr(carried.text, s.reach + 1, s.start - s.reach) || {literal(mask)}, '')"
        masked_expr = f"array_join(transform(spans, s -> {segment_expr}), '') || substr(carried.text, array_max(spans.end) + 1)"
        return self._with_spans().selectExpr(
            *(
                (
                    f"IF(size(spans) = 0, carried.text, {masked_expr}) AS text"
                    if name == "text"
                    else f"carried.{quoted(name)}"
                )
                for name in self._rows.schema["carried"].dataType.names
            )
        )

    def _with_spans(self) -> DataFrame:
        """Join the findings to the rows with candidates. `reach` is the maximum end offset of the preceding spans."""
        window_spec = "PARTITION BY row_id ORDER BY start, rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        spans_df = aggregate_by(
            with_columns(
                self._findings, reach=f"coalesce(max(end) OVER ({window_spec}), 0)"
            ),
            ["row_id"],
            spans="sort_array(collect_list(struct(start, rank, end, reach, kind, verdict, secret_sha256, match_start)))",
        )
        flagged_df = (
            self._rows.where("suspect")
            .select("row_id", "carried")
            .join(spans_df.hint("merge"), "row_id", "left")
        )
        df = flagged_df.unionByName(
            self._rows.where("NOT suspect").select("carried"), allowMissingColumns=True
        )
        return df.selectExpr("carried", "coalesce(spans, array()) AS spans")


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    patterns: Sequence[SecretPattern] = KINDS,
    carry: Sequence[str] = DOC_ID,
    min_example_owners: int = EXAMPLE_OWNERS,
    min_example_repos: int = EXAMPLE_REPOSITORIES,
) -> SecretScan:
    """Scan the `text` column for secrets. `owner` and `repository` name the provenance columns.

    Matches are leftmost and non-overlapping per pattern. A value is classified as an example once it reaches
    both `min_example_owners` and `min_example_repos`. Null owners count as one owner, and an owner's null
    repositories as one repository. Duplicate rows each get their spans, but don't increase either count.
    Null or empty text has no spans and is left unchanged. Candidates are stored only as hashes.
    """
    scratch = Scratch(docs.sparkSession)
    matched_df = docs.selectExpr(
        pack_columns(carry),
        f"{quoted(owner)} AS owner",
        f"{quoted(repository)} AS repository",
        f"concat({', '.join(_matches_expr(rank, spec) for rank, spec in enumerate(patterns))}) AS matches",
    )
    df = scratch.store(
        with_columns(
            matched_df,
            row_id="monotonically_increasing_id()",
            suspect="size(matches) > 0",
        )
    ).rows
    candidates = scratch.store(_locate_candidates(df.where("suspect"), patterns)).rows
    ownership = scratch.store(
        _classify_secrets(candidates, min_example_owners, min_example_repos)
    )
    findings = join_lookup(candidates, ownership, ["secret_sha256"]).where(
        "certain OR verdict = 'live'"
    )
    return SecretScan(ownership.rows, df, findings)


def _matches_expr(rank: int, spec: SecretPattern) -> str:
    """Return SQL for an array of one pattern's matches. `advance` is the distance from the previous match's end."""
    pattern = literal(spec.pattern)
    lengths = f"""zip_with(split(text, {pattern}), regexp_extract_all(text, {pattern}, 0),
        (gap, whole) -> struct(length(gap) AS gap, length(whole) AS whole))"""
    secrets = f"regexp_extract_all(text, {pattern}, 1)"
    pairs = (
        f"zip_with({lengths}, {secrets}, (lengths, secret) -> struct(lengths, secret))"
    )
    match_struct = f"""named_struct('rank', {rank}, 'place', place, 'advance', m.lengths.gap + m.lengths.whole,
        'match_size', m.lengths.whole, 'size', length(m.secret),
        'secret_sha256', sha2(m.secret, 256), 'looks_live', {_looks_live("m.secret")})"""
    return f"""IF(text RLIKE {pattern},
        transform(filter({pairs}, m -> m.secret IS NOT NULL), (m, place) -> {match_struct}), array())"""


def _looks_live(secret: str) -> str:
    """Return a SQL predicate for high-entropy values that are neither plain words nor placeholders."""
    char_freqs = f"transform(array_distinct(split({secret}, '')), c -> 1 - length(replace({secret}, c)) / length({secret}))"
    entropy = (
        f"aggregate({char_freqs}, 0D, (bits, share) -> bits - share * log2(share))"
    )
    return f"""({entropy} >= {LIVE_ENTROPY_BITS} AND {secret} RLIKE '[0-9]|.[A-Z]'
        AND NOT {secret} RLIKE {literal(_PLACEHOLDER)})"""


def _locate_candidates(df: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Return one row per candidate, with its offsets."""
    spec_structs = ", ".join(
        f"named_struct('kind', {literal(spec.name)}, 'min_length', {spec.min_length}, 'certain', {spec.certain})"
        for spec in patterns
    )
    matches = with_columns(
        df.selectExpr("row_id", "owner", "repository", "inline(matches)"),
        end="CAST(sum(advance) OVER (PARTITION BY row_id, rank ORDER BY place) AS int)",
        spec=f"array({spec_structs})[rank]",
    )
    return matches.where("size >= spec.min_length").selectExpr(
        "row_id",
        "owner",
        "repository",
        "rank",
        "spec.kind",
        "spec.certain",
        "end - match_size AS match_start",
        "end - size AS start",
        "end",
        "secret_sha256",
        "looks_live",
    )


def _classify_secrets(
    candidates: DataFrame, min_example_owners: int, min_example_repos: int
) -> DataFrame:
    """Count and classify each secret, aggregating in stages so that hot keys are shuffled only as partial sums."""
    secret_key = ["secret_sha256", "looks_live"]
    repositories = aggregate_by(
        candidates, [*secret_key, "owner", "repository"], seen="count(1)"
    )
    owners = aggregate_by(
        repositories, [*secret_key, "owner"], held="count(1)", seen="sum(seen)"
    )
    secrets = aggregate_by(
        owners,
        secret_key,
        n_owners="count(1)",
        n_repositories="sum(held)",
        n_occurrences="sum(seen)",
    )
    verdict = f"""CASE WHEN n_owners >= {min_example_owners} AND n_repositories >= {min_example_repos} THEN 'example'
        WHEN looks_live THEN 'live' ELSE 'weak' END"""
    return with_columns(secrets, verdict=verdict).drop("looks_live")
