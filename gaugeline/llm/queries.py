"""Queries that run the corpus operators on a snapshot. Each takes `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `pages`
(page_id, url, html) and `benchmark` (item_id, text). The results are reports: arrays are joined
into strings or hashed, so that two runs are easy to compare.

Each `_SQL` constant is a naive DuckDB reference implementation of the query above it, covering the
columns that don't depend on a model or on offsets. The tests validate the query against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.sql import literal_list
from gaugeline.functions.values import ascii_lower
from gaugeline.llm.decontamination import find_contamination
from gaugeline.llm.html_extraction import extract_text, train_extractor_on_markup
from gaugeline.llm.licenses import scan_licenses
from gaugeline.llm.lm_scoring import train_language_model
from gaugeline.llm.near_duplicates import find_near_duplicates
from gaugeline.llm.pieces import Vocabulary
from gaugeline.llm.quality import (
    MINIMAL,
    STANDARD,
    STRICT,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
)
from gaugeline.llm.secret_scan import KINDS, scan_secrets
from gaugeline.llm.sharding import write_shards
from gaugeline.llm.tokenization import encode_texts
from gaugeline.llm.url_filter import filter_urls
from gaugeline.session import is_small, num_tasks_for_bytes
from gaugeline.storage.paths import escape_glob
from gaugeline.storage.scratch import Scratch

# The snapshot's URL rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
_URL_RULE_TABLE = f"(VALUES {', '.join(f'({literal_list(rule)})' for rule in URL_RULES)}) AS rules(verdict, host, path)"
_LOWERED = ascii_lower("coalesce(text, '')")
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it across all cores if it is small enough to run as a single task."""
    df = read_table(spark, data_dir, name)
    return df.repartition(num_tasks_for_bytes(spark)) if is_small(df) else df


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched word count, spans and items."""
    contamination = find_contamination(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "array_join(transform(spans, s -> concat_ws(':', s.start, s.end)), ',') AS spans",
    )


CONTAMINATION_COUNTS_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS words FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT doc_id, unnest([words[i:i + n - 1] FOR i IN generate_series(1, len(words) - n + 1)]) AS run,
           unnest(generate_series(1, len(words) - n + 1)) AS place
    FROM docs, (SELECT DISTINCT len(run) AS n FROM windows)),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS word FROM runs JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY ALL
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a model trained on a sample of the pages."""
    model = train_extractor_on_markup(read_table(spark, data_dir, "pages"))
    return extract_text(read_corpus(spark, data_dir, "pages"), model)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    return encode_texts(read_corpus(spark, data_dir), Vocabulary.load(), verify=True)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document, treating the source as the owner and the document as the repository.

    For high-confidence (`certain`) kinds, the span covers the full match, so an assignment's span starts at the name.
    """

    def format_spans_expr(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans_expr(field: str, value: str) -> str:
        return f"CAST(size(filter(spans, s -> s.{field} = '{value}')) AS bigint) AS n_{value}"

    certain_kinds = [kind.name for kind in KINDS if kind.certain]
    findings = scan_secrets(
        read_corpus(spark, data_dir), owner="source", repository="doc_id"
    ).spans()
    span_struct = f"""struct(IF(s.kind IN ({literal_list(certain_kinds)}), s.match_start, s.start) AS start,
        array_position(array({literal_list(kind.name for kind in KINDS)}), s.kind) AS rank,
        s.end AS end, s.kind AS kind, s.verdict AS verdict)"""
    sorted_spans = findings.selectExpr(
        "doc_id", f"sort_array(transform(spans, s -> {span_struct})) AS spans"
    )
    return sorted_spans.selectExpr(
        "doc_id",
        *(count_spans_expr("kind", name) for name in certain_kinds),
        f"sha2({format_spans_expr(f'filter(spans, s -> s.kind IN ({literal_list(certain_kinds)}))')}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
        count_spans_expr("verdict", "live"),
        count_spans_expr("verdict", "example"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether `URL_RULES` allow or block each page, and which rule matched."""
    return filter_urls(
        read_table(spark, data_dir, "pages"),
        spark.sql(f"SELECT * FROM {_URL_RULE_TABLE}"),
    )


URL_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id, {ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path FROM pages),
forms AS (
    SELECT *, true AS as_written FROM parsed UNION ALL
    SELECT page_id, regexp_replace(regexp_replace(host, '.*@', ''), '[.]?(:[0-9]*)?$', ''),
           regexp_replace('/' || path, '/([.]?/)+', '/', 'g'), false FROM parsed),
best AS (
    SELECT page_id, as_written, rules.host || rules.path AS rule, verdict
    FROM forms JOIN {_URL_RULE_TABLE}
      ON ends_with('.' || forms.host, '.' || rules.host) AND starts_with(forms.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY as_written DESC, length(rule) DESC) = 1)
SELECT page_id, host, path, if(as_written, rule, NULL) AS rule, coalesce(verdict, 'allow') AS verdict,
       if(as_written, NULL, rule) AS canonical_rule
FROM parsed LEFT JOIN best USING (page_id)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under an attention model and a word unigram model trained on a 90% split."""
    docs = read_corpus(spark, data_dir)
    return train_language_model(docs, Vocabulary.load()).score(docs)


# DuckDB has no built-in crc32, so it must be registered on the connection.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all({_LOWERED}, {_WORD}), ' end')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a 75% Jaccard similarity threshold on five-word shingles."""
    return find_near_duplicates(read_corpus(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                    FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS run
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (run)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reached AS (SELECT doc_id, doc_id AS one FROM sizes UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n AS n_shingles, min(one) AS component_id, min(one) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence declared in each document, with the ids of the matching sentences."""
    return scan_licenses(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "license",
        "category",
        "array_join(licenses, ',') AS licenses",
        "array_join(sentence_ids, ',') AS sentence_ids",
        "n_unknown",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text, and read their shard assignments back from the files."""
    assignments = write_shards(
        read_table(spark, data_dir, "documents"), Scratch(spark).location("shards")
    )
    prefix_expr = "substr(bin(shard), 2) AS prefix"
    return assignments.selectExpr(
        "doc_id",
        "shard",
        prefix_expr,
        "depth",
        "n_bytes",
        "shard_bytes",
        "shard_docs",
        "oversized",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality metrics, then evaluate each document against the minimal, standard and strict policies."""
    metrics = (
        Scratch(spark).store(compute_quality_metrics(read_corpus(spark, data_dir))).rows
    )
    return apply_policy(metrics, STANDARD).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{MINIMAL.rejects} AS base_failed",
        "kept",
        "failure_bits",
        "policy",
        "array_join(rejected_by, ',') AS rejected_by",
        f"NOT ({STRICT.rejects}) AS kept_strictly",
    )


QUALITY_MEASUREMENTS_SQL = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines FROM documents),
runs AS (
    SELECT doc_id, unnest([words[i:i + 4] FOR i IN generate_series(1, len(words) - 4)]) AS run,
           unnest(generate_series(1, len(words) - 4)) AS place FROM docs),
repeated AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word
          FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(body) - length(regexp_replace(body, {_WORD}, '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN repeated USING (doc_id)
"""


def quality_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per policy and rule, how many documents the rule rejects and how many would be kept without it."""
    return ablate_rules(compute_quality_metrics(read_corpus(spark, data_dir)))
