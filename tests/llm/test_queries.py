"""Test the corpus queries against their reference SQL and run the pipeline end to end."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from gaugeline.llm import queries
from gaugeline.llm.tokenization import decode_tokens
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.llm.corpus import make_documents, generate_text, table

REFERENCE_SQL = {
    queries.benchmark_contamination: queries.CONTAMINATION_COUNTS_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.language_model_scores: queries.UNIGRAM_SCORES_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.quality_verdicts: queries.QUALITY_MEASUREMENTS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    with connect_duckdb(data_root / "sf0.01") as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = connection.sql(REFERENCE_SQL[query])
        actual_df = query(spark, str(data_root / "sf0.01"))
        assert actual_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(
            actual_df.select(expected.columns).collect(), expected.fetchall()
        )


def test_quality_rules_agree_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labeled_df = queries.quality_verdicts(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    verdicts_df = labeled_df.where("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(verdicts_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.995
    assert pass_rates[0] < 0.05


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.piece_encoding,
        queries.document_licenses,
        queries.page_texts,
    ],
)
def test_single_pass_operators_do_not_shuffle(
    spark, sample_snapshot, monkeypatch, query
):
    monkeypatch.setattr(queries, "is_small", lambda df: False)
    plan = query(spark, sample_snapshot)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 1


@pytest.fixture
def planted(spark, tmp_path):
    # The credential is a fake test value.
    texts = [
        generate_text(0),
        "too short",
        generate_text(0) + " more",
        f"{generate_text(1)} {generate_text(9, 12).title().replace('Ñ', 'ñ')}!",
        f"{generate_text(2)} token={'5e' * 12} end",
        "$ ".join(generate_text(3).split()),
        None,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = table(
        spark, {"item_id": "int64", "text": "string"}, [(0, generate_text(9, 30))]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_secret_report_hashes_spans(spark, planted):
    start = len(f"{generate_text(2)} token=")
    spans = f"assign:{start - len('token=')}:{start + 24},hex:{start}:{start + 24}"
    report_df = queries.secret_spans(spark, planted).where("doc_id IN (4, 6)")
    assert [row[:6] for row in collect_rows(report_df)] == [
        (4, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (6, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_secret_report_lists_full_match_spans_in_order(spark, tmp_path):
    # Fake test credentials. The first hex match extends into the key name that follows it.
    cases = {
        f"{'5e' * 12}api_key = 'AKIA{'Q7' * 8}'": "hex:0:25,assign:24:55,access:35:55",
        '😀 token=short "Secret": "abcdef"': "assign:15:31",
        f"AKIA{'Q7' * 8}TOKEN:{'5e' * 12}": "access:0:25,assign:20:50,hex:26:50",
    }
    make_documents(spark, list(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_rows = collect_rows(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert report_rows == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(cases.values())
    ]


def test_pipeline_applies_all_filters_and_redaction(spark, planted, vocabulary):
    decoded_df = decode_tokens(corpus_pipeline.run(spark, planted), vocabulary)
    assert collect_rows(decoded_df) == [
        (0, generate_text(0)),
        (4, f"{generate_text(2)} token=[REDACTED] end"),
    ]
