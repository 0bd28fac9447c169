"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Every stage is a function of `(spark, docs, data_dir)`. All but the last return the `documents`
schema and ignore extra columns. The first stage drops null and empty texts; later stages pass them
through unchanged if they receive any, and the last encodes them as zero tokens. Empty input yields
empty output. The second stage also removes exact duplicate rows.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.sql import with_columns
from gaugeline.llm.decontamination import find_contamination
from gaugeline.llm.near_duplicates import drop_near_duplicates
from gaugeline.llm.pieces import Vocabulary
from gaugeline.llm.quality import STANDARD, apply_policy, compute_quality_metrics
from gaugeline.llm.queries import read_corpus, read_table
from gaugeline.llm.secret_scan import scan_secrets
from gaugeline.llm.tokenization import encode_texts
from gaugeline.session import get_session
from gaugeline.storage.scratch import Scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the standard quality policy rejects."""
    return (
        apply_policy(compute_quality_metrics(docs, carry=DOCUMENT_COLUMNS), STANDARD)
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that share an n-gram with the `benchmark` table."""
    flagged_df = find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), carry=DOCUMENT_COLUMNS
    )
    return flagged_df.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask every reported secret and recompute `n_chars`. No documents are dropped."""
    redacted_df = scan_secrets(
        docs, owner="source", repository="doc_id", carry=DOCUMENT_COLUMNS
    ).redacted()
    return with_columns(redacted_df, n_chars="coalesce(length(text), n_chars)")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and verify the decoding round trip."""
    return encode_texts(
        docs,
        Vocabulary.load(),
        carry=("doc_id", "lang", "source", "n_chars"),
        verify=True,
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table. Each result is written under `spark.checkpoint.dir` and read back."""
    scratch = Scratch(spark)
    docs = read_corpus(spark, data_dir)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, data_dir)).rows
    return docs


def main() -> None:
    parser = ArgumentParser(description="From raw documents to token ids.")
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token ids, as Parquet"
    )
    args = parser.parse_args()
    run(get_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
