"""Extract the main text of web pages with a linear-chain CRF over their leaf blocks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from gaugeline.llm.batches import map_column
from gaugeline.llm.crf import Chain, ChainCrf
from gaugeline.llm.html_blocks import extract_features, parse_blocks
from gaugeline.llm.page_labels import LabelledPage, label_pages
from gaugeline.operators.sample import sample_distinct_rows

TRAINING_PAGES = 200
TRAINING_PAGE_BYTES = 256 << 10


def train_extractor(
    labelled_df: DataFrame, max_pages: int = TRAINING_PAGES
) -> ChainCrf:
    """Fit the model to pages with `html` and their main `text`, which has one block per line.

    Training uses a hash-based sample of at most `max_pages` pages, each no larger than `TRAINING_PAGE_BYTES`.
    """
    return _fit_crf(
        LabelledPage(row.html, row.text or "")
        for row in _sample_pages(labelled_df.select("html", "text"), max_pages)
    )


def train_extractor_on_markup(
    pages_df: DataFrame, max_pages: int = TRAINING_PAGES
) -> ChainCrf:
    """Like `train_extractor`, for pages that have only `html`. `page_labels` labels the sample."""
    return _fit_crf(
        label_pages(
            [row.html for row in _sample_pages(pages_df.select("html"), max_pages)]
        )
    )


def extract_text(
    pages_df: DataFrame,
    model: ChainCrf,
    passthrough: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each page's main `text`, `n_chars`, `n_blocks` and `n_main_blocks`, without a shuffle.

    The text consists of the `html` blocks that the model labels as main content, in document order and
    one per line. A null, empty or boilerplate-only page yields an empty string. Duplicate blocks are
    kept, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def extract_batch(column: pa.Array) -> dict:
        texts, n_blocks, n_main_blocks = [], [], []
        for html in column.cast(pa.large_binary()).fill_null(b"").to_pylist():
            blocks = parse_blocks(html.decode(errors="replace"))
            main_texts = [
                block.text
                for block in compress(blocks, model.decode(extract_features(blocks)))
            ]
            texts.append("\n".join(main_texts))
            n_blocks.append(len(blocks))
            n_main_blocks.append(len(main_texts))
        return {
            "text": texts,
            "n_chars": list(map(len, texts)),
            "n_blocks": n_blocks,
            "n_main_blocks": n_main_blocks,
        }

    result_schema = "text string, n_chars bigint, n_blocks bigint, n_main_blocks bigint"
    return map_column(pages_df, "html", extract_batch, result_schema, passthrough)


def _sample_pages(pages_df: DataFrame, max_pages: int) -> list[Row]:
    eligible_df = pages_df.where(
        f"octet_length(html) BETWEEN 1 AND {TRAINING_PAGE_BYTES}"
    )
    return sample_distinct_rows(eligible_df, max_pages, pages_df.count()).collect()


def _fit_crf(pages: Iterable[LabelledPage]) -> ChainCrf:
    return ChainCrf.fit(map(_label_blocks, pages))


def _label_blocks(page: LabelledPage) -> Chain:
    """Pair each block's features with a label indicating whether it aligns with the main text."""
    blocks = parse_blocks(page.html)
    labels = [False] * len(blocks)
    alignment = SequenceMatcher(
        None, [block.text for block in blocks], page.text.split("\n"), autojunk=False
    )
    for start, _, count in alignment.get_matching_blocks():
        labels[start : start + count] = [True] * count
    return list(zip(extract_features(blocks), labels))
