"""Extract the main text of web pages, dropping menus, ads, comments and other boilerplate.

Each page is parsed into text blocks. A decision tree classifies each block using the word counts and link
densities of the block and its neighbours (Kohlschütter, Fankhauser and Nejdl, 2010), plus features of the
surrounding markup. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from ingestlib.llm import decision_tree
from ingestlib.llm.arrays import split_batches
from ingestlib.llm.documents import text_bytes
from ingestlib.llm.html_blocks import FEATURES, extract_blocks
from ingestlib.llm.labelled_pages import ARTICLE_MARKER, generate_example_pages
from ingestlib.workspace import create_small_df

_SLICE_BYTES = 2**20
_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string()} | dict.fromkeys(FEATURES, pa.float64()))
)
_PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "blocks": _BLOCKS_TYPE}
)


def extract_main_text(
    pages: DataFrame, classifier: decision_tree.Tree | None = None
) -> DataFrame:
    """Extract the main text from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. ``text`` contains the blocks accepted by ``classifier``,
    in page order, one per line. The default classifier is trained on the output of ``build_labelled_examples``.

    NULL or empty pages and pages without an article produce an empty string. Pages are never truncated, and
    malformed HTML is parsed roughly as a browser would. All rows are preserved, including duplicates and rows
    without an id or URL. Other columns are ignored. Empty input returns no rows.
    """
    if classifier is None:
        classifier = train_classifier(build_labelled_examples(pages.sparkSession))
    main_blocks_sql = (
        f"filter(blocks, block -> {decision_tree.as_sql(classifier, 'block.')})"
    )
    texts = _parse_pages(pages).selectExpr(
        "page_id", "url", rf"array_join({main_blocks_sql}.text, '\n') AS text"
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def extract_text_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per text block, for labelling or inspection.

    The columns are ``page_id``, ``url``, ``block_no``, ``text`` and the features.
    """
    blocks = _parse_pages(pages).select(
        "page_id", "url", posexplode("blocks").alias("block_no", "block")
    )
    return blocks.select("page_id", "url", "block_no", "block.*")


def train_classifier(
    labelled_blocks: DataFrame, max_rows: int = decision_tree.MAX_LABELLED_ROWS
) -> decision_tree.Tree:
    """Train on ``extract_text_blocks`` output with a boolean ``is_main`` label, sampling if it exceeds ``max_rows``."""
    return decision_tree.fit(
        labelled_blocks, list(FEATURES), "is_main", max_rows=max_rows
    )


def build_labelled_examples(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Return labelled blocks from the built-in example pages. Add a crawl's labelled blocks to adapt the classifier."""
    pages = (
        (page_id, None, html)
        for page_id, html in enumerate(generate_example_pages(seed=seed))
    )
    blocks = extract_text_blocks(
        create_small_df(
            spark, pages, "page_id bigint, url string, html string"
        ).coalesce(1)
    )
    return blocks.withColumn("is_main", col("text").startswith(ARTICLE_MARKER))


def _parse_pages(pages: DataFrame) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            blocks = [
                extract_blocks(html.decode(errors="replace"))
                for html in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "blocks", pa.array(blocks, _BLOCKS_TYPE)
            )

    raw_pages = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), text_bytes("html")
    )
    return raw_pages.mapInArrow(parse_batches, from_arrow_schema(_PAGE_SCHEMA))
