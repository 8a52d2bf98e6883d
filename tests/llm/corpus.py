"""Small test datasets. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ingestlib.workspace import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key carried row ids start length offset rank piece sequence_id fingerprint node n_words n_tokens failures
    kept mentions gaps names pattern lines removed rest site line_hash n_lines n_replaced page copy term""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and a tab\t end ",
    "line one \r\nline two\n \n\vform\ffeed",
    "no\u00a0 break \u2003 em \u3000 wide\u0085 next \x1c field",
    "mark ▁ and▁ ▁mark | pipe || | ",
    "special <|endoftext|> and  <|startoftext|><s> strings </s> <unk>",
    "It's 12:30, CAFÉ e\u0301 \u0301 ΟΔΟΣ İstanbul ﬁ 😀 日本語のテキスト русский текст",
    "nul \x00 byte",
    "x" * 3000,
]


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "w" + str(word_id).translate(str.maketrans("0123456789", "aeioubdkmt")) + "o"
        for word_id in word_ids
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) pairs with edge-case texts, a very long text, duplicate rows, a reused ID and NULL IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 15 * seed) for seed in range(1, 25)),
        prose(0, 60_000),
    ]
    duplicate = (500, prose(500, 40))
    return [
        *enumerate(texts, -2),
        duplicate,
        duplicate,
        (500, "same id, other text"),
        (None, prose(9, 30)),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        create_small_df(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
