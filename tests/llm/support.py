"""Small test corpora. All texts, including the toxic examples, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def random_text(seed: int, num_words: int, alphabet: str = "adeinorst") -> str:
    """Generate a text of random words with one to four letters each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = random_text(0, 320_000)

# Null and empty texts, null and duplicate ids, a duplicate row, special characters and a long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (None, "A row without an id"),
    (None, None),
    (4, "The same row twice"),
    (4, "The same row twice"),
    (5, "One id"),
    (5, "with two texts"),
    (6, "ÄÖÜ İß \xa0\x1c\x85 ▁literal 📋\0 漢字  \n\n end <|endoftext|> it's "),
    (-7, "12 + 34 = 46"),
    (2**62, LONG_TEXT),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any ``extra_columns``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns with collision-prone or dotted names, each holding its own name as a literal."""
    return docs.select("*", *[lit(name).alias(name) for name in (*names, "odd.name")])


def assert_conflicting_columns_preserved(result: DataFrame, *names: str) -> None:
    names = (*names, "odd.name")
    assert result.select([f"`{name}`" for name in names]).distinct().collect() == [
        names
    ]
