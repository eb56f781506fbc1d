"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import sort_rows, collect_sorted

# Inputs that often break text processing: null, empty, whitespace-only, unusual characters and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "123 456",
    "nul\0inside",
    "ΟΔΟΣ İstanbul STRAẞE \N{KELVIN SIGN}",
    "e\N{COMBINING ACUTE ACCENT} J\N{COMBINING CARON} 한국어 漢字 🙂🙂",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}wide\N{IDEOGRAPHIC SPACE}next\x85unit\x1f",
    "a" * 70_001,
    " ".join(f"w{i}" for i in range(60_000)),
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "other_id",
    "_other_id",
    "removed",
    "language",
    "row",
    "count",
    "value",
    "kind",
    "score",
    "a.b",
)


def documents(
    spark, texts: Sequence[str | None], ids: Sequence[int | None] | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES), "*"
    )


def random_words(
    rng: random.Random, count: int, vocab_size: int = 1_000_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert collect_sorted(result) == sort_rows(expected.fetchall())
