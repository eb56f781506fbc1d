"""Test helpers for writing small tables and comparing Spark results against DuckDB."""

import os
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from eventlens.sources.tables import LOG_LINES, TABLES, Table

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
}

# Maps each alternative implementation to the query whose result it must match.
SAME_RESULT_AS = {
    "hot_items_sql": "hot_items",
    "hot_items_sql_job": "hot_items_job",
    "page_views_salted": "page_views",
    "page_views_salted_job": "page_views_job",
}


def arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def write_tables(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write all event tables to ``data_dir``; unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, table in TABLES.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), table.schema),
            table.path(str(data_dir)),
        )
    return str(data_dir)


def write_stream_file(
    source_dir: Path, rows: Sequence[tuple], table: Table = LOG_LINES
) -> None:
    """Add a Parquet file to a streaming source directory, with an mtime one second after the previous file's."""
    source_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    staging_path = source_dir / "_arriving"
    pq.write_table(arrow_table(rows, table.schema), staging_path)
    os.utime(staging_path, (file_index + 1, file_index + 1))
    staging_path.rename(source_dir / f"part-{file_index}.parquet")


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name, table in TABLES.items():
        connection.execute(f"CREATE VIEW {name} AS FROM '{table.path(data_dir)}'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result, which must be non-empty."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        columns = relation.columns
        expected = Counter(relation.fetchall())
    actual = Counter(zip(*df.toArrow().to_pydict().values()))
    assert df.columns == columns
    assert expected, "the data does not exercise this query"
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected rows {unexpected}, missing rows {missing}"
