"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import csv
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bintally.sources.feeds import SCHEMAS

_CORPUS_TABLES = ("documents", "conversations")


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame whose schema is given as a DDL string or a feed name."""
    return spark.createDataFrame(create_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_feeds(folder: Path, **feeds: Iterable[tuple | dict]) -> str:
    """Write each feed to the folder as Parquet. Omitted feeds are written as empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, feeds.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_feed(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable[tuple | dict]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = records(rows)
    return Counter(_to_hashable(row) for row in rows)


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the feeds and any corpus tables in data_dir registered as views."""
    corpus_tables = [
        name for name in _CORPUS_TABLES if Path(data_dir, f"{name}.parquet").exists()
    ]
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in [*SCHEMAS, *corpus_tables]:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, non-nested types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), (actual_field, expected_field)
    actual_rows = to_multiset(actual.to_pylist())
    expected_rows = to_multiset(expected.to_pylist())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"unexpected: {extra[:5]}, missing: {missing[:5]}"


def read_csv_rows(folder: Path) -> list[list[str]]:
    """Read the header and records of a CSV file or a folder of part files, without Spark."""
    header, rows = [], []
    for part in [folder] if folder.is_file() else sorted(folder.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            header, *part_rows = csv.reader(file)
        rows += part_rows
    return [header, *rows]


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under a folder, keyed by path."""
    return {
        str(path): path.read_bytes() for path in folder.rglob("*") if path.is_file()
    }
