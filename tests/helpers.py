"""Helpers for building test DataFrames and comparing results."""

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf


def day(number: int) -> dt.date:
    """Return the date of a day number. Day 1 (Saturday, 1 July 2017) starts the default period."""
    return dt.date(2017, 6, 30) + dt.timedelta(days=number)


def second(offset: float) -> dt.datetime:
    """Return the naive UTC timestamp ``offset`` seconds after 10:00 on 16 August 2017."""
    return dt.datetime(2017, 8, 16, 10) + dt.timedelta(seconds=offset)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows``. ``schema`` is a DDL string or a standard table name."""
    fields = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def history(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """A sales history from (sale_date, store_nbr, family, sales, onpromotion), numbered from 1."""
    return make_df(spark, "sales_history", [(n, *row) for n, row in enumerate(rows, 1)])


def append_parquet_file(folder: Path, schema: str, rows: Iterable[Sequence]) -> str:
    """Add a Parquet file to a streaming source directory and return the directory path."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def _to_naive_utc(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC so that comparisons don't depend on the time zone."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in _to_naive_utc(table).columns]))


def _sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert list(actual_row) == [
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
    assert actual[len(expected) :] == [], "unexpected rows"
    assert expected[len(actual) :] == [], "missing rows"


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    assert_rows_equal(collect_rows(df), expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the standard tables in ``data_dir`` as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return _to_tuples(connect_duckdb(data_dir).sql(query).to_arrow_table())


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = _to_naive_utc(df.toArrow())
    expected = _to_naive_utc(connect_duckdb(data_dir).sql(query).to_arrow_table())
    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
