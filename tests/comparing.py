"""Assertion helpers for comparing a job's result with its SQL definition or with expected rows."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import duckdb
import xxhash
from pyspark.sql import DataFrame, Row

from clickloom.definitions import KEY_FUNCTION
from clickloom.schemas import INPUT_TABLES

SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class Result:
    """The column names and collected rows of a DataFrame."""

    columns: list[str]
    rows: list[Row]

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        return cls(df.columns, df.collect())

    def by(self, *key_cols: str) -> dict:
        """Index the rows by one or more columns, which must form a unique key."""
        rows_by_key = dict(
            zip(map(itemgetter(*key_cols), self.rows), self.rows, strict=True)
        )
        assert len(rows_by_key) == len(self.rows), f"{key_cols} is not unique"
        return rows_by_key


def key_of(text: str) -> int:
    """Compute the surrogate key of a string without Spark."""
    return xxhash.xxh64_intdigest(text.encode(), SPARK_HASH_SEED) % 2**63


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    db = duckdb.connect()
    db.create_function(KEY_FUNCTION, key_of, ["VARCHAR"], "BIGINT")
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        db.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return db


def assert_matches_sql(result: Result, sql: str, db: duckdb.DuckDBPyConnection) -> None:
    """Assert that the result has the same columns and rows as the SQL query, ignoring order."""
    expected = db.execute(sql)
    expected_cols = [column[0] for column in expected.description]
    assert sorted(result.columns) == sorted(
        expected_cols
    ), f"found {result.columns}, expected {expected_cols}"
    assert_same_rows(map(itemgetter(*expected_cols), result.rows), expected.fetchall())


def assert_rows(actual_df: DataFrame, *expected: Sequence) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert_same_rows(actual_df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
