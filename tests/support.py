"""Helpers to build small tables and to compare results."""

import importlib.util
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerwing.session import settings

_ARCHIVE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)
SCHEMAS = {
    "invoice_lines": pa.schema(
        {
            "invoice_no": pa.string(),
            "stock_code": pa.string(),
            "description": pa.string(),
            "quantity": pa.int32(),
            "invoice_date": pa.timestamp("us"),
            "unit_price": pa.float64(),
            "customer_id": pa.int64(),
            "file_date": pa.date32(),
        }
    ),
    "flight_summary": pa.schema(
        {
            "dest_country_name": pa.string(),
            "origin_country_name": pa.string(),
            "flight_count": pa.int64(),
            "file_name": pa.string(),
        }
    ),
    "invoice_messages": pa.schema({"message_id": pa.int64(), "json_text": pa.string()}),
    "billing_periods": pa.schema(
        {
            "period_id": pa.int64(),
            "customer_id": pa.int64(),
            "start_text": pa.string(),
            "end_text": pa.string(),
        }
    ),
    "invoice_csv_lines": _ARCHIVE_SCHEMA,
    "flight_csv_lines": _ARCHIVE_SCHEMA,
    "flight_json_lines": _ARCHIVE_SCHEMA,
}


def write_tables(directory: Path, files: int = 1, **tables: Sequence[tuple]) -> str:
    """Write Parquet tables to a directory, splitting rows round-robin across each table's files."""
    for name, rows in tables.items():
        schema, path = SCHEMAS[name], directory / f"{name}.parquet"
        for part in range(files):
            target = path if files == 1 else path / f"part-{part}.parquet"
            target.parent.mkdir(parents=True, exist_ok=True)
            records = [dict(zip(schema.names, row)) for row in rows[part::files]]
            pq.write_table(pa.Table.from_pylist(records, schema), target)
    return str(directory)


def write_files(
    directory: Path, files: Mapping[str, Sequence[str]], line_terminator: str = "\n"
) -> str:
    """Write text files from a mapping of file names to lines."""
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            "".join(line + line_terminator for line in lines).encode()
        )
    return str(directory)


def to_archive_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Convert each file's lines to (file_name, line_no, line_text) archive rows."""
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    """Read a Parquet table as tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def make_text_df(
    spark: SparkSession, texts: Sequence[str | None], column_name: str = "text"
) -> DataFrame:
    """Create a DataFrame with one string column that preserves input order when collected."""
    return spark.createDataFrame(pa.table({column_name: pa.array(texts, pa.string())}))


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of plain tuples."""
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as an untruncated string."""
    config_keys = [
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    ]
    with settings(df.sparkSession, dict.fromkeys(config_keys, "9999")):
        return df.select("*")._jdf.queryExecution().executedPlan().toString()


def _flat(value) -> list:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return [len(value), *(leaf for item in value for leaf in _flat(item))]
    return [value]


def _sort_key(leaves: list) -> tuple:
    non_float_keys = [repr(leaf) for leaf in leaves if not isinstance(leaf, float)]
    return non_float_keys, [leaf for leaf in leaves if isinstance(leaf, float)]


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual, expected = (
        sorted(map(_flat, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return DuckDB SQL for a job with default parameters, or None if it has no SQL equivalent."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match a DuckDB query over the data directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
        schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
        assert df.schema.simpleString() == schema.simpleString()
        connection.register("expected", expected)
        connection.register("actual", df.toArrow())
        # EXCEPT ALL removes exact matches; the remaining rows must match within a float tolerance.
        extra_rows = connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
        missing_rows = connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
    assert_same_rows(extra_rows, missing_rows)
