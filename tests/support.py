"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rangeledger.definitions import get_sql_definition
from rangeledger.settings import SNAPSHOT_TIME
from rangeledger.sources.schemas import SCHEMAS, as_ddl


def ago(**duration: float) -> datetime:
    """Return the snapshot time minus the given duration."""
    return SNAPSHOT_TIME - timedelta(**duration)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a table. Missing columns are written as null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(as_ddl(SCHEMAS[table_name])))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table in ``SCHEMAS``, leaving unspecified tables empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def read_tables(data_dir: str, *names: str) -> dict[str, list[dict]]:
    """Read the named tables (all by default) as lists of rows."""
    return {
        name: pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
        for name in names or SCHEMAS
    }


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.12g}"
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    if isinstance(value, (list, dict)):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, represented as a tuple of normalized values."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    rows = to_multiset(df.select(*columns) if columns else df).elements()
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected, missing = (
        sorted(rows.elements(), key=repr)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus {unexpected[:4]}, {len(missing)} missing {missing[:4]}"


def assert_matches_reference(
    result_df: DataFrame, job_name: str, data_dir: str
) -> None:
    expected = run_sql(get_sql_definition(job_name), data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
