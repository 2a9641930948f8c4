"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.definitions import get_sql_definition
from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row digest size place node words count start length offset score kept keep_id group_size statistics data "
    "ids label bucket component passage variant target filled"
).split()


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame, adding a column for each conflicting name and one with a dotted name."""
    extra_columns = {
        name: F.lit(f"my {name}") for name in (*CONFLICTING_COLUMNS, "a.b")
    }
    return make_df(spark, schema, rows).repartition(3).withColumns(extra_columns)


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.columns == docs.columns
    assert set(result.select(*CONFLICTING_COLUMNS).collect()) == {
        tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    }


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words, grouped into sentences."""
    words = random_words(rng, count)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def run_reference_query(name: str, data_dir: str, table: str) -> pa.Table:
    """Run the named SQL definition against a single table in DuckDB."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
            table
        )
        return connection.sql(get_sql_definition(name)).to_arrow_table()
