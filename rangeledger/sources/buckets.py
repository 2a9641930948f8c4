"""Bucketed storage for sharded tables, so that tables with the same layout can be joined without a shuffle.

The bucketing column is a copy of the shard column, so each shard partition maps to one bucket and contains few files.
Spark only supports bucketing for catalog tables, so one is registered for the duration of each read or write. The
table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rangeledger.sources.files import COMPACT_PARQUET_OPTIONS
from rangeledger.sources.schemas import as_ddl

BUCKET = "bucket"

_SHARD_COPY_COLUMN = "shard_copy"


def write_buckets(df: DataFrame, shard_column: str, count: int, path: str) -> None:
    """Write Parquet partitioned by ``shard_column`` and hashed into ``count`` buckets."""
    writer = (
        df.withColumn(_SHARD_COPY_COLUMN, df[shard_column].cast("long"))
        .write.partitionBy(shard_column)
        .bucketBy(count, _SHARD_COPY_COLUMN)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.sortBy(df.columns[0]).saveAsTable(
            table_name, "parquet", path=path, **COMPACT_PARQUET_OPTIONS
        )


@contextmanager
def read_buckets(
    spark: SparkSession,
    columns: Mapping[str, str],
    count: int,
    root: str,
    folders: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield the given partitions written by :func:`write_buckets` under ``root``, with a ``bucket`` column.

    Use the DataFrame inside the ``with`` block, as its catalog table is dropped on exit.
    """
    with _temporary_table_name(spark) as table_name:
        layout_ddl = f"PARTITIONED BY (folder int) CLUSTERED BY ({_SHARD_COPY_COLUMN}) INTO {count} BUCKETS LOCATION {_quote_sql_string(root)}"
        spark.sql(
            f"CREATE TABLE {table_name} ({as_ddl({**columns, _SHARD_COPY_COLUMN: 'bigint'})}) USING parquet {layout_ddl}"
        )
        partition_specs = (
            f"PARTITION (folder = {index}) LOCATION {_quote_sql_string(path)}"
            for index, path in enumerate(folders)
        )
        if folders:
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        yield spark.table(table_name).drop("folder").withColumnRenamed(
            _SHARD_COPY_COLUMN, BUCKET
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"rangeledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
