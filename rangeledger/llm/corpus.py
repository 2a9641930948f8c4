"""Helpers for reading a corpus, building document keys and staging intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rangeledger.checkpoints import checkpoint_to_parquet

KEY_TYPE = "struct<doc_id long, variant int>"

_TASK_ROW_BITS = 33
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_LOCK = Lock()
_CLEANUP_REF_COUNTS: dict[SparkSession, tuple[int, str]] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``, which can be on any file system that Spark supports."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of settings as a local relation, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = pa.array(rows, pa.struct(to_arrow_schema(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema)


def text_or_empty(column: str = "text") -> Column:
    """Return the text as stored, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def document_key(*extra_cols: Column) -> Column:
    """Build a non-null join key that sorts documents by id, nulls first.

    Rows with the same id are distinguished by a hash of their text and ``extra_cols``.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty(), *extra_cols).alias("variant"),
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row of ``docs`` per ``key``, packed into a ``row`` struct column."""
    # Stored keys have nullable fields. Cast up front, since an implicit cast in a join would reshuffle the texts.
    return docs.select(
        key.cast(KEY_TYPE).alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_order_id(rows: DataFrame) -> Column:
    """Return a unique row id, increasing in write order, for a Parquet table produced by a single Spark write.

    The id does not depend on how the files are split on read. DataFrames that are not backed by files
    fall back to ``monotonically_increasing_id``.
    """
    try:
        file_metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    partition_id, file_index = (
        F.coalesce(
            F.regexp_extract(file_metadata["file_name"], pattern, 1).try_cast("long"),
            F.lit(0),
        )
        for pattern in (r"^part-(\d+)-", r"-c(\d+)\.")
    )
    max_records_per_file = int(
        rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    return (
        F.shiftleft(partition_id, _TASK_ROW_BITS)
        + file_index * max_records_per_file
        + file_metadata["row_index"]
    )


def staged(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory, read them back, and clean up the upstream shuffle files.

    If an executor is lost, at most one step is recomputed. The table lasts until the enclosing scratch scope exits.
    """
    with _shuffle_cleanup(rows.sparkSession):
        return checkpoint_to_parquet(rows)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the session, restoring the setting when the last thread exits the context."""
    with _CLEANUP_LOCK:
        ref_count, original_value = _CLEANUP_REF_COUNTS.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _CLEANUP_REF_COUNTS[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            if (ref_count := _CLEANUP_REF_COUNTS.pop(spark)[0]) > 1:
                _CLEANUP_REF_COUNTS[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)
