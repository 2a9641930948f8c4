"""Read the desk's tables from a directory, with schemas applied and empty strings normalized to null."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.sources.buckets import read_buckets
from rangeledger.sources.files import Folder
from rangeledger.sources.inputs import FileInput, LinkedInput, find_input
from rangeledger.sources.schemas import SCHEMAS, as_ddl

COMMITS_DIR = "_commits"
SHARD_COLUMN = "shard"
"""The partition column of sharded tables. It is dropped on read."""
VERSION_ENDS = "card_version_ends"
"""End dates of superseded card versions. Merged into ``card_history`` on read, which keeps that table append-only."""


def empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given column names and types."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _nullify_empty_strings(df: DataFrame, name: str) -> DataFrame:
    """Convert empty strings to null in tables with a declared schema. Skip ``kind`` to preserve predicate pushdown."""
    if name not in SCHEMAS:
        return df
    string_columns = {
        column for column, data_type in SCHEMAS[name].items() if data_type == "string"
    } - {"kind"}
    return df.selectExpr(
        *(
            (
                f"IF({column} = '', NULL, {column}) AS {column}"
                if column in string_columns
                else column
            )
            for column in df.columns
        )
    )


def _with_version_ends(history: DataFrame, version_ends: DataFrame) -> DataFrame:
    # The aggregation tells Spark that the join keys are unique, so it can eliminate the join if `end_date` is unused.
    version_ends = version_ends.groupBy("card_id", "version").agg(
        F.min("end_date").alias("superseded")
    )
    joined_df = history.join(version_ends, ["card_id", "version"], "left")
    return joined_df.withColumn("end_date", F.least("end_date", "superseded")).drop(
        "superseded"
    )


def filter_partitions(
    parts: list[str], column: str, values: Collection[object]
) -> list[str]:
    """Return the partition paths that match the given values of a table's first partition column."""
    partition_names = {f"{column}={value}" for value in values}
    return [part for part in parts if part.rpartition("/")[2] in partition_names]


class Tables:
    """A catalog of the tables in one directory; ``tables["cards"]`` reads a table.

    The directory holds either input files (``cards.parquet``, ``staff.json`` and so on) or the output of
    upstream jobs. For job output, the latest commit lists the directories that make up each table, and
    tables that no job has written are read from the input of those jobs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._commit = self._latest_commit()
        self._upstream = (
            Tables(spark, self._commit["input"]) if self._commit["input"] else None
        )
        self._frames: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        if self._upstream is None:
            return name in SCHEMAS and find_input(self.folder, name) is not None
        return name in self._commit["tables"] or name in self._upstream

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = _nullify_empty_strings(
                self._read(name).drop(SHARD_COLUMN), name
            )
        return self._ended(name, self._frames[name])

    def shards(self, name: str, values: Collection[object]) -> DataFrame:
        """Read the given shards without listing files in the others. An unsharded table is read in full."""
        return self._ended(
            name,
            _nullify_empty_strings(self._read(name, values).drop(SHARD_COLUMN), name),
            values,
        )

    def days_from(self, name: str, start_date: date) -> DataFrame:
        """Read a table sharded by day, from ``start_date`` (inclusive) onwards."""
        days = {path.rpartition(f"/{SHARD_COLUMN}=")[2] for path in self.pieces(name)}
        return self.shards(name, [day for day in days if day >= start_date.isoformat()])

    @contextmanager
    def buckets(
        self, name: str, shards: Collection[object] | None = None
    ) -> Iterator[DataFrame]:
        """Read some or all shards of a bucketed table in this directory. Version end dates are not applied."""
        metadata = self._commit["tables"][name]
        schema = {
            column: data_type
            for column, data_type in metadata["columns"].items()
            if column != SHARD_COLUMN
        }
        paths = self._folders(name, shards)
        with read_buckets(
            self.spark, schema, metadata["buckets"], self.folder / name, paths
        ) as df:
            yield _nullify_empty_strings(df, name)

    def partition_columns(self, name: str) -> list[str]:
        """Return the partition columns of a table in this directory."""
        return self._commit["tables"].get(name, {}).get("partition_by", [])

    def bucket_count(self, name: str) -> int | None:
        """Return the bucket count of a table in this directory, or None if it is not bucketed."""
        return self._commit["tables"].get(name, {}).get("buckets")

    def pieces(self, name: str) -> list[str]:
        """List a table's input files and committed directories. If the list is unchanged, so is the data."""
        if self._upstream is None:
            return self._input(name).pieces() if name in self else []
        metadata = self._commit["tables"].get(name)
        upstream_paths = (
            self._upstream.pieces(name)
            if metadata is None or metadata["extends_input"]
            else []
        )
        return upstream_paths + (self.locations(name) if metadata else [])

    def or_empty(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        return self[name] if name in self else empty_table(self.spark, SCHEMAS[name])

    def checked(self, name: str) -> DataFrame:
        """Read a table, raising instead of filling in nulls if its input is missing a declared column."""
        input_columns = self._input(name).as_found(self.spark).columns
        missing_columns = [
            column for column in SCHEMAS[name] if column not in input_columns
        ]
        if missing_columns:
            raise ValueError(
                f"Table {name} lacks the columns {', '.join(missing_columns)}"
            )
        return self[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's input as a stream."""
        return _nullify_empty_strings(
            self._input(name).stream(self.spark, files_per_batch), name
        )

    def locations(self, name: str) -> list[str]:
        """List the current data directories of a committed table, for readers outside Spark."""
        return self._folders(name, None)

    def mark(self, name: str) -> Any:
        """Return a job's progress marker as of the latest commit, or None if it is not set."""
        upstream_marker = None if self._upstream is None else self._upstream.mark(name)
        return self._commit["marks"].get(name, upstream_marker)

    def _latest_commit(self) -> dict:
        commits = self.folder.children(COMMITS_DIR)
        if not commits:
            return {"number": 0, "input": None, "tables": {}, "marks": {}}
        return json.loads(self.folder.read_text(f"{COMMITS_DIR}/{commits[-1]}"))

    def _input(self, name: str) -> FileInput | LinkedInput:
        if self._upstream is not None:
            return self._upstream._input(name)
        source = find_input(self.folder, name)
        if source is None:
            raise FileNotFoundError(f"No table {name} in {self.folder.path}")
        return source

    def _folders(self, name: str, shards: Collection[object] | None) -> list[str]:
        parts = self._commit["tables"][name]["parts"]
        if shards is not None and self.partition_columns(name) == [SHARD_COLUMN]:
            parts = filter_partitions(parts, SHARD_COLUMN, shards)
        return [self.folder / part for part in parts]

    def _ended(
        self, name: str, df: DataFrame, shards: Collection[object] | None = None
    ) -> DataFrame:
        if name != "card_history" or VERSION_ENDS not in self:
            return df
        return _with_version_ends(
            df,
            self[VERSION_ENDS] if shards is None else self.shards(VERSION_ENDS, shards),
        )

    def _read(self, name: str, shards: Collection[object] | None = None) -> DataFrame:
        if self._upstream is None:
            return self._input(name).read(self.spark)
        metadata = self._commit["tables"].get(name)
        if metadata is None:
            return self._upstream._read(name, shards)
        if paths := self._folders(name, shards):
            reader = self.spark.read.format(metadata["format"]).schema(
                as_ddl(metadata["columns"])
            )
            df = reader.load(paths, basePath=self.folder / name)
            df = df.selectExpr(*(f"`{column}`" for column in metadata["columns"]))
        else:
            df = empty_table(self.spark, metadata["columns"])
        if metadata["extends_input"]:
            return self._upstream._read(name, shards).unionByName(
                df, allowMissingColumns=True
            )
        return df
