"""Input table sources: files in a directory, or any other Spark data source."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rangeledger.sources.files import Folder
from rangeledger.sources.schemas import SCHEMAS, as_ddl, build_cast_exprs

# Supported file formats and their reader options. Inputs are named `<table>.<format>`.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}


@dataclass(frozen=True)
class FileInput:
    """A table stored as a single file or a directory of files, read with its declared schema."""

    table: str
    folder: Folder
    format: str

    def as_found(self, spark: SparkSession) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return spark.read.load(
            self.folder / f"{self.table}.{self.format}",
            self.format,
            **FORMAT_OPTIONS[self.format],
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its declared schema."""
        path = self.folder / f"{self.table}.{self.format}"
        return spark.read.load(
            path,
            self.format,
            as_ddl(SCHEMAS[self.table]),
            **FORMAT_OPTIONS[self.format],
        )

    def pieces(self) -> list[str]:
        """List the path, size and modification time of each of the table's files."""
        return self.folder.file_states(f"{self.table}.{self.format}")

    def stream(self, spark: SparkSession, files_per_batch: int | None) -> DataFrame:
        """Read the table as a stream with its declared schema, picking up new files as they arrive."""
        # A glob pattern lets the path match either a single file or a directory.
        glob_pattern = self.folder / f"{{{self.table}.{self.format}}}"
        options = {
            **FORMAT_OPTIONS[self.format],
            **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}),
        }
        return spark.readStream.load(
            glob_pattern, self.format, as_ddl(SCHEMAS[self.table]), **options
        )


@dataclass(frozen=True)
class LinkedInput:
    """A table in an external data source, such as the billing database.

    The file ``<table>.link`` holds the ``format`` and ``options`` of its Spark data source as JSON.
    """

    table: str
    format: str
    options: Mapping[str, str]

    def as_found(self, spark: SparkSession) -> DataFrame:
        """Read the table with the source's own schema."""
        return spark.read.format(self.format).options(**self.options).load()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table and cast it to its declared schema."""
        return self.as_found(spark).selectExpr(*build_cast_exprs(self.table))

    def pieces(self) -> list[str]:
        """Return a unique token on every call, since changes to a linked table cannot be detected."""
        return [uuid.uuid4().hex]

    def stream(self, spark: SparkSession, files_per_batch: int | None) -> DataFrame:
        """Raise ``ValueError``, as only file inputs support streaming."""
        raise ValueError(f"The linked table {self.table} cannot be read as a stream")


def find_input(folder: Folder, table_name: str) -> FileInput | LinkedInput | None:
    """Find a table's input source in ``folder``, or return None if there is none."""
    for file_format in FORMAT_OPTIONS:
        if folder.has(f"{table_name}.{file_format}"):
            return FileInput(table_name, folder, file_format)
    if folder.has(f"{table_name}.link"):
        return LinkedInput(
            table_name, **json.loads(folder.read_text(f"{table_name}.link"))
        )
    return None
