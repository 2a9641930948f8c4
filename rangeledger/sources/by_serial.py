"""Copies of the card tables partitioned by serial, and their freshness checks.

Two jobs maintain these copies: ``load_card_master`` for live cards, and ``maintain_serial_register`` for all data
about a serial. Each records a fingerprint of its source tables in the commit metadata (``Tables.mark``). A copy is
*current* while that fingerprint still matches. Stale copies are never read; readers fall back to the source tables.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeledger.functions.serials import is_valid_range, with_serial
from rangeledger.functions.times import to_epoch_micros, from_epoch_micros
from rangeledger.settings import SCRAP_CUTOFF, SCRAP_LOGIN, SNAPSHOT_TIME
from rangeledger.sources.shards import SERIALS_PER_SHARD
from rangeledger.sources.tables import SHARD_COLUMN, VERSION_ENDS, Tables

CARD_MASTER_TABLE = "card_master"
REGISTER_TABLE = "serial_register"
ENTRIES_TABLE = "serial_entries"
"""The register's detail rows: one per live card, archived version and fraud report, distinguished by ``kind``."""

FRAUD_ORIGIN = -1
"""The ``origin`` of fraud report entries. All other entries use their card's shard."""
ALL_ORIGINS = "all"


@dataclass(frozen=True)
class RegisterRules:
    """The as-of time for evaluating archived versions, and the cutoff and login that make a scrapped card returnable."""

    as_of: datetime = SNAPSHOT_TIME
    cutoff: datetime = SCRAP_CUTOFF
    login: str = SCRAP_LOGIN

    @classmethod
    def of(cls, tables: Tables) -> RegisterRules | None:
        """Load the rules of the stored register, or return None if there is no register."""
        if (metadata := tables.mark(REGISTER_TABLE)) is None:
            return None
        as_of, cutoff, login = metadata["rules"]
        return cls(from_epoch_micros(as_of), from_epoch_micros(cutoff), login)

    def as_mark(self) -> list:
        """Serialize the rules for the commit metadata, normalized so that equivalent rules compare equal."""
        return [
            to_epoch_micros(self.as_of),
            to_epoch_micros(self.cutoff),
            self.login.upper(),
        ]


def compute_master_fingerprint(tables: Tables) -> str:
    """Compute a fingerprint that changes whenever ``cards`` does."""
    return _digest(tables.pieces("cards"))


def compute_register_fingerprints(tables: Tables) -> dict[str, str]:
    """Compute a fingerprint of each origin's source files. ``ALL_ORIGINS`` covers the files every origin depends on."""
    sources_by_origin = defaultdict(
        list, {str(FRAUD_ORIGIN): tables.pieces("fraud_cards")}
    )
    for table_name in ("cards", "card_history", VERSION_ENDS, "staff", "code_lists"):
        for source in tables.pieces(table_name):
            column, _, shard = source.rpartition("/")[2].partition("=")
            sources_by_origin[shard if column == SHARD_COLUMN else ALL_ORIGINS].append(
                source
            )
    return {origin: _digest(sources) for origin, sources in sources_by_origin.items()}


def has_current_register(tables: Tables) -> bool:
    """Return whether a register exists and is up to date with its source tables."""
    metadata = tables.mark(REGISTER_TABLE)
    return metadata is not None and metadata["state"] == compute_register_fingerprints(
        tables
    )


def read_partitions_for_ranges(
    tables: Tables, table_name: str, ranges: DataFrame | None
) -> DataFrame:
    """Read a serial-partitioned table, pruned to the partitions covering the valid ``ranges``, or in full if None."""
    if ranges is None:
        return tables[table_name]
    shard_expr = f"explode(sequence(range_min div {SERIALS_PER_SHARD}, range_max div {SERIALS_PER_SHARD})) AS folder"
    range_shards = ranges.where(is_valid_range()).selectExpr(
        "range_min", "range_max", shard_expr
    )
    shard_ids, min_serial, max_serial = range_shards.agg(
        F.collect_set("folder"), F.min("range_min"), F.max("range_max")
    ).first()
    return tables.shards(table_name, shard_ids).where(
        F.col("serial").between(min_serial, max_serial)
    )


def read_current_entries(tables: Tables, ranges: DataFrame | None) -> DataFrame | None:
    """Read register entries from the partitions covering ``ranges``. Return None if the register is missing or stale."""
    return (
        read_partitions_for_ranges(tables, ENTRIES_TABLE, ranges)
        if has_current_register(tables)
        else None
    )


def read_cards_by_serial(tables: Tables, ranges: DataFrame | None) -> DataFrame:
    """Read a superset of the live cards with a ``serial`` in ``ranges``, pruning partitions if a current copy exists."""
    if (entries := read_current_entries(tables, ranges)) is not None:
        return entries.where("kind = 'live'")
    if (
        stored_fingerprint := tables.mark(CARD_MASTER_TABLE)
    ) is not None and stored_fingerprint == compute_master_fingerprint(tables):
        return read_partitions_for_ranges(tables, CARD_MASTER_TABLE, ranges)
    return with_serial(tables["cards"])


def read_fraud_reports_by_serial(tables: Tables, ranges: DataFrame | None) -> DataFrame:
    """Read a superset of the fraud reports in ``ranges``; see :func:`read_cards_by_serial`."""
    entries = read_current_entries(tables, ranges)
    return (
        with_serial(tables["fraud_cards"])
        if entries is None
        else entries.where("kind = 'fraud'")
    )


def _digest(sources: Iterable[str]) -> str:
    return hashlib.blake2b(
        "\n".join(sorted(sources)).encode(), digest_size=12
    ).hexdigest()
