"""Select desk calls by kind and track which ones have been processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeledger.checkpoints import checkpoint_to_parquet
from rangeledger.codes import OK
from rangeledger.functions.columns import with_columns_evaluated_once, alias_columns
from rangeledger.functions.serials import BOUNDS, is_valid_range, parse_serial
from rangeledger.functions.text import trim_to_null
from rangeledger.functions.times import day_of
from rangeledger.operators.lookups import lookup_join
from rangeledger.settings import MAX_CHECK_WIDTH
from rangeledger.sources.shards import Shards
from rangeledger.sources.store import Replace, Store, Write

REPLAY_VERDICTS_TABLE = "replay_verdicts"
CALL_ORDER = ["call_ts", "call_id"]
CALL_SORT_KEY = "struct(call_ts, call_id)"
"""Sort key that orders calls chronologically."""


def get_call_deliveries(calls: DataFrame, *kinds: str) -> DataFrame:
    """Return calls of the given kinds with trimmed session tokens. May contain duplicate deliveries."""
    return calls.where(F.col("kind").isin(*kinds)).withColumn(
        "session_id", trim_to_null("session_id")
    )


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate on ``call_id``. Redeliveries are exact copies, so it does not matter which row is kept."""
    return calls.dropDuplicates(["call_id"])


def get_distinct_calls(calls: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per call of the given kinds."""
    return deduplicate_calls(get_call_deliveries(calls, *kinds))


def get_requested_ranges(calls: DataFrame) -> DataFrame:
    """Return every delivery of a check call with its requested range.

    A missing or zero upper bound defaults to the lower bound, and a missing lower bound defaults to the upper.
    If a non-blank bound cannot be parsed as a serial, the call is flagged ``unreadable`` and its bounds are null.
    """
    parsed = with_columns_evaluated_once(
        get_call_deliveries(calls, "check"),
        low=parse_serial("icc_min"),
        high=parse_serial("icc_max"),
    )
    is_unreadable = "(low IS NULL AND trim(icc_min) != '' OR high IS NULL AND trim(icc_max) != '') IS TRUE"
    return with_columns_evaluated_once(
        parsed,
        unreadable=is_unreadable,
        range_min=f"IF({is_unreadable}, NULL, coalesce(low, nullif(high, 0)))",
        range_max=f"IF({is_unreadable}, NULL, coalesce(nullif(high, 0), low))",
    ).drop("low", "high")


def filter_checkable_ranges(requested_ranges: DataFrame) -> DataFrame:
    """Keep the requested ranges that are valid and span at most ``MAX_CHECK_WIDTH`` serials."""
    return requested_ranges.where(is_valid_range()).where(
        f"range_max - range_min < {MAX_CHECK_WIDTH}"
    )


def get_checkable_calls(calls: DataFrame) -> DataFrame:
    """Return the id and bounds of each distinct check call whose range is checkable."""
    return deduplicate_calls(
        filter_checkable_ranges(get_requested_ranges(calls)).select("call_id", *BOUNDS)
    )


def defer_later_calls(verdicts: DataFrame) -> DataFrame:
    """Flag calls as ``deferred`` if they follow the earliest passing call for the same return.

    They were validated against state that the passing call is about to change.
    """
    first_passing = (
        verdicts.where(f"code = {OK}")
        .groupBy("return_id")
        .agg(*alias_columns(first_pass=f"min({CALL_SORT_KEY})"))
    )
    return lookup_join(verdicts, first_passing, "return_id").selectExpr(
        "* EXCEPT (first_pass)", f"({CALL_SORT_KEY} > first_pass) IS TRUE AS deferred"
    )


def filter_accepted_calls(verdicts: DataFrame) -> DataFrame:
    """Keep the calls to apply in this batch: those that passed and were not deferred."""
    return verdicts.where(f"code = {OK} AND NOT deferred")


def compute_daily_checksums(calls: DataFrame) -> DataFrame:
    """Compute a ``checksum`` of call ids per ``day``, which changes whenever another call arrives for that day."""
    calls_by_day = calls.groupBy(day_of("call_ts").alias("day"))
    return checkpoint_to_parquet(
        calls_by_day.agg(
            *alias_columns(checksum="sum(CAST(xxhash64(call_id) AS decimal(28)))")
        )
    )


class Backlog:
    """Unprocessed ``calls``: those with no row in the job's ``verdicts_table`` or in any of ``other_tables``.

    Verdicts are partitioned by call date, and the job stores a checksum for every fully processed day. Only days
    with new calls, including late arrivals, are compared, and only against their own partitions.
    """

    def __init__(
        self, store: Store, calls: DataFrame, verdicts_table: str, *other_tables: str
    ):
        self._store = store
        self._verdicts = verdicts_table
        self._decided_days = f"{verdicts_table}_days"
        self._days = compute_daily_checksums(calls)
        pending_days = (
            self._days.subtract(store[self._decided_days])
            if self._decided_days in store
            else self._days
        )
        self._open = Shards(store, F.col("day"), pending_days)
        if self._decided_days in store:
            calls = calls.where(day_of("call_ts").isin(self._open.touched))
        for table_name in filter(store.__contains__, (verdicts_table, *other_tables)):
            calls = calls.join(
                self._open.search(table_name).select("call_id"), "call_id", "left_anti"
            )
        self.calls = calls

    def verdicts_since(self, table_name: str) -> DataFrame:
        """Read the daily partitions of a verdicts table that may contain a call later than one in the backlog."""
        return self._store.days_from(
            table_name,
            min((day or date.min for day in self._open.touched), default=date.max),
        )

    def writes(
        self, verdicts: DataFrame, waiting: DataFrame | None = None
    ) -> dict[str, Write]:
        """Build the writes that record verdicts for all calls except those in ``waiting``, whose days stay pending."""
        completed_days = self._days
        if waiting is not None:
            completed_days = completed_days.join(
                waiting.select(day_of("call_ts").alias("day")).distinct(),
                "day",
                "left_anti",
            )
        shards = Shards.by_day(self._store, "call_ts", verdicts)
        return {
            self._verdicts: shards.append(verdicts),
            self._decided_days: Replace(completed_days),
        }


class CallBatch:
    """Calls of one kind that have no final verdict yet, including those deferred by an earlier run.

    Verdicts are committed together with their effects, so a restart never applies a call twice.
    """

    def __init__(self, store: Store, kind: str):
        self._store = store
        self._final = f"{kind}_verdicts"
        self._deferred = f"{kind}_deferred"
        candidate_calls = get_call_deliveries(store["desk_calls"], kind)
        if self._deferred in store:
            candidate_calls = candidate_calls.unionByName(
                store[self._deferred].select("call.*")
            )
        self._backlog = Backlog(
            store, candidate_calls, self._final, REPLAY_VERDICTS_TABLE
        )
        self.calls = deduplicate_calls(self._backlog.calls)

    def writes(self, verdicts: DataFrame) -> dict[str, Write]:
        """Build the writes that record final verdicts and save the full ``deferred`` call records for the next batch."""
        call_records = self.calls.selectExpr("call_id", "struct(*) AS call")
        return {
            **self._backlog.writes(
                verdicts.where("NOT deferred"), waiting=verdicts.where("deferred")
            ),
            self._deferred: Replace(
                verdicts.where("deferred").join(call_records, "call_id")
            ),
        }

    def stored_verdicts(self) -> DataFrame:
        """Return the latest stored verdict for every call, whether final or deferred."""
        return self._store[self._final].unionByName(
            self._store[self._deferred].drop("call")
        )
