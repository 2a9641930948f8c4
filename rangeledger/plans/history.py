"""The append-only history of returns. Changes are ordered by ``history_id``, never by date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.codes import UNKNOWN_USER
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.times import MICROS_PER_SECOND, timestamp_literal, month_of
from rangeledger.operators.identifiers import highest_id
from rangeledger.operators.lookups import latest_per_key, lookup_join
from rangeledger.operators.ordered import (
    with_row_number,
    with_running_aggregates,
    with_previous,
)
from rangeledger.plans.dimensions import lookup_user_id, get_user_regions
from rangeledger.settings import SNAPSHOT_TIME
from rangeledger.sources.schemas import RETURN_STATE_COLUMNS
from rangeledger.sources.shards import Shards
from rangeledger.sources.store import Append, Store, Write
from rangeledger.sources.tables import Tables


def get_first_and_last_changes(history: DataFrame) -> DataFrame:
    """Get the user, status and date of each return's first and last change in a single aggregation."""
    fields = {"user_id": "user_id", "status": "status", "date": "history_date"}
    aggregations = {
        f"{prefix}_{name}": f"{agg_func}({column}, history_id)"
        for prefix, agg_func in (("first", "min_by"), ("last", "max_by"))
        for name, column in fields.items()
    }
    return history.groupBy("return_id").agg(*alias_columns(**aggregations))


def get_returns_with_creator(tables: Tables) -> DataFrame:
    """Get the returns whose first change was made by a known user, joined to their first and last changes.

    Also adds the creator's ``display_name``, ``developer`` flag and ``region``.
    """
    users = get_user_regions(tables["staff"], tables["code_lists"])
    creators = users.selectExpr(
        "user_id AS first_user_id", "display_name", "developer", "region"
    )
    history_summary = get_first_and_last_changes(tables["return_history"]).join(
        creators, "first_user_id"
    )
    return tables["card_returns"].join(history_summary, "return_id")


def with_history_ids(
    changes: DataFrame, history: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row ``number`` in the given order, and a ``history_id`` that continues from the current maximum."""
    max_id = highest_id(history, "history_id")
    return with_row_number(changes, order_by, "number").selectExpr(
        "*", f"{max_id} + number AS history_id"
    )


def patch_returns(returns: DataFrame, changes: DataFrame) -> DataFrame:
    """Update returns with the editable columns present in ``changes``, which must have one row per return."""
    update_columns = [
        column for column in RETURN_STATE_COLUMNS if column in changes.columns
    ]
    joined = returns.join(
        changes.selectExpr("return_id", f"struct({', '.join(update_columns)}) AS new"),
        "return_id",
        "left",
    )
    return joined.withColumns(
        {
            column: F.expr(f"IF(new IS NULL, {column}, new.{column})")
            for column in update_columns
        }
    ).drop("new")


def build_change_writes(store: Store, changes: DataFrame) -> dict[str, Write]:
    """Build the writes that update returns and append their new state to the history.

    ``changes`` has one row per return: ``history_id``, ``history_date``, ``user_id`` and any of the
    editable columns. Only the shards containing those returns are read and rewritten.
    """
    shards = Shards.by_id(store, "return_id", changes)
    returns = shards.read("card_returns")
    unchanged_columns = [
        column for column in RETURN_STATE_COLUMNS if column not in changes.columns
    ]
    return {
        "card_returns": shards.replace("card_returns", patch_returns(returns, changes)),
        "return_history": Append(
            returns.select("return_id", *unchanged_columns).join(changes, "return_id")
        ),
    }


def append_return_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    login: str = "bulk_loader",
) -> DataFrame:
    """Append a history row for each return that differs from its latest recorded state, and return the new rows."""
    store = Store(spark, data_dir, output_dir)
    history = store["return_history"]
    state_expr = f"struct({', '.join(RETURN_STATE_COLUMNS)})"
    latest_states = latest_per_key(
        history.selectExpr("return_id", "history_id", f"{state_expr} AS shown"),
        ["return_id"],
        ["history_id"],
    )
    audit_columns = alias_columns(
        history_date=timestamp_literal(as_of),
        user_id=F.coalesce(lookup_user_id(store["staff"], login), F.lit(UNKNOWN_USER)),
    )
    changed = (
        store["card_returns"]
        .join(latest_states, "return_id", "left")
        .where(f"NOT {state_expr} <=> shown")
    )
    new_rows = with_history_ids(
        changed.select("return_id", *audit_columns, *RETURN_STATE_COLUMNS),
        history,
        ["return_id"],
    )
    store.commit({"return_history": Append(new_rows)})
    return new_rows.select(
        "return_id", "history_id", "history_date", "user_id", *RETURN_STATE_COLUMNS
    )


def first_and_last_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each return's first and last change, excluding test returns created by developers."""
    tables = Tables(spark, data_dir)
    history_summary = get_first_and_last_changes(tables["return_history"])
    developers = (
        tables["staff"].where("developer").selectExpr("user_id AS first_user_id")
    )
    return history_summary.join(developers, "first_user_id", "left_anti").select(
        *history_summary.columns
    )


def return_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each return's creation time, creator and region, excluding returns with an unknown creator."""
    return get_returns_with_creator(Tables(spark, data_dir)).selectExpr(
        "return_id",
        "visitor_id",
        "status",
        "first_date AS created_at",
        "first_user_id AS user_id",
        "region",
    )


def find_status_transitions(history: DataFrame) -> DataFrame:
    """Find the history rows where the status changes and add ``old_status``, which is null on a return's first row."""
    changes = history.select(
        "history_id", "return_id", "history_date", "user_id", "status"
    )
    return with_previous(
        changes, ["return_id"], "history_id", "status", "old_status"
    ).where("NOT status <=> old_status")


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics per status, grouped by the month in which the status was entered.

    The median is exact. It is derived from a cumulative count over the distinct durations, because one status
    and month can have too many rows for a single task.
    """
    transitions = find_status_transitions(
        Tables(spark, data_dir)["return_history"]
    ).drop("user_id", "old_status")
    intervals = with_previous(
        transitions, ["return_id"], "~history_id", "history_date", "left_at"
    )
    duration_expr = f"(unix_micros(left_at) - unix_micros(least(history_date, left_at))) div {MICROS_PER_SECOND}"
    group_keys = ["status", "month"]
    histogram = intervals.groupBy(
        "status", *alias_columns(month=month_of("history_date"), seconds=duration_expr)
    ).agg(*alias_columns(stays="count(*)"))
    closed_counts = histogram.selectExpr(
        "*", "IF(seconds IS NULL, 0, stays) AS closed", "closed AS closed_so_far"
    )
    cumulative_counts = pin(
        with_running_aggregates(
            closed_counts, group_keys, ["seconds"], {"closed_so_far": "sum"}
        )
    )
    closed_totals = cumulative_counts.groupBy(*group_keys).agg(
        *alias_columns(closed_stays="sum(closed)")
    )
    return (
        lookup_join(cumulative_counts, closed_totals, group_keys)
        .groupBy(*group_keys, "closed_stays")
        .agg(
            *alias_columns(
                open_stays="sum(stays - closed)",
                mean_seconds="try_divide(double(sum(CAST(seconds AS DECIMAL(19)) * stays)), sum(closed))",
                median_seconds="min(seconds) FILTER (WHERE 2 * closed_so_far >= closed_stays)",
                max_seconds="max(seconds)",
            )
        )
    )
