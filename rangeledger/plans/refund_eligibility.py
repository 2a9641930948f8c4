"""Audit whether a return's cards were refundable when it was recorded. This is not validated at recording time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rangeledger.checkpoints import pin, checkpoint_to_parquet
from rangeledger.codes import CardStatus
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import with_serial
from rangeledger.operators.coverage import disjoint_cover
from rangeledger.operators.intervals import join_points
from rangeledger.operators.lookups import union_by_name
from rangeledger.operators.ordered import aggregate_prior_events
from rangeledger.plans.cards import build_card_directory
from rangeledger.plans.history import get_first_and_last_changes
from rangeledger.plans.return_ranges import get_active_ranges
from rangeledger.settings import SNAPSHOT_TIME
from rangeledger.sources.tables import Tables

_STATUS_CLASSES = {
    "sold": f"past IN ({CardStatus.SOLD})",
    "defective": f"past IN ({CardStatus.DEFECTIVE})",
    "unsold": f"past IN ({CardStatus.IN_STOCK}, {CardStatus.AT_DEALER})",
    "spent": f"past IN ({CardStatus.USED}, {CardStatus.ARCHIVED})",
}


def with_past_status(
    cards: DataFrame, history: DataFrame, timestamp_column: str
) -> DataFrame:
    """Add ``past``: the status of the card's highest version that started at or before ``timestamp_column``.

    This as-of lookup makes one time-ordered pass per card, which avoids joining every row to every version.
    """
    versions = history.where("start_date IS NOT NULL").join(
        cards.select("card_id").distinct(), "card_id", "left_semi"
    )
    events = versions.selectExpr(
        "card_id", "unix_micros(start_date) AS turn", "struct(version, status) AS top"
    )
    queries = cards.selectExpr("*", f"unix_micros({timestamp_column}) + 1 AS turn")
    return aggregate_prior_events(
        queries, events, "card_id", {"top": "max"}
    ).selectExpr(*cards.columns, "top.status AS past")


def refund_eligibility_audit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Classify each active return's distinct serials by their card status when the return was recorded.

    Serials reported as fraudulent count as ``fraud``, and those without a card or a known status as ``untraced``.
    ``first_bad_serial`` is the lowest serial that was unsold or already spent.
    """
    tables = Tables(spark, data_dir)
    creation_times = get_first_and_last_changes(tables["return_history"]).selectExpr(
        "return_id", "first_date AS created_at"
    )
    return_keys = ["return_id", "created_at"]
    ranges = pin(
        disjoint_cover(
            get_active_ranges(tables["card_returns"].join(creation_times, "return_id")),
            return_keys,
        )
    )
    fraud_serials = (
        with_serial(tables["fraud_cards"])
        .selectExpr("serial", "true AS reported")
        .distinct()
    )
    known_serials = (
        build_card_directory(tables, as_of, ranges)
        .select("serial", "card_id")
        .join(fraud_serials, "serial", "full")
    )
    matched = checkpoint_to_parquet(
        join_points(ranges, known_serials).select(
            *return_keys, "serial", "card_id", "reported"
        )
    )
    audit_rows = union_by_name(
        ranges.selectExpr(*return_keys, "range_max - range_min + 1 AS size"),
        matched.where("reported"),
        with_past_status(
            matched.where("reported IS NULL"), tables["card_history"], "created_at"
        ),
    )
    return audit_rows.groupBy(*return_keys).agg(
        *alias_columns(
            total="sum(size)",
            fraud="count(reported)",
            untraced="sum(size) - count(reported) - count(past)",
            **{
                name: f"count_if({condition})"
                for name, condition in _STATUS_CLASSES.items()
            },
            other=f"count_if(NOT ({' OR '.join(_STATUS_CLASSES.values())}))",
            first_bad_serial=f"min(serial) FILTER (WHERE {_STATUS_CLASSES['unsold']} OR {_STATUS_CLASSES['spent']})",
        )
    )
