"""Test lookups, audits and statements against hand-computed results, independently of their SQL definitions."""

from datetime import date, datetime, timezone

import pytest

from rangeledger.jobs import JOBS
from tests.dirty_desk import OPEN_END_DATE
from tests.small_desk import (
    PHONE,
    make_return,
    make_history_row,
    make_card,
    make_queue_row,
    write_desk,
)
from tests.support import ago, rows_of

pytestmark = pytest.mark.concurrent


def make_archived_version(card_id, serial, end_date=OPEN_END_DATE):
    return {
        "card_id": card_id,
        "version": 1,
        "status": 9,
        "end_date": end_date,
        "archived_icc": f" {serial}",
    }


def mid_month_timestamp(month):
    return datetime(2024, month, 15, tzinfo=timezone.utc)


def test_warehouse_audit_preserves_range_numbers_and_counts_cards_in_each_overlapping_range(
    spark, tmp_path
):
    warehouse_ranges = [
        {"range_min": low, "range_max": high}
        for low, high in [(20, 30), (1, 0), (5, 9), (10, 20)]
    ]
    cards = [
        make_card(10, 2),
        make_card(10, 2, card_id=99),
        make_card(11, None),
        make_card(20, 6),
        make_card(31, 2),
        make_card(12, 2, icc="x"),
    ]
    data_dir = write_desk(
        tmp_path,
        cards,
        card_history=[make_archived_version(7, 7)],
        warehouse_ranges=warehouse_ranges,
    )
    assert rows_of(JOBS["warehouse_status_audit"](spark, data_dir)) == [
        (3, 10, 20, None, None, 1),
        (3, 10, 20, 2, "Card_Status 2", 2),
        (3, 10, 20, 6, None, 1),
        (4, 20, 30, 6, None, 1),
    ]


def test_activation_credits_use_latest_successful_attempt_per_card(spark, tmp_path):
    range_rows = [(2, 1, 99), (1, 2, 5), (2, 3, 7), (4, 4, None)]
    ranges = [
        dict(zip(("range_min", "range_max", "denomination"), row)) for row in range_rows
    ]
    queue = [make_queue_row(2, 1, serial, result_code="0") for serial in range(1, 6)]
    queue += [
        make_queue_row(1, 9, serial, result_code="0", start_date=mid_month_timestamp(1))
        for serial in (1, 6)
    ]
    queue += [
        make_queue_row(3, 1, 2, result_code="00"),
        make_queue_row(4, 8, 7, result_code="0"),
    ]
    data_dir = write_desk(
        tmp_path,
        card_returns=[{**make_return(1, 400), "ranges": ranges}],
        activation_cards=queue,
    )
    assert rows_of(JOBS["activation_credits"](spark, data_dir)) == [
        (date(2024, 1, 1), PHONE, None, 1, 1, 1, 0),
        (date(2024, 6, 1), PHONE, 1, 6, 3, 2, 17),
    ]


def test_refund_eligibility_uses_card_status_as_of_return_creation(spark, tmp_path):
    initial_statuses = {1: 5, 2: 10, 3: 6, 4: 2, 5: 4, 6: None, 7: 3}
    history = [
        {
            "card_id": card_id,
            "version": 1,
            "status": initial_statuses[card_id],
            "start_date": ago(days=1),
        }
        for card_id in initial_statuses
    ]
    history += [
        {"card_id": 1, "version": 2, "status": 6, "start_date": ago(hours=1)},
        {"card_id": 1, "version": 3},
    ]
    data_dir = write_desk(
        tmp_path,
        [make_card(serial) for serial in range(1, 9)],
        card_history=history,
        fraud_cards=[{"icc": "7"}],
        card_returns=[
            make_return(1, 100, (1, 9), (1, 2)),
            make_return(2, 400, (1, 1)),
            make_return(3, 100, (1, 1)),
        ],
        return_history=[
            make_history_row(1, 1, 100),
            {**make_history_row(2, 1, 150), "history_date": ago(days=5)},
            make_history_row(3, 2, 100),
        ],
    )
    assert rows_of(JOBS["refund_eligibility_audit"](spark, data_dir)) == [
        (1, ago(days=1), 9, 1, 3, 1, 1, 1, 1, 1, 3)
    ]


def test_refund_liability_rolls_forward_without_backdating_changes(spark, tmp_path):
    status_changes = [
        (1, 100, 1),
        (2, 300, 1),
        (3, 77, 1),
        (9, 100, 2),
        (1, 400, 3),
        (1, 100, 2),
        (2, 400, 5),
        (3, 600, 6),
    ]
    history = [
        {
            **make_history_row(history_id, return_id, status),
            "history_date": mid_month_timestamp(month),
        }
        for history_id, (return_id, status, month) in enumerate(status_changes)
    ]
    returns = [
        make_return(1, 100, (1, 1)),
        make_return(2, 400, (1, 10)),
        make_return(3, 600, (1, 100)),
    ]
    data_dir = write_desk(tmp_path, card_returns=returns, return_history=history)
    assert rows_of(JOBS["refund_liability_by_month"](spark, data_dir)) == [
        (date(2024, 1, 1), 0, 555, 0, 50, 0, 0, 505),
        (date(2024, 3, 1), 505, 0, 5, 0, 5, 0, 505),
        (date(2024, 5, 1), 505, 0, 0, 0, 0, 0, 505),
        (date(2024, 6, 1), 505, 0, 0, 0, 0, 500, 5),
    ]
