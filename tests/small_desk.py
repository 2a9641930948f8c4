"""Row factories for hand-written test scenarios. All logins, PINs and accounts are synthetic."""

from __future__ import annotations

from itertools import count
from pathlib import Path

from tests.dirty_desk import ACCOUNT, OPEN_END_DATE, code_lists, make_staff
from tests.support import ago, write_tables

PHONE = 66_000_001


def make_card(serial: int, status: int = 5, lot: int | None = 1, **overrides) -> dict:
    row = {
        "card_id": serial,
        "icc": f"{serial:010d}",
        "status": status,
        "lot": lot,
        "version": 1,
    }
    return {**row, "pin": f"pin{serial}", **overrides}


def make_return(
    return_id: int, status: int, *ranges: tuple[int, int], **overrides
) -> dict:
    range_structs = [
        {"range_min": low, "range_max": high, "denomination": 5} for low, high in ranges
    ]
    payment = {"bank": 1, "bank_account": ACCOUNT, "payment_type": 1}
    return {
        "return_id": return_id,
        "visitor_id": 1,
        "status": status,
        "ranges": range_structs,
        **payment,
        **overrides,
    }


def make_history_row(history_id: int, return_id: int, status: int) -> dict:
    return {
        **make_return(return_id, status),
        "history_id": history_id,
        "history_date": ago(days=1),
        "user_id": 1,
    }


def make_queue_row(
    activation_id: int, return_id: int, serial: int, **overrides
) -> dict:
    attempt = {
        "activation_id": activation_id,
        "return_id": return_id,
        "user_id": 1,
        "start_date": ago(days=1),
    }
    return {
        **attempt,
        "card_id": serial,
        "serial": serial,
        "msisdn": PHONE,
        **overrides,
    }


class CallLog(list):
    """A list of admin calls at one-second intervals, starting an hour before the snapshot."""

    def __init__(self, first_id: int = 1):
        super().__init__()
        self._ids = count(first_id)

    def add(self, kind: str, **fields) -> int:
        call_id = next(self._ids)
        self.append(
            {
                "call_id": call_id,
                "call_ts": ago(seconds=3600 - call_id),
                "kind": kind,
                "login": "boss",
                **fields,
            }
        )
        return call_id

    def about_range(
        self, kind: str, low: object, high: object, session_id: str = "s", **fields
    ) -> int:
        return self.add(
            kind, session_id=session_id, icc_min=str(low), icc_max=str(high), **fields
        )

    def submit(self, session_id: str, low: int, high: int, **fields) -> int:
        """Add the calls that stage a range and create a return from it."""
        self.about_range("stage", low, high, session_id)
        return self.add(
            "create",
            **{
                "session_id": session_id,
                "range_list": f"{low}-{high}",
                "payment_type": 2,
                **fields,
            },
        )


def write_desk(base_dir: Path, cards=(), **tables) -> str:
    """Write the input tables with default staff and codes, one visitor, one subscriber and one version per card."""
    version = {"version": 1, "start_date": ago(days=30), "end_date": OPEN_END_DATE}
    defaults = {
        "staff": make_staff(),
        "code_lists": code_lists(),
        "visitors": [{"visitor_id": 1, "surname": "Ash"}],
        "subscriptions": [
            {
                "subscription_id": 1,
                "msisdn": PHONE,
                "stime": ago(days=99),
                "etime": OPEN_END_DATE,
            }
        ],
        "card_history": [
            {"card_id": row["card_id"], "status": row["status"], **version}
            for row in cards
        ],
    }
    return write_tables(base_dir / "input", **{**defaults, "cards": cards, **tables})
