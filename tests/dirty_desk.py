"""A small, dirty desk dataset with frequent collisions between serials, sessions and timestamps.

All values are synthetic test data, including the logins, PINs, passports and malformed text.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from tests.support import ago

OPEN_END_DATE = datetime(2099, 12, 31, tzinfo=timezone.utc)
ACCOUNT = "A" * 23
# The serial range crosses a boundary for every block, page and cell size in use.
FIRST_SERIAL = 2**32 - 600
SERIAL_COUNT = 1200
RETURN_COUNT = 110

WORKFLOW = {
    0: None,
    100: [150, 400, None],
    150: [100, 200, 300, 400],
    200: [300, 350, 400, 300],
    300: [400],
    350: [200, 400, 450],
    400: [300],
    500: [150],
    600: [],
}
LOGINS = {
    1: ("boss", ["ADMIN"]),
    2: ("seller", ["sales"]),
    3: ("Seller", ["FINANCE"]),
    4: ("guard", ["SECURITY", "SECURITY"]),
    5: ("cashier", ["FINANCE", None]),
    6: ("techie", ["IT"]),
    7: ("Scrap_Desk", []),
    8: ("bulk_loader", ["OTHER"]),
    9: ("", ["ADMIN"]),
    10: ("night ", ["RESTRICTED_MODE"]),
    11: (None, ["ADMIN"]),
}


def make_staff() -> list[dict]:
    return [
        {
            "user_id": user_id,
            "login": login,
            "display_name": {4: None, 5: ""}.get(user_id, f"User {user_id}"),
            "branch": [1, 2, 3, 9, None][user_id % 5],
            "deleted_at": ago(days=9) if user_id == 3 else None,
            "developer": {6: True, 2: None}.get(user_id, False),
            "roles": [{"role": role, "is_active": 1} for role in roles]
            + [{"role": "ADMIN", "is_active": 0}, None],
        }
        for user_id, (login, roles) in LOGINS.items()
    ]


def code_lists() -> list[dict]:
    def make_entries(kind: str, codes: list[int]) -> list[dict]:
        return [
            {
                "kind": kind,
                "code": code,
                "name": "" if code == 3 else f"{kind.title()} {code % 7}",
            }
            for code in codes
        ]

    return [
        *(
            {
                **entry,
                "tag": "Canceled" if entry["code"] == 400 else None,
                "next_codes": WORKFLOW[entry["code"]],
            }
            for entry in make_entries("STATUS", list(WORKFLOW))
        ),
        *(
            {"kind": "LOT", "code": lot, "price": price}
            for lot, price in {1: 5, 2: 20, 3: 0, 4: None}.items()
        ),
        *(
            {**entry, "tag": f"R{9 - entry['code']}"}
            for entry in make_entries("BANK", [0, 1, 3, 8])
        ),
        *make_entries("CARD_STATUS", [2, 3, 5, 9, 10]),
        *make_entries("PAYMENT", [1, 2]),
        *make_entries("BRANCH", [1, 2, 3]),
    ]


class DirtyDataset:
    """Generate all desk tables from a single random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        cards, card_history = self._cards()
        returns = [self._return(return_id) for return_id in range(1, RETURN_COUNT + 1)]
        self._queue = self._activation_cards(returns)
        self.tables = {
            "staff": make_staff(),
            "code_lists": code_lists(),
            "cards": cards,
            "card_history": card_history,
            "fraud_cards": self._fraud_cards(),
            "warehouse_ranges": self._warehouse_ranges(),
            "card_returns": returns,
            "return_history": self._return_history(returns),
            "activation_cards": self._queue,
            "desk_calls": self._desk_calls(),
            "visitors": [
                {"visitor_id": visitor_id, **self._person()}
                for visitor_id in range(1, 50)
            ],
            "subscriptions": self._subscriptions(),
        }

    def _any(self, *values):
        return self.random.choice(values)

    def _mostly(self, default, *edge_cases, rate: float = 0.1):
        return self._any(*edge_cases) if self.random.random() < rate else default

    def _serial(self) -> int:
        return FIRST_SERIAL + self.random.randrange(SERIAL_COUNT)

    def _bounds(self) -> tuple[int, int]:
        low = self._serial()
        return low, low + self._mostly(self._any(0, 0, 1, 2, 3), 9, 30, rate=0.05)

    def _typed(self, serial: int, rate: float = 0.03) -> str | None:
        valid_text = self._any(f"{serial:010d}", f"{serial:010d}", f" {serial} ")
        return self._mostly(
            valid_text,
            None,
            "",
            " ",
            "0",
            f"{serial}\n",
            f"+{serial}",
            f"0{serial}",
            "١٢",
            rate=rate,
        )

    def _cards(self) -> tuple[list[dict], list[dict]]:
        cards, history = [], []
        for card_id in range(SERIAL_COUNT + 15):
            if card_id % 12 == 0:
                lot = self._mostly(self._any(1, 1, 1, 2), 3, 4, 9, None)
                statuses = self._mostly(
                    [2, 5],
                    [2],
                    [5, 10],
                    [2, 5, 10],
                    [10],
                    [5, 10, 10],
                    [5, 9],
                    rate=0.35,
                )
            icc = self._typed(
                FIRST_SERIAL + card_id if card_id < SERIAL_COUNT else self._serial(),
                rate=0.01,
            )
            is_archived = self._mostly(statuses[-1] == 9, True, rate=0.02)
            version = self._mostly(0, 65_534, -2, rate=0.05)
            for step, status in enumerate(statuses, 1):
                version += self._mostly(1, 2, 70_000, rate=0.02)
                start = ago(days=470 + 200 * (len(statuses) - step))
                end = (
                    OPEN_END_DATE
                    if step == len(statuses)
                    else start + timedelta(days=200)
                )
                history.append(
                    {
                        "card_id": card_id,
                        "version": version,
                        "status": self._mostly(status, None, 3, rate=0.02),
                        "start_date": self._mostly(
                            start,
                            None,
                            ago(days=2000),
                            ago(days=-3),
                            ago(days=487, hours=18),
                        ),
                        "end_date": self._mostly(
                            end, None, OPEN_END_DATE, ago(days=-1), rate=0.05
                        ),
                        "user_id": self._any(1, 7, 9, 99, None),
                        "archived_icc": icc if is_archived else self._any(None, ""),
                    }
                )
            if self._mostly(not is_archived, True, False, rate=0.02):
                cards.append(
                    {
                        "card_id": card_id,
                        "icc": icc,
                        "status": self._mostly(statuses[-1], None, 6, rate=0.02),
                        "lot": self._mostly(lot, None, 2, 9, rate=0.02),
                        "balance": self._mostly(self._any(None, 0, 5), -4, 50),
                        "pin": self._mostly(f"{card_id:06d}", None, ""),
                        "version": self._mostly(
                            version, None, version - 1, version + 1, rate=0.04
                        ),
                        "user_id": self._mostly(7, 1, None),
                    }
                )
        return cards, history

    def _fraud_cards(self) -> list[dict]:
        reports = [
            {
                "icc": self._typed(serial),
                "status_text": self._any("used", " used", "", None),
                "price": self._any(5, 20, 0, None),
                "lot": self._mostly(1, 2, 9, None, rate=0.3),
            }
            for low, high in (self._bounds() for _ in range(35))
            for serial in range(low, high + 1)
        ]
        return reports + reports[:6]

    def _warehouse_ranges(self) -> list[dict]:
        lengths = {self._serial(): self._any(-3, 0, 5, 20, 70) for _ in range(18)}
        lengths |= {-5: 9, 100: 2**31, FIRST_SERIAL - 300: 310, 9_999_999_990: 20}
        return [
            {"range_min": low, "range_max": low + length}
            for low, length in lengths.items()
        ]

    def _payment(self) -> dict:
        return {
            "bank": self._mostly(self._any(1, 3, 8), 0, 77, None, rate=0.2),
            "bank_account": self._mostly(
                ACCOUNT, f" {ACCOUNT}", "B" * 23, "?", "", " ", None, rate=0.25
            ),
            "person_account": self._any("P1", " P2 ", "?", "", None),
            "payment_type": self._mostly(1, 2, 2, 3, None, rate=0.3),
        }

    def _return(self, return_id: int) -> dict:
        ranges = []
        for low, high in (self._bounds() for _ in range(self._any(1, 1, 1, 2))):
            for bounds in self._mostly(
                [(low, high)],
                [(low, high)] * 2,
                [(high, high + 2), (low, high), (low, high + 1)],
            ):
                bounds = self._mostly(
                    bounds,
                    (high + 1, low),
                    (None, high),
                    (-1, 4),
                    (low, 10**10),
                    rate=0.05,
                )
                denomination = self._mostly(5, 20, 0, -5, None, rate=0.3)
                ranges.append(
                    {
                        "range_min": bounds[0],
                        "range_max": bounds[1],
                        "denomination": denomination,
                    }
                )
        wide_range = {
            "range_min": FIRST_SERIAL + SERIAL_COUNT - 9,
            "range_max": FIRST_SERIAL + 21_000,
            "denomination": 5,
        }
        return {
            "return_id": return_id,
            "visitor_id": self._mostly(self.random.randrange(1, 55), 1, rate=0.3),
            "status": self._any(
                100,
                150,
                150,
                150,
                200,
                300,
                300,
                400,
                400,
                500,
                self._any(0, 250, 350, 600),
            ),
            "ranges": (
                [wide_range]
                if return_id == 2
                else self._mostly(ranges, None, [], [None, *ranges])
            ),
            **self._payment(),
        }

    def _return_history(self, returns: list[dict]) -> list[dict]:
        states = [
            {
                "return_id": self._mostly(
                    self.random.randrange(1, RETURN_COUNT + 3), 1, rate=0.3
                ),
                "status": self._mostly(
                    self._any(100, 150, 200, 300, 300, 400), 250, 500, 600
                ),
                **self._payment(),
            }
            for _ in range(450)
        ]
        return [
            {
                **state,
                "history_id": 3 * index,
                "history_date": ago(
                    days=self.random.randrange(100, 600),
                    microseconds=self._any(0, 700_000),
                ),
                "user_id": self._mostly(self.random.randrange(1, 12), -1),
            }
            for index, state in enumerate(states + returns[::2])
        ]

    def _answer(self, rate: float) -> dict:
        edge_cases = [
            (None, None),
            (None, None),
            ("", ""),
            ("00", "no"),
            (" 0", None),
            (None, "wait"),
            ("0", None),
        ]
        return dict(
            zip(
                ("result_code", "result_message"),
                self._mostly(("0", "done"), *edge_cases, rate=rate),
            )
        )

    def _activation_cards(self, returns: list[dict]) -> list[dict]:
        rows = {}
        for activation_id, card_return in enumerate(
            self.random.choices(returns[2:], k=32), 1
        ):
            attempt = {
                "activation_id": activation_id,
                "return_id": self._mostly(card_return["return_id"], 999),
                "user_id": 1,
                "start_date": ago(seconds=self._any(-6, -5, 5, 6, 60, 9000)),
                "committed": self._mostly(None, 1),
            }
            rate = self._any(0, 0, 0.5, 1)
            for serial_range in filter(None, card_return["ranges"] or ()):
                low = serial_range["range_min"] or serial_range["range_max"]
                for serial in range(low, min(serial_range["range_max"], low + 30) + 1):
                    rows[activation_id, serial] = {
                        **attempt,
                        **self._answer(rate),
                        "card_id": serial - FIRST_SERIAL,
                        "serial": serial,
                        "msisdn": self._mostly(66_000_001, None),
                        "last_selected": self._any(
                            None, None, ago(seconds=30), ago(seconds=31)
                        ),
                        "selection_id": self._any(None, 4),
                    }
        return list(rows.values())

    def _person(self) -> dict:
        return {
            "surname": self._any("Ash", "ash", "Ёлкин", " Oak", "", None),
            "first_name": self._any("Kim", "", None),
            "patronymic": self._any("Lee", None),
            "passport": self._any(
                f"ab {self.random.randrange(30):04d}",
                f"AB-{self.random.randrange(30):04d}",
                "555001",
                "?",
            ),
            "address": self._any('1 "Long"\nRoad', "", None),
            "phone": self._any(
                f"(555) {self.random.randrange(30):03d}",
                f"555{self.random.randrange(30):03d}",
                "12345",
                None,
            ),
        }

    def _subscriptions(self) -> list[dict]:
        def make_name_entry() -> dict:
            field = self._any("surname", "name", "patronymic", "Surname", None)
            return {
                "lang": self._mostly(1, 2, None),
                "field": field,
                "value": self._any("Ash", "Яна", "elm", "", None),
            }

        return [
            {
                "subscription_id": subscription_id,
                "stime": stime,
                "etime": self._mostly(etime, None, OPEN_END_DATE, stime),
                "msisdn": self._mostly(66_000_000 + subscription_id, None, rate=0.05),
                "client_id": self._any(subscription_id, None),
                "customer_id": self._mostly(subscription_id // 2, None),
                "names": self._mostly(
                    [make_name_entry() for _ in range(6)] + [None], None, []
                ),
                "passport": self._any("CD 123456", "", None),
                "address": "2 Short Lane",
            }
            for subscription_id in range(12)
            for stime, etime in (
                (ago(days=900), ago(seconds=300)),
                (ago(seconds=300), OPEN_END_DATE),
            )
        ]

    def _phone(self) -> int | None:
        return self._mostly(
            66_000_000 + self.random.randrange(13), None, 65_999_999, rate=0.05
        )

    def _session_calls(self, session_index: int) -> list[dict]:
        start = ago(
            days=self._any(0, 0, 0, 1, 7, 7.75, 12), seconds=self._any(0, 400, 600)
        )
        ranges = [self._bounds() for _ in range(self._any(1, 1, 1, 2))]
        ranges = self._mostly(ranges, ranges * 2, rate=0.03)
        low, high = ranges[0]
        edge_case_ranges = [
            (low, high),
            (low - 1, high),
            (low + 1, high + 1),
            (high + 1, low),
            (low, low + 9_999),
            (low, low + 10_000),
            (7, high),
        ]
        range_text = "; ".join(
            f"{a}-{b}" if a != b else self._any(f"{a}", f"-{a}", f"{a}-{a}-x")
            for a, b in ranges
        )
        create_call = {
            "kind": "create",
            "range_list": self._mostly(
                range_text,
                None,
                " ;; ",
                f"{range_text};-",
                f"9-3;{range_text}",
                f"{range_text};a",
                f"0;{'1-' * 16}",
            ),
            "visitor_id": self._any(1, 2, 500, None),
            "visitor": self._any(self._person(), None),
            **self._payment(),
        }
        calls = [{"kind": "logon"}] * self._mostly(1, 0, 2)
        for kind, requested_ranges in (
            ("check", ranges + self.random.sample(edge_case_ranges, 2)),
            (
                "stage",
                self._mostly(
                    ranges,
                    [(0, 0), *ranges],
                    [*ranges, (0, 0)],
                    [(5, 4), (0, 0), *ranges],
                    [],
                    rate=0.2,
                ),
            ),
        ):
            calls += [
                {"kind": kind, "icc_min": self._typed(a), "icc_max": self._typed(b)}
                for a, b in requested_ranges
            ]
        calls += [create_call] * self._mostly(1, 2)
        token = self._mostly(
            f"s{session_index}", "s0", f"s{session_index - 1}", None, " "
        )
        return [
            {
                **call,
                "session_id": token
                and self._mostly(token, f" {token} ", token.upper(), rate=0.03),
                "call_ts": start
                + self._mostly(
                    timedelta(seconds=10 * (index // 2)), timedelta(days=-7), rate=0.01
                ),
            }
            for index, call in enumerate(calls)
        ]

    def _other_call(self) -> dict:
        return_id = self._mostly(
            self.random.randrange(1, RETURN_COUNT + 1),
            1,
            1,
            3,
            RETURN_COUNT + 5,
            999,
            None,
            rate=0.2,
        )
        status = self._mostly(
            self._any(100, 150, 150, 200, 300, 300, 400),
            None,
            -1,
            0,
            350,
            450,
            rate=0.15,
        )
        payment_updates = {
            name: self._mostly(None, value) for name, value in self._payment().items()
        }
        change_call = {
            "kind": "change",
            "return_id": return_id,
            "status": status,
            **self._mostly(payment_updates, {"bank": -1, "payment_type": 0}),
        }
        card_id = self._mostly(
            self._any(*self._queue)["card_id"],
            None,
            self.random.randrange(SERIAL_COUNT),
            rate=0.6,
        )
        call = self._any(
            *[change_call] * 4,
            *[{"kind": "activate", "return_id": return_id, "msisdn": self._phone()}]
            * 2,
            {"kind": "result", "card_id": card_id, **self._answer(0.3)},
            {
                "kind": self._mostly("find", "FIND", ""),
                "msisdn": self._phone(),
                "visitor_id": self._any(1, 7, 500, None),
            },
        )
        return {
            **call,
            "call_ts": ago(
                seconds=10 * self.random.randrange(40),
                microseconds=self._mostly(0, 500_000),
            ),
        }

    def _desk_calls(self) -> list[dict]:
        calls = [
            call
            for session_index in range(130)
            for call in self._session_calls(session_index)
        ]
        calls += [self._other_call() for _ in range(900)]
        logins = (
            "SELLER",
            "guard",
            "cashier",
            "techie",
            " boss",
            "night ",
            "nobody",
            "",
            None,
        )
        calls = [
            {
                **call,
                "call_id": call_id,
                "login": self._mostly("Boss", *logins, rate=0.25),
            }
            for call_id, call in enumerate(calls)
        ]
        calls += self.random.sample(calls, 100)
        self.random.shuffle(calls)
        return calls
