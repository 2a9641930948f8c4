"""Brute-force reference implementation that processes desk calls sequentially, used to verify the replay."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from copy import deepcopy
from datetime import timedelta
from operator import itemgetter

from rangeledger.settings import SCRAP_CUTOFF, SNAPSHOT_TIME
from tests.dirty_desk import OPEN_END_DATE

ROLES = {"SALES", "SECURITY", "FINANCE", "IT", "RESTRICTED_MODE"}
NO_CHANGE_SENTINELS = {
    "bank": (-1,),
    "bank_account": ("?",),
    "person_account": ("?",),
    "payment_type": (-1, 0),
    "status": (-1, 0),
}
FAILURE_EVENTS = {81002: ("stage", 2001), 81003: ("stage", 2001)}


def trim(text):
    return (text or "").strip(" ") or None


def number(text):
    return int(trim(text)) if re.fullmatch("[0-9]{1,10}", trim(text) or "") else None


def get_valid_bounds(card_return):
    bounds = [
        (item["range_min"], item["range_max"])
        for item in card_return["ranges"] or ()
        if item
    ]
    return [
        (low, high)
        for low, high in bounds
        if None not in (low, high) and 0 <= low <= high < 10**10
    ]


def ranges_overlap(left, right):
    return any(
        low <= other_high and other_low <= high
        for low, high in left
        for other_low, other_high in right
    )


def has_internal_overlap(ranges):
    return any(ranges_overlap([bounds], ranges[:i]) for i, bounds in enumerate(ranges))


def by_serial(rows, column):
    index = defaultdict(list)
    for row in rows:
        index[number(row[column])].append(row)
    return index


def first_failure_code(*rules):
    return next((code for code, failed in rules if failed), 0)


def deduplicate_and_sort_calls(calls):
    return sorted(
        {call["call_id"]: call for call in calls}.values(),
        key=itemgetter("call_ts", "call_id"),
    )


class SequentialDesk:
    def __init__(self, tables):
        def normalize_row(row):
            return defaultdict(
                lambda: None,
                {name: None if value == "" else value for name, value in row.items()},
            )

        self.tables = {
            name: [normalize_row(row) for row in deepcopy(rows)]
            for name, rows in tables.items()
        }
        self.returns = {row["return_id"]: row for row in self.tables["card_returns"]}
        self.visitors = {row["visitor_id"] for row in self.tables["visitors"]}
        self.codes = {
            (row["kind"], row["code"]): row for row in self.tables["code_lists"]
        }
        self.cards = by_serial(self.tables["cards"], "icc")
        self.frauds = by_serial(self.tables["fraud_cards"], "icc")
        tomorrow = SNAPSHOT_TIME + timedelta(days=1)
        self.archive = by_serial(
            (
                row
                for row in self.tables["card_history"]
                if (row["end_date"] or tomorrow) > tomorrow
            ),
            "archived_icc",
        )
        self.versions = defaultdict(dict)
        for row in self.tables["card_history"]:
            self.versions[row["card_id"]][row["version"]] = row
        self.queue = self.tables["activation_cards"]
        self.last_attempt = max((row["activation_id"] for row in self.queue), default=0)
        self.logons = defaultdict(list)
        self.staged = defaultdict(list)
        self.carts = defaultdict(set)
        self.ledger = {}
        self.history = []
        self.verdicts = {}
        self.new_visitors = 0
        self.created, self.events = {}, Counter()

    def replay(self, new_return_ids):
        """Apply all calls. ``new_return_ids`` maps each create call's ID to the ID of its new return."""
        self.take_calls(new_return_ids)
        self.close_finished()

    def take_calls(self, new_return_ids, kinds=None):
        calls = deduplicate_and_sort_calls(
            call
            for call in self.tables["desk_calls"]
            if kinds is None or call["kind"] in kinds
        )
        for call in calls:
            call.update(
                session_id=trim(call["session_id"]),
                new_return_id=new_return_ids.get(call["call_id"]),
            )
            if call["kind"] == "logon" and call["session_id"]:
                self.logons[call["session_id"]].append(call["call_ts"])
        for call in calls:
            call["return_id"] = self.created.get(
                call["create_call_id"], call["return_id"]
            )
            code = self.verdicts[call["call_id"]] = getattr(
                self, f"on_{call['kind']}", lambda _: -1
            )(call)
            if code in FAILURE_EVENTS:
                self.events[(call["call_id"], *FAILURE_EVENTS[code])] += 1

    def roles(self, call):
        users = [
            user
            for user in self.tables["staff"]
            if user["login"] and user["login"].upper() == (call["login"] or "").upper()
        ]
        active_roles = {
            (grant["role"] or "").upper()
            for user in users
            for grant in user["roles"] or ()
            if grant and (grant["is_active"] or 0) > 0
        }
        return ROLES if "ADMIN" in active_roles else active_roles & ROLES

    def user_id(self, login):
        ids = [
            user["user_id"]
            for user in self.tables["staff"]
            if user["login"] and user["login"].upper() == (trim(login) or "").upper()
        ]
        return ids[0] if len(ids) == 1 else -1

    def logons_today(self, call):
        return sum(
            logon_ts <= call["call_ts"] and logon_ts.date() == call["call_ts"].date()
            for logon_ts in self.logons[call["session_id"]]
        )

    def claimed(self, ranges, but=None):
        return any(
            ranges_overlap(ranges, get_valid_bounds(other_return))
            for other_return in self.returns.values()
            if other_return["status"] != 400 and other_return is not but
        )

    def price(self, lot):
        return self.codes.get(("LOT", lot), {}).get("price")

    def resolve(self, serial):
        return next(
            (
                rows[0]
                for rows in (self.cards[serial], self.archive[serial])
                if len(rows) == 1
            ),
            None,
        )

    def version_status(self, card, lag):
        return (
            None
            if card["version"] is None
            else self.versions[card["card_id"]]
            .get(card["version"] - lag, {})
            .get("status")
        )

    def is_returnable(self, card):
        is_scrapped = (
            card["status"],
            self.version_status(card, 0),
            self.version_status(card, 1),
        ) == (10, 10, 5)
        scrapped_at = (
            is_scrapped
            and self.versions[card["card_id"]][card["version"]]["start_date"]
        )
        return (
            bool(scrapped_at)
            and scrapped_at >= SCRAP_CUTOFF
            and card["user_id"] == self.user_id("scrap_desk")
        )

    def worth(self, serial):
        cards = self.cards[serial]
        fraud_reports = self.frauds[serial]
        card_value = len(cards) == 1 and (
            cards[0]["balance"] or self.price(cards[0]["lot"])
        )
        return (
            card_value or (len(fraud_reports) == 1 and fraud_reports[0]["price"]) or 0
        )

    def has_subscriber(self, call):
        subscriptions = [
            row
            for row in self.tables["subscriptions"]
            if row["msisdn"] == (call["msisdn"] or -1) and row["etime"]
        ]
        return (
            sum(
                row["stime"] <= call["call_ts"] <= row["etime"] - timedelta(seconds=1)
                for row in subscriptions
            )
            == 1
        )

    def rows_of(self, return_id):
        return [row for row in self.queue if row["return_id"] == return_id]

    def is_complete(self, card_return):
        success_count = sum(
            row["result_code"] == "0" for row in self.rows_of(card_return["return_id"])
        )
        return (
            0
            < success_count
            == sum(high - low + 1 for low, high in get_valid_bounds(card_return))
        )

    def record(self, card_return, **updates):
        card_return.update(updates)
        self.history.append(
            (
                card_return["return_id"],
                *(card_return[name] for name in NO_CHANGE_SENTINELS),
            )
        )

    def on_logon(self, call):
        return 0

    def on_find(self, call):
        return (
            0 if self.has_subscriber(call) or call["visitor_id"] in self.visitors else 3
        )

    def on_result(self, call):
        for row in self.queue:
            if row["card_id"] == call["card_id"]:
                row.update(
                    result_code=call["result_code"],
                    result_message=call["result_message"],
                )
        return 0

    def on_stage(self, call):
        bounds = number(call["icc_min"]), number(call["icc_max"])
        if bounds == (0, 0):
            self.staged[call["session_id"]].clear()
        elif not self.logons_today(call):
            return (
                81003
                if any(
                    logon_ts <= call["call_ts"]
                    for logon_ts in self.logons[call["session_id"]]
                )
                else 81002
            )
        else:
            self.staged[call["session_id"]].append(bounds)
        return 0

    def on_check(self, call):
        low, high = number(call["icc_min"]), number(call["icc_max"]) or number(
            call["icc_min"]
        )
        low = high if low is None else low
        code = first_failure_code(
            (
                -98003,
                sum(
                    timedelta() <= call["call_ts"] - logon_ts <= timedelta(days=7)
                    for logon_ts in self.logons[call["session_id"]]
                )
                != 1,
            ),
            (10109, not self.roles(call)),
            (
                10991,
                any(
                    trim(call[bound]) and number(call[bound]) is None
                    for bound in ("icc_min", "icc_max")
                ),
            ),
            (10001, low is None),
        )
        code = (
            code
            or first_failure_code((10002, low > high), (10003, high - low >= 10_000))
            or self.judge_cards(low, high)
        )
        cart = self.carts[call["session_id"]]
        if code == 0 and not any(
            cart_low <= low and high <= cart_high for cart_low, cart_high in cart
        ):
            self.carts[call["session_id"]] = {
                (cart_low, cart_high)
                for cart_low, cart_high in cart
                if cart_low < low or cart_high > high
            } | {(low, high)}
        return code

    def judge_cards(self, low, high):
        serials = range(low, high + 1)
        fraud_reports = [report for serial in serials for report in self.frauds[serial]]
        non_fraud_cards = [
            card
            for serial in serials
            if not self.frauds[serial]
            for card in self.cards[serial]
        ]
        lots, fraud_lots = (
            {row["lot"] for row in rows} - {None}
            for rows in (non_fraud_cards, fraud_reports)
        )
        lot = min(lots or fraud_lots, default=None)
        all_eligible = all(
            card["status"] == 5 or self.is_returnable(card) for card in non_fraud_cards
        )
        return first_failure_code(
            (10001, not non_fraud_cards and not fraud_reports),
            (10012, len(non_fraud_cards) + len(fraud_reports) != len(serials)),
            (
                10006,
                not all_eligible
                and {card["status"] for card in non_fraud_cards} - {None} != {5},
            ),
            (
                10007,
                non_fraud_cards
                and not (
                    lots
                    and ("LOT", min(lots)) in self.codes
                    and ("LOT", max(lots)) in self.codes
                ),
            ),
            (10081, len(lots) > 1),
            (10082, len(fraud_lots) > 1),
            (10083, len(lots | fraud_lots) > 1),
            (10991, ("LOT", lot) not in self.codes),
            (10091, (self.price(lot) or 0) < 1),
            (10101, self.claimed([(low, high)])),
        )

    def on_create(self, call):
        items = re.findall("[^;]+", (call["range_list"] or "").replace(" ", ""))
        if code := first_failure_code(
            (20014, "SALES" not in self.roles(call)),
            (20002, not items),
            (20991, any(len(item) > 30 for item in items)),
        ):
            return code
        ranges = []
        for item in items:
            low, high = map(number, ((re.findall("[^-]+", item) or ["0"]) * 2)[:2])
            if None in (low, high):
                return 20991
            if code := first_failure_code(
                (20003, low == 0 or low > high), (20011, self.claimed([(low, high)]))
            ):
                return code
            ranges.append((low, high))
        staged_ranges = self.staged[call["session_id"]]
        code = first_failure_code(
            (20004, has_internal_overlap(ranges)),
            (
                20005,
                call["payment_type"] == 1
                and len(trim(call["bank_account"]) or "") != 23,
            ),
            (20006, call["payment_type"] == 1 and call["bank"] == 0),
            (20007, any(self.worth(low) < 1 for low, _ in ranges)),
            (
                20012,
                self.logons_today(call) != 1
                or len(staged_ranges) != len(ranges)
                or not set(staged_ranges) <= set(ranges),
            ),
        )
        if code == 0:
            priced_ranges = [
                {"range_min": low, "range_max": high, "denomination": self.worth(low)}
                for low, high in ranges
            ]
            card_return = self.returns[call["new_return_id"]] = {
                "return_id": call["new_return_id"],
                "ranges": priced_ranges,
            }
            accounts = {
                "bank_account": trim(call["bank_account"] or "?"),
                "person_account": trim(call["person_account"]),
            }
            self.record(
                card_return,
                status=100,
                bank=call["bank"],
                payment_type=call["payment_type"],
                **accounts,
            )
            self.created[call["call_id"]] = card_return["return_id"]
            self.new_visitors += call["visitor_id"] not in self.visitors
            staged_ranges.clear()
            self.carts[call["session_id"]].clear()
        return code

    def settle(self, card_return, restoring):
        """Return the (card, next status) pairs for each range, or None if the return cannot be settled."""
        plan = []
        for low, high in get_valid_bounds(card_return):
            plan.append([])
            for card in map(self.resolve, range(low, high + 1)):
                status = card and card["status"]
                if card and "icc" in card:
                    previous_status = self.version_status(card, 1)
                    status = (
                        10
                        if not restoring
                        else (
                            previous_status
                            if status == 10 and previous_status is not None
                            else status
                        )
                    )
                if (status == 10) if restoring else (status not in (9, 10)):
                    return None
                plan[-1] += [(card, status)] if card else []
        return plan or None

    def on_change(self, call):
        card_return = self.returns.get(call["return_id"])
        roles = self.roles(call)
        if card_return is None:
            return 30991
        updates = {
            name: card_return[name] if call[name] in (None, *sentinels) else call[name]
            for name, sentinels in NO_CHANGE_SENTINELS.items()
        }
        old_status = card_return["status"]
        new_status = updates["status"]
        payment_unchanged = all(
            updates[name] is not None and updates[name] == card_return[name]
            for name in ("bank", "bank_account", "payment_type")
        )
        payment_unchanged = payment_unchanged and (
            updates["person_account"] or "?"
        ) == (card_return["person_account"] or "?")
        is_valid_transition = new_status in (
            self.codes.get(("STATUS", old_status), {}).get("next_codes") or ()
        )
        plan = (
            self.settle(card_return, restoring=old_status == 300)
            if old_status != new_status and 300 in (old_status, new_status)
            else []
        )
        code = first_failure_code(
            (30001, call["status"] == old_status and payment_unchanged),
            (30021, old_status == new_status == 400),
            (30022, old_status == new_status != 100),
            (30002, updates["payment_type"] == 2 and new_status == 200),
            (30003, updates["payment_type"] == 1 and updates["bank"] == 0),
            (
                30032,
                updates["payment_type"] == 1
                and updates["bank_account"]
                and len(updates["bank_account"]) != 23,
            ),
            (
                30004,
                old_status != new_status
                and not is_valid_transition
                and not (
                    "IT" in roles
                    and old_status in (300, 400)
                    and new_status in (100, 200)
                ),
            ),
            (30034, {old_status, new_status} == {100, 150} and "SECURITY" not in roles),
            (30035, new_status == 200 and "FINANCE" not in roles),
            (30036, new_status == 300 and not roles & {"SALES", "FINANCE"}),
            (30037, old_status == 300 and "SALES" not in roles),
            (30011, old_status == 400 and self.claimed(get_valid_bounds(card_return))),
            (30051, new_status == 300 and (plan is None or old_status == 400)),
            (30052, plan is None),
        )
        for low, high in (
            get_valid_bounds(card_return)
            if code in (30051, 30052) and old_status != 400
            else ()
        ):
            failed = (
                self.settle(
                    {"ranges": [{"range_min": low, "range_max": high}]},
                    restoring=old_status == 300,
                )
                is None
            )
            self.events[
                call["call_id"],
                "settlement",
                (1500 if old_status == 300 else 1400) + 51 * failed,
            ] += 1
        if code == 0:
            self.record(card_return, **updates)
            self.carry_out(plan, call)
            if new_status == 400:
                self.ledger = {
                    card_id: return_id
                    for card_id, return_id in self.ledger.items()
                    if return_id != card_return["return_id"]
                }
        return code

    def carry_out(self, plan, call):
        restoring = call["status"] != 300
        candidate_card_ids = set()
        for card_updates in plan:
            self.events[call["call_id"], "settlement", 1500 if restoring else 1400] += 1
            if call["status"] != 400 and any(
                (card["status"] == 10) == restoring for card, _ in card_updates
            ):
                candidate_card_ids |= {card["card_id"] for card, _ in card_updates}
        for card_id in candidate_card_ids:
            if self.ledger.setdefault(card_id, call["return_id"]) != call["return_id"]:
                self.events[call["call_id"], "ledger", 2001] += 1
        for card, status in (
            update for card_updates in plan for update in card_updates
        ):
            if card["status"] != status:
                self.add_version(card, status, call)

    def add_version(self, card, status, call):
        versions = self.versions[card["card_id"]]
        call_ts = call["call_ts"]
        if versions:
            versions[max(versions)]["end_date"] = min(
                versions[max(versions)]["end_date"] or call_ts, call_ts
            )
        version = max({card["version"], *versions} - {None}, default=0) + 1
        card.update(status=status, version=version, user_id=self.user_id(call["login"]))
        versions[version] = {
            **card,
            "start_date": call_ts,
            "end_date": OPEN_END_DATE,
            "archived_icc": None,
        }
        self.tables["card_history"].append(versions[version])

    def on_activate(self, call):
        card_return = self.returns.get(
            call["return_id"], {"return_id": None, "status": None, "ranges": None}
        )
        ranges = get_valid_bounds(card_return)
        code = first_failure_code(
            (70006, not 66_000_000 <= (call["msisdn"] or 0) <= 69_999_999),
            (70007, not self.has_subscriber(call)),
            (
                70008,
                card_return["status"] != 400
                and (
                    has_internal_overlap(ranges)
                    or self.claimed(ranges, but=card_return)
                ),
            ),
            (
                70005,
                any(
                    abs(row["start_date"] - call["call_ts"]) < timedelta(seconds=30)
                    for row in self.rows_of(call["return_id"])
                ),
            ),
            (70003, card_return["status"] != 150),
            (70004, self.is_complete(card_return)),
        )
        cards = (
            []
            if code
            else [
                self.resolve(serial)
                for low, high in sorted(ranges)
                for serial in range(low, high + 1)
            ]
        )
        other_return_card_ids = {
            row["card_id"]
            for row in self.queue
            if row["return_id"] != call["return_id"]
        }
        for card in cards:
            code = code or first_failure_code(
                (70002, not card or card["status"] != 5),
                (70001, card and card["card_id"] in other_return_card_ids),
            )
        if code == 0:
            self.last_attempt += 1
            attempt = {
                "activation_id": self.last_attempt,
                "return_id": call["return_id"],
                "start_date": call["call_ts"],
            }
            self.queue = [
                row
                for row in self.queue
                if row["return_id"] != call["return_id"]
                or (row["result_code"] and row["result_message"])
            ]
            self.queue += [
                defaultdict(lambda: None, attempt, card_id=card["card_id"])
                for card in cards
            ]
            self.record(card_return, status=500)
        return code

    def close_finished(self):
        for return_id, card_return in sorted(self.returns.items()):
            rows = self.rows_of(return_id)
            is_overdue = any(
                row["committed"] is None
                and abs(row["start_date"] - SNAPSHOT_TIME) > timedelta(seconds=5)
                for row in rows
            )
            if is_overdue and self.is_complete(card_return):
                self.record(card_return, status=600)
                for row in rows:
                    row["committed"] = 1
