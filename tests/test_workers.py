"""Test that the activation worker stream matches sequential processing of polls and results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from rangeledger.definitions import get_sql_definition
from rangeledger.sources.tables import Tables
from rangeledger.streaming.workers import serve_activation_workers
from tests.serial_desk import get_valid_bounds
from tests.small_desk import (
    PHONE,
    CallLog,
    make_return,
    make_card,
    make_queue_row,
    write_desk,
)
from tests.support import add_file, ago, to_multiset, read_tables, rows_of, run_sql

pytestmark = pytest.mark.concurrent

QUEUE_COLUMNS = [
    "activation_id",
    "card_id",
    "result_code",
    "result_message",
    "last_selected",
    "committed",
]


def simulate_events_sequentially(tables, batch_size):
    """Replay polls and results in order and return the expected events, excluding PINs. Mutates queue rows in place."""
    queue = tables["activation_cards"]
    events = []
    closed_return_ids = set()
    card_counts = {
        row["return_id"]: sum(high - low + 1 for low, high in get_valid_bounds(row))
        for row in tables["card_returns"]
    }
    event_log = {
        (call["call_ts"], 0, call["call_id"]): call
        for call in tables["desk_calls"]
        if call["kind"] == "result"
    }
    event_log |= {
        (poll["poll_ts"], 1, poll["poll_id"]): poll for poll in tables["worker_polls"]
    }
    for (event_ts, is_poll, _), event in sorted(event_log.items()):
        if not is_poll:
            for row in (row for row in queue if row["card_id"] == event["card_id"]):
                row.update(
                    result_code=event["result_code"],
                    result_message=event["result_message"],
                )
            continue
        visible_rows = [row for row in queue if row["start_date"] <= event_ts]
        success_counts = Counter(
            row["return_id"] for row in visible_rows if row["result_code"] == "0"
        )
        close_cutoff, lease_cutoff = event_ts - timedelta(
            seconds=5
        ), event_ts - timedelta(seconds=30)
        for return_id in {
            row["return_id"]
            for row in visible_rows
            if row["committed"] is None and row["start_date"] < close_cutoff
        }:
            if (
                0 < success_counts[return_id] == card_counts.get(return_id)
                and return_id not in closed_return_ids
            ):
                closed_return_ids.add(return_id)
                events.append(
                    ("close", *event.values(), return_id, None, None, None, None)
                )
                for row in (row for row in queue if row["return_id"] == return_id):
                    row["committed"] = 1
        leased_card_ids = {
            row["card_id"]
            for row in visible_rows
            if row["last_selected"] and row["last_selected"] >= lease_cutoff
        }
        eligible_rows = [
            row
            for row in visible_rows
            if not (
                row["result_code"]
                or row["result_message"]
                or row["card_id"] in leased_card_ids
            )
        ]
        eligible_rows = [row for row in eligible_rows if row["msisdn"] is not None]
        eligible_rows.sort(
            key=lambda row: (row["activation_id"], row["serial"], row["card_id"])
        )
        for row in (
            row
            for row in eligible_rows[:batch_size]
            if row["activation_id"] == eligible_rows[0]["activation_id"]
        ):
            row["last_selected"] = event_ts
            lease_fields = map(
                row.get, ["return_id", "activation_id", "card_id", "serial", "msisdn"]
            )
            events.append(("lease", *event.values(), *lease_fields))
    return events


def assert_matches_sequential_simulation(events_df, data_dir, output_dir, batch_size):
    tables = read_tables(data_dir)
    output_tables = Tables(events_df.sparkSession, output_dir)
    expected = simulate_events_sequentially(tables, batch_size)
    assert to_multiset(events_df.drop("pin")) == Counter(expected)
    assert {event[0] for event in expected} == {"lease", "close"}
    assert (
        max(Counter(event[5:7] for event in expected if event[0] == "lease").values())
        > 1
    )

    expected_queue = (
        tuple(None if row[name] == "" else row[name] for name in QUEUE_COLUMNS)
        for row in tables["activation_cards"]
    )
    assert to_multiset(
        output_tables["activation_cards"].select(*QUEUE_COLUMNS)
    ) == Counter(expected_queue)
    expected_closures = sorted(
        (event[2], event[4], 600) for event in expected if event[0] == "close"
    )
    history = rows_of(
        output_tables["return_history"],
        "history_id",
        "history_date",
        "return_id",
        "status",
    )
    assert [
        row[1:] for row in history[len(tables["return_history"]) :]
    ] == expected_closures
    assert {row[1:] for row in expected_closures} <= set(
        rows_of(output_tables["card_returns"], "return_id", "status")
    )
    selections = set(
        rows_of(
            output_tables["worker_events"].where("event = 'lease'"),
            "poll_id",
            "selection_id",
        )
    )
    assert all(len(set(ids)) == len(selections) for ids in zip(*selections))


def test_sample_polls_match_sequential_simulation(spark, sample_dir, output_dir):
    events_df = serve_activation_workers(spark, sample_dir, output_dir)
    assert_matches_sequential_simulation(events_df, sample_dir, output_dir, 10)
    pins = run_sql(get_sql_definition("card_pins"), sample_dir).select(
        ["serial", "pin"]
    )
    assert set(rows_of(events_df.where("event = 'lease'"), "serial", "pin")) <= set(
        to_multiset(pins)
    )


def make_high_contention_tables(rng, offsets_seconds):
    """Build tables with many activation attempts for a few cards, plus polls and results around the given time offsets."""

    def random_timestamp():
        return ago(
            seconds=-rng.choice(offsets_seconds)
            - rng.choice([0, 0, 1, -5, -6, -30, -31])
        )

    queue = []
    returns = [
        make_return(return_id, 500, (3 * return_id, 3 * return_id + return_id % 4))
        for return_id in range(1, 12)
    ]
    for activation_id in range(1, 17):
        return_id, start_date = activation_id % 13, rng.choice(
            [ago(days=1), ago(days=1), random_timestamp()]
        )
        for serial in range(3 * return_id, 3 * return_id + return_id % 4 + 1):
            state = {
                "result_code": rng.choice([None, None, "", "0"]),
                "msisdn": rng.choice([PHONE] * 6 + [None]),
            }
            state["last_selected"] = rng.choice([None, None, None, random_timestamp()])
            queue.append(
                make_queue_row(
                    activation_id, return_id, serial, start_date=start_date, **state
                )
            )
    results = CallLog()
    for _ in range(50):
        result_fields = {"result_code": rng.choice(["0", "0", "9", None, None])}
        results.add(
            "result",
            card_id=rng.randrange(40),
            call_ts=random_timestamp(),
            **result_fields,
        )
    timestamps = [
        ago(seconds=-offset)
        for offset in offsets_seconds
        for _ in range(rng.randint(1, 3))
    ]
    poll_ids = rng.sample(range(10_000), len(timestamps))
    polls = [
        {"poll_id": poll_id, "poll_ts": poll_ts, "worker_id": rng.choice([1, 2, None])}
        for poll_id, poll_ts in zip(poll_ids, timestamps)
    ]
    return {"activation_cards": queue, "card_returns": returns}, polls, results


def test_output_is_independent_of_input_file_layout(cluster, tmp_path, output_dir):
    rng = random.Random(1)
    tables, polls, results = make_high_contention_tables(
        rng, [0, 30, 31, 62, 100, 120, 200]
    )
    data_dir = write_desk(tmp_path, **tables)
    for table_name, rows in (("worker_polls", polls), ("desk_calls", results)):
        rng.shuffle(rows)
        add_file(data_dir, table_name, rows[:10])
        add_file(data_dir, table_name, rows[5:])
    events_df = serve_activation_workers(
        cluster, data_dir, output_dir, batch_size=2, files_per_batch=1
    )
    assert_matches_sequential_simulation(events_df, data_dir, output_dir, 2)


def test_ordered_events_can_span_multiple_runs_and_chunks(spark, tmp_path, output_dir):
    offsets_seconds = [
        100 * index + offset for index in range(36) for offset in (0, 30)
    ]
    tables, polls, results = make_high_contention_tables(
        random.Random(2), offsets_seconds
    )
    data_dir = write_desk(tmp_path, **tables)
    cutoff_ts = ago(seconds=-330)
    for is_second_run in (False, True):
        add_file(
            data_dir,
            "worker_polls",
            [poll for poll in polls if (poll["poll_ts"] > cutoff_ts) <= is_second_run],
        )
        add_file(
            data_dir,
            "desk_calls",
            [
                call
                for call in results
                if (call["call_ts"] > cutoff_ts) == is_second_run
            ],
        )
        events_df = serve_activation_workers(spark, data_dir, output_dir, batch_size=3)
    assert_matches_sequential_simulation(events_df, data_dir, output_dir, 3)


def make_poll_records(offset_seconds, *worker_ids):
    return [
        {
            "poll_id": 100 * offset_seconds + index,
            "poll_ts": ago(seconds=-offset_seconds),
            "worker_id": worker_id,
        }
        for index, worker_id in enumerate(worker_ids)
    ]


def test_workers_fully_activate_large_return(spark, tmp_path, output_dir):
    serials, results = range(1, 151), CallLog()
    data_dir = write_desk(
        tmp_path,
        [make_card(serial) for serial in serials],
        activation_cards=[make_queue_row(1, 1, serial) for serial in serials],
        card_returns=[make_return(1, 500, (1, 150))],
    )
    for offset_seconds, worker_ids, expected in [
        (0, [1, None, 3, 1], {1: 60, None: 60, 3: 30}),
        (31, [2, 2], {2: 30}),
    ]:
        add_file(
            data_dir, "worker_polls", make_poll_records(offset_seconds, *worker_ids)
        )
        events_df = serve_activation_workers(spark, data_dir, output_dir, batch_size=60)
        leases = events_df.where(f"poll_id >= {100 * offset_seconds}").collect()
        assert Counter(lease.worker_id for lease in leases) == expected
        assert len({lease.card_id for lease in leases}) == len(leases)
        for lease in leases:
            assert (lease.msisdn, lease.pin, lease.serial) == (
                PHONE,
                f"pin{lease.card_id}",
                lease.card_id,
            )
            # Worker 3 never reports results, so its leases expire.
            if lease.worker_id != 3:
                results.add("result", card_id=lease.card_id, result_code="0")
        add_file(data_dir, "desk_calls", results)
    add_file(data_dir, "worker_polls", make_poll_records(32, 1, 2))
    events_df = serve_activation_workers(spark, data_dir, output_dir)
    assert to_multiset(events_df.select("event")) == {("lease",): 180, ("close",): 1}
    assert rows_of(Tables(spark, output_dir)["card_returns"], "status") == [(600,)]


def test_late_poll_uses_latest_timestamp_without_overlapping_leases(
    spark, tmp_path, output_dir
):
    queue = [
        *(make_queue_row(1, 1, serial) for serial in (1, 2, 3)),
        *(make_queue_row(2, 2, serial) for serial in (3, 4)),
    ]
    data_dir = write_desk(
        tmp_path, activation_cards=queue, worker_polls=make_poll_records(100, 1)
    )
    serve_activation_workers(spark, data_dir, output_dir, batch_size=2)
    add_file(
        data_dir,
        "worker_polls",
        [
            *make_poll_records(100, 1),
            *make_poll_records(10, 2, 3, 4),
            *make_poll_records(130, 5),
            *make_poll_records(131, 6),
        ],
    )
    serve_activation_workers(spark, data_dir, output_dir, batch_size=2)

    leases_by_card = defaultdict(list)
    events_df = Tables(spark, output_dir)["worker_events"]
    for lease_ts, card_id, worker_id in rows_of(
        events_df, "last_selected", "card_id", "worker_id"
    ):
        leases_by_card[card_id].append(((lease_ts - ago()).total_seconds(), worker_id))
    assert leases_by_card == {
        1: [(100, 1), (131, 6)],
        2: [(100, 1), (131, 6)],
        3: [(100, 2)],
        4: [(100, 3)],
    }


@pytest.mark.parametrize("moment", ["before", "after"])
def test_restart_after_interrupted_commit_leases_each_card_once(
    spark, tmp_path, output_dir, stops, moment
):
    data_dir = write_desk(
        tmp_path,
        activation_cards=[make_queue_row(1, 1, 1), make_queue_row(2, 2, 2)],
        worker_polls=make_poll_records(0, 1),
    )
    stops[output_dir, "poll_clock"] = moment
    with pytest.raises(InterruptedError):
        serve_activation_workers(spark, data_dir, output_dir)
    assert rows_of(
        serve_activation_workers(spark, data_dir, output_dir), "poll_id", "card_id"
    ) == [(0, 1)]


def test_results_are_applied_even_without_polls(spark, tmp_path, output_dir):
    results = CallLog()
    results.add("result", card_id=1, result_code="0")
    data_dir = write_desk(
        tmp_path, activation_cards=[make_queue_row(1, 1, 1)], desk_calls=results
    )
    assert serve_activation_workers(spark, data_dir, output_dir).isEmpty()
    assert rows_of(
        Tables(spark, output_dir)["activation_progress"], "activated", "pending"
    ) == [(1, 0)]
