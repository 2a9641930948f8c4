"""All chat turns in this module are synthetic."""

import heapq
import random
from collections import Counter
from contextlib import closing
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rangeledger.llm.prefix_trie import (
    _build_sharded_nodes,
    _assign_trie_nodes,
    build_trie,
    conversation_steps,
    shared_prefix_report,
)
from rangeledger.llm.time_forward import SpillingQueue
from tests.llm.plain import digest, summarize_trie, group_turns_by_conversation
from tests.llm.support import make_corpus
from tests.support import to_multiset, rows_of

pytestmark = pytest.mark.concurrent

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_branching_conversations(seed, num_conversations):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            turn,
            rng.choice(["user"] * 9 + ["tool"]),
            rng.choice(["hi", "hi", "é🙂", "goodbye"]),
        )
        for conv_id in rng.sample(range(-1000, 1000), num_conversations)
        for turn in range(rng.randint(1, 8))
    ]


def assert_trie(session, rows, **trie_options):
    summary_df = build_trie(
        conversation_steps(make_corpus(session, rows, TURN_SCHEMA)), **trie_options
    ).summary()
    assert to_multiset(summary_df) == Counter(
        summarize_trie(group_turns_by_conversation(rows))
    )


def test_trie_matches_hand_computed_example(session):
    texts = {
        9: ["hello", "yes"],
        10: ["hello", "yes"],
        2: ["hello", "no", "why"],
        7: ["hello"],
        8: ["yes"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in texts.items()
        for turn, text in enumerate(turns)
    ]
    assert rows_of(
        build_trie(
            conversation_steps(make_corpus(session, rows, TURN_SCHEMA))
        ).summary()
    ) == [
        (2, 0, None, 5, 2, 3, 18, digest("")),
        (2, 1, 2, 4, 2, 2, 18, digest("7")),
        (2, 2, 2, 1, 1, 1, 0, digest("")),
        (2, 3, 2, 1, 0, 1, 0, digest("2")),
        (8, 1, 2, 1, 0, 1, 0, digest("8")),
        (9, 2, 2, 2, 0, 1, 3, digest("9,10")),
    ]


def test_sample_report_matches_reference(session, sample_dir):
    rows = (
        tuple(row.values())
        for row in pq.read_table(Path(sample_dir) / "conversations.parquet").to_pylist()
    )
    assert to_multiset(shared_prefix_report(session, sample_dir)) == Counter(
        summarize_trie(group_turns_by_conversation(rows))
    )


@pytest.mark.parametrize("shard_steps", [1, 12, 10**6])
def test_sharding_and_spilling_do_not_change_trie(session, shard_steps):
    assert_trie(
        session,
        make_branching_conversations(shard_steps, 400),
        shard_steps=shard_steps,
        queue_entries=3,
    )


def test_handles_heavily_duplicated_and_very_long_conversations(session):
    duplicate_rows = [(conv_id, 0, "user", "same") for conv_id in range(2000, 11_000)]
    long_conv_rows = [
        (conv_id, turn, "user", "on")
        for conv_id in (1500, 1501)
        for turn in range(conv_id)
    ]
    assert_trie(
        session,
        [*duplicate_rows, *long_conv_rows, *make_branching_conversations(0, 300)],
        shard_steps=200,
    )


def test_shard_size_and_upper_tier_shard_count_are_bounded(session):
    long_conv_rows = [(5000, turn, "user", "on") for turn in range(2000)]
    fan_out_rows = [
        (conv_id, turn, "user", f"{conv_id * turn}")
        for conv_id in range(2000, 3000)
        for turn in range(2)
    ]
    steps_df = conversation_steps(
        make_corpus(
            session,
            [*long_conv_rows, *fan_out_rows, *make_branching_conversations(0, 400)],
            TURN_SCHEMA,
        )
    )
    shards = (
        _build_sharded_nodes(_assign_trie_nodes(steps_df, 50), 50, 50)
        .groupBy("shard", "tier")
        .count()
        .collect()
    )
    assert max(shard["count"] for shard in shards) <= 50
    assert 40 <= sum(shard.tier > 0 for shard in shards) <= 2 * steps_df.count() / 50


def test_edge_case_rows(session):
    rows = [
        (None, 0, "user", "lost"),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, None, "user", "first"),
    ]
    rows += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        (4, 0, "user", "a"),
        (4, 1, "user", "a"),
    ]
    rows += [
        (5, 0, "us", "er:"),
        (6, 0, "user", ":"),
        *((conv_id, 0, "user", "x" * 2_000_000) for conv_id in (7, 8)),
    ]
    assert_trie(
        session, [*rows, (9, 0, "user", "x" * 2_000_000 + "y"), (10, 0, "", "")]
    )


def test_conversations_round_trip_through_trie(session):
    rows = make_branching_conversations(1, 100)
    conversations_df = make_corpus(session, rows, TURN_SCHEMA)
    trie = build_trie(conversation_steps(conversations_df, size=F.lit(1)))
    nodes = {row.node: row for row in trie.with_turns(conversations_df).collect()}
    expected = group_turns_by_conversation(rows)
    for conv_id, node in trie.ends.collect():
        turns = []
        while nodes[node].parent:
            turns.insert(0, (nodes[node].role, nodes[node].text))
            node = nodes[node].parent
        assert turns == expected.pop(conv_id)
    assert not expected and nodes[node].saved_tokens == len(rows) - (len(nodes) - 1)


def test_empty_input(session):
    assert_trie(session, [])


def test_spilling_queue_matches_heap_order_and_removes_spill_files(tmp_path):
    rng, heap = random.Random(0), []
    with closing(SpillingQueue(tmp_path.as_uri(), 1500)) as queue:
        for now in range(20_000):
            entry = (now + rng.randint(0, 15_000), rng.choice([-(2**63), 0, 2**63 - 1]))
            queue.push(entry)
            heapq.heappush(heap, entry)
            popped = list(queue.pop_below((now, 1)))
            assert popped == [heapq.heappop(heap) for _ in popped] and all(
                min_entry >= (now, 1) for min_entry in heap[:1]
            )
        assert len(list(tmp_path.iterdir())) == queue.spills > 5
    assert not list(tmp_path.iterdir())
