import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rangeledger.llm.sharding import (
    assign_shards,
    approve_moves,
    assign_document_shards,
    shard_report,
    write_shards,
)
from tests.llm.support import CONFLICTING_COLUMNS, make_corpus
from tests.support import make_df, rows_of

pytestmark = pytest.mark.concurrent

NODES = "doc_id long, size long"
LINKS = "one long, other long"


def validate_and_get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero and return the total size per shard."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_report_balances_shards_and_colocates_duplicates(
    spark, sample_dir, sample_documents
):
    rows = shard_report(spark.newSession(), sample_dir).collect()
    texts = {row["doc_id"]: row["text"].encode() for row in sample_documents}
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in texts.items()
    )
    shard_sizes = validate_and_get_shard_sizes(rows)
    assert set(shard_sizes) == set(range(8))
    assert all(
        abs(size - shard_sizes.total() / 8) <= max(row.size for row in rows)
        for size in shard_sizes.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_colocates_communities_within_shard_capacity(spark):
    rng = random.Random(0)
    session = spark.newSession()
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(1200)
        for _ in range(4)
    ]
    edges += [(rng.randrange(1200), rng.randrange(1200)) for _ in range(100)]
    nodes_df = make_df(
        session, NODES, [(node, rng.randint(1, 9)) for node in range(1200)]
    )
    rows = assign_shards(
        nodes_df, make_df(session, LINKS, edges), shards=4, slack=0.02, rounds=8
    ).collect()
    shard_by_id = {row.doc_id: row.shard for row in rows}
    shard_sizes = validate_and_get_shard_sizes(rows)
    assert np.mean([shard_by_id[src] != shard_by_id[dst] for src, dst in edges]) < 0.15
    assert max(shard_sizes.values()) <= 1.02 * shard_sizes.total() / 4


def test_oversized_group_is_split_and_written_across_shards(session, output_dir):
    docs_df = make_corpus(
        session,
        [
            (doc_id, "same" if doc_id % 3 == 0 else f"{doc_id:04d}")
            for doc_id in range(600)
        ],
    )
    assignments_df = assign_document_shards(docs_df)
    assert all(
        abs(size - 375) <= 5
        for size in validate_and_get_shard_sizes(assignments_df.collect()).values()
    )
    write_shards(docs_df, assignments_df, output_dir)
    written_rows = pq.read_table(output_dir).to_pylist()
    written_assignments = [
        (row["shard"], row["slot"], row["doc_id"]) for row in written_rows
    ]
    assert written_assignments == rows_of(assignments_df, "shard", "slot", "doc_id")
    assert all(written_rows[0][name] == f"my {name}" for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize(
    ("texts", "copies", "spread"), [(800, 20, 0), (64, 50, 0), (300, 5, 200)]
)
def test_all_duplicate_corpus_is_balanced_without_splitting_groups(
    spark, texts, copies, spread
):
    rng = random.Random(0)
    unique_texts = [
        f"{i:05d}".ljust(250 + rng.randint(0, spread)) for i in range(texts)
    ]
    rows = assign_document_shards(
        make_corpus(spark.newSession(), enumerate(unique_texts * copies))
    ).collect()
    shard_sizes = validate_and_get_shard_sizes(rows)
    assert len({(row.text_crc32, row.shard) for row in rows}) == texts
    assert len(shard_sizes) == 8 and all(
        abs(size * 8 / shard_sizes.total() - 1) <= 0.01 for size in shard_sizes.values()
    )


@pytest.mark.parametrize(
    ("cliques", "bridges", "slack"),
    [((3, 3, 2, 2, 2), [], 0.01), ((6, 6), [(0, 11)], 0.5)],
)
def test_edge_cut_matches_brute_force_on_small_graphs(spark, cliques, bridges, slack):
    session = spark.newSession()
    clique_bounds = pairwise(accumulate(cliques, initial=0))
    edges = [
        *bridges,
        *(
            edge
            for start, end in clique_bounds
            for edge in combinations(range(start, end), 2)
        ),
    ]
    assignments_df = assign_shards(
        make_df(session, NODES, enumerate([1] * 12)),
        make_df(session, LINKS, edges),
        2,
        slack,
    )
    actual = [shard for _, shard in rows_of(assignments_df, "doc_id", "shard")]
    balanced_assignments = [
        list(assignment)
        for assignment in product((0, 1), repeat=12)
        if abs(sum(assignment) - 6) <= 6 * slack
    ]
    cut_sizes = [
        sum(assignment[src] != assignment[dst] for src, dst in edges)
        for assignment in balanced_assignments
    ]
    assert cut_sizes[balanced_assignments.index(actual)] == min(cut_sizes)


def test_moves_respect_minimum_shard_size():
    moves = pa.table(
        {"shard": [0, 0], "target": [1, 2], "priority": [1, 0], "size": [1, 1]}
    )
    assert approve_moves(moves, np.array([10.0, 10, 10]), 11, 9)[1].tolist() == [
        9,
        10,
        11,
    ]


def test_write_preserves_duplicate_rows_and_null_ids(spark, output_dir):
    rows = [(None, "a"), (None, "a"), (1, "b"), (1, "b"), (2, "b"), (3, None)]
    docs_df = make_corpus(spark.newSession(), rows)
    write_shards(docs_df, assign_document_shards(docs_df, shards=2), output_dir)
    assert Counter(
        (row["doc_id"], row["text"]) for row in pq.read_table(output_dir).to_pylist()
    ) == Counter(rows)


def test_moves_respect_capacity_and_allow_swaps():
    moves = pa.table(
        {
            "shard": [0, 1, 0, 2],
            "target": [1, 0, 1, 0],
            "priority": [0, 0, 1, 1],
            "size": [5, 5, 3, 2],
        }
    )
    approved_moves, shard_sizes = approve_moves(moves, np.array([10.0, 10, 10]), 11)
    assert approved_moves["priority"].to_pylist() == [
        0,
        0,
    ] and shard_sizes.tolist() == [10, 10, 10]


def test_assignment_of_dirty_graph_is_independent_of_row_order(spark):
    session = spark.newSession()
    nodes = [
        (None, 3),
        (None, 3),
        (1, None),
        (2, 0),
        (3, 2),
        (3, 2),
        *((doc_id, 2) for doc_id in range(4, 40)),
    ]
    edges_df = make_df(
        session, LINKS, [(1, 1), (1, None), (2, 99), (3, 4), (4, 3), (3, 4)]
    )
    forward_df, reversed_df = (
        assign_shards(make_df(session, NODES, nodes[::step]), edges_df, 2)
        for step in (1, -1)
    )
    rows = forward_df.collect()
    assert rows_of(forward_df) == rows_of(reversed_df) and Counter(
        row[:2] for row in rows
    ) == Counter(nodes)
    assert (
        len(validate_and_get_shard_sizes(rows)) == 2
        and len({row.shard for row in rows if row.doc_id in (3, 4)}) == 1
    )


def test_null_empty_and_long_texts(spark):
    docs_df = make_corpus(
        spark.newSession(), [(1, None), (2, ""), (3, "é" * 1_000_000)]
    )
    expected = [
        (1, 1, 0),
        (2, 1, 0),
        (3, 2_000_001, zlib.crc32("é".encode() * 1_000_000)),
    ]
    assert (
        rows_of(assign_document_shards(docs_df), "doc_id", "size", "text_crc32")
        == expected
    )


def test_empty_input(session):
    assert assign_document_shards(make_corpus(session, [])).count() == 0
