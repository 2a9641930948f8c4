"""Test that ordered operators match sequential results when a single key spans multiple partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rangeledger.operators.components import connected_components
from rangeledger.operators.lookups import lookup_join
from rangeledger.operators.ordered import (
    with_row_number,
    with_running_aggregates,
    with_previous,
)
from tests.support import make_df, rows_of


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture(scope="module")
def many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def random_skewed_key(rng, *other_keys):
    return rng.choice([5] * 2 * len(other_keys) + list(other_keys))


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates(many_tasks, draw, inclusive):
    rows = [
        (
            position,
            random_skewed_key(draw, None, 1, 9),
            draw.choice([None, *range(-5, 9)]),
        )
        for position in range(300)
    ]
    df = make_df(many_tasks, "place long, key long, total long", rows).selectExpr(
        "*", "total AS lowest"
    )
    expected = []
    for position, key, _ in rows:
        window_values = [
            value
            for _, other_key, value in rows[: position + inclusive]
            if other_key == key and value is not None
        ]
        expected.append(
            (
                position,
                key,
                sum(window_values) if window_values else None,
                min(window_values, default=None),
            )
        )
    assert (
        rows_of(
            with_running_aggregates(
                df, ["key"], ["place"], {"total": "sum", "lowest": "min"}, inclusive
            )
        )
        == expected
    )


def test_with_row_number_splits_hot_key_across_partitions(many_tasks):
    numbered_df = with_row_number(
        many_tasks.range(9000).selectExpr("id", "1 AS key"), ["id"], "n", ["key"]
    )
    assert numbered_df.where("n != id + 1").isEmpty()
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in rows_of(numbered_df.select(F.spark_partition_id(), "n"))
    )
    assert max(partition_sizes.values()) < 9000 / 2


def test_with_previous_keeps_nulls(many_tasks):
    df = make_df(
        many_tasks,
        "key long, place long, value string",
        [(1, 1, "a"), (1, 2, None), (1, 3, "c"), (2, 4, "d")],
    )
    result_df = with_previous(df, ["key"], "place", "value", "before")
    assert rows_of(result_df, "place", "before") == [
        (1, None),
        (2, "a"),
        (3, None),
        (4, None),
    ]


@pytest.mark.parametrize("last_pass_edges", [0, 600, 2000])
def test_connected_components_on_chain_and_star_graphs(cluster, draw, last_pass_edges):
    chain = draw.sample(range(-500, 500), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1500, 2000)),
        (3000, 3000),
        (3001, None),
    ]
    expected = [
        *((node, -500) for node in range(-500, 500)),
        *((node, 1500) for node in range(1500, 2001)),
    ]
    assert (
        rows_of(
            connected_components(
                make_df(cluster, "a long, b long", edges), last_pass_edges
            )
        )
        == expected
    )


def admit_sequentially(claims):
    claimed_serials, admitted = set(), []
    for sequence_number, *bounds in sorted(claims):
        serials = {serial for low, high in bounds for serial in range(low, high + 1)}
        if not serials & claimed_serials:
            claimed_serials |= serials
            admitted.append((sequence_number,))
    return admitted


def test_lookup_join_allows_aqe_skew_optimization(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = session.range(1, 200_001, 1, 8).selectExpr(
        "IF(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    ).selectExpr("max(payload)", "max(count)")
    assert joined_df.collect()[0][1] == 150_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
