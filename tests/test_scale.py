"""Test that jobs avoid redundant scans of large tables, handle key skew and limit write amplification."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.jobs import JOBS
from rangeledger.operators.intervals import join_points
from rangeledger.operators.lookups import hot_key_lookup_join
from rangeledger.operators.salting import auto_salted_join
from rangeledger.sources.tables import Tables
from tests.small_desk import (
    CallLog,
    make_return,
    make_history_row,
    make_card,
    make_queue_row,
    write_desk,
)
from tests.support import add_file, ago, rows_of


def assert_partitions_balanced(df, expected_count):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) < 0.4 * expected_count
    )


@pytest.mark.concurrent
def test_join_points_splits_hot_range_across_partitions(spark):
    ranges_df = spark.range(45_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS range_min", "range_min + 9"
    )
    joined_df = join_points(
        ranges_df.toDF("id", "range_min", "range_max"),
        spark.range(50_000).toDF("serial"),
    )
    assert (
        joined_df.select("id", "serial").distinct().count()
        == joined_df.count()
        == 450_000
    )
    assert_partitions_balanced(joined_df.where("range_min = 0"), 150_000)


@pytest.mark.concurrent
def test_salted_join_splits_many_to_many_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = auto_salted_join(left_df, right_df, "key")
    assert joined_df.distinct().count() == 1000**2 + 2000
    assert_partitions_balanced(joined_df, 1000**2 + 2000)


@pytest.mark.concurrent
@pytest.mark.parametrize("sizes", [(600, 1), (1, 600), (200, 200), (400, 40)])
def test_salted_join_balances_partitions_for_any_input_size_ratio(spark, sizes):
    left_df, right_df = (
        spark.range(size).selectExpr("7L AS key", f"id AS {name}")
        for size, name in zip(sizes, "ab")
    )
    joined_df = auto_salted_join(pin(left_df), pin(right_df), "key", lane_pairs=32)
    rows = rows_of(
        joined_df.withColumn("task", F.spark_partition_id()), "a", "b", "task"
    )
    assert [row[:2] for row in rows] == list(product(*map(range, sizes)))
    partition_sizes = Counter(partition_id for *_, partition_id in rows)
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 0.2 * len(rows)


def test_salted_join_splits_unmatched_hot_key_across_partitions(spark, monkeypatch):
    session, shuffle_inputs = spark.newSession(), []
    left_df = session.range(3000).selectExpr("IF(id < 2900, 0L, 1L) AS key", "id AS a")
    original_repartition = type(left_df).repartitionById

    def spy_repartition(df, *args):
        if df.sparkSession is session:
            shuffle_inputs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(type(left_df), "repartitionById", spy_repartition)
    assert (
        auto_salted_join(
            left_df,
            session.range(5).selectExpr("1L AS key", "id AS b"),
            "key",
            lane_pairs=32,
        ).count()
        == 500
    )
    assert max(Counter(rows_of(shuffle_inputs[0], "_task")).values()) < 600


@pytest.mark.concurrent
def test_hot_key_lookup_join_does_not_shuffle_hot_key_rows(cluster):
    skewed_df = cluster.range(0, 3000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = hot_key_lookup_join(
        skewed_df,
        skewed_df.where("key < 2000").groupBy("key").count().hint("merge"),
        "key",
        "count > 100",
    )
    assert rows_of(joined_df, "id", "count") == [
        (n, 1000 if n % 3 == 0 else 1 if n < 2000 else None) for n in range(3000)
    ]
    assert_partitions_balanced(joined_df.where("count > 100"), 1000)


def write_dense_desk(data_dir):
    """Write consecutive cards, a committed return and queue row for every 64th, and 12 sessions with one check each."""
    calls, return_ids = CallLog(), range(1, 600)
    for index in return_ids[:12]:
        calls.add("logon", session_id=f"s{index}", call_ts=ago(days=3, hours=index))
        calls.about_range(
            "check", index, index, f"s{index}", call_ts=ago(days=index % 3, hours=1)
        )
    return write_desk(
        data_dir,
        [make_card(serial) for serial in range(1, 64 * 600)],
        card_history=[],
        desk_calls=calls,
        warehouse_ranges=[{"range_min": 1, "range_max": 50}],
        card_returns=[
            make_return(return_id, 300, (64 * return_id, 64 * return_id + 1))
            for return_id in return_ids
        ],
        return_history=[
            make_history_row(return_id, return_id, 300) for return_id in return_ids
        ],
        activation_cards=[
            make_queue_row(return_id, return_id, 64 * return_id)
            for return_id in return_ids
        ],
    )


def count_replaced_shards(before, after, table_name):
    assert len(before.locations(table_name)) >= 3
    return len(set(before.locations(table_name)) - set(after.locations(table_name)))


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("apply_activation_results", ["activation_cards"]),
        ("stream_activation_results", ["activation_cards", "activation_progress"]),
        ("stream_carts", ["live_carts"]),
        ("stream_security_alerts", ["security_alerts", "login_activity"]),
    ],
)
def test_single_row_batch_rewrites_one_shard(spark, tmp_path, output_dir, job, tables):
    data_dir = write_dense_desk(tmp_path)
    calls = CallLog(first_id=100)
    JOBS[job](spark, data_dir, output_dir)
    before = Tables(spark, output_dir)
    calls.about_range("check", 20, 20, "s1")
    calls.add("result", card_id=64, result_code="9")
    calls.add("change", return_id=1, status=300)
    add_file(data_dir, "desk_calls", calls)
    add_file(data_dir, "return_history", [make_history_row(600, 1, 400)])
    JOBS[job](spark, data_dir, output_dir)
    for table_name in tables:
        assert count_replaced_shards(before, Tables(spark, output_dir), table_name) == 1
