"""Test range operators against brute-force results, from single-serial ranges to the full serial domain."""

import random
from collections import Counter

import pytest

from rangeledger.functions.serials import MAX_SERIAL
from rangeledger.operators import bitmaps, blocks, intervals
from tests.support import make_df, rows_of

RANGE_SCHEMA = "id long, range_min long, range_max long"
BOUNDARIES = [0, 64, 4096, 2**14, 2**18, 2**20, 2**24, 2**30, 2**32, MAX_SERIAL]


def make_boundary_serials(seed, count):
    """Generate random serials near the boundaries of every block and cell size."""
    rng = random.Random(seed)
    offsets = [0, 0, -1, 1, 63, 64, -64, -65, 4095, 4096]
    return [
        min(
            max(rng.choice(BOUNDARIES) + rng.choice(offsets) + rng.choice(offsets), 0),
            MAX_SERIAL,
        )
        for _ in range(count)
    ]


def make_boundary_ranges(seed, count):
    endpoints = make_boundary_serials(seed, 2 * count)
    narrow_ranges = [
        (low, min(low + index % 70, MAX_SERIAL))
        for index, low in enumerate(endpoints[:count])
    ]
    return [
        (index, *sorted(bounds))
        for index, bounds in enumerate(
            [*zip(endpoints[::2], endpoints[1::2]), *narrow_ranges, (0, MAX_SERIAL)]
        )
    ]


OURS = make_boundary_ranges(1, 60)
THEIRS = make_boundary_ranges(2, 50)
POINTS = [*enumerate(make_boundary_serials(3, 300)), (300, None)]
SMALL_RANGES = [
    (index % 3, low, low + length)
    for index, (low, length) in enumerate(zip(range(5, 400, 9), [0, 8, 30, 3, 3] * 9))
]


def find_points_in_range(low, high):
    return [
        (point_id, serial)
        for point_id, serial in POINTS
        if serial is not None and low <= serial <= high
    ]


def find_overlapping_ranges(low, high, candidates=THEIRS):
    return [
        candidate
        for candidate in candidates
        if candidate[1] <= high and low <= candidate[2]
    ]


@pytest.fixture(scope="module")
def ours(cluster):
    return make_df(cluster, RANGE_SCHEMA, OURS)


@pytest.fixture(scope="module")
def theirs(cluster):
    return make_df(cluster, RANGE_SCHEMA, THEIRS).selectExpr("*", "1 AS n")


@pytest.fixture(scope="module")
def points(cluster):
    return make_df(cluster, "point long, serial long", POINTS).selectExpr("*", "1 AS n")


def test_join_points_finds_each_pair_once(ours, points):
    expected = [
        (range_id, point_id)
        for range_id, low, high in OURS
        for point_id, _ in find_points_in_range(low, high)
    ]
    assert rows_of(intervals.join_points(ours, points), "id", "point") == sorted(
        expected
    )


def test_aggregate_points_in_ranges(ours, points):
    points_by_range = {
        (low, high): find_points_in_range(low, high)
        for _, low, high in OURS
        if find_points_in_range(low, high)
    }
    totals_df = blocks.aggregate_points_in_ranges(
        ours, points, {"n": "sum", "point": "max"}
    )
    assert rows_of(totals_df) == sorted(
        (*bounds, len(matches), max(matches)[0])
        for bounds, matches in points_by_range.items()
    )
    assert rows_of(
        blocks.flag_ranges_with_points(ours, points, "hit").drop("hit")
    ) == sorted(points_by_range)


def test_aggregate_overlaps(ours, theirs):
    overlaps_by_range = {
        (low, high): find_overlapping_ranges(low, high) for _, low, high in OURS
    }
    totals_df = blocks.aggregate_overlaps(ours, theirs, {"n": "sum", "id": "min"})
    assert rows_of(totals_df) == sorted(
        (*bounds, len(matches), min(matches)[0])
        for bounds, matches in overlaps_by_range.items()
    )


def test_flag_overlapping_ranges(ours, theirs):
    narrow_ranges = [other for other in THEIRS if other[2] - other[1] < 30]
    expected = {
        (low, high, True)
        for _, low, high in OURS
        if find_overlapping_ranges(low, high, narrow_ranges)
    }
    assert rows_of(
        blocks.flag_overlapping_ranges(
            ours, theirs.where("range_max - range_min < 30"), "hit"
        )
    ) == sorted(expected)


def test_aggregate_prior_overlaps(ours, theirs):
    totals_df = blocks.aggregate_prior_overlaps(
        ours.selectExpr("*", "id AS turn"),
        theirs.selectExpr("*", "id AS turn"),
        {"n": "sum"},
    )
    expected = [
        (
            range_id,
            sum(other[0] < range_id for other in find_overlapping_ranges(low, high)),
        )
        for range_id, low, high in OURS
    ]
    assert rows_of(totals_df.where("n > 0"), "turn", "n") == [
        row for row in expected if row[1]
    ]


def test_find_lowest_conflicts_excludes_ranges_with_same_key(cluster):
    keyed_ranges = [(range_id % 7, low, high) for range_id, low, high in OURS]
    ranges_df = make_df(cluster, RANGE_SCHEMA, keyed_ranges)
    conflicts_by_range = {
        row: [
            other
            for other in find_overlapping_ranges(*row[1:], keyed_ranges)
            if other[0] != row[0]
        ]
        for row in keyed_ranges
    }
    expected = [
        (*row, min(conflicts))
        for row, conflicts in conflicts_by_range.items()
        if conflicts
    ]
    assert rows_of(blocks.find_lowest_conflicts(ranges_df, ranges_df, "id")) == sorted(
        expected
    )


def test_aggregate_containing_ranges(cluster):
    keyed_ranges = {(range_id % 2, low, high) for range_id, low, high in OURS}
    totals_df = blocks.aggregate_containing_ranges(
        make_df(cluster, RANGE_SCHEMA, keyed_ranges).selectExpr("*", "1 AS n"),
        "id",
        {"n": "sum"},
    )
    expected = [
        (
            key,
            low,
            high,
            sum(k == key and a <= low and high <= b for k, a, b in keyed_ranges),
        )
        for key, low, high in keyed_ranges
    ]
    assert rows_of(totals_df) == sorted(expected)


def test_aggregate_overlaps_counts_nested_ranges_without_pairwise_join(spark):
    nested_df = spark.range(100_000).selectExpr(
        "5000000 - id % 400 AS range_min", "5000000 + id div 400 AS range_max", "1 AS n"
    )
    assert rows_of(
        blocks.aggregate_overlaps(nested_df, nested_df, {"n": "sum"})
        .groupBy("n")
        .count()
    ) == [(100_000, 100_000)]


def test_prefilter_keeps_points_in_range_and_drops_distant_points(cluster, points):
    retained_serials = {
        serial
        for (serial,) in rows_of(
            bitmaps.prefilter_by_ranges(
                points, make_df(cluster, RANGE_SCHEMA, [(1, 4000, 2**18)])
            ),
            "serial",
        )
    }
    assert (
        {serial for _, serial in find_points_in_range(4000, 2**18)}
        <= retained_serials
        <= set(range(4000 - 128, 2**18 + 128))
    )


def test_pack_bitmaps_is_lossless(points):
    unpacked = Counter()
    for group_key, word_index, mask, count in rows_of(
        bitmaps.pack_bitmaps(
            points.selectExpr("serial", "nullif(point % 2, 0) AS trait"), ["trait"]
        )
    ):
        unpacked.update(
            {
                (group_key, word_index * 64 + bit): count
                for bit in range(64)
                if mask >> bit & 1
            }
        )
    assert unpacked == Counter(
        (point_id % 2 or None, serial)
        for point_id, serial in find_points_in_range(0, MAX_SERIAL)
    )


def test_explode_ranges_handles_ranges_larger_than_chunk_size(cluster):
    serials_df = intervals.explode_ranges(
        make_df(cluster, RANGE_SCHEMA, [(1, 7, 25_006), (2, 9, 9)])
    )
    assert rows_of(serials_df, "id", "serial") == [
        *((1, serial) for serial in range(7, 25_007)),
        (2, 9),
    ]
