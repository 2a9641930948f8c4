"""Test card lookups by serial in materialized copies, which are used only if consistent with the source tables."""

import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rangeledger.operators.bitmaps import split_by_bitmap_filter
from rangeledger.plans.cards import load_card_master
from rangeledger.sources.shards import SERIALS_PER_SHARD
from tests.dirty_desk import OPEN_END_DATE
from tests.small_desk import CallLog, make_return, make_card, make_queue_row, write_desk
from tests.support import ago, make_df, rows_of

pytestmark = pytest.mark.concurrent

SCRAP_USER_ID = 7
SECOND_SHARD_START = SERIALS_PER_SHARD


def write_multi_shard_desk(data_dir):
    """Write three serial shards, each with two sold cards, one scrapped card and its own card ID shard.

    The dataset also has a range check, a write-off and a queued card, all in serial shard 1 and card ID shard 1.
    """
    cards, history, calls = [], [], CallLog()
    for shard in range(3):
        for offset, status in enumerate((5, 5, 10), 1):
            common_fields = {
                "card_id": (shard << 14) + offset,
                "user_id": SCRAP_USER_ID,
            }
            cards.append(
                make_card(
                    shard * SERIALS_PER_SHARD + offset,
                    status,
                    version=2,
                    **common_fields
                )
            )
            history.append(
                {
                    **common_fields,
                    "version": 1,
                    "status": 5,
                    "start_date": ago(days=30),
                    "end_date": ago(days=9),
                }
            )
            history.append(
                {
                    **common_fields,
                    "version": 2,
                    "status": status,
                    "start_date": ago(days=9),
                    "end_date": OPEN_END_DATE,
                }
            )
    calls.about_range("check", SECOND_SHARD_START + 2, SECOND_SHARD_START + 3)
    calls.add("change", return_id=1, status=300)
    return write_desk(
        data_dir,
        cards,
        card_history=history,
        desk_calls=calls,
        card_returns=[
            make_return(1, 200, (SECOND_SHARD_START + 1, SECOND_SHARD_START + 1))
        ],
        activation_cards=[make_queue_row(1, 1, SECOND_SHARD_START + 1)],
    )


def make_serials_df(spark, *serials):
    return make_df(spark, "serial long", [(serial,) for serial in serials])


def count_shuffled_rows(spark, action):
    """Run `action` and return the total number of shuffle records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def test_split_by_bitmap_filter_preserves_rows_without_false_negatives(spark):
    df = make_df(
        spark,
        "place int, card_id long",
        list(enumerate([-3, 5, 5, 5 + 2**26, 6, None])),
    )
    candidates_df, unmatched_df = split_by_bitmap_filter(
        df, make_df(spark, "card_id long", [(-3,), (5,), (5,), (None,)]), "card_id"
    )
    assert (rows_of(candidates_df, "place"), rows_of(unmatched_df, "place")) == (
        [(0,), (1,), (2,), (3,)],
        [(4,), (5,)],
    )
