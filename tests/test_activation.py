"""Tests for activating approved returns through the activation queue and its workers."""

import pytest

from rangeledger.plans.activation_queue import (
    apply_activation_results,
    complete_activations,
)
from rangeledger.sources.tables import Tables
from rangeledger.streaming.activation_results import stream_activation_results
from tests.small_desk import make_return, make_queue_row, write_desk
from tests.support import rows_of

pytestmark = pytest.mark.concurrent


def test_stream_closes_completed_return_with_already_committed_attempts(
    spark, tmp_path, output_dir
):
    queue = [
        make_queue_row(return_id, return_id, return_id, result_code="0", committed=1)
        for return_id in (1, 2)
    ]
    returns = [make_return(1, 500, (1, 1)), make_return(2, 600, (2, 2))]
    input_dir = write_desk(tmp_path, card_returns=returns, activation_cards=queue)
    stream_activation_results(spark, input_dir, output_dir)
    assert rows_of(Tables(spark, output_dir)["card_returns"], "status") == [
        (600,),
        (600,),
    ]
    assert rows_of(
        Tables(spark, output_dir)["return_history"], "return_id", "status"
    ) == [(1, 600)]
