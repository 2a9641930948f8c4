"""Test that approximate aggregates stay within their error bounds and models beat a random baseline on held-out data."""

from collections import defaultdict

import pytest

from rangeledger.definitions import get_sql_definition
from rangeledger.plans.card_versions import approx_cards_handled
from rangeledger.plans.refunds import approx_refund_quantiles
from rangeledger.plans.risk import cancellation_risk, fraud_card_score
from rangeledger.sources.tables import Tables
from tests.serial_desk import number
from tests.support import (
    assert_same_rows,
    to_multiset,
    read_tables,
    rows_of,
    run_sql,
    write_tables,
)

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("dirty", [False, True])
def test_approx_distinct_card_count_is_within_five_percent(
    cluster, sample_dir, dirty_dir, dirty
):
    data_dir = dirty_dir if dirty else sample_dir
    card_ids_by_group = defaultdict(list)
    for row in read_tables(data_dir, "card_history")["card_history"]:
        if row["user_id"] is not None and row["start_date"] is not None:
            for group in (
                (row["user_id"], row["start_date"].year),
                (row["user_id"], None),
                (None, None),
            ):
                card_ids_by_group[group].append(row["card_id"])
    estimates = rows_of(approx_cards_handled(cluster, data_dir))
    assert len(estimates) == len(card_ids_by_group)
    for user_id, year, version_count, estimate in estimates:
        assert version_count == len(card_ids_by_group[user_id, year])
        assert estimate == pytest.approx(
            len(set(card_ids_by_group[user_id, year])), rel=0.05, abs=2
        )


@pytest.mark.parametrize("dirty", [False, True])
def test_approx_quantiles_are_within_rank_error_bound(
    spark, sample_dir, dirty_dir, dirty
):
    data_dir = dirty_dir if dirty else sample_dir
    totals_query = f"SELECT status, payment_type, amount FROM card_returns JOIN ({get_sql_definition('return_totals')}) USING (return_id)"
    amounts = defaultdict(list)
    for status, payment_type, amount in to_multiset(
        run_sql(totals_query, data_dir)
    ).elements():
        amounts[status, payment_type].append(amount)
    estimates = rows_of(approx_refund_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts)
    for status, payment_type, count, *quantiles, max_amount in estimates:
        sorted_amounts = sorted(amounts[status, payment_type])
        assert (count, max_amount) == (len(sorted_amounts), sorted_amounts[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in [
                amount
                for rank, amount in enumerate(sorted_amounts, 1)
                if abs(rank - probability * count) <= 0.01 * count + 1
            ]


def area_under_roc(labeled_scores):
    positives, negatives = (
        [score for label, score in labeled_scores if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def test_fraud_scores_meet_auc_threshold_on_held_out_cards(
    spark, sample_dir, output_dir
):
    scores_df = fraud_card_score(spark, sample_dir, output_dir)
    assert scores_df.where(
        "(score BETWEEN 0 AND 1 AND (serial div 100) % 5 = 0) IS NOT TRUE"
    ).isEmpty()
    auc = area_under_roc(rows_of(scores_df, "label", "score"))
    assert auc >= 0.6
    assert Tables(spark, output_dir)[
        "fraud_card_score_quality"
    ].first().area_under_roc == pytest.approx(auc)


def test_fraud_scores_are_deterministic_without_label_leakage(
    spark, sample_dir, tmp_path
):
    tables = read_tables(
        sample_dir, "cards", "card_history", "fraud_cards", "code_lists"
    )
    tables["fraud_cards"] = [
        row for row in tables["fraud_cards"] if (number(row["icc"]) or 0) // 100 % 5
    ]
    masked_scores_df, scores_df = (
        fraud_card_score(spark, data_dir)
        for data_dir in (write_tables(tmp_path, **tables), sample_dir)
    )
    assert masked_scores_df.where("label = 1").isEmpty()
    assert_same_rows(masked_scores_df.drop("label"), scores_df.drop("label"))


def test_cancellation_risk_meets_auc_threshold_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    risks_df = cancellation_risk(spark, data_dir)
    assert area_under_roc(rows_of(risks_df, "label", "risk")) >= 0.65

    scored_ids = {return_id for (return_id,) in rows_of(risks_df, "return_id")}
    tables = read_tables(
        data_dir, "card_returns", "return_history", "fraud_cards", "warehouse_ranges"
    )
    tables["card_returns"] = [
        {**row, "status": 400} if row["return_id"] in scored_ids else row
        for row in tables["card_returns"]
    ]
    assert_same_rows(
        cancellation_risk(spark, write_tables(tmp_path, **tables)).drop("label"),
        risks_df.drop("label"),
    )
