"""Models that score returns and cards by risk for review by security staff."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.codes import NO_BANK, CardStatus, Payment, Status
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import BOUNDS, with_serial
from rangeledger.functions.times import timestamp_literal
from rangeledger.operators.blocks import aggregate_overlaps
from rangeledger.operators.lookups import lookup_join, union_by_name
from rangeledger.operators.ordered import build_agg_columns, with_running_aggregates
from rangeledger.plans.cards import serials_to_ranges
from rangeledger.plans.dimensions import get_code_list
from rangeledger.plans.history import get_first_and_last_changes
from rangeledger.plans.return_ranges import get_valid_ranges, with_totals
from rangeledger.plans.warehouse import get_stock_ranges
from rangeledger.settings import BANK_ACCOUNT_LENGTH
from rangeledger.sources.store import Replace, Store
from rangeledger.sources.tables import Tables

logger = logging.getLogger(__name__)

# Distributed floating-point sums vary slightly between runs; rounding to this precision keeps scores reproducible.
_SCORE_DECIMALS = 6


def build_return_features(tables: Tables) -> DataFrame:
    """Build the ``label``, ``created_at`` and features known at creation time for each return with history."""
    returns = tables["card_returns"]
    ranges = get_valid_ranges(returns).select("return_id", *BOUNDS)
    fraud_ranges = serials_to_ranges(
        with_serial(tables["fraud_cards"]).where("serial IS NOT NULL")
    )
    risk_ranges = union_by_name(
        fraud_ranges.withColumn("fraud", F.lit(1)),
        get_stock_ranges(tables).withColumn("stock", F.lit(1)),
    )
    aggregations = {"fraud": "max", "stock": "max"}
    overlaps = lookup_join(
        ranges, aggregate_overlaps(ranges, risk_ranges, aggregations), BOUNDS, "inner"
    )
    feature_exprs = {
        "holds_fraud": "fraud",
        "holds_stock": "stock",
        "log_amount": "log1p(greatest(amount, 0))",
        "log_cards": "log1p(card_count)",
        "log_ranges": "log1p(range_count)",
        "paid_at_desk": f"payment_type = {Payment.AT_DESK}",
        "has_account": f"bank != {NO_BANK} AND length(trim(bank_account)) = {BANK_ACCOUNT_LENGTH}",
    }
    return (
        with_totals(returns)
        .join(get_first_and_last_changes(tables["return_history"]), "return_id")
        .join(
            overlaps.groupBy("return_id").agg(*build_agg_columns(aggregations)),
            "return_id",
            "left",
        )
        .selectExpr(
            "return_id",
            f"""CASE WHEN status = {Status.CANCELLED} THEN 1
                     WHEN status IN ({Status.COMMITTED}, {Status.ACTIVATED}) THEN 0 END AS label""",
            "first_date AS created_at",
            *(
                f"coalesce(double({expr}), 0) AS {name}"
                for name, expr in feature_exprs.items()
            ),
        )
    )


def build_card_features(tables: Tables) -> DataFrame:
    """Build the fraud ``label`` and categorical features (lot, price, first seller) for each card ever sold."""
    sales = tables["card_history"].where(f"status = {CardStatus.SOLD}")
    first_sellers = sales.groupBy("card_id").agg(
        *alias_columns(seller="min_by(user_id, version)")
    )
    fraud_serials = (
        with_serial(tables["fraud_cards"])
        .selectExpr("serial", "1 AS reported")
        .distinct()
    )
    cards = (
        with_serial(tables["cards"])
        .where("serial IS NOT NULL")
        .join(first_sellers, "card_id")
    )
    enriched_cards = lookup_join(cards, fraud_serials, "serial").join(
        get_code_list(tables["code_lists"], "LOT", lot="code", price="price"),
        "lot",
        "left",
    )
    return enriched_cards.selectExpr(
        "card_id",
        "serial",
        "coalesce(reported, 0) AS label",
        *(f"string({name}) AS {name}" for name in ("lot", "price", "seller")),
    )


def fit(
    train_df: DataFrame, feature_columns: Sequence[str], slots: int, penalty: float
) -> PipelineModel:
    """Fit an L2-regularized logistic regression on features hashed into ``slots`` dimensions.

    Duplicate examples are aggregated into one weighted row. One example with null features is added per class,
    so that even an empty or single-class training set produces a usable model.
    """
    prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS label", "1L AS weight"
    )
    weighted_df = pin(
        union_by_name(
            train_df.groupBy("label", *feature_columns).agg(
                *alias_columns(weight="count(*)")
            ),
            prior_df,
        )
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=list(feature_columns), outputCol="features", numFeatures=slots
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_df)


def quality(predictions: DataFrame, score_column: str) -> DataFrame:
    """Return one row with the class counts and the exact ROC AUC, which is null if either class is absent."""
    counts_by_score = (
        predictions.where("label IS NOT NULL")
        .groupBy(score_column)
        .agg(*alias_columns(positives="sum(label)", negatives="sum(1 - label)"))
    )
    cumulative_counts = with_running_aggregates(
        counts_by_score.selectExpr("*", "negatives AS negatives_so_far"),
        (),
        [score_column],
        {"negatives_so_far": "sum"},
    )
    u_statistic_expr = "sum(positives * (negatives_so_far - negatives / 2))"
    return cumulative_counts.agg(
        *alias_columns(
            area_under_roc=f"try_divide({u_statistic_expr}, double(sum(positives)) * sum(negatives))",
            positive_count="coalesce(sum(positives), 0)",
            negative_count="coalesce(sum(negatives), 0)",
        )
    )


def _publish_model_and_scores(
    store: Store,
    table_name: str,
    model: PipelineModel,
    holdout_df: DataFrame,
    key_columns: Sequence[str],
    score_column: str,
) -> DataFrame:
    """Save the model, score the holdout set with the reloaded model, and commit the scores and evaluation metrics."""
    model_path = store.folder / store.new_part(f"{table_name}_model")
    model.save(model_path)
    probability = F.round(vector_to_array("probability")[1], _SCORE_DECIMALS).alias(
        score_column
    )
    predictions = pin(
        PipelineModel.load(model_path)
        .transform(holdout_df)
        .select(*key_columns, "label", probability)
    )
    metrics = quality(predictions, score_column).withColumn(
        "model_path", F.lit(model_path)
    )
    store.commit(
        {table_name: Replace(predictions), f"{table_name}_quality": Replace(metrics)}
    )
    logger.info("%s: %s", table_name, store[f"{table_name}_quality"].first())
    return store[table_name]


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Train on settled returns created before ``cutoff`` and predict the cancellation probability of newer returns.

    Writes the scores to ``cancellation_risk`` and the evaluation metrics to ``cancellation_risk_quality``.
    """
    store = Store(spark, data_dir, output_dir)
    examples = pin(build_return_features(store))
    is_holdout = F.col("created_at") >= timestamp_literal(cutoff)
    feature_columns = [
        name
        for name in examples.columns
        if name not in ("return_id", "label", "created_at")
    ]
    model = fit(
        examples.where(~is_holdout).where("label IS NOT NULL"),
        feature_columns,
        slots=256,
        penalty=0.002,
    )
    return _publish_model_and_scores(
        store,
        "cancellation_risk",
        model,
        examples.where(is_holdout),
        ["return_id"],
        "risk",
    )


def fraud_card_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on sold cards labelled by the fraud list and predict the fraud probability of the holdout cards.

    Fraud clusters in consecutive serials, so whole blocks of 100 are held out: those whose hundreds digit is 0 or 5.
    Writes the scores to ``fraud_card_score`` and the evaluation metrics to ``fraud_card_score_quality``.
    """
    store = Store(spark, data_dir, output_dir)
    examples = pin(build_card_features(store))
    is_holdout = F.expr("(serial div 100) % 10 IN (0, 5)")
    model = fit(
        examples.where(~is_holdout),
        ["lot", "price", "seller"],
        slots=1 << 14,
        penalty=0.0002,
    )
    return _publish_model_and_scores(
        store,
        "fraud_card_score",
        model,
        examples.where(is_holdout),
        ["card_id", "serial"],
        "score",
    )
