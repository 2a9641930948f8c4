"""Listings of returns and the drill-down report from a period to a single card."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import BOUNDS, pad_serial, range_label
from rangeledger.functions.text import full_name, concat_fields
from rangeledger.functions.times import day_of, format_timestamp, timestamp_literal
from rangeledger.operators.intervals import explode_ranges
from rangeledger.operators.lookups import union_by_name
from rangeledger.operators.ordered import with_row_number, with_running_aggregates
from rangeledger.plans.dimensions import get_code_list
from rangeledger.plans.history import get_returns_with_creator
from rangeledger.plans.return_ranges import get_valid_ranges, with_totals
from rangeledger.sources.store import Store
from rangeledger.sources.tables import Tables

PERIOD, RETURN, RANGE, CARD = LEVELS = (1, 2, 3, 4)

_RETURN_HEADER_COLUMNS = [
    "return_id",
    "first_user_id",
    "creator",
    "first_status",
    "first_status_name",
    "first_date",
    "last_user_id",
    "last_status",
    "last_status_name",
    "last_date",
]
_LINE_ORDER = ["return_id", "denomination", "serial", "level", "quantity"]


def get_reportable_returns(tables: Tables) -> DataFrame:
    """Get the non-empty returns created by a known non-developer, with first and last statuses in the code list."""
    returns = with_totals(
        get_returns_with_creator(tables).where("developer IS NOT TRUE")
    )
    for column in ("first_status", "last_status"):
        returns = returns.join(
            get_code_list(
                tables["code_lists"],
                "STATUS",
                **{column: "code", f"{column}_name": "name"},
            ),
            column,
        )
    return (
        returns.withColumnRenamed("display_name", "creator")
        .selectExpr(
            *_RETURN_HEADER_COLUMNS,
            "priced_amount AS return_amount",
            "card_count AS return_card_count",
            "ranges",
        )
        .where("return_card_count > 0")
    )


def build_drill_down_report(returns: DataFrame, title: str, depth: int) -> DataFrame:
    """Build the ordered, numbered report lines for the given reportable returns.

    Card lines are never sorted or shuffled. Each range line carries its card count, so line numbers
    come from a running sum over the much smaller set of header lines, and the cards are exploded last.
    """
    headers = [
        _build_period_line(returns, title),
        _build_return_lines(returns),
        _build_range_lines(returns, depth >= CARD),
    ]
    headers_with_counts = (
        union_by_name(*headers)
        .where(f"level <= {depth}")
        .selectExpr("*", "1 + cards AS lines_so_far")
    )
    numbered = with_running_aggregates(
        headers_with_counts, (), _LINE_ORDER, {"lines_so_far": "sum"}
    )
    # Offset 0 is the header line, and offset n is its n-th card.
    offsets = numbered.selectExpr(
        "*", "lines_so_far - cards AS line", "0L AS range_min", "cards AS range_max"
    )
    card_info = F.concat(F.lit("ICC = "), pad_serial("serial + n - 1"))
    return explode_ranges(offsets, "n", order=["line"]).select(
        *alias_columns(
            line="line + n",
            level=f"IF(n = 0, level, {CARD})",
            return_id="return_id",
            denomination="denomination",
            serial="IF(n = 0, serial, serial + n - 1)",
            info=F.when(F.expr("n = 0"), F.col("info")).otherwise(card_info),
            quantity="IF(n = 0, quantity, 1)",
            amount="IF(n = 0, amount, denomination)",
        )
    )


def _build_period_line(returns: DataFrame, title: str) -> DataFrame:
    totals = returns.agg(
        *alias_columns(quantity="nullif(count(*), 0)", amount="sum(return_amount)")
    )
    return totals.select(
        "*", *alias_columns(level=F.lit(PERIOD), info=F.lit(title), cards="0L")
    )


def _build_return_lines(returns: DataFrame) -> DataFrame:
    created_date = F.translate(day_of("first_date").cast("string"), "-", "/")
    current_status = F.expr("'(' || coalesce(last_status_name, '') || ')'")
    info = concat_fields(
        " ",
        F.lit("No."),
        "return_id",
        "first_status_name",
        created_date,
        "creator",
        current_status,
    )
    return returns.select(
        "return_id",
        *alias_columns(
            level=F.lit(RETURN),
            info=info,
            quantity="return_card_count",
            amount="return_amount",
            cards="0L",
        ),
    )


def _build_range_lines(returns: DataFrame, include_cards: bool) -> DataFrame:
    """Build one line per distinct range. ``cards`` counts the covered serials from its start to the next range's start."""
    # Each window partition is a subset of one return's ranges array, which already fits in a single row.
    range_window = Window.partitionBy("return_id", "denomination").orderBy(*BOUNDS)
    covered_until = F.least(
        F.max("range_max").over(range_window) + 1,
        F.lead("range_min").over(range_window),
    )
    ranges = get_valid_ranges(returns).withColumns(
        {
            "cards": covered_until - F.col("range_min") if include_cards else F.lit(0),
            "repeated": F.lead(F.struct(*BOUNDS))
            .over(range_window)
            .eqNullSafe(F.struct(*BOUNDS)),
        }
    )
    info = F.concat(F.lit("Range "), range_label())
    line_columns = alias_columns(
        level=F.lit(RANGE),
        serial="range_min",
        info=info,
        quantity="size",
        amount="size * denomination",
    )
    return ranges.where("NOT repeated").select(
        "return_id", "denomination", "cards", *line_columns
    )


def returns_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = date(2023, 1, 1),
    end: date = date(2023, 12, 31),
    depth: int = CARD,
) -> DataFrame:
    """Write ``returns_report`` for the returns created from ``start`` through ``end``, including cancelled ones.

    ``depth`` sets the drill-down level: 1 for the period total, 2 for returns, 3 for ranges, 4 for cards.
    Returns the written rows, whose ``line`` column gives their order.
    """
    if depth not in LEVELS:
        raise ValueError(f"depth must be from {PERIOD} to {CARD}, not {depth}")
    store = Store(spark, data_dir, output_dir)
    start_ts, end_ts = (
        timestamp_literal(datetime.combine(day, time()))
        for day in (start, end + timedelta(days=1))
    )
    returns = pin(
        get_reportable_returns(store).where(
            (F.col("first_date") >= start_ts) & (F.col("first_date") < end_ts)
        )
    )
    title = f"Total returns for {start:%Y/%m/%d} - {end:%Y/%m/%d}"
    return store.replace(
        "returns_report", build_drill_down_report(returns, title, depth)
    )


def report_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``report_cards``, a wide table for ad hoc reporting with one row per returned serial."""
    store = Store(spark, data_dir, output_dir)
    columns = [
        *_RETURN_HEADER_COLUMNS,
        *BOUNDS,
        "denomination",
        "return_amount",
        "return_card_count",
    ]
    return store.replace(
        "report_cards",
        explode_ranges(
            get_valid_ranges(get_reportable_returns(store)).select(*columns)
        ),
    )


def return_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    return_id: int | None = None,
    status: int | None = None,
) -> DataFrame:
    """List returns as shown on the desk's main screen, optionally filtered by ``return_id`` and ``status``."""
    tables = Tables(spark, data_dir)
    code_lists = tables["code_lists"]
    returns = with_totals(get_returns_with_creator(tables))
    for column, filter_value in (("return_id", return_id), ("status", status)):
        if filter_value is not None:
            returns = returns.where(F.col(column) == int(filter_value))
    return (
        returns.join(tables["visitors"], "visitor_id", "left")
        .join(
            get_code_list(code_lists, "STATUS", status="code", status_name="name"),
            "status",
            "left",
        )
        .join(
            get_code_list(
                code_lists, "BANK", bank="code", bank_code="tag", bank_name="name"
            ),
            "bank",
            "left",
        )
        .join(
            get_code_list(
                code_lists, "PAYMENT", payment_type="code", payment_name="name"
            ),
            "payment_type",
            "left",
        )
        .select(
            "return_id",
            "status",
            "status_name",
            *alias_columns(
                creator="coalesce(display_name, '?')",
                created=format_timestamp("first_date"),
            ),
            "amount",
            "surname",
            "first_name",
            "patronymic",
            "passport",
            "address",
            "phone",
            "bank",
            "bank_code",
            "bank_name",
            "bank_account",
            "person_account",
            "payment_type",
            "payment_name",
        )
    )


def return_timeline(
    spark: SparkSession, data_dir: str, *, return_id: int | None = None
) -> DataFrame:
    """List the numbered history steps of one or all returns, each with its user, status and bank.

    Excludes steps whose status or bank is missing from the code lists, and returns without a visitor or a range.
    """
    tables = Tables(spark, data_dir)
    code_lists = tables["code_lists"]
    returns = with_totals(tables["card_returns"]).where("range_count > 0")
    if return_id is not None:
        returns = returns.where(F.col("return_id") == return_id)
    return_details = returns.join(tables["visitors"], "visitor_id").select(
        "return_id", *alias_columns(visitor_name=full_name(), amount="priced_amount")
    )
    steps = (
        tables["return_history"]
        .join(
            get_code_list(code_lists, "STATUS", status="code", status_name="name"),
            "status",
        )
        .join(get_code_list(code_lists, "BANK", bank="code", bank_name="name"), "bank")
        .join(tables["staff"].select("user_id", "display_name"), "user_id", "left")
        .join(return_details, "return_id")
        .select(
            "history_id",
            "return_id",
            *alias_columns(
                changed=format_timestamp("history_date"),
                user_name="coalesce(display_name, '?')",
            ),
            "status",
            "status_name",
            "bank_name",
            "bank_account",
            "visitor_name",
            "amount",
        )
    )
    numbered = with_row_number(steps, ["history_id"], "step", ["return_id"])
    return numbered.selectExpr(
        "history_id",
        "return_id",
        "int(step) AS step",
        "* EXCEPT (history_id, return_id, step)",
    )
