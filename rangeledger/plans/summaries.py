"""Single-line range summary records exchanged between the web server and the desk.

Example: ``0000000011 - 0000000019;sold;20;9;180`` (bounds, label, price, card count and amount).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin
from rangeledger.codes import OK
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import parse_serial, range_label
from rangeledger.functions.text import concat_fields, trim_to_null
from rangeledger.plans.eligibility import OFFER_COLUMNS, judge_checks
from rangeledger.sources.store import Replace, Store


def format_summary_record() -> Column:
    """Format a passing check result as a semicolon-delimited summary record."""
    return concat_fields(";", range_label(), *OFFER_COLUMNS)


def parse_summaries(lines: DataFrame) -> DataFrame:
    """Parse the records in the ``value`` column by field position. Empty or malformed fields become null."""
    fields = lines.selectExpr(
        "split(value, ';') AS fields", "split(get(fields, 0), '-') AS bounds"
    )
    label, price, card_count, amount = (
        trim_to_null(f"get(fields, {index})") for index in range(1, 5)
    )
    return fields.select(
        *alias_columns(
            range_min=parse_serial(F.get("bounds", 0)),
            range_max=parse_serial(F.get("bounds", 1)),
            label=label,
            price=price.try_cast("long"),
            card_count=card_count.try_cast("long"),
            amount=amount.try_cast("long"),
        )
    )


def read_range_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of text files with one record per line into typed columns."""
    return parse_summaries(spark.read.text(data_dir))


def export_range_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one record per passing check call to the text table ``range_summaries``."""
    store = Store(spark, data_dir, output_dir)
    passed_checks = judge_checks(store["desk_calls"], store).where(f"code = {OK}")
    records = pin(
        passed_checks.select("call_id", *alias_columns(record=format_summary_record()))
    )
    store.commit({"range_summaries": Replace(records.select("record"), format="text")})
    return records
