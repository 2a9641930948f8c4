"""Load the card master and look up cards, denominations and PINs by serial.

Serials are not unique in the master. A lookup uses a source only if exactly one of its rows has the
serial. Each lookup first aggregates its sources to one row per serial, so duplicates cannot cause join fan-out.
If an up-to-date copy partitioned by serial exists (:mod:`rangeledger.sources.by_serial`), only its partitions are read.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.checkpoints import checkpoint_to_parquet
from rangeledger.codes import CardStatus
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.serials import BOUNDS, MAX_SERIAL, parse_serial, with_serial
from rangeledger.functions.times import timestamp_literal
from rangeledger.operators.bitmaps import prefilter_by_ranges
from rangeledger.operators.intervals import explode_ranges
from rangeledger.operators.lookups import lookup_join, union_by_name
from rangeledger.plans.dimensions import get_code_list, lookup_user_id
from rangeledger.plans.return_ranges import get_valid_ranges
from rangeledger.settings import SCRAP_CUTOFF, SCRAP_LOGIN, SNAPSHOT_TIME
from rangeledger.sources.by_serial import (
    CARD_MASTER_TABLE,
    RegisterRules,
    read_cards_by_serial,
    read_current_entries,
    compute_master_fingerprint,
    read_fraud_reports_by_serial,
)
from rangeledger.sources.shards import Shards
from rangeledger.sources.store import Replace, Store
from rangeledger.sources.tables import Tables

NO_PIN = "0"
_CARD_COLUMNS = ["serial", "card_id", "status", "version"]


def serials_to_ranges(serials: DataFrame) -> DataFrame:
    """Convert each row's ``serial`` to a single-serial range."""
    return serials.selectExpr("serial AS range_min", "serial AS range_max")


def build_card_directory(
    tables: Tables, as_of: datetime, ranges: DataFrame | None = None
) -> DataFrame:
    """Resolve each serial to its unique live card, falling back to its unique archived card that is still valid.

    Returns ``serial``, ``source`` ('live' or 'archive'), ``card_id``, ``status`` and ``version``.
    If given, ``ranges`` prefilters the input to serials in or near those ranges.
    """
    if (entries := read_current_entries(tables, ranges)) is not None:
        return _resolve_card_per_serial(
            prefilter_by_ranges(_filter_candidates(entries, as_of), ranges)
        )
    archived_cards = with_serial(
        tables["card_history"].where(_is_archived(as_of)), "archived_icc"
    )
    candidates = union_by_name(
        _get_live_cards(tables, ranges),
        archived_cards.selectExpr(*_CARD_COLUMNS, "false AS live"),
    )
    return _resolve_card_per_serial(prefilter_by_ranges(candidates, ranges))


def build_card_directory_with_history(
    tables: Tables, as_of: datetime, ranges: DataFrame
) -> DataFrame:
    """Like :func:`build_card_directory`, with the history columns needed to update a live card.

    ``previous`` is the card's status at ``version - 1``. ``top_version`` and ``top_status`` come from its highest
    version in the history. Each table is still read only once.
    """
    if (entries := read_current_entries(tables, ranges)) is not None:
        history_aggs = {
            name: f"max({name})" for name in ("previous", "top_version", "top_status")
        }
        return _resolve_card_per_serial(
            prefilter_by_ranges(_filter_candidates(entries, as_of), ranges),
            **history_aggs,
        )
    live_cards = checkpoint_to_parquet(
        prefilter_by_ranges(_get_live_cards(tables, ranges), ranges)
    )
    # A history row can match on archived serial or card id. Map ids into the serial space so one filter covers both.
    id_as_serial = f"pmod(card_id, {MAX_SERIAL + 1})"
    archived_serial = F.when(_is_archived(as_of), parse_serial("archived_icc")).alias(
        "archived"
    )
    history = tables["card_history"].select(
        "card_id", "status", "version", archived_serial
    )
    stacked = history.selectExpr(
        "*",
        f"stack(2, archived, false, {id_as_serial}, boolean(NULL)) AS (serial, live)",
    )
    prefiltered = prefilter_by_ranges(
        stacked,
        union_by_name(
            ranges.select(*BOUNDS),
            serials_to_ranges(live_cards.selectExpr(f"{id_as_serial} AS serial")),
        ),
    )
    joined = prefiltered.join(
        live_cards.selectExpr(
            "card_id", "serial AS own_serial", "version AS own_version"
        ),
        "card_id",
        "left",
    )
    history_by_serial = joined.withColumn(
        "serial", F.expr("IF(live IS NULL, own_serial, serial)")
    ).where("serial IS NOT NULL")
    return _resolve_card_per_serial(
        union_by_name(live_cards, history_by_serial),
        previous="max(status) FILTER (WHERE live IS NULL AND version + 1L = own_version)",
        top_version="max(version) FILTER (WHERE live IS NULL)",
        top_status="max_by(status, version) FILTER (WHERE live IS NULL)",
    )


def is_valid_as_of(as_of: datetime) -> Column:
    """Return whether an archived version is still valid: it must end more than a day after ``as_of``."""
    return F.col("end_date") > timestamp_literal(as_of + timedelta(days=1))


def _get_live_cards(tables: Tables, ranges: DataFrame | None) -> DataFrame:
    return read_cards_by_serial(tables, ranges).selectExpr(
        *_CARD_COLUMNS, "true AS live"
    )


def _is_archived(as_of: datetime) -> Column:
    return F.col("archived_icc").isNotNull() & is_valid_as_of(as_of)


def _filter_candidates(entries: DataFrame, as_of: datetime) -> DataFrame:
    return entries.withColumn("live", F.col("kind") == "live").where(
        F.col("live") | is_valid_as_of(as_of)
    )


def _resolve_card_per_serial(rows: DataFrame, **extra_aggs: str) -> DataFrame:
    has_one_live_card = "count_if(live) = 1"
    card_aggs = {
        name: f"IF({has_one_live_card}, max({name}) FILTER (WHERE live), max({name}) FILTER (WHERE NOT live))"
        for name in _CARD_COLUMNS[1:]
    }
    source_expr = f"CASE WHEN {has_one_live_card} THEN 'live' WHEN count_if(NOT live) = 1 THEN 'archive' END"
    return (
        rows.groupBy("serial")
        .agg(*alias_columns(source=source_expr, **card_aggs, **extra_aggs))
        .where("source IS NOT NULL")
    )


def get_card_denominations(
    tables: Tables, ranges: DataFrame | None = None
) -> DataFrame:
    """Return each serial's ``denomination`` and its ``source``: card balance, lot price or fraud report, in that order."""
    prices = get_code_list(tables["code_lists"], "LOT", lot="code", lot_price="price")
    cards = read_cards_by_serial(tables, ranges).join(prices, "lot", "left")
    cards_and_reports = union_by_name(
        cards.selectExpr("serial", "balance", "lot_price", "true AS is_card"),
        read_fraud_reports_by_serial(tables, ranges).selectExpr(
            "serial", "price", "false AS is_card"
        ),
    )
    per_serial = (
        prefilter_by_ranges(cards_and_reports, ranges)
        .groupBy("serial")
        .agg(
            *alias_columns(
                balance="IF(count_if(is_card) = 1, nullif(max(balance), 0), NULL)",
                lot_price="IF(count_if(is_card) = 1, nullif(max(lot_price), 0), NULL)",
                fraud_price="IF(count_if(NOT is_card) = 1, coalesce(max(price), 0), NULL)",
            )
        )
    )
    return per_serial.selectExpr(
        "serial",
        "coalesce(balance, lot_price, fraud_price) AS denomination",
        "CASE WHEN balance IS NOT NULL THEN 'card' WHEN lot_price IS NOT NULL THEN 'lot' ELSE 'fraud' END AS source",
    ).where("denomination IS NOT NULL")


def with_pins(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``pin`` from the unique card with each row's serial, and ``sold_pin`` from the unique sold one."""
    is_sold = f"status = {CardStatus.SOLD}"
    pins = (
        prefilter_by_ranges(
            read_cards_by_serial(tables, serials_to_ranges(rows)),
            serials_to_ranges(rows),
            narrow=True,
        )
        .groupBy("serial")
        .agg(
            *alias_columns(
                only_card="count(*) = 1",
                only_sold=f"count_if({is_sold}) = 1",
                pin="max(pin)",
                sold_pin=f"max(pin) FILTER (WHERE {is_sold})",
            )
        )
    )
    return lookup_join(rows, pins, "serial").selectExpr(
        *rows.columns,
        f"IF(only_card, pin, '{NO_PIN}') AS pin",
        f"IF(only_sold, sold_pin, '{NO_PIN}') AS sold_pin",
    )


def _filter_defective_cards(cards: DataFrame) -> DataFrame:
    return cards.where(f"status = {CardStatus.DEFECTIVE}").select(
        "card_id", "version", "serial", "user_id"
    )


def filter_defective_after_sale(
    defective_cards: DataFrame, history: DataFrame
) -> DataFrame:
    """Keep the defective cards whose history shows the current version as defective and the previous one as sold.

    Sold rows are keyed by ``version + 1``, so a single pass over the history matches both.
    """
    is_sold = f"status = {CardStatus.SOLD}"
    keyed_history = history.where(
        f"status IN ({CardStatus.SOLD}, {CardStatus.DEFECTIVE})"
    ).selectExpr(
        "card_id",
        f"try_add(version, int({is_sold})) AS version",
        f"IF({is_sold}, NULL, start_date) AS start_date",
        f"IF({is_sold}, NULL, end_date) AS end_date",
    )
    return (
        defective_cards.join(keyed_history, ["card_id", "version"])
        .groupBy("card_id", "version", "serial", "user_id")
        .agg(
            *alias_columns(
                found="count(*)", start_date="max(start_date)", end_date="max(end_date)"
            )
        )
        .where("found = 2")
        .select("card_id", "serial", "version", "start_date", "end_date", "user_id")
    )


def find_returnable_defective_cards(
    tables: Tables,
    cutoff: datetime = SCRAP_CUTOFF,
    login: str = SCRAP_LOGIN,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Return the sold cards that ``login`` has marked defective since ``cutoff``, excluding those reported as fraud."""
    stored_rules = RegisterRules.of(tables)
    rules_match = (
        stored_rules is not None
        and stored_rules.as_mark()
        == RegisterRules(stored_rules.as_of, cutoff, login).as_mark()
    )
    if rules_match and (entries := read_current_entries(tables, ranges)) is not None:
        scrapped = entries.where("defective_since IS NOT NULL")
        fraud_reports = entries.where("kind = 'fraud'")
    else:
        scrapped = _find_scrapped_cards(tables, cutoff, login, ranges)
        fraud_reports = with_serial(tables["fraud_cards"])
    returnable = lookup_join(
        scrapped, fraud_reports.select("serial").distinct(), "serial", "left_anti"
    )
    return returnable.select("card_id", "serial", "defective_since")


def _find_scrapped_cards(
    tables: Tables, cutoff: datetime, login: str, ranges: DataFrame | None
) -> DataFrame:
    defective_cards = _filter_defective_cards(read_cards_by_serial(tables, ranges))
    defective_cards = defective_cards.where(
        F.col("user_id") == lookup_user_id(tables["staff"], login)
    )
    defective_cards = checkpoint_to_parquet(
        prefilter_by_ranges(defective_cards, ranges, narrow=True)
    )
    recent = filter_defective_after_sale(defective_cards, tables["card_history"]).where(
        F.col("start_date") >= timestamp_literal(cutoff)
    )
    return recent.where("serial IS NOT NULL").withColumnRenamed(
        "start_date", "defective_since"
    )


def load_card_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw cards into ``card_master`` with numeric serials, and quarantine those without a valid serial.

    The master is partitioned by serial. Until ``cards`` changes, jobs in the same store read only the partitions
    they need. Returns the union of both tables. ``outcome`` is 'loaded', 'shared_serial' or 'no_serial'.
    """
    store = Store(spark, data_dir, output_dir)
    fingerprint = compute_master_fingerprint(store)
    cards = with_serial(store.checked("cards"))
    valid_cards = cards.where("serial IS NOT NULL")
    duplicate_serials = checkpoint_to_parquet(
        valid_cards.groupBy("serial").count().where("count > 1")
    )
    loaded = lookup_join(valid_cards, duplicate_serials, "serial").selectExpr(
        "* EXCEPT (icc, count)", "IF(count > 1, 'shared_serial', 'loaded') AS outcome"
    )
    invalid_cards = cards.where("serial IS NULL").withColumn(
        "outcome", F.lit("no_serial")
    )
    master_write = Shards.by_serial(store, loaded).replace_all(loaded)
    quarantine_write = Replace(invalid_cards.drop("serial"))
    store.commit(
        {CARD_MASTER_TABLE: master_write, "card_quarantine": quarantine_write},
        marks={CARD_MASTER_TABLE: fingerprint},
    )
    all_cards = union_by_name(store[CARD_MASTER_TABLE], store["card_quarantine"])
    return all_cards.select(
        "card_id",
        "serial",
        "outcome",
        "status",
        "lot",
        "balance",
        "pin",
        "version",
        "user_id",
    )


def _get_returned_serials(tables: Tables) -> DataFrame:
    ranges = get_valid_ranges(tables["card_returns"]).select(*BOUNDS).distinct()
    return explode_ranges(ranges).select("serial").distinct()


def resolve_cards(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Resolve every returned serial to a card. Unmatched serials get 0 for both card id and status."""
    tables = Tables(spark, data_dir)
    joined = _get_returned_serials(tables).join(
        build_card_directory(tables, as_of).hint("merge"), "serial", "left"
    )
    return joined.selectExpr(
        "serial",
        "coalesce(source, 'unknown') AS source",
        "coalesce(card_id, 0) AS card_id",
        "IF(source IS NULL, 0, status) AS status",
    )


def card_denominations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the denomination of every returned serial. Unmatched serials get -1 and the source 'none'."""
    tables = Tables(spark, data_dir)
    joined = _get_returned_serials(tables).join(
        get_card_denominations(tables).hint("merge"), "serial", "left"
    )
    return joined.fillna({"denomination": -1, "source": "none"})


def card_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the PIN of every serial in the activation queue, defaulting to '0' unless exactly one card matches."""
    tables = Tables(spark, data_dir)
    return with_pins(tables["activation_cards"].select("serial").distinct(), tables)


def sold_then_defective(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cards that changed directly from sold to defective, with the defective version's validity period."""
    tables = Tables(spark, data_dir)
    return filter_defective_after_sale(
        _filter_defective_cards(with_serial(tables["cards"])), tables["card_history"]
    )


def refresh_returnable_defective(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = SCRAP_CUTOFF,
    login: str = SCRAP_LOGIN,
) -> DataFrame:
    """Rebuild ``returnable_defective``: cards scrapped at their owner's request that are eligible for a refund."""
    store = Store(spark, data_dir, output_dir)
    return store.replace(
        "returnable_defective", find_returnable_defective_cards(store, cutoff, login)
    )
