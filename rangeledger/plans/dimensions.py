"""Dimension lookups for staff, roles and code lists.

These tables are small. They are joined without hints, so Spark broadcasts them based on their size and can
fall back to a shuffle join if they grow. Staff is coalesced to one partition before grouping to avoid a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.codes import UNKNOWN_USER, AccessCode, Status
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.rules import Rule
from rangeledger.functions.text import full_name
from rangeledger.operators.lookups import union_by_name
from rangeledger.operators.ordered import with_row_number
from rangeledger.plans.calls import deduplicate_calls
from rangeledger.sources.tables import Tables

# Maps each flag column to its role. ADMIN grants all roles.
ROLE_FLAGS = {
    "has_sales": "SALES",
    "has_security": "SECURITY",
    "has_finance": "FINANCE",
    "has_it": "IT",
    "has_restricted_mode": "RESTRICTED_MODE",
}
HAS_ANY_ROLE = f"({' OR '.join(ROLE_FLAGS)})"
PICK_LISTS = ("VISITOR", "BANK", "STATUS", "PAYMENT", "USER")


def get_code_list(code_lists: DataFrame, kind: str, **columns: str) -> DataFrame:
    """Return the code list entries of one kind. ``columns`` maps output column names to SQL expressions."""
    return code_lists.where(f"kind = '{kind}'").select(*alias_columns(**columns))


def with_roles(df: DataFrame, staff: DataFrame) -> DataFrame:
    """Add a non-null flag per role for each row's ``login``. Logins are matched case-insensitively, without trimming."""
    active_roles = (
        staff.coalesce(1)
        .selectExpr("upper(login) AS holder", "inline(roles)")
        .where("is_active > 0")
    )
    flags_by_login = active_roles.groupBy("holder").agg(
        *alias_columns(
            **{
                flag: f"bool_or(upper(role) IN ('{role}', 'ADMIN'))"
                for flag, role in ROLE_FLAGS.items()
            }
        )
    )
    joined = df.join(flags_by_login, F.expr("upper(login) = holder"), "left")
    return joined.drop("holder").fillna(False, list(ROLE_FLAGS))


def build_access_rules(restricted: bool) -> list[Rule]:
    """Return the restricted mode rule if that mode is enabled. It takes precedence over all other rules."""
    return (
        [(AccessCode.RESTRICTED_MODE, "NOT has_restricted_mode")] if restricted else []
    )


def _build_login_lookup(staff: DataFrame) -> DataFrame:
    by_login = staff.coalesce(1).groupBy(F.expr("upper(login) AS account"))
    return by_login.agg(*alias_columns(user_id="IF(count(*) = 1, min(user_id), NULL)"))


def _with_matched_user(df: DataFrame, staff: DataFrame) -> DataFrame:
    return df.join(
        _build_login_lookup(staff), F.expr("upper(trim(login)) = account"), "left"
    ).drop("account")


def with_user_id(df: DataFrame, staff: DataFrame) -> DataFrame:
    """Add the ``user_id`` for each row's trimmed ``login``, or -1 if there is no unique match."""
    return _with_matched_user(df, staff).fillna(UNKNOWN_USER, ["user_id"])


def lookup_user_id(staff: DataFrame, login: str) -> Column:
    """Return a scalar subquery for a login's user id (case-insensitive). It is null if there is no unique match."""
    return (
        _build_login_lookup(staff)
        .where(F.col("account") == login.upper())
        .agg(F.min("user_id"))
        .scalar()
    )


def get_user_regions(staff: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return the staff with each user's branch name as ``region``."""
    return staff.join(
        get_code_list(code_lists, "BRANCH", branch="code", region="name"),
        "branch",
        "left",
    )


def resolve_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each call's user id, display name and region. Unmatched logins get id -1 and name '?'."""
    tables = Tables(spark, data_dir)
    calls = _with_matched_user(
        deduplicate_calls(tables["desk_calls"].select("call_id", "login")),
        tables["staff"],
    )
    users = get_user_regions(tables["staff"], tables["code_lists"]).select(
        "user_id", "display_name", "region"
    )
    return calls.join(users, "user_id", "left").selectExpr(
        "call_id",
        f"coalesce(user_id, {UNKNOWN_USER}) AS user_id",
        "coalesce(display_name, '?') AS user_name",
        "region",
    )


def role_flags(
    spark: SparkSession, data_dir: str, *, restricted: bool = True
) -> DataFrame:
    """Return the caller's role flags for each call, and whether restricted mode blocks the caller."""
    tables = Tables(spark, data_dir)
    calls = with_roles(tables["desk_calls"].select("call_id", "login"), tables["staff"])
    return deduplicate_calls(
        calls.selectExpr(
            "call_id",
            "has_sales",
            "has_security",
            "has_finance",
            "has_it",
            f"{HAS_ANY_ROLE} AS has_any_role",
            f"{bool(restricted)} AND NOT has_restricted_mode AS blocked",
        )
    )


def _build_pick_list(tables: Tables, list_name: str) -> DataFrame:
    """Return the entries of one pick list, with up to three string sort keys."""
    if list_name == "VISITOR":
        entries = tables["visitors"].select(
            "*", *alias_columns(entry_id="visitor_id", label=full_name())
        )
        sort_columns = ["surname", "first_name", "patronymic"]
    elif list_name == "USER":
        entries = tables["staff"].where("deleted_at IS NULL")
        entries, sort_columns = (
            entries.selectExpr("user_id AS entry_id", "display_name AS label"),
            [],
        )
    else:
        entries = get_code_list(
            tables["code_lists"], list_name, entry_id="code", label="name", tag="tag"
        )
        sort_columns = ["label", "tag"] if list_name == "BANK" else []
    if list_name == "STATUS":
        # These statuses are set by the activation jobs and are never selected manually.
        entries = entries.where(
            f"entry_id NOT IN ({Status.ACTIVATING}, {Status.ACTIVATED})"
        )
    sort_keys = [
        f"string({column}) AS key_{index}"
        for index, column in enumerate((sort_columns + ["NULL"] * 3)[:3])
    ]
    return entries.selectExpr(
        f"'{list_name}' AS list_name", "entry_id", "label", *sort_keys
    )


def classifier_listings(
    spark: SparkSession, data_dir: str, *, list_name: str | None = None
) -> DataFrame:
    """Build sorted, numbered pick lists for the desk's forms: ``list_name`` (case-insensitive), or all five."""
    if list_name is not None and list_name.upper() not in PICK_LISTS:
        raise ValueError(f"list_name must be one of {', '.join(PICK_LISTS)}")
    tables = Tables(spark, data_dir)
    entries = union_by_name(
        *(
            _build_pick_list(tables, name)
            for name in ([list_name.upper()] if list_name else PICK_LISTS)
        )
    )
    order_by = [*(F.asc_nulls_last(f"key_{index}") for index in range(3)), "entry_id"]
    numbered = with_row_number(entries, order_by, "position", ["list_name"])
    return numbered.select("list_name", "position", "entry_id", "label")
