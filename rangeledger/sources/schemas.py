"""The declared schemas of the desk's tables."""

_PERSON_SCHEMA = {
    "surname": "string",
    "first_name": "string",
    "patronymic": "string",
    "passport": "string",
    "address": "string",
    "birth_date": "date",
    "phone": "string",
}
_RETURN_STATE_SCHEMA = {
    "bank": "bigint",
    "bank_account": "string",
    "person_account": "string",
    "status": "int",
    "payment_type": "int",
}

RETURN_STATE_COLUMNS = list(_RETURN_STATE_SCHEMA)
"""The editable columns of a return, which are tracked in its history."""


def as_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


SCHEMAS: dict[str, dict[str, str]] = {
    "cards": {
        "card_id": "bigint",
        "icc": "string",
        "status": "int",
        "lot": "bigint",
        "balance": "bigint",
        "pin": "string",
        "version": "int",
        "user_id": "bigint",
    },
    "card_history": {
        "card_id": "bigint",
        "version": "int",
        "status": "int",
        "start_date": "timestamp",
        "end_date": "timestamp",
        "user_id": "bigint",
        "archived_icc": "string",
    },
    "fraud_cards": {
        "icc": "string",
        "status_text": "string",
        "price": "bigint",
        "lot": "bigint",
    },
    "warehouse_ranges": {"range_min": "bigint", "range_max": "bigint"},
    "card_returns": {
        "return_id": "bigint",
        "visitor_id": "bigint",
        **_RETURN_STATE_SCHEMA,
        "ranges": "array<struct<range_min bigint, range_max bigint, denomination bigint>>",
    },
    "return_history": {
        "history_id": "bigint",
        "return_id": "bigint",
        "history_date": "timestamp",
        "user_id": "bigint",
        **_RETURN_STATE_SCHEMA,
    },
    "activation_cards": {
        "activation_id": "bigint",
        "card_id": "bigint",
        "serial": "bigint",
        "return_id": "bigint",
        "msisdn": "bigint",
        "user_id": "bigint",
        "start_date": "timestamp",
        "committed": "int",
        "result_code": "string",
        "result_message": "string",
        "last_selected": "timestamp",
        "selection_id": "bigint",
    },
    "desk_calls": {
        "call_id": "bigint",
        "call_ts": "timestamp",
        "kind": "string",
        "login": "string",
        "session_id": "string",
        "icc_min": "string",
        "icc_max": "string",
        "range_list": "string",
        "visitor_id": "bigint",
        "visitor": f"struct<{as_ddl(_PERSON_SCHEMA)}>",
        "return_id": "bigint",
        "bank": "bigint",
        "bank_account": "string",
        "person_account": "string",
        "payment_type": "int",
        "status": "int",
        "msisdn": "bigint",
        "card_id": "bigint",
        "result_code": "string",
        "result_message": "string",
    },
    "followup_calls": {
        "call_id": "bigint",
        "call_ts": "timestamp",
        "kind": "string",
        "login": "string",
        "create_call_id": "bigint",
        **_RETURN_STATE_SCHEMA,
        "msisdn": "bigint",
        "card_id": "bigint",
        "result_code": "string",
        "result_message": "string",
    },
    "worker_polls": {
        "poll_id": "bigint",
        "poll_ts": "timestamp",
        "worker_id": "bigint",
    },
    "visitors": {"visitor_id": "bigint", **_PERSON_SCHEMA},
    "subscriptions": {
        "subscription_id": "bigint",
        "stime": "timestamp",
        "etime": "timestamp",
        "msisdn": "bigint",
        "client_id": "bigint",
        "customer_id": "bigint",
        "names": "array<struct<lang int, field string, value string>>",
        "passport": "string",
        "address": "string",
    },
    "staff": {
        "user_id": "bigint",
        "login": "string",
        "display_name": "string",
        "branch": "bigint",
        "deleted_at": "timestamp",
        "developer": "boolean",
        "roles": "array<struct<role string, is_active int>>",
    },
    "code_lists": {
        "kind": "string",
        "code": "bigint",
        "name": "string",
        "tag": "string",
        "price": "bigint",
        "next_codes": "array<int>",
    },
}


def build_cast_exprs(table_name: str) -> list[str]:
    """Build SQL expressions that cast a table's columns to their declared types."""
    return [
        f"CAST({column} AS {data_type}) AS {column}"
        for column, data_type in SCHEMAS[table_name].items()
    ]
