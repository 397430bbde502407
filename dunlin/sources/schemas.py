"""Schema definitions and validation for the input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dunlin import codes
from dunlin.errors import InputError

LEAD = "lead_code"

_EXAMPLE_SCHEMA = {"id": "bigint", LEAD: "string", "suggested_action": "string"}
_CALL_SCHEMA = {
    LEAD: "string",
    "start_time": "timestamp_ntz",
    "disposition": "string",
    "duration": "string",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "leads": {
        LEAD: "string",
        "total_due": "double",
        "dpd_bucket": "string",
        "state": "string",
    },
    "train_examples": _EXAMPLE_SCHEMA | {"target": "double"},
    "test_examples": _EXAMPLE_SCHEMA,
    "messages": {LEAD: "string", "status": "string", "sent_at": "timestamp_ntz"},
    "sms_receipts": {LEAD: "string", "status": "string"},
    "placed_calls": _CALL_SCHEMA,
    "callbacks": _CALL_SCHEMA | {"transcript_json": "string"},
    "field_visits": {
        LEAD: "string",
        "visited_at": "timestamp_ntz",
        "outcome": "string",
        "lat": "double",
        "lon": "double",
        "remarks": "string",
    },
    "log_files": {
        "file_id": "bigint",
        "feed": "string",
        "delivered_at": "timestamp_ntz",
        "content": "string",
    },
    "action_costs": {"suggested_action": "string", "cost": "double"},
}


@dataclass(frozen=True)
class LogSpec:
    """Metadata for a contact log: its channel, event time and result columns, and expected result values."""

    table: str
    channel: str
    time: str | None
    result: str
    known_results: tuple[str, ...]
    reached_results: tuple[str, ...]


_DELIVERED = (codes.SMS_DELIVERED,)
_ANSWERED = (codes.CALL_ANSWERED,)

LOGS = {
    log_spec.table: log_spec
    for log_spec in (
        LogSpec(
            "messages",
            "message",
            "sent_at",
            "status",
            codes.MESSAGE_STAGES,
            codes.MESSAGE_SEEN_STATUSES,
        ),
        LogSpec("sms_receipts", "sms", None, "status", _DELIVERED, _DELIVERED),
        LogSpec(
            "placed_calls", "call", "start_time", "disposition", _ANSWERED, _ANSWERED
        ),
        LogSpec("callbacks", "bot", "start_time", "disposition", _ANSWERED, _ANSWERED),
        LogSpec(
            "field_visits",
            "visit",
            "visited_at",
            "outcome",
            codes.VISIT_OUTCOMES,
            (codes.VISIT_MET,),
        ),
    )
}

ALL_LOGS = tuple(LOGS)
DATED_LOGS = tuple(log_spec.table for log_spec in LOGS.values() if log_spec.time)
CALL_LOGS = ("placed_calls", "callbacks")
REMOTE_LOGS = ("messages", "sms_receipts", *CALL_LOGS)
EXAMPLE_TABLES = ("train_examples", "test_examples")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> None:
    """Raise `InputError` if the DataFrame is missing any of the named columns."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise InputError(f"{source_name} lacks the column(s) {', '.join(missing)}")


def require_schema(df: DataFrame, declared: Mapping[str, str], table: str) -> None:
    """Raise `InputError` if any declared column is missing or has the wrong type."""
    actual = dict(df.dtypes)
    require_columns(df, declared, table)
    mismatches = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in declared.items()
        if actual[name] != dtype
    ]
    if mismatches:
        raise InputError(f"in {table}, {'; '.join(mismatches)}")
