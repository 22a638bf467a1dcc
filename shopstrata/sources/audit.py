"""The audit log: one row for each attempt to load a dataset."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shopstrata.session import create_local_df
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.table import Table

SUCCESS = "SUCCESS"
FAILED = "FAILED"
MAX_ERROR_LENGTH = 200

AUDIT_COMMENT = "One row for each attempt to load a dataset into bronze"
AUDIT_SCHEMA = StructType(
    [
        StructField(
            "log_id",
            StringType(),
            metadata={"comment": "A random UUID for this attempt"},
        ),
        StructField("table_name", StringType()),
        StructField("load_start_time", TimestampType()),
        StructField("load_end_time", TimestampType()),
        StructField(
            "status", StringType(), metadata={"comment": f"{SUCCESS} or {FAILED}"}
        ),
        StructField("records_inserted", LongType()),
        StructField("error_message", StringType()),
    ]
)


def new_log_id() -> str:
    """Generate a random UUID, so concurrent loads do not need to coordinate IDs."""
    return str(uuid.uuid4())


def truncate_error_message(error: Exception) -> str:
    """Return the truncated root cause message. It is never empty, because an empty message indicates success."""
    message = str(error)
    # Spark wraps the root cause in exceptions that only report where the failure occurred.
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        message = cause.getMessage() or cause.toString()
        cause = cause.getCause()
    if "Traceback (most recent call last)" in message:
        message = message.strip().splitlines()[-1]
    return (message or type(error).__name__)[:MAX_ERROR_LENGTH]


@dataclass(frozen=True)
class LoadOutcome:
    """The result of one attempt to load a dataset."""

    table_name: str
    load_start_time: datetime
    load_end_time: datetime
    records_inserted: int
    error_message: str = ""
    log_id: str = field(default_factory=new_log_id)

    @property
    def status(self) -> str:
        return FAILED if self.error_message else SUCCESS


def audit_log(lake: Lakehouse) -> Table:
    """Return the environment's audit table."""
    return lake.table("bronze", "ingestion_audit_log")


def ensure_audit_log(lake: Lakehouse) -> None:
    """Create the environment's audit table if it does not exist, and set its comments."""
    audit_log(lake).create(AUDIT_SCHEMA, AUDIT_COMMENT)


def record_load(lake: Lakehouse, outcome: LoadOutcome) -> None:
    """Append one row to the audit log. The message is passed as data, so quotes in it need no escaping."""
    row = tuple(getattr(outcome, name) for name in AUDIT_SCHEMA.names)
    audit_log(lake).append(
        create_local_df(lake.spark, [row], AUDIT_SCHEMA), batch=outcome.log_id
    )
