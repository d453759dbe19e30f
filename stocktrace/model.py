"""Table schemas, keys and business constants shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Tables = Mapping[str, DataFrame]

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

OPEN = "Open"
CLOSED = "Closed"
ORDER_STATUSES = (OPEN, CLOSED, "Cancelled", "Pending")

INITIAL = "initial"
REPLENISHED = "replenished"
SCENARIOS = (INITIAL, REPLENISHED)

MAIN_WAREHOUSE = "W01"

# A logged run stays pending until a human reviewer marks it as passed or failed.
PENDING_REVIEW = "pending-review"
PASSED = "passed"
FAILED = "failed"

# Access test status in every log. The test requires a second identity, which no session has.
NOT_PERFORMED = "not-performed"


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The five business tables, parents before children. The first column of each is its primary key.
BUSINESS_SCHEMAS = {
    "suppliers": struct_of(supplier_id=TEXT, supplier_name=TEXT, lead_time_days=BIGINT),
    "products": struct_of(product_id=TEXT, supplier_id=TEXT, product_name=TEXT),
    "inventory": struct_of(
        inventory_id=TEXT,
        product_id=TEXT,
        warehouse_id=TEXT,
        on_hand_qty=BIGINT,
        snapshot_at=TIMESTAMP,
    ),
    "sales_orders": struct_of(order_id=TEXT, status=TEXT, due_at=TIMESTAMP),
    "order_lines": struct_of(
        order_line_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        requested_qty=BIGINT,
        allocated_qty=BIGINT,
        shortage_qty=BIGINT,
    ),
}

PRIMARY_KEYS = {name: schema.names[0] for name, schema in BUSINESS_SCHEMAS.items()}

# Each table's ids consist of this prefix followed by digits.
ID_PREFIXES = {
    "suppliers": "S",
    "products": "P",
    "inventory": "I",
    "sales_orders": "O",
    "order_lines": "OL",
}

REPORT_SCHEMA = struct_of(
    order_id=TEXT,
    order_line_id=TEXT,
    product_id=TEXT,
    supplier_id=TEXT,
    shortage_qty=BIGINT,
)

# The context an acceptance log was run against. Only responses with the same context may be added.
RUN_CONTEXT_SCHEMA = struct_of(
    scenario=TEXT,
    workspace_id=TEXT,
    data_agent_id=TEXT,
    ontology_id=TEXT,
    graph_refresh_id=TEXT,
)

RUN_KEY = ("log_id", "case_id", "repeat_no")

SCHEMAS = {
    **BUSINESS_SCHEMAS,
    "receipts": struct_of(
        receipt_id=BIGINT,
        order_line_id=TEXT,
        qty=BIGINT,
        received_at=TIMESTAMP,
        recorded_at=TIMESTAMP,
    ),
    "source_records": struct_of(
        record_id=BIGINT, target_table=TEXT, changed_at=TIMESTAMP, payload=TEXT
    ),
    "lookup_requests": struct_of(
        request_id=BIGINT,
        entity_label=TEXT,
        entity_id=TEXT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
    ),
    "acceptance_suites": struct_of(suite_id=BIGINT, suite_json=TEXT),
    "run_logs": struct_of(
        log_id=BIGINT,
        suite_id=BIGINT,
        **dict.fromkeys(RUN_CONTEXT_SCHEMA.names, TEXT),
        repetitions=INT,
        wanted_cases=ArrayType(TEXT),
    ),
    "logged_runs": struct_of(
        log_id=BIGINT,
        case_id=TEXT,
        scenario=TEXT,
        repeat_no=INT,
        identity_alias=TEXT,
        executed_at=TEXT,
        question=TEXT,
        review_result=TEXT,
        actual=TEXT,
        source_evidence=struct_of(
            transport=TEXT,
            ontology_id=TEXT,
            graph_refresh_id=TEXT,
            independent_session=BOOLEAN,
            generated_query=TEXT,
        ),
    ),
    "agent_responses": struct_of(
        response_id=BIGINT,
        log_id=BIGINT,
        case_id=TEXT,
        repeat_no=INT,
        executed_at=TIMESTAMP,
        run_context=RUN_CONTEXT_SCHEMA,
        is_error=BOOLEAN,
        blocks=ArrayType(struct_of(block_type=TEXT, block_text=TEXT)),
    ),
}


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child`` to ``parent`` via a column named after the parent's primary key."""

    child: str
    parent: str

    @property
    def column(self) -> str:
        return PRIMARY_KEYS[self.parent]


FOREIGN_KEYS = (
    ForeignKey("products", "suppliers"),
    ForeignKey("inventory", "products"),
    ForeignKey("order_lines", "products"),
    ForeignKey("order_lines", "sales_orders"),
)


@dataclass(frozen=True)
class Period:
    """A half-open time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("A period's bounds need a time zone")
        if self.end <= self.start:
            raise ValueError("A period must end after it starts")

    @property
    def dates(self) -> list[date]:
        """The UTC dates that overlap the period."""
        first = self.start.astimezone(timezone.utc).date()
        last = (self.end.astimezone(timezone.utc) - timedelta.resolution).date()
        return [
            first + timedelta(days=offset) for offset in range((last - first).days + 1)
        ]


# The default reporting period. It is fixed so that results do not depend on the job's run date.
REPORTING_WEEK = Period(
    datetime(2026, 9, 14, tzinfo=timezone.utc),
    datetime(2026, 9, 21, tzinfo=timezone.utc),
)
