"""Generate a small, messy dataset with nulls, duplicates, near-duplicate IDs, ties and hot keys.

All data, including the agent's replies and the malformed JSON, is synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from random import Random

from stocktrace.model import BUSINESS_SCHEMAS, REPORTING_WEEK, RUN_CONTEXT_SCHEMA

START = REPORTING_WEEK.start
END = REPORTING_WEEK.end
ONE_MICROSECOND = timedelta(microseconds=1)

ID_COUNTS = {"S": 8, "P": 40, "I": 45, "O": 150, "OL": 900}
ID_PREFIX_BY_LABEL = {
    "Suppliers": "S",
    "Products": "P",
    "InventoryItems": "I",
    "SalesOrders": "O",
    "OrderLines": "OL",
}
CASE_IDS = [
    "listing",
    "vague",
    "cause",
    "access",
    "supplier-1",
    "supplier-2",
    "short-1",
    "status-1",
]

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [None, None, "", " ", "X1", "Ｐ", "\U0001f4e6"]

INVALID_NUMBERS = ["4.0", "4.5", '"4"', "true", "null", "1e2", str(2**63), "[4]"]
INVALID_TIMESTAMPS = [
    "2026",
    "2026-09-15",
    "2026-09-15T10:00:00",
    "2026-09-31T10:00:00Z",
    "2026-09-15T24:00:00Z",
    "2026-09-15T10:00:60Z",
    "2026-09-15 10:00:00Z",
    "2026-09-15T10:00:00.1234567Z",
    "2026-09-15T10:00:00+0900",
    "2026-09-15T10:00:00Z\n",
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables. The output is deterministic for a given seed."""
    return _MessyTableBuilder(seed).build()


class _MessyTableBuilder(Random):
    def build(self) -> dict[str, list[tuple]]:
        self.tables = tables = {}
        tables["suppliers"] = self.keyed("S", lambda: (self.name(), self.lead_time()))
        tables["products"] = self.keyed("P", lambda: (self.id("S"), self.name()))
        tables["inventory"] = self.keyed("I", self.stock)
        tables["sales_orders"] = self.keyed(
            "O", lambda: (self.status(), self.maybe(self.instant()))
        )
        tables["order_lines"] = self.keyed("OL", self.line)
        tables["receipts"] = self.with_copies([self.receipt(n) for n in range(500)])
        tables["source_records"] = [self.record(n) for n in range(700)]
        tables["lookup_requests"] = [self.request(n) for n in range(120)]
        tables["acceptance_suites"] = [(n, self.suite()) for n in range(30)]
        tables["run_logs"] = [self.run_log(n) for n in range(40)]
        tables["logged_runs"] = self.with_copies(
            [self.logged_run() for _ in range(250)]
        )
        tables["agent_responses"] = self.with_copies(
            [self.response(n) for n in range(700)]
        )
        return tables

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def maybe(self, value, null_rate: float = 0.04):
        return None if self.chance(null_rate) else value

    def id(self, prefix: str, hot_key_rate: float = 0.1) -> str | None:
        if self.chance(0.06):
            return self.choice(
                [*EDGE_CASE_IDS, f"{prefix.lower()}1", f"{prefix}01", f"{prefix}1 "]
            )
        return f"{prefix}{1 if self.chance(hot_key_rate) else self.randint(1, ID_COUNTS[prefix] + 1)}"

    def keyed(self, prefix: str, make_values) -> list[tuple]:
        count = ID_COUNTS[prefix]
        keys = [f"{prefix}{n}" for n in range(1, count + 1)]
        keys += self.choices(keys[1:], k=count // 5) + self.sample(EDGE_CASE_IDS, 5)
        return self.with_copies([(key, *make_values()) for key in keys])

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 20) + [self.choice(rows)] * 3
        self.shuffle(rows)
        return rows

    def name(self) -> str | None:
        return self.maybe(self.choice(["", " padded ", "Bolt", "ねじ 📦"]))

    def lead_time(self) -> int | None:
        return self.choice([None, -1, 0, 2, 5, 9, 30, 3650, 3651])

    def status(self) -> str | None:
        return self.choice(
            ["Open"] * 12 + ["Closed"] * 3 + ["Pending", "open", "Open ", "", None]
        )

    def instant(self) -> datetime:
        if self.chance(0.25):
            return self.choice(
                [START, START - ONE_MICROSECOND, END, END - ONE_MICROSECOND]
            )
        days = self.randint(-1, 9) if self.chance(0.7) else self.randint(-90, 30)
        return START + timedelta(days=days, hours=self.choice([0, 0, 12, 23.75]))

    def stock(self) -> tuple:
        units = self.choice([-5, 0, 20, 40, 60, 90, 150, 900, 2**33])
        return (
            self.id("P", 0.03),
            self.maybe("W01"),
            self.maybe(units),
            self.maybe(self.instant()),
        )

    def line(self) -> tuple:
        requested = (
            self.choice([-2, 0, 400, 2**33])
            if self.chance(0.05)
            else self.randint(1, 9)
        )
        allocated = min(requested, 9) - self.choice([0, 0, 0, 0, 1, 2, 5, -1])
        stored_shortage = requested - allocated + self.chance(0.05)
        quantities = (
            self.maybe(units, 0.03) for units in (requested, allocated, stored_shortage)
        )
        return self.id("O", 0.05), self.id("P", 0.33), *quantities

    def receipt(self, receipt_id: int) -> tuple:
        received_at = self.instant()
        delay = self.choice(
            [timedelta(0), timedelta(hours=1), timedelta(hours=1) + ONE_MICROSECOND]
        )
        units = self.maybe(self.randint(-2, 4))
        return (
            receipt_id,
            self.id("OL", 0.2),
            units,
            self.maybe(received_at),
            received_at + delay,
        )

    def written_time(self, timestamp: datetime) -> str:
        tz = timezone(timedelta(minutes=self.choice([0, 0, 540, -210])))
        return (
            timestamp.astimezone(tz)
            .isoformat()
            .replace("+00:00", self.choice(["Z", "+00:00"]))
        )

    def written_value(self, value) -> str:
        is_corrupt = self.chance(0.04)
        if isinstance(value, datetime):
            return json.dumps(
                self.choice(INVALID_TIMESTAMPS)
                if self.chance(0.1)
                else self.written_time(value)
            )
        if isinstance(value, int):
            return self.choice(INVALID_NUMBERS) if is_corrupt else str(value)
        return self.choice(["7", "{}", "null"]) if is_corrupt else json.dumps(value)

    def record(self, record_id: int) -> tuple:
        table = self.choice([*BUSINESS_SCHEMAS, "sales_orders", "sales_orders"])
        prefix = dict(zip(BUSINESS_SCHEMAS, ID_COUNTS))[table]
        values = (self.id(prefix, 0.3), *self.choice(self.tables[table])[1:])
        fields = [
            f'"{name.upper() if self.chance(0.01) else name}":\n {self.written_value(value)}'
            for name, value in zip(BUSINESS_SCHEMAS[table].names, values)
        ]
        payload = "{" + ", ".join([*fields, '"remark": {"status": 1}']) + "}"
        if self.chance(0.1):
            malformed = [
                None,
                "",
                "null",
                payload[:-4],
                f"[{payload}]",
                f"{payload}]",
                payload + payload,
            ]
            payload = self.choice(
                [*malformed, payload.replace('"', "'"), f" \n{payload} "]
            )
        target_table = (
            self.choice([table.upper(), f"{table} "]) if self.chance(0.03) else table
        )
        return (
            record_id,
            target_table,
            START + timedelta(hours=self.randint(0, 40)),
            payload,
        )

    def request(self, request_id: int) -> tuple:
        label, prefix = self.choice(
            [*ID_PREFIX_BY_LABEL.items(), ("Suppliers", "S"), ("suppliers", "S")]
        )
        entity_id = self.id(prefix, 0.6 if prefix == "S" else 0.1)
        bounds = (self.maybe(self.instant(), 0.2) for _ in range(2))
        return request_id, self.maybe(label), entity_id, *bounds

    def report_row(self) -> tuple:
        """Generate a row that often, but not always, appears in the shortage report."""
        shortage_lines = [
            line
            for line in self.tables["order_lines"]
            if (line[3] or 0) > (line[4] or 0)
        ]
        line_id, order_id, product_id, requested, allocated, _ = self.choice(
            shortage_lines
        )
        supplier_ids = [
            row[1] for row in self.tables["products"] if row[0] == product_id
        ]
        shortage_qty = (requested or 0) - (allocated or 0) + self.chance(0.2)
        return (
            order_id,
            line_id,
            product_id,
            self.choice(supplier_ids or [None]),
            shortage_qty,
        )

    def case(self) -> dict:
        case_id = self.choice(CASE_IDS)
        entity_id = self.id("S" if case_id.startswith("supplier") else "O")
        case = {"id": case_id, "question": f"So, OL3 or {entity_id}の品?"}
        if self.chance(0.05):
            del case[self.choice(["id", "question"])]
        if self.chance(0.4):
            return {**case, "expected": "Names the period it assumes."}
        expected_values = [True, False, [], ["O1", "O1", "O2"]]
        return {
            **case,
            "initial": self.choice(expected_values),
            "replenished": self.choice(expected_values),
        }

    def suite(self) -> str:
        field_names = [
            "orderId",
            "orderLineId",
            "productId",
            "supplierId",
            "shortageQty",
        ]
        use_default_window = self.chance(0.3)
        bounds = (
            [START, END]
            if use_default_window
            else [self.instant(), self.instant() + timedelta(4)]
        )
        candidate_rows = [dict(zip(field_names, self.report_row())) for _ in range(20)]
        suite = {
            "window": dict(
                zip(["startInclusive", "endExclusive"], map(self.written_time, bounds))
            ),
            "expectedRows": {
                scenario: self.choices(candidate_rows, k=self.choice([0, 10, 25]))
                for scenario in self.sample(["initial", "replenished", "Initial"], 2)
            },
            "cases": [self.case() for _ in range(self.randint(0, 14))],
        }
        sampled_fields = {
            name: value for name, value in suite.items() if not self.chance(0.08)
        }
        payload = json.dumps(
            sampled_fields, indent=self.choice([None, 1]), ensure_ascii=self.chance(0.5)
        )
        return payload[:-2] if self.chance(0.1) else payload

    def run_log(self, log_id: int) -> tuple:
        context = (
            self.choice(["initial", "replenished"]),
            "w",
            f"agent-{log_id % 3}",
            "o",
            "g",
        )
        requested_cases = self.choice(
            [None, None, None, [], ["listing", "listing"], ["vague", "cause"]]
        )
        if self.chance(0.15):
            requested_cases = self.choice(
                [["access"], [None], ["listing", "Vague", None, "\U0001f4e6", "Ｐ"]]
            )
        return (
            log_id,
            self.randint(0, 31),
            *context,
            self.choice([None, 1, 2, 3]),
            requested_cases,
        )

    def run_key(self) -> tuple:
        log_id = 0 if self.chance(0.2) else self.randint(0, 41)
        return log_id, self.choice(CASE_IDS), self.randint(1, 4)

    def logged_run(self) -> tuple:
        log_id, case_id, repeat_no = self.run_key()
        table_text = "\n".join(
            " | ".join(map(str, self.report_row())) for _ in range(3)
        )
        order_id = self.id("O")
        replies = [
            table_text,
            f"Rows:\n{table_text}\r\n",
            "O1 | OL0 | P1 | S1 | 007",
            "",
            "Fine.",
            " FINE.\t\n",
        ]
        actual = self.choice(
            [*replies, "É 📦 \x00", "é", f"{order_id}はI2, xO1, S1_P2 OL7x"]
        )
        evidence = self.maybe(
            ("test", "o", "g", self.choice([True, False, None]), None)
        )
        review_result = self.choice(
            ["pending-review", "pending-review", "passed", None]
        )
        scenario = self.choice(["initial", "replenished", "other"])
        details = (
            "tester",
            "2026-09-15T00:00:00Z",
            f"About {order_id}?",
            review_result,
            actual,
            evidence,
        )
        return log_id, case_id, scenario, repeat_no, *details

    def response(self, response_id: int) -> tuple:
        log_id, case_id, repeat_no = self.run_key()
        logs = self.tables["run_logs"]
        context = dict(zip(RUN_CONTEXT_SCHEMA.names, logs[log_id % len(logs)][2:7]))
        if log_id % 7 == 3 and self.chance(0.3):
            context = self.choice(
                [None, {**context, "ontology_id": None}, {**context, "scenario": "x"}]
            )
        text_blocks = [
            ("text", "Yes"),
            ("text", f"No {response_id}"),
            ("text", ""),
            ("text", None),
            ("Text", "x"),
        ]
        blocks = self.maybe(
            self.choices([*text_blocks, ("image", "y"), None], k=self.randint(0, 3))
        )
        is_error = self.choice([False, False, False, None, True])
        return (
            response_id,
            log_id,
            case_id,
            repeat_no,
            self.instant(),
            context,
            is_error,
            blocks,
        )
