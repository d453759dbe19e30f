"""Extract ids, table rows and simple statements from an agent's free-text answers."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

from stocktrace.model import ID_PREFIXES, ORDER_STATUSES, REPORT_SCHEMA

# Matches one shortage table row: order, line, product, supplier and quantity.
TABLE_ROW_PATTERN = r"\AO[0-9]+ \| OL[0-9]+ \| P[0-9]+ \| S[0-9]+ \| [0-9]{1,18}\z"

# Matches phrases in a normalized answer that indicate an unknown order.
ORDER_NOT_FOUND_PATTERN = (
    r"\b(no (such )?order|not found|does not exist|(cannot|can't|could not) find)\b"
)

# Match phrases in a normalized answer that indicate an unknown supplier, empty list or negation.
UNKNOWN_SUPPLIER_PATTERN = r"\b((no such|no|unknown) supplier|s[0-9]+ (is |was )?(not found|unknown|does not exist))\b"
EMPTY_LIST_PATTERN = (
    r"\A(none|nobody|nothing)[.!]?\z|\bno (open |unfinished )?orders?\b"
    r"|\b(none|nobody|nothing) (is |are )?wait|注文[はが](見当たりません|ありません)"
)
NEGATION_PATTERN = (
    r"\b(no|not|never|cannot|without|neither|nor|except)\b|n't\b|ません|ない"
)

NOT_FOUND = "not found"


def cited_ids(
    text: Column | str, prefixes: Iterable[str] = ID_PREFIXES.values()
) -> Column:
    """Extract the distinct tokens that consist of an id prefix followed by digits.

    Only ASCII letters and digits count as token characters, so ids also match in Japanese text.
    """
    id_pattern = rf"(?<![A-Za-z0-9])(?:{'|'.join(prefixes)})[0-9]+(?![A-Za-z0-9])"
    return array_distinct(regexp_extract_all(text, lit(id_pattern), 0))


def parse_table_rows(text: Column | str) -> Column:
    """Split each line that fully matches the shortage table row format into its five fields."""
    rows = F.filter(split(text, "\n"), lambda line: line.rlike(TABLE_ROW_PATTERN))
    return transform(rows, lambda row: split(row, r" \| "))


def listed_rows(text: Column | str) -> Column:
    """Parse the text's table rows into structs, ignoring ASCII whitespace around fields."""
    normalized = regexp_replace(
        replace(text, lit("|"), lit(" | ")), r"[ \t\r\f\x0B]+", " "
    )

    def to_struct(values: Column) -> Column:
        fields = enumerate(REPORT_SCHEMA)
        return struct(
            *(values[i].cast(field.dataType).alias(field.name) for i, field in fields)
        )

    return transform(
        parse_table_rows(regexp_replace(normalized, r"(?dm)^ | $", "")), to_struct
    )


def affirmed(answer: Column) -> Column:
    """Remove each negation and the rest of its clause from a normalized answer."""
    return regexp_replace(
        answer, rf"({NEGATION_PATTERN}).*?(?=[.,;:!?]| but | and |\z)", ""
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase ASCII letters, then collapse and trim whitespace."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return trim(regexp_replace(lowercased, r"[ \t\r\n]+", " "))


def parse_yes_no(answer: Column) -> Column:
    """Parse a normalized answer's leading standalone yes or no as a boolean; null if absent."""
    word = regexp_extract(answer, r"\A(yes|no)([,.!:;]|\z)", 1)
    return when(word != "", word == "yes")


def parse_order_status(answer: Column) -> Column:
    """Extract the order status or ``NOT_FOUND`` from a normalized answer; null if no match."""
    status = when(answer.rlike(ORDER_NOT_FOUND_PATTERN), NOT_FOUND)
    for name in ORDER_STATUSES:
        status = status.when(answer.rlike(rf"\bis {name.lower()}\b"), name)
    return status
