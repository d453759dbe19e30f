"""Tests for column expressions, run with a non-UTC session time zone."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from stocktrace.functions import answers, instants, numbering, quantities
from stocktrace.functions.json_values import with_parsed_json
from stocktrace.model import REPORTING_WEEK, Period
from tests.support import at, create_df, rows

INPUT_COLUMN = "x"


def evaluate_expressions(spark, data_type, values, *expressions):
    df = create_df(spark, f"{INPUT_COLUMN} {data_type}", [(value,) for value in values])
    results = rows(
        df.select(*(expression(col(INPUT_COLUMN)) for expression in expressions))
    )
    return [result[0] if len(expressions) == 1 else result for result in results]


def test_ids_are_padded_but_never_truncated(spark):
    actual = evaluate_expressions(
        spark, "bigint", [7, 123, None], lambda n: numbering.format_id("P", n, 2)
    )
    assert actual == ["P07", "P123", None]


def test_parents_are_assigned_round_robin_or_in_blocks(spark):
    actual = evaluate_expressions(
        spark,
        "bigint",
        [1, 2, 3, 4, 2**60 + 1],
        lambda n: numbering.round_robin_parent(n, 3),
        lambda n: numbering.block_parent(n, 2),
        lambda n: numbering.lookup_or_zero({3: 9}, n),
    )
    assert actual == [(1, 1, 0), (2, 1, 0), (3, 2, 9), (1, 2, 0), (2, 2**59 + 1, 0)]


def test_parses_only_valid_timestamps_with_time_zone(spark):
    valid = [
        "2026-09-14T00:00:00Z",
        "2026-09-14T09:00:00+09:00",
        "2026-09-13T20:30:00.000-03:30",
    ]
    invalid = [
        "2026",
        "2026-09-14T00:00:00",
        "2026-02-30T00:00:00Z",
        " 2026-09-14T00:00:00Z",
        None,
    ]
    actual = evaluate_expressions(
        spark, "string", valid + invalid, instants.try_parse_instant
    )
    assert actual == [REPORTING_WEEK.start] * len(valid) + [None] * len(invalid)


def test_strict_parsing_raises_on_invalid_timestamp(spark):
    assert evaluate_expressions(spark, "string", [None], instants.parse_instant) == [
        None
    ]
    with pytest.raises(Exception, match="Not an ISO-8601 instant: soon"):
        evaluate_expressions(spark, "string", ["soon"], instants.parse_instant)


def test_timestamps_are_formatted_in_utc(spark):
    iso_strings = [
        "2026-09-27T03:00:00Z",
        "2026-09-14T23:59:59.000001Z",
        "1969-12-31T23:59:58.500000Z",
    ]
    actual = evaluate_expressions(
        spark, "timestamp", [*map(at, iso_strings), None], instants.format_instant
    )
    assert actual == [*iso_strings, None]


def test_date_arithmetic_ignores_session_time_zone(spark):
    actual = evaluate_expressions(
        spark,
        "timestamp",
        [at("2026-09-20T23:59:59.999999")],
        instants.utc_date,
        instants.utc_week,
        instants.utc_hour,
        lambda ts: instants.shift_timestamp(ts, days=10, hours=-1),
    )
    assert actual == [
        (
            date(2026, 9, 20),
            date(2026, 9, 14),
            at("2026-09-20T23"),
            at("2026-09-30T22:59:59.999999"),
        )
    ]


def test_period_requires_time_zones_and_positive_duration():
    assert len(REPORTING_WEEK.dates) == 7
    with pytest.raises(ValueError, match="time zone"):
        Period(datetime(2026, 9, 14), datetime(2026, 9, 21))
    with pytest.raises(ValueError, match="end after"):
        Period(REPORTING_WEEK.end, REPORTING_WEEK.start)


def test_shortage_qty_clamps_at_zero_and_propagates_nulls(spark):
    lines_df = create_df(
        spark, "requested_qty bigint, allocated_qty bigint", [(9, 5), (5, 9), (5, None)]
    )
    actual = rows(
        lines_df.select(quantities.shortage_qty(), quantities.shortage_qty_or_zero())
    )
    assert actual == [(4, 4), (0, 0), (None, 0)]


def test_json_parsing_requires_exactly_one_valid_value(spark):
    # Synthetic inputs, intentionally malformed.
    invalid = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, 2',
        "{'a': 1}",
        '{"a": 1',
        '{"a": NaN}',
        "",
        None,
    ]
    valid = ['{"a": 1}', ' \n{"a": 1}\n', "[]"]
    raw_df = create_df(spark, "text string", [(text,) for text in valid + invalid])
    parsed_df = with_parsed_json(raw_df, "text", "json").filter(col("json").isNotNull())
    assert [text for (text,) in rows(parsed_df.select("text"))] == valid


def test_cited_ids_matches_whole_words_only(spark):
    actual = evaluate_expressions(
        spark, "string", ["S1の品, OL2/OL2 xO3 O4x o5 P_6 I07."], answers.cited_ids
    )
    assert actual == [("S1", "OL2", "I07")]
