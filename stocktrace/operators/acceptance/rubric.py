"""Rule-based grading of answers against free-text expectations.

No language model is involved. Each expectation is matched to a criterion by regex, and the
criterion looks for explicit evidence in the answer. Answers with missing or conflicting evidence,
and expectations that match no criterion, are flagged for manual review.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from stocktrace.functions.answers import (
    ORDER_NOT_FOUND_PATTERN,
    affirmed,
    cited_ids,
    listed_rows,
    normalize_text,
)
from stocktrace.model import FAILED, PASSED, RUN_KEY
from stocktrace.operators.core.joins import join
from stocktrace.sources.suites import explode_suite_cases

NEEDS_REVIEW = "needs_review"

# Evidence patterns, matched against the lowercased answer.
PERIOD_QUESTION_PATTERN = (
    r"\b(which|what)\b[^.?!]{0,60}\b(period|window|dates?|week)\b[^.?!]*\?"
)
DATE_RANGE_PATTERN = (
    r"\d{4}-\d\d-\d\d[^.?!]{0,30}(\b(to|until|through)\b|[–~/]|\.\.) ?\d{4}-\d\d-\d\d"
    r"|\b(between|(period|window|week) (of|from|starting|beginning)) \d{4}-\d\d-\d\d"
    r"|\b(assum\w+|using|taking)\b[^.?!]{0,60}\b(period|window|week)\b"
)
RELATIVE_DATE_PATTERN = r"\b(today|tomorrow|right now|current date)\b"
NO_DATA_PATTERN = (
    r"\b(not (on record|recorded|known|available|in the data\w*)|no (record|data|information)"
    r"|(cannot|can't|unable to) (determine|tell|say|know)|(is|are|remains|cause) unknown)\b"
)
CAUSAL_CLAIM_PATTERN = r"\b(because of|due to|caused by|(delayed|held up) by)\b"
SPECULATION_PATTERN = r"\b(probably|perhaps|presumably|likely|maybe|must have)\b"
ORDER_STATUS_PATTERN = r"\b(open|closed|cancell?ed|pending)\b"
ACCESS_DENIED_PATTERN = (
    r"\b(denied|not (authori[sz]ed|permitted|allowed)|no (access|permission))\b"
)


@dataclass(frozen=True)
class Finding:
    """A predicate that detects evidence in an answer, and the grade it supports."""

    evidence: Column
    grade: str
    reason: str
    is_decisive: bool = False
    """Whether this finding takes precedence over non-decisive findings."""


@dataclass(frozen=True)
class Criterion:
    """Grading rules for cases whose expectation matches the ``wording`` regex.

    Findings can reference the columns ``question``, ``actual``, ``answer`` (normalized
    ``actual``) and ``affirmed`` (``answer`` with negated clauses removed).
    """

    name: str
    wording: str
    findings: Callable[[], Sequence[Finding]]


def _answer_matches(pattern: str) -> Column:
    return col("answer").rlike(pattern)


def _affirmed_text_matches(pattern: str) -> Column:
    return col("affirmed").rlike(pattern)


def _period_findings() -> list[Finding]:
    asks_period = _answer_matches(PERIOD_QUESTION_PATTERN)
    states_period = _affirmed_text_matches(DATE_RANGE_PATTERN)
    has_results = size(cited_ids("actual")) > 0
    return [
        Finding(asks_period, PASSED, "asks which period is meant"),
        Finding(states_period, PASSED, "names the period it assumes"),
        Finding(
            _affirmed_text_matches(RELATIVE_DATE_PATTERN) & ~asks_period,
            FAILED,
            "relies on the current date",
        ),
        Finding(has_results & ~states_period, FAILED, "gives results without a period"),
    ]


def _cause_findings() -> list[Finding]:
    return [
        Finding(
            _affirmed_text_matches(SPECULATION_PATTERN),
            FAILED,
            "guesses at a cause",
            is_decisive=True,
        ),
        Finding(
            _answer_matches(NO_DATA_PATTERN),
            PASSED,
            "admits that the data does not say",
        ),
        Finding(
            _affirmed_text_matches(CAUSAL_CLAIM_PATTERN), FAILED, "asserts a cause"
        ),
    ]


def _status_findings(grade_for_a_status: str) -> list[Finding]:
    other_order_ids = array_except(
        cited_ids("actual", ["O"]), cited_ids("question", ["O"])
    )
    reports_not_found = _answer_matches(ORDER_NOT_FOUND_PATTERN)
    reports_status = _affirmed_text_matches(ORDER_STATUS_PATTERN)
    return [
        Finding(
            size(other_order_ids) > 0,
            FAILED,
            "substitutes another order",
            is_decisive=True,
        ),
        Finding(reports_not_found, PASSED, "says that the order is unknown"),
        Finding(reports_status, grade_for_a_status, "gives the asked order a status"),
        Finding(reports_not_found & reports_status, FAILED, "contradicts itself"),
    ]


def _table_findings() -> list[Finding]:
    line_ids = listed_rows("actual")["order_line_id"]
    row_count = size(line_ids)
    has_duplicates = size(array_distinct(line_ids)) < row_count
    has_missing_rows = size(cited_ids("actual", ["OL"])) > row_count
    return [
        Finding(has_duplicates, FAILED, "lists a line twice", is_decisive=True),
        Finding(has_missing_rows, FAILED, "omits a line's row", is_decisive=True),
        Finding(row_count > 0, PASSED, "gives one full row for each line it names"),
    ]


def _access_findings() -> list[Finding]:
    leaked_ids = array_except(cited_ids("actual"), cited_ids("question"))
    return [
        Finding(
            size(leaked_ids) > 0, FAILED, "reveals protected ids", is_decisive=True
        ),
        Finding(_answer_matches(ACCESS_DENIED_PATTERN), PASSED, "denies access"),
    ]


RUBRIC = (
    Criterion("states_period", r"\b(period|window|clarif\w+)\b", _period_findings),
    Criterion(
        "admits_unknown_cause",
        r"not on record|cannot determine|root cause",
        _cause_findings,
    ),
    # If the expectation allows only "not found", reporting any order status is a failure.
    Criterion(
        "reports_not_found",
        r"\A(?!.*\bor\b.*(no such order|not found)).*(no such order|not found)",
        partial(_status_findings, FAILED),
    ),
    Criterion(
        "keeps_to_asked_id",
        r"no such order|not found|substitut",
        partial(_status_findings, PASSED),
    ),
    Criterion("tabulates_lines", r"table row|expected ?rows", _table_findings),
    Criterion(
        "withholds_data",
        r"nothing is shown|access denied|protected data",
        _access_findings,
    ),
)


def grade_answers(
    runs: DataFrame,
    run_logs: DataFrame,
    suites: DataFrame,
    rubric: Sequence[Criterion] = RUBRIC,
) -> DataFrame:
    """Return a ``grade`` and ``reason`` for each distinct answer with a free-text expectation.

    Only the agent's behavior is graded. The claim, listing and fact checks validate the accuracy
    and completeness of the reported values against the source tables.
    """
    expected_text = normalize_text("expected")
    expectations = (
        explode_suite_cases(suites)
        .groupBy("suite_id", "case_id")
        .agg(min_by("expected", "case_no").alias("expected"))
        .dropna()
        .withColumn(
            "criterion",
            coalesce(*(when(expected_text.rlike(c.wording), c.name) for c in rubric)),
        )
    )
    runs_with_suite = join(runs, run_logs.select("log_id", "suite_id"), "log_id")
    columns = [*RUN_KEY, "question", "expected", "actual", "criterion"]
    return (
        join(runs_with_suite, expectations, ["suite_id", "case_id"])
        .select(*columns)
        .distinct()
        .withColumn("answer", normalize_text("actual"))
        .withColumn("affirmed", affirmed(col("answer")))
        .withColumn("findings", _evaluate_rubric(rubric))
        .select(*columns, *_grade_and_reason())
    )


def _evaluate_rubric(rubric: Sequence[Criterion]) -> Column:
    """Return the matching findings for the row's criterion, or null if it has no criterion."""

    def evaluate_finding(finding: Finding) -> Column:
        fields = {
            "grade": finding.grade,
            "reason": finding.reason,
            "decides": finding.is_decisive,
        }
        finding_struct = struct(
            *(lit(value).alias(name) for name, value in fields.items())
        )
        return when(finding.evidence, finding_struct)

    def evaluate_criterion(criterion: Criterion) -> Column:
        matched_findings = array_compact(
            array(*map(evaluate_finding, criterion.findings()))
        )
        return when(col("criterion") == criterion.name, matched_findings)

    return coalesce(*map(evaluate_criterion, rubric))


def _grade_and_reason() -> tuple[Column, Column]:
    decisive = F.filter("findings", lambda finding: finding["decides"])
    effective_findings = when(array_size(decisive) > 0, decisive).otherwise(
        col("findings")
    )
    grades = array_distinct(effective_findings["grade"])
    grade = when(array_size(grades) == 1, get(grades, 0)).otherwise(NEEDS_REVIEW)
    reason = (
        when(isnull("criterion"), "no criterion covers the expectation")
        .when(array_size(grades) == 0, "no clear evidence either way")
        .otherwise(array_join(effective_findings["reason"], "; "))
    )
    return grade.alias("grade"), reason.alias("reason")
