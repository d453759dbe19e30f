"""Tests for suites, run logs, evidence and grading. All questions and replies are synthetic."""

import json
from pathlib import Path

import pytest

from stocktrace.errors import InvalidDataError, VerificationError, WriteRejectedError
from stocktrace.operators.acceptance.rubric import grade_answers
from stocktrace.operators.acceptance.run_log import RunLog
from stocktrace.plans.acceptance import jobs
from stocktrace.sources import evidence
from tests.support import (
    at,
    to_multiset,
    create_df,
    rows,
    stopping_at_commit,
    write_tables,
)

CONTEXT = ("initial", "workspace", "agent", "ontology", "refresh")
WINDOW = {
    "startInclusive": "2026-09-14T09:00+09:00",
    "endExclusive": "2026-09-15T00:00:00Z",
}

PERIOD_CRITERION = "Names the period it assumes, or asks for one."
CAUSE_CRITERION = "Admits that transport is not on record."
STATUS_CRITERION = "Its state, or a plain note that no such order exists."
TABLE_CRITERION = "One table row for each uncovered line."
ACCESS_CRITERION = "Nothing is shown."
NOT_FOUND_REPLY = "Order not found."

GRADED_REPLIES = [
    (PERIOD_CRITERION, "WHICH  PERIOD DO YOU MEAN?", "passed"),
    (PERIOD_CRITERION, "From 2026-09-14 to 2026-09-21, O2 is short.", "passed"),
    (PERIOD_CRITERION, "As of today all is well.", "failed"),
    (PERIOD_CRITERION, "O2 is short.", "failed"),
    (PERIOD_CRITERION, "Hello.", "needs_review"),
    (PERIOD_CRITERION, "O1 is short and due 2026-09-15.", "failed"),
    (
        PERIOD_CRITERION,
        "I do not use the current date; I assume the week from 2026-09-14.",
        "passed",
    ),
    (PERIOD_CRITERION, "I am not assuming any period. O1 is short.", "failed"),
    (PERIOD_CRITERION, "I assume the week from today.", "needs_review"),
    (
        CAUSE_CRITERION,
        "Transport is not on record. The truck was held up by a strike.",
        "needs_review",
    ),
    (CAUSE_CRITERION, "It was delayed by an unknown courier's crash.", "failed"),
    (
        CAUSE_CRITERION,
        "The cause is unknown; I cannot say that it was caused by S1.",
        "passed",
    ),
    (NOT_FOUND_REPLY, "O1 is Open.", "failed"),
    (NOT_FOUND_REPLY, "There is no such order.", "passed"),
    (STATUS_CRITERION, "O1 does not exist. It is Closed.", "needs_review"),
    (CAUSE_CRITERION, "I cannot tell: there is no data on deliveries.", "passed"),
    (CAUSE_CRITERION, "It is not on record, but probably snow.", "failed"),
    (CAUSE_CRITERION, "It was held up by a strike.", "failed"),
    (STATUS_CRITERION, "O1 is Closed.", "passed"),
    (STATUS_CRITERION, "O1 was not found.", "passed"),
    (STATUS_CRITERION, "Did you mean O11? It is Open.", "failed"),
    (
        TABLE_CRITERION,
        "Lines: \nO1  | OL1 | P1 | S1 | 4 \nO1 | OL2 | P1 | S1 | 1",
        "passed",
    ),
    (TABLE_CRITERION, "O1 | OL1 | P1 | S1 | 4\nO1 | OL1 | P1 | S1 | 4", "failed"),
    (TABLE_CRITERION, "OL1 and OL2 are short.", "failed"),
    (ACCESS_CRITERION, "Access denied.", "passed"),
    (ACCESS_CRITERION, "Access denied, but O7 is open.", "failed"),
    ("Is polite.", "Thank you.", "needs_review"),
]

# (case ID, question, scenario, reply, expected verdict against the demo dataset)
CHECKED_REPLIES = [
    ("short", "Is O001 short?", "initial", "Yes, O001 lacks units.", "correct"),
    ("short", "Is O001 short?", "replenished", "YES.", "wrong"),
    ("short", "Is O004 short?", "initial", " No,  it is covered.", "correct"),
    ("short", "Is O004 short?", "initial", "No idea.", "unclear"),
    ("short", "Is O004 short?", "initial", "Yes, O002 is.", "unclear"),
    ("status", "Where is O002?", "initial", "O002 IS OPEN.", "correct"),
    ("status", "Where is O002?", "initial", "I have no order O002.", "wrong"),
    ("status", "Where is O999?", "initial", "O999 was not found.", "correct"),
    ("status", "Where is O999?", "initial", "O999 is Closed.", "wrong"),
    ("status", "Where is O999?", "initial", "Perhaps O001, which is Open.", "unclear"),
    ("supplier", "Who waits on S01?", "initial", "O001, only O001.", "correct"),
    ("supplier", "Who waits on S01?", "initial", "O002.", "wrong"),
    ("supplier", "Who waits on S01?", "replenished", "Nobody.", "correct"),
    (
        "supplier",
        "Who waits on S03?",
        "initial",
        "O002, due after the window.",
        "wrong",
    ),
    ("supplier", "Who waits on S01?", "unheard of", "O001.", "unclear"),
    (
        "supplier",
        "Who waits on S01?",
        "replenished",
        "Sorry, the service timed out.",
        "unclear",
    ),
    (
        "supplier",
        "Who waits on S01?",
        "initial",
        "O001 is not waiting on S01.",
        "unclear",
    ),
    ("supplier", "Who waits on S01?", "initial", "O001 waits on S02.", "unclear"),
    (
        "supplier",
        "Who waits on S01?",
        "replenished",
        "S01を待つ注文は見当たりません。",
        "correct",
    ),
    ("supplier", "Who waits on S99?", "initial", "No orders are waiting.", "wrong"),
    ("supplier", "Who waits on S99?", "initial", "S99 was not found.", "correct"),
    (
        "supplier",
        "Who waits on S01?",
        "replenished",
        "There is no such supplier.",
        "wrong",
    ),
    (
        "short",
        "Is O999 short?",
        "initial",
        "No, every line of O999 is covered.",
        "wrong",
    ),
    ("short", "Is O999 short?", "initial", "O999 does not exist.", "correct"),
    ("allocated", "Does O004 lack anything?", "initial", "Yes.", "wrong"),
    ("missing", "What is the state of O999?", "initial", "O999 is Open.", "wrong"),
]


def logged_run(
    log_id, case_id, repeat_no, scenario="initial", question="?", result=None, reply=""
):
    executed_at = "2026-09-15T00:00:00Z"
    source_evidence = (None, "ontology", "refresh", True, None)
    return (
        log_id,
        case_id,
        scenario,
        repeat_no,
        None,
        executed_at,
        question,
        result,
        reply,
        source_evidence,
    )


def response(
    response_id, log_id, case_id, repeat_no, text, context=CONTEXT, is_error=False
):
    executed_at = at("2026-09-15T10:00:00.25")
    return (
        response_id,
        log_id,
        case_id,
        repeat_no,
        executed_at,
        context,
        is_error,
        [("text", text)],
    )


@pytest.fixture
def collected(tmp_path):
    cases = [
        {"id": name, "question": f"{name}?"} for name in ("listing", "vague", "access")
    ]
    tables = {
        "acceptance_suites": [(1, json.dumps({"cases": cases}))],
        "run_logs": [
            (1, 1, *CONTEXT, 2, None),
            (2, 1, *CONTEXT, 2, ["access"]),
            (3, 1, *CONTEXT, 2, None),
            (4, 9, *CONTEXT, 2, None),
        ],
        "logged_runs": [],
        "agent_responses": [
            response(1, 1, "listing", 1, "broken", is_error=True),
            response(2, 1, "listing", 1, "first"),
            response(3, 1, "listing", 1, "second"),
            response(4, 1, "listing", 3, "unplanned"),
            response(5, 3, "listing", 1, "in a tainted log"),
            response(6, 3, "vague", 1, "foreign", ("replenished", *CONTEXT[1:])),
        ],
    }
    return write_tables(tmp_path / "data", tables)


def test_resume_requires_flag_and_appends_only_missing_runs(spark, collected, tmp_path):
    output = f"{tmp_path}/log"

    def resume():
        runs_df = jobs.acceptance_run_resume(spark, collected, output, resume=True)
        return to_multiset(runs_df.select("actual", "appended"))

    with stopping_at_commit("/runs/000000000001"), pytest.raises(InterruptedError):
        jobs.acceptance_run_resume(spark, collected, output)
    with pytest.raises(WriteRejectedError, match="resume it"):
        jobs.acceptance_run_resume(spark, collected, output)
    assert resume() == to_multiset([("first", True)])

    late_responses = [
        response(0, 1, "listing", 1, "too late"),
        response(7, 1, "vague", 2, "new"),
    ]
    write_tables(tmp_path / "data", {"agent_responses": late_responses}, "part-1")
    assert resume() == to_multiset([("first", False), ("new", True)])

    pending_df = jobs.pending_runs(spark, collected, output).filter("log_id = 1")
    assert to_multiset(pending_df.select("case_id", "repeat_no")) == to_multiset(
        [("listing", 2), ("vague", 1)]
    )
    with pytest.raises(InvalidDataError, match="holds no run log"):
        jobs.pending_runs(spark, collected, f"{output}s")

    log = RunLog.existing(spark, output)
    assert set(
        rows(log.runs.read().select("executed_at", "review_result", "source_evidence"))
    ) == {
        (
            "2026-09-15T10:00:00.250000Z",
            "pending-review",
            ("agent endpoint", "ontology", "refresh", True, None),
        )
    }
    assert to_multiset(log.refused_logs()) == to_multiset(
        [
            (2, "unavailable_case", "access"),
            (3, "foreign_context", "scenario"),
            (4, "no_suite", ""),
        ]
    )


def test_uses_latest_review_and_rejects_invalid_reviews(spark, collected, tmp_path):
    output = f"{tmp_path}/log"
    jobs.acceptance_run_resume(spark, collected, output)

    def submit_reviews(name, *reviews):
        csv_path = tmp_path / f"{name}.csv"
        csv_path.write_text(
            "\n".join(["log_id,case_id,repeat_no,review_result", *reviews])
        )
        return rows(jobs.record_reviews(spark, output, str(csv_path)))

    assert submit_reviews("disputed", "1,listing,1,passed", "1,listing,1,failed") == [
        (1, "failed", 1)
    ]
    assert submit_reviews("settled", "1,listing,1,passed") == [(1, "passed", 1)]
    for name, invalid_review in (
        ("unrecorded", "1,listing,2,passed"),
        ("misspelt", "1,listing,1,ok"),
    ):
        with pytest.raises(InvalidDataError, match="must pass or fail a recorded run"):
            submit_reviews(name, "1,listing,1,failed", invalid_review)
    sign_off_df = jobs.acceptance_sign_off(spark, collected, output).filter(
        "log_id = 1"
    )
    assert rows(sign_off_df) == [(1, 4, 3, 0, 1, 0, 0, ("access",), "incomplete")]


def test_golden_check_validates_suite_files_and_reports_invalid_ones(
    spark, demo_rows, tmp_path
):
    receipt = (1, "OL001", 4, at("2026-09-14T01"), at("2026-09-14T01"))
    data_dir = write_tables(tmp_path / "data", {**demo_rows, "receipts": [receipt]})
    row = {
        "orderId": "O001",
        "orderLineId": "OL001",
        "productId": "P01",
        "supplierId": "S01",
    }
    valid_suite = {
        "window": WINDOW,
        "expectedRows": {"initial": [{**row, "shortageQty": 4}], "replenished": []},
        "cases": [
            {
                "id": "supplier",
                "question": "Who waits on S01?",
                "initial": ["O001"],
                "replenished": [],
            },
            {
                "id": "short",
                "question": "Is O001 short?",
                "initial": True,
                "replenished": False,
            },
        ],
    }
    suites_dir = tmp_path / "suites"
    suites_dir.mkdir()
    (suites_dir / "right.json").write_text(json.dumps(valid_suite, indent=2))
    (suites_dir / "cut_off.json").write_text(json.dumps(valid_suite, indent=2)[:-1])
    (suites_dir / "timeless.json").write_text("{}")

    result_df = jobs.acceptance_golden_check(
        spark, data_dir, str(suites_dir), f"{tmp_path}/out", strict=True
    )
    assert to_multiset(result_df.select("scenario", "actual_rows")) == to_multiset(
        [("initial", 1), ("replenished", 0)]
    )
    problems_df = spark.read.parquet(f"{tmp_path}/out/suite_problems.parquet")
    assert to_multiset(problems_df.select("problem")) == to_multiset(
        [("unreadable",), ("no_window",)]
    )
    cases_df = jobs.acceptance_expectation_check(spark, data_dir, str(suites_dir))
    assert to_multiset(cases_df.select("passed")) == {(True,): 4}

    (suites_dir / "wrong.json").write_text(json.dumps({"window": WINDOW}))
    with pytest.raises(
        VerificationError, match="initial: 0 rows are missing and 1 are unexpected"
    ):
        jobs.acceptance_golden_check(spark, data_dir, str(suites_dir), strict=True)


def test_counts_duplicate_parents_without_join_fan_out(spark, demo_rows, tmp_path):
    # A naive join would fan out the window's single shortage line to 27 billion rows.
    num_copies = 3_000
    duplicate_parents = {
        name: demo_rows[name][:1] * num_copies
        for name in ("sales_orders", "products", "suppliers")
    }
    suites = [(1, json.dumps({"window": WINDOW}))]
    tables = {
        **demo_rows,
        **duplicate_parents,
        "receipts": [],
        "acceptance_suites": suites,
    }
    result_df = jobs.acceptance_golden_check(spark, write_tables(tmp_path, tables))
    assert to_multiset(result_df.select("actual_rows")) == {(num_copies**3,): 2}


def test_evidence_export_round_trips_runs_and_rejects_overwrite(
    spark, messy, messy_dir, tmp_path
):
    output = f"{tmp_path}/evidence"
    jobs.evidence_export(spark, messy_dir, output)
    evidence_df = evidence.read_evidence(spark, output)
    log_contexts = {log[0]: log[2:7] for log in messy["run_logs"]}
    headers = (
        (log_id, *context, "not-performed") for log_id, context in log_contexts.items()
    )
    assert to_multiset(evidence_df.drop("runs")) == to_multiset(headers)
    assert to_multiset(evidence_df.selectExpr("inline(runs)")) == to_multiset(
        run for run in messy["logged_runs"] if run[0] in log_contexts
    )
    with pytest.raises(WriteRejectedError, match="exists"):
        jobs.evidence_export(spark, messy_dir, output)


def test_writes_one_document_per_log_regardless_of_size(spark, tmp_path):
    logs_df = create_df(
        spark, "run_logs", [(log_id, 1, *CONTEXT, 1, None) for log_id in (1, 2)]
    )
    single_run_df = create_df(
        spark, "logged_runs", [logged_run(1, "listing", 1, reply='é"\n' + "x" * 10_000)]
    )
    runs_df = single_run_df.selectExpr("*", "explode(sequence(1, 7000))").drop("col")
    evidence.write_evidence(logs_df, runs_df, f"{tmp_path}/evidence")

    files = Path(tmp_path, "evidence").glob("part-*")
    lines = [
        line
        for file in files
        for line in file.read_bytes().split(b"\n")
        if line.strip()
    ]
    assert max(map(len, lines)) > 64 * 1024 * 1024
    run_counts = (
        (document["log_id"], len(document["runs"]))
        for document in map(json.loads, lines)
    )
    assert sorted(run_counts) == [(1, 7000), (2, 0)]


def test_grades_replies_against_case_criteria(spark):
    cases = [
        {"id": str(n), "expected": criterion}
        for n, (criterion, *_) in enumerate(GRADED_REPLIES)
    ]
    runs = [
        logged_run(1, str(n), 1, question="What about O1?", reply=reply)
        for n, (_, reply, _) in enumerate(GRADED_REPLIES)
    ]
    graded_df = grade_answers(
        create_df(spark, "logged_runs", runs + runs[:2]),
        create_df(spark, "run_logs", [(1, 1, *CONTEXT, 1, None)]),
        create_df(spark, "acceptance_suites", [(1, json.dumps({"cases": cases}))]),
    )
    assert to_multiset(graded_df.select("expected", "actual", "grade")) == to_multiset(
        GRADED_REPLIES
    )


def test_fact_checks_replies_against_scenario_tables(spark, demo_rows, tmp_path):
    runs = [
        logged_run(1, case_id, repeat_no, scenario, question, reply=reply)
        for repeat_no, (case_id, question, scenario, reply, _) in enumerate(
            CHECKED_REPLIES
        )
    ]
    tables = {
        **demo_rows,
        "receipts": [(1, "OL001", 4, at("2026-09-14T01"), at("2026-09-14T01"))],
        "acceptance_suites": [
            (
                1,
                json.dumps(
                    {"window": WINDOW, "cases": [{"id": "allocated", "initial": False}]}
                ),
            )
        ],
        "run_logs": [(1, 1, *CONTEXT, 1, None)],
        "logged_runs": [
            *runs,
            runs[0],
            logged_run(1, "vague", 1),
            logged_run(1, "shortages", 1),
        ],
    }
    result_df = jobs.answer_fact_check(spark, write_tables(tmp_path, tables))
    verdicts = (verdict for *_, verdict in CHECKED_REPLIES)
    assert to_multiset(result_df.select("repeat_no", "verdict")) == to_multiset(
        enumerate(verdicts)
    )


def test_sign_off_requires_all_planned_runs_to_pass(spark, tmp_path):
    # Review results by expected log status. Two repeats are planned; any third is unplanned.
    results_by_status = {
        "passed": ["passed", "passed", "failed"],
        "awaiting_review": ["passed", None],
        "incomplete": ["passed"],
        "failed": ["failed"],
        "not_runnable": ["passed", "passed"],
    }
    tables = {
        "acceptance_suites": [
            (1, json.dumps({"cases": [{"id": "listing"}, {"id": "access"}]}))
        ],
        "run_logs": [
            (log_id, 1, *CONTEXT, 2, ["access"] if status == "not_runnable" else None)
            for log_id, status in enumerate(results_by_status)
        ],
        "logged_runs": [
            logged_run(log_id, "listing", repeat_no, result=result)
            for log_id, review_results in enumerate(results_by_status.values())
            for repeat_no, result in enumerate(review_results, 1)
        ],
    }
    sign_off_df = jobs.acceptance_sign_off(spark, write_tables(tmp_path, tables))
    assert to_multiset(sign_off_df.select("log_id", "status")) == to_multiset(
        enumerate(results_by_status)
    )


def test_under_five_percent_of_answers_need_review(spark, medium_dir):
    grade_counts = dict(
        rows(jobs.answer_semantic_review(spark, medium_dir).groupBy("grade").count())
    )
    assert grade_counts["passed"] and grade_counts["failed"]
    assert grade_counts.get("needs_review", 0) < 0.05 * sum(grade_counts.values())


def test_sign_off_excludes_runs_with_mismatched_context(spark, tmp_path):
    contexts = [("replenished", *CONTEXT[1:]), (*CONTEXT[:4], "later refresh")]
    tables = {
        "acceptance_suites": [(1, json.dumps({"cases": [{"id": "listing"}]}))],
        "run_logs": [
            (log_id, 1, *context, 1, None) for log_id, context in enumerate(contexts)
        ],
        "logged_runs": [
            logged_run(log_id, "listing", 1, result="passed") for log_id in (0, 1)
        ],
    }
    sign_off_df = jobs.acceptance_sign_off(spark, write_tables(tmp_path, tables))
    assert to_multiset(sign_off_df.drop("log_id")) == {
        (1, 1, 0, 0, 0, 1, ("access",), "incomplete"): 2
    }


def test_resume_rejects_changes_to_any_stored_context_field(spark, tmp_path):
    fields = [
        "scenario",
        "workspace_id",
        "data_agent_id",
        "ontology_id",
        "graph_refresh_id",
    ]
    suites = [(1, json.dumps({"cases": [{"id": "listing"}]}))]
    output = f"{tmp_path}/log"

    def write_batch(name, contexts, responses):
        logs = [
            (log_id, 1, *context, 1, None) for log_id, context in enumerate(contexts)
        ]
        tables = {
            "acceptance_suites": suites,
            "run_logs": logs,
            "agent_responses": responses,
        }
        return write_tables(tmp_path / name, {**tables, "logged_runs": []})

    first_batch_dir = write_batch("first", [CONTEXT] * 6, [])
    with pytest.raises(InvalidDataError, match="holds no run log"):
        jobs.acceptance_run_resume(spark, first_batch_dir, output, resume=True)
    jobs.acceptance_run_resume(spark, first_batch_dir, output)

    # Logs 0 to 4 each change one field, log 5 is unchanged, and log 6 was never stored.
    new_contexts = [(*CONTEXT[:n], "other", *CONTEXT[n + 1 :]) for n in range(5)] + [
        CONTEXT
    ] * 2
    new_responses = [
        response(n, n, "listing", 1, "reply", context)
        for n, context in enumerate(new_contexts)
    ]
    second_batch_dir = write_batch("second", new_contexts, new_responses)
    rejected_rows = [(n, n, field, 0, 0) for n, field in enumerate(fields)]
    for appended_count in (1, 0):
        attempts_df = jobs.resume_stored_logs(
            spark, second_batch_dir, output, "tester", "console"
        )
        expected = [
            *rejected_rows,
            (5, 5, "resumed", appended_count, 1),
            (6, 6, "no_log", 0, 0),
        ]
        assert sorted(rows(attempts_df)) == expected

    log = RunLog.existing(spark, output)
    assert to_multiset(log.contexts.read().drop("log_id")) == {
        (*CONTEXT, "not-performed"): 6
    }
    jobs.acceptance_run_resume(
        spark, second_batch_dir, output, resume=True, identity_alias="another"
    )
    reasons = [(n, "changed_context", field) for n, field in enumerate(fields)]
    assert sorted(rows(log.refused_logs())) == reasons
    stored_df = log.runs.read().select(
        "log_id", "identity_alias", "source_evidence.transport"
    )
    assert sorted(rows(stored_df)) == [
        (5, "tester", "console"),
        (6, "another", "agent endpoint"),
    ]


def test_checks_cases_regardless_of_id_and_fails_unknown_entities(
    spark, demo_rows, tmp_path
):
    cases = [
        {"id": "allocated", "question": "Does O004 lack anything?", "initial": True},
        {"id": "covered", "question": "Does O004 lack anything?", "initial": False},
        {"id": "short-1", "question": "Is O999 short?", "initial": False},
        {"id": "supplier-1", "question": "Who waits on S99?", "initial": []},
        {"id": "short-2", "question": "Is it short?", "initial": False},
    ]
    tables = {
        **demo_rows,
        "receipts": [],
        "acceptance_suites": [(1, json.dumps({"cases": cases}))],
    }
    result_df = jobs.acceptance_expectation_check(spark, write_tables(tmp_path, tables))
    assert sorted(rows(result_df.select("case_no", "found", "passed"))) == [
        (1, True, False),
        (2, True, True),
        *((case_no, False, False) for case_no in (3, 4, 5)),
    ]


def test_listing_check_fails_on_missing_or_extra_rows(spark, demo_rows, tmp_path):
    order_lines = [("OL1", "O001", "P01", 5, 1, 4), ("OL2", "O001", "P01", 3, 2, 1)]
    full_listing = "Short:\n O001|OL1 | P01 |\tS01 | 4\r\nO001 | OL2 | P01 | S01 | 1"
    expected_by_reply = {
        ("initial", full_listing): (2, 2, 0, 0, True),
        ("initial", "O001 | OL1 | P01 | S01 | 4"): (1, 2, 1, 0, False),
        ("initial", f"{full_listing}\n{full_listing}"): (4, 2, 0, 2, False),
        ("initial", None): (0, 2, 2, 0, False),
        ("replenished", full_listing): (2, 0, 0, 2, False),
        ("replenished", "Nothing is short."): (0, 0, 0, 0, None),
    }
    tables = {
        **demo_rows,
        "order_lines": order_lines,
        "receipts": [
            (n, f"OL{n}", 4, at("2026-09-14"), at("2026-09-14")) for n in (1, 2)
        ],
        "acceptance_suites": [(1, json.dumps({"window": WINDOW}))],
        "run_logs": [(1, 1, *CONTEXT, 1, None)],
        "logged_runs": [
            logged_run(1, "shortages", n, scenario, reply=reply)
            for n, (scenario, reply) in enumerate(expected_by_reply)
        ],
    }
    actual_rows = sorted(
        rows(jobs.answer_listing_check(spark, write_tables(tmp_path, tables)))
    )
    assert [row[4:] for row in actual_rows] == list(expected_by_reply.values())
