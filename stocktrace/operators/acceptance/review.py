"""Automated checks on logged answers that reduce manual review work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    min_by,
    row_number,
    sha2,
    struct,
    when,
)

from stocktrace.functions.answers import cited_ids, normalize_text, parse_table_rows
from stocktrace.functions.quantities import unallocated_qty
from stocktrace.model import (
    ID_PREFIXES,
    PRIMARY_KEYS,
    PENDING_REVIEW,
    REPLENISHED,
    RUN_KEY,
    Tables,
)
from stocktrace.operators.core.joins import flag_matches, join, semi_join, union_all
from stocktrace.operators.replenishment import expand_lines_by_scenario
from stocktrace.sources.scratch import materialize


def id_grounding(runs: DataFrame, tables: Tables) -> DataFrame:
    """Flag whether each ID cited in a run's answer is ``known`` and appears in the question."""
    citations = materialize(
        runs.select(*RUN_KEY, "actual", cited_ids("question").alias("asked_ids"))
        .withColumn("cited_id", explode(cited_ids("actual")))
        .groupBy(*RUN_KEY, "cited_id")
        .agg(bool_or(array_contains("asked_ids", col("cited_id"))).alias("in_question"))
    )
    # Match each ID only against the table that corresponds to its prefix.
    primary_keys = union_all(
        tables[table]
        .select(col(PRIMARY_KEYS[table]).alias("cited_id"))
        .filter(col("cited_id").rlike(rf"\A{prefix}[0-9]"))
        for table, prefix in ID_PREFIXES.items()
    )
    cited_keys = semi_join(primary_keys, citations, "cited_id")
    return flag_matches(citations, cited_keys, "cited_id", "known").select(
        *RUN_KEY, "cited_id", "known", "in_question"
    )


def claim_check(
    runs: DataFrame, lines: DataFrame, products: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Validate each row of the answers' shortage tables against the run's scenario data.

    The ``verdict`` is ``unknown_line``, ``wrong_link``, ``wrong_quantity`` or ``confirmed``.
    """
    link_keys = ["order_id", "order_line_id", "product_id"]
    fields = col("fields")
    claims = materialize(
        runs.withColumn("fields", explode(parse_table_rows("actual")))
        .select(
            *RUN_KEY,
            "scenario",
            *(
                fields[i].alias(name)
                for i, name in enumerate([*link_keys, "supplier_id"])
            ),
            fields[4].cast("bigint").alias("claimed_qty"),
        )
        .distinct()
    )
    after_receipts = (col("scenario") == REPLENISHED).alias("after_receipts")
    expected_lines = materialize(
        expand_lines_by_scenario(
            semi_join(lines, claims, "order_line_id"), receipts
        ).select(*link_keys, after_receipts, unallocated_qty().alias("claimed_qty"))
    )
    flagged_claims = claims.select("*", after_receipts)
    for flag, reference, join_keys in (
        ("is_known", expected_lines, ["order_line_id"]),
        ("is_linked", expected_lines, link_keys),
        ("is_supplied", products, ["product_id", "supplier_id"]),
        ("is_exact", expected_lines, [*link_keys, "after_receipts", "claimed_qty"]),
    ):
        flagged_claims = flag_matches(flagged_claims, reference, join_keys, flag)
    verdict = (
        when(~col("is_known"), "unknown_line")
        .when(~col("is_linked") | ~col("is_supplied"), "wrong_link")
        .when(~col("is_exact"), "wrong_quantity")
        .otherwise("confirmed")
    )
    return flagged_claims.select(*claims.columns, verdict.alias("verdict"))


def repeat_agreement(runs: DataFrame) -> DataFrame:
    """Report per log and case whether normalized answers agree, and the most common answer."""
    case_key = ["log_id", "case_id"]
    repeat_counts = runs.groupBy(*case_key).agg(
        count_distinct("repeat_no").alias("repeat_count")
    )
    answer_stats = (
        runs.groupBy(*case_key, normalize_text("actual").alias("answer"))
        .agg(count_distinct("repeat_no").alias("votes"))
        .groupBy(*case_key)
        .agg(
            count("*").alias("answer_count"),
            min_by("answer", struct(-col("votes"), "answer")).alias("common_answer"),
            F.max("votes").alias("common_count"),
        )
    )
    return repeat_counts.join(answer_stats, case_key).withColumn(
        "consistent", col("answer_count") == 1
    )


def review_sample(
    runs: DataFrame, run_logs: DataFrame, per_stratum: int = 5
) -> DataFrame:
    """Sample runs that are pending review, stratified by agent and scenario.

    Runs are ranked by the SHA-256 hash of their key, so the sample is uniform and reproducible.
    """
    stratum_key = ["data_agent_id", "scenario"]
    pending = (
        runs.filter(col("review_result") == PENDING_REVIEW).select(*RUN_KEY).distinct()
    )
    population = join(pending, run_logs.select("log_id", *stratum_key), "log_id")
    stratum_sizes = population.groupBy(*stratum_key).agg(
        count("*").alias("stratum_runs")
    )
    # Spark also applies the rank limit before the shuffle, which avoids shuffling entire strata.
    hash_window = Window.partitionBy(*stratum_key).orderBy(
        sha2(concat_ws("|", *RUN_KEY), 256)
    )
    return (
        population.withColumn("sample_no", row_number().over(hash_window))
        .filter(col("sample_no") <= per_stratum)
        .join(stratum_sizes, stratum_key)
        .select(*stratum_key, "sample_no", *RUN_KEY, "stratum_runs")
    )
