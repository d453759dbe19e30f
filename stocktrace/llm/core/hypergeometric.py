"""Seeded sampling without replacement, implemented as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)


def hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` items taken from ``total`` without replacement.

    Uses the Gumbel-max trick: pick the outcome that maximises log probability plus Gumbel noise.
    Outcomes further from the mean than five times the square root of the smallest count are
    skipped: by Hoeffding's bound their total probability is below 1e-21.
    """
    failures = total - successes
    mean = draws * (successes / greatest(total, lit(1)))
    max_deviation = 5 * sqrt(least(successes, failures, draws)) + 1
    lower_bound = greatest(lit(0), draws - failures, floor(mean - max_deviation))
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def build_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        best = struct(score.alias("score"), outcome.alias("outcome"))
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2**52
        pmf_ratio = (successes - k) / (k + 1) * (draws - k) / (failures - draws + k + 1)
        log_weight = acc["log_weight"]
        candidate = build_state(
            log_weight + log(pmf_ratio), log_weight - log(-log(uniform)), k
        )
        return candidate.withField("best", greatest(acc["best"], candidate["best"]))

    initial_state = build_state(lit(0.0), lit(float("-inf")), lower_bound)
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_state)[
        "best"
    ]["outcome"]


def multivariate_hypergeometric(
    totals: Column, num_categories: int, draws: Column, seed: Column
) -> Column:
    """Sample the count per category among ``draws`` items taken without replacement.

    ``totals`` and the result are cumulative sums starting at 0, with ``num_categories + 1``
    entries. ``num_categories`` must be a power of two, because the draws are split recursively
    between the lower and upper halves of the categories.
    """

    def bisect_ranges(cumulative_draws: Column, width: Column) -> Column:
        def split_range(prior_draws: Column, index: Column) -> Column:
            start = 2 * width * index
            successes, total = (
                totals[start + offset] - totals[start] for offset in (width, 2 * width)
            )
            range_seed = xxhash64(seed, width, index)
            lower_draws = hypergeometric(
                successes, total, cumulative_draws[index + 1] - prior_draws, range_seed
            )
            return array(prior_draws, prior_draws + lower_draws)

        halves = transform(
            F.slice(cumulative_draws, 1, size(cumulative_draws) - 1), split_range
        )
        return array_append(flatten(halves), draws)

    widths = array(
        *(
            lit(num_categories >> level)
            for level in range(1, num_categories.bit_length())
        )
    )
    return aggregate(
        widths.cast("array<int>"), array(lit(0).cast("long"), draws), bisect_ranges
    )
