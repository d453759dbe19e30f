"""Tests for whole-order allocation against sequential greedy and brute-force references."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from stocktrace.operators import turns
from stocktrace.operators.allocation import (
    best_stock_allocation,
    whole_order_allocation,
)
from stocktrace.session import MAX_GROUP_ROWS
from stocktrace.sources.tables import DataFolder
from tests.support import at, to_multiset, create_dfs, rows, settings

INPUT_TABLES = ("sales_orders", "order_lines", "inventory")


class AllocationProblem:
    """Pure-Python reference model of open order demand and available stock."""

    def __init__(self, tables):
        due_times = defaultdict(list)
        for order, status, due_at in tables["sales_orders"]:
            if status == "Open" and order is not None:
                due_times[order] += [due_at] if due_at else []
        self.due = {
            order: min(times, default=None) for order, times in due_times.items()
        }
        self.needs = defaultdict(Counter)
        stock = Counter()
        for _, product, _, units, _ in tables["inventory"]:
            stock[product] += units or 0
        for _, order, product, requested, allocated, _ in tables["order_lines"]:
            if order in self.due and product is not None:
                stock[product] -= allocated or 0
                if None not in (requested, allocated) and requested > allocated:
                    self.needs[order][product] += requested - allocated
        self.free = +stock

    def used_by(self, orders):
        used = Counter()
        for order in orders:
            used.update(self.needs[order])
        return used

    def has_room(self, used, order):
        return all(
            used[item] + qty <= self.free[item]
            for item, qty in self.needs[order].items()
        )

    def filled_by_due_time(self):
        used, filled = Counter(), set()
        for order in sorted(
            self.needs, key=lambda o: (self.due[o] or at("9999-01-01"), o)
        ):
            if self.has_room(used, order):
                used.update(self.needs[order])
                filled.add(order)
        return filled

    def outcomes(self, filled):
        return to_multiset(
            (o, self.due[o], demand.total(), o in filled)
            for o, demand in self.needs.items()
        )


def build_allocation_tables(demand, stock):
    return {
        "sales_orders": [(order, "Open", at("2026-09-15")) for order in demand],
        "order_lines": [
            (f"{order}-{item}", order, item, units, 0, units)
            for order, requested in demand.items()
            for item, units in requested.items()
        ],
        "inventory": [
            (f"I{item}", item, "W01", units, None) for item, units in stock.items()
        ],
    }


def generate_scarce_stock_tables(seed, id_prefix="", orders=60, products=8):
    rng = Random(seed)
    items = [f"{id_prefix}P{n}" for n in range(products)]
    demand = {
        f"{id_prefix}O{n:02}": {
            item: rng.randint(1, 6) for item in rng.sample(items, rng.randint(1, 3))
        }
        for n in range(orders)
    }
    return build_allocation_tables(
        demand, {item: rng.randint(6, 3 * orders // products + 6) for item in items}
    )


def run_allocation(spark, operator, tables):
    return operator(
        *create_dfs(spark, {name: tables[name] for name in INPUT_TABLES}).values()
    )


@pytest.fixture(scope="module")
def delivered(spark, medium_dir):
    return {name: rows(DataFolder(spark, medium_dir)[name]) for name in INPUT_TABLES}


@pytest.mark.parametrize("source", ["delivered", "messy"])
def test_whole_order_allocation_matches_sequential_greedy(spark, request, source):
    tables = request.getfixturevalue(source)
    problem = AllocationProblem(tables)
    result_df = run_allocation(spark, whole_order_allocation, tables)
    assert to_multiset(result_df) == problem.outcomes(problem.filled_by_due_time())


def test_parallel_passes_alone_match_sequential_greedy(spark):
    tables = generate_scarce_stock_tables(seed=2)
    problem = AllocationProblem(tables)
    with settings(spark, {MAX_GROUP_ROWS: 1}):
        actual = to_multiset(run_allocation(spark, whole_order_allocation, tables))
    assert actual == problem.outcomes(problem.filled_by_due_time())


@pytest.mark.parametrize("task_limit", [1_501, 10_000])
def test_resolves_long_order_dependency_chain(spark, task_limit):
    demand = {f"O{n:04}": {f"P{n}": 1, f"P{n + 1}": 1} for n in range(2_000)}
    tables = build_allocation_tables(demand, {f"P{n}": 1 for n in range(2_001)})
    with settings(spark, {MAX_GROUP_ROWS: task_limit}):
        actual = sorted(rows(run_allocation(spark, whole_order_allocation, tables)))
    assert [filled for *_, filled in actual] == [True, False] * 1_000


def test_pass_count_does_not_grow_with_independent_chains(spark):
    def count_passes(num_chains):
        links = [(chain, n) for chain in range(num_chains) for n in range(10)]
        demand = {f"O{c}-{n}": {f"P{c}-{n}": 1, f"P{c}-{n + 1}": 1} for c, n in links}
        tables = build_allocation_tables(
            demand, {item: 1 for requested in demand.values() for item in requested}
        )
        with (
            settings(spark, {MAX_GROUP_ROWS: 12}),
            patch.object(
                turns, "_walk_queues", wraps=turns._walk_queues
            ) as queue_scan_spy,
            patch.object(
                turns, "_certain_to_fit", wraps=turns._certain_to_fit
            ) as fit_check_spy,
        ):
            actual = sorted(rows(run_allocation(spark, whole_order_allocation, tables)))
        assert [filled for *_, filled in actual] == [True, False] * 5 * num_chains
        return fit_check_spy.call_count, queue_scan_spy.call_count

    assert count_passes(30) == count_passes(1) == (2, 2)


@pytest.mark.parametrize("source", ["delivered", "messy"])
def test_best_allocation_is_feasible_maximal_and_no_worse_than_greedy(
    spark, request, source
):
    tables = request.getfixturevalue(source)
    problem = AllocationProblem(tables)
    actual = to_multiset(run_allocation(spark, best_stock_allocation, tables))
    filled = {order for order, *_, is_filled in actual if is_filled}
    used = problem.used_by(filled)
    assert actual == problem.outcomes(filled)
    assert used <= problem.free
    assert not any(
        problem.has_room(used, order) for order in problem.needs.keys() - filled
    )
    assert len(filled) >= len(problem.filled_by_due_time())


def test_best_allocation_is_close_to_brute_force_optimum(spark):
    datasets = [
        generate_scarce_stock_tables(seed, f"G{seed}", orders=11, products=4)
        for seed in range(25)
    ]
    problems = [AllocationProblem(dataset) for dataset in datasets]
    optimum = sum(
        max(
            size
            for size in range(12)
            for subset in combinations(problem.needs, size)
            if problem.used_by(subset) <= problem.free
        )
        for problem in problems
    )
    tables = {
        name: [row for dataset in datasets for row in dataset[name]]
        for name in INPUT_TABLES
    }
    filled_count = (
        run_allocation(spark, best_stock_allocation, tables).filter("filled").count()
    )
    assert 0.95 * optimum <= filled_count <= optimum
    assert filled_count > sum(len(problem.filled_by_due_time()) for problem in problems)
