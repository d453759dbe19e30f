"""Test connected components computed by distributed edge contraction."""

from unittest.mock import patch

import pytest

from stocktrace.llm.core import forests
from stocktrace.session import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS
from tests.support import to_multiset, create_df, settings


@pytest.mark.parametrize(("share", "tasks"), [(DEFAULT_MAX_GROUP_ROWS, 1), (20, 19)])
def test_partition_count_scales_with_edges_and_uses_all_cores(spark, share, tasks):
    edges = [(n, n - 2) for n in range(2, 40)] * 10 + [(n, n) for n in range(50)]
    with (
        settings(spark, {MAX_GROUP_ROWS: share}),
        patch.object(
            forests, "map_partitions", wraps=forests.map_partitions
        ) as map_partitions_spy,
    ):
        roots_df = forests.find_forest_roots(
            create_df(spark, "vertex long, root long", edges)
        )
    partitioned_df = map_partitions_spy.call_args.args[0]
    assert partitioned_df.rdd.getNumPartitions() == max(
        tasks, spark.sparkContext.defaultParallelism
    )
    assert partitioned_df.count() == 380
    assert to_multiset(roots_df) == to_multiset((n, n % 2) for n in range(2, 40))
