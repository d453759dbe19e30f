"""Exact market basket analysis that avoids enumerating every product pair in an order.

A basket is the set of products in an order. A companion must appear in a minimum number of a
product's baskets, its minimum support (``quota``). If fewer baskets than that are skipped, every
true companion still appears in the rest. Candidates are therefore generated from each product's
smaller baskets. The largest, where the quadratic cost of pairing dominates, only verify candidates.

A product with only a few large baskets skips them all, even if they alone could meet its minimum
support. A companion absent from its small baskets must then be in several of the large ones, so it
is found by joining on sets of baskets, which unrelated products rarely share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from stocktrace.functions.quantities import zero_if_null, total
from stocktrace.operators.core.joins import join, union_all
from stocktrace.session import get_max_group_rows
from stocktrace.sources.scratch import ScratchTable, materialize

# Baskets of up to 2 ** 5 products are cheap enough to always search.
_SMALL_SIZE_CLASS = 5

# Cost estimates assume 2 ** 3 products per small basket. This never affects the result.
_TYPICAL_SIZE_CLASS = 3

# A product in at most this many large baskets yields at most 220 three-basket combinations.
_FEW_LARGE_BASKETS = 12
_SET_SIZE = 3

# Pairs are counted by numeric surrogate keys, which are cheaper to hash and shuffle than ids.
_PAIR_COLUMNS = ("product", "companion")


def find_co_ordered_products(
    lines: DataFrame, min_orders: int = 3, support_divisor: int = 5
) -> DataFrame:
    """Find companions in at least ``min_orders`` and ``1 / support_divisor`` of a product's orders.

    ``confidence`` is the fraction of the product's orders that contain the companion. ``lift`` is
    the confidence divided by the fraction of all orders that contain the companion.
    """
    spark = lines.sparkSession
    items = materialize(lines.select("order_id", "product_id").dropna().distinct())
    basket_size = col("count")
    is_small = basket_size <= 2**_SMALL_SIZE_CLASS
    baskets = ScratchTable(
        items.groupBy("order_id").count(),
        small_items=total(when(is_small, basket_size)),
        small_pairs=total(when(is_small, basket_size * (basket_size - 1) / 2)),
    )
    # Materialize so Spark knows there are few large baskets and can join without shuffling items.
    large_baskets = materialize(
        baskets.rows.filter(~is_small).select(
            "order_id", ceil(log2(basket_size)).alias("size_class")
        )
    )
    sized_items = join(items, large_baskets, "order_id", "left").fillna(0, "size_class")
    limits = _compute_search_limits(sized_items, min_orders, support_divisor)
    product_index = ScratchTable(
        limits.withColumn("product", monotonically_increasing_id()),
        by_sets=count_if("by_sets"),
    )
    products = product_index.rows

    large_basket_items = materialize(
        join(join(items, large_baskets, "order_id"), products, "product_id")
    )
    # Spark auto-broadcasts a small product table. Hash join a large one to avoid sorting the items.
    lookup = (
        product_index.as_lookup()
        if product_index.count > get_max_group_rows(spark)
        else products
    )
    small_basket_items = join(
        join(items, large_baskets, "order_id", "left_anti"), lookup, "product_id"
    )
    max_pairs = min(baskets.measures["small_pairs"], math.comb(product_index.count, 2))
    small_pairs = _count_small_basket_pairs(
        small_basket_items, baskets.measures["small_items"], max_pairs
    )
    pair_counts = _generate_candidate_pairs(small_pairs, large_basket_items)
    if product_index.measures["by_sets"]:
        set_candidates = _generate_candidates_by_sets(
            large_basket_items, min(min_orders, _SET_SIZE)
        )
        pair_counts = (
            union_all([pair_counts, set_candidates])
            .groupBy(*_PAIR_COLUMNS)
            .agg(total("found").alias("found"))
        )
    candidates = materialize(pair_counts)
    skipped_counts = _count_in_skipped_baskets(candidates, large_basket_items)

    # Each pair was counted once; evaluate its association rule in both directions.
    pairs = candidates.join(skipped_counts, list(_PAIR_COLUMNS), "left").select(
        stack(lit(2), *_PAIR_COLUMNS, *reversed(_PAIR_COLUMNS)).alias(*_PAIR_COLUMNS),
        (col("found") + zero_if_null("count")).alias("shared_orders"),
    )
    shared_orders = col("shared_orders")
    rules = join(pairs, products, "product").filter(shared_orders >= col("quota"))
    companions = products.select("product", "product_id", "orders").toDF(
        "companion", "companion_id", "companion_orders"
    )
    confidence = shared_orders / col("orders")
    return join(rules, companions, "companion").select(
        "product_id",
        "companion_id",
        shared_orders,
        confidence.alias("confidence"),
        (confidence * baskets.count / col("companion_orders")).alias("lift"),
    )


def _is_skipped() -> Column:
    return (col("size_class") >= col("smallest_skipped")).eqNullSafe(True)


def _remaining_support() -> Column:
    return (col("quota") - col("skipped")).alias("needed")


def _repartition_for_size(
    df: DataFrame, estimated_rows: float, *keys: str
) -> DataFrame:
    """Repartition by the keys so that each task's share of ``estimated_rows`` fits in memory."""
    spark = df.sparkSession
    num_partitions = max(
        math.ceil(estimated_rows / get_max_group_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def _generate_candidate_pairs(
    small_pairs: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return pairs that can reach minimum support, with their searched-basket count as ``found``.

    The rarer product of a pair has the lower threshold, so only its baskets need to be searched.
    """
    probes = large_basket_items.filter(~_is_skipped()).select(
        "order_id", "product", "orders", _remaining_support()
    )
    return (
        _join_pairs_rarer_first(probes, large_basket_items, "order_id")
        .select(*_PAIR_COLUMNS, "needed", lit(1).alias("count"))
        .unionByName(small_pairs)
        .groupBy(*_PAIR_COLUMNS, "needed")
        .agg(total("count").alias("found"))
        .filter(col("found") >= col("needed"))
    )


def _count_small_basket_pairs(
    basket_items: DataFrame, max_items: int, max_pairs: float
) -> DataFrame:
    """Count the small-basket pairs that may reach minimum support, with the rarer product first.

    A pair may have several rows, whose ``count`` values must be summed. The baskets contain at
    most ``max_items`` items and ``max_pairs`` distinct pairs.

    With many products, most pairs occur only once, so map-side aggregation would have to buffer
    and shuffle nearly all of them. Rows are partitioned by product before counting instead, so
    counts are complete and pairs that cannot reach minimum support can be pruned.
    """
    max_group_rows = get_max_group_rows(basket_items.sparkSession)
    # Popular products are salted across tasks. A count may omit up to ``unseen`` of the searched
    # baskets: the large ones, and those in the product's other salt buckets.
    num_buckets = ceil(col("orders") / max_group_rows)
    unseen = when(num_buckets == 1, col("large")).otherwise(col("orders")) - col(
        "skipped"
    )
    projected = basket_items.select(
        "order_id", "orders", "product", _remaining_support(), unseen.alias("unseen")
    )
    sorted_basket = sort_array(
        collect_list(struct("orders", "product", "needed", "unseen"))
    )
    more_frequent_products = F.slice("products", col("place") + 2, 2**_SMALL_SIZE_CLASS)
    probes = (
        _repartition_for_size(projected, max_items, "order_id")
        .groupBy("order_id")
        .agg(sorted_basket.alias("basket"))
        .withColumn("products", col("basket.product"))
        .select("order_id", "products", posexplode("basket").alias("place", "item"))
        .filter(col("place") + 1 < size("products"))
        .select("order_id", "item.*", more_frequent_products.alias("commoner"))
    )
    companion = explode("commoner").alias("companion")
    if max_pairs <= max_group_rows:
        # All distinct pairs fit in one task, so map-side aggregation sums them before the shuffle.
        return probes.select("product", companion, "needed", lit(1).alias("count"))

    salted = probes.withColumn("part", pmod(xxhash64("order_id"), num_buckets))
    return (
        _repartition_for_size(salted, max(max_items, max_pairs), "product", "part")
        .select("product", "part", companion, "needed", "unseen")
        .groupBy(*_PAIR_COLUMNS, "part", "needed", "unseen")
        .count()
        .filter(col("count") + col("unseen") >= col("needed"))
        .drop("part", "unseen")
    )


def _join_pairs_rarer_first(
    probes: DataFrame, candidates: DataFrame, join_key: str
) -> DataFrame:
    companions = candidates.select(join_key, "product", "orders").toDF(
        join_key, "companion", "companion_orders"
    )
    support = col("orders")
    companion_support = col("companion_orders")
    is_rarer = (support < companion_support) | (
        (support == companion_support) & (col("product") < col("companion"))
    )
    return join(probes, companions, join_key).filter(is_rarer)


def _generate_candidates_by_sets(
    large_basket_items: DataFrame, set_size: int
) -> DataFrame:
    """Generate candidates that share ``set_size`` large baskets with a ``by_sets`` product.

    Such products skip enough baskets to meet minimum support. Companions in many large baskets would
    yield too many sets, so they are joined directly on the fewest baskets that guarantee a match.
    """
    has_few_large = col("large") <= _FEW_LARGE_BASKETS
    basket_sets = (
        large_basket_items.filter(has_few_large & (col("large") >= set_size))
        .groupBy("product", "orders", "by_sets")
        .agg(sort_array(collect_list("order_id")).alias("rest"))
        .withColumn("chosen", F.slice("rest", 1, 0))
    )
    for _ in range(set_size):
        basket_sets = basket_sets.select(
            "*", posexplode("rest").alias("position", "basket")
        ).select(
            "product",
            "orders",
            "by_sets",
            array_append("chosen", col("basket")).alias("chosen"),
            F.slice("rest", col("position") + 2, _FEW_LARGE_BASKETS).alias("rest"),
        )
    size_rank = row_number().over(
        Window.partitionBy("product").orderBy("size_class", "order_id")
    )
    ranked = large_basket_items.filter("by_sets").withColumn("place", size_rank)
    probes = ranked.filter(col("place") <= col("large") - col("quota") + 1)
    return union_all(
        pairs.select(*_PAIR_COLUMNS)
        for pairs in (
            _join_pairs_rarer_first(
                basket_sets.filter("by_sets"), basket_sets, "chosen"
            ),
            _join_pairs_rarer_first(
                probes, large_basket_items.filter(~has_few_large), "order_id"
            ),
        )
    )


def _count_in_skipped_baskets(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Count each candidate pair's co-occurrences in its product's skipped baskets."""
    skipped_items = basket_items.filter(_is_skipped()).select("order_id", "product")
    probes = join(skipped_items, pairs.select(*_PAIR_COLUMNS), "product")
    companions = basket_items.select("order_id", col("product").alias("companion"))
    return (
        join(probes, companions, ["order_id", "companion"])
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )


def _compute_search_limits(
    sized_items: DataFrame, min_orders: int, support_divisor: int
) -> DataFrame:
    """Compute each frequent product's order count, minimum support (``quota``) and baskets to skip.

    A candidate must occur ``quota - skipped`` times in the searched baskets, which bounds the
    number of candidates. Baskets are skipped if they contain more products than that bound.
    """
    size_class = col("size_class")
    count = col("count")
    # A product has one row per power of two here, so these windows are tiny. They share one sort.
    size_desc_window = Window.partitionBy("product_id").orderBy(size_class.desc())
    all_sizes_window = size_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    smaller_sizes_window = size_desc_window.rowsBetween(1, Window.unboundedFollowing)
    estimated_size = F.pow(2, greatest(size_class, lit(_TYPICAL_SIZE_CLASS)))
    is_large = size_class > _SMALL_SIZE_CLASS
    should_skip = when(col("by_sets"), is_large).otherwise(
        estimated_size * (col("quota") - col("skipped")) >= col("searched_items")
    )
    return (
        sized_items.groupBy("product_id", "size_class")
        .count()
        .withColumns(
            {
                "orders": F.sum(count).over(all_sizes_window),
                "large": F.sum(when(is_large, count).otherwise(0)).over(
                    all_sizes_window
                ),
                "skipped": F.sum(count).over(size_desc_window),
                "searched_items": F.sum(count * estimated_size).over(
                    smaller_sizes_window
                ),
            }
        )
        .filter(col("orders") >= min_orders)
        .withColumn(
            "quota", greatest(lit(min_orders), ceil(col("orders") / support_divisor))
        )
        .withColumn("by_sets", col("large").between(col("quota"), _FEW_LARGE_BASKETS))
        .groupBy("product_id", "orders", "quota", "large", "by_sets")
        .agg(
            zero_if_null(F.max(when(should_skip, col("skipped")))).alias("skipped"),
            F.min(when(should_skip, size_class)).alias("smallest_skipped"),
        )
    )
