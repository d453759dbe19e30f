"""Shortage risk model for order lines, trained on lines that are already due.

The model is a hierarchy of smoothed rates. A product's shortage rate is shrunk towards its
supplier's, the supplier's towards that of suppliers with similar lead times, and that towards the
overall rate. Less history means more shrinkage. The requested quantity then shifts the log-odds.
Fitting takes one aggregation over the lines, and the model is itself a set of tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log,
    log2,
)

from stocktrace.functions.quantities import is_short, zero_if_null, total
from stocktrace.model import REPORTING_WEEK, Tables
from stocktrace.operators.core.joins import join
from stocktrace.operators.orders import (
    join_due_times,
    get_max_lead_times,
    get_primary_suppliers,
    filter_has_product,
)
from stocktrace.sources.scratch import ScratchTable, materialize

# Prior weights: the number of observed lines that carry the same weight as the parent level's rate.
LEAD_TIME_PRIOR_LINES = 200
SUPPLIER_PRIOR_LINES = 30
PRODUCT_PRIOR_LINES = 15
SIZE_PRIOR_LINES = 200


@dataclass(frozen=True)
class RiskModel:
    """Shortage rates per product, and a log-odds offset for each requested quantity band."""

    overall_rate: float
    product_rates: DataFrame
    size_effects: DataFrame

    def score(self, lines: DataFrame) -> DataFrame:
        """Add a ``risk`` column, using only each line's product and requested quantity."""
        with_rates = join(lines, self.product_rates, "product_id", "left")
        with_effects = join(
            with_rates.withColumn("size_band", _size_band()),
            self.size_effects,
            "size_band",
            "left",
        )
        log_odds = _logit(coalesce("rate", lit(self.overall_rate))) + zero_if_null(
            "size_effect"
        )
        return with_effects.select(
            *lines.columns, (1 / (1 + exp(-log_odds))).alias("risk")
        )


def fit_risk_model(
    history: DataFrame, products: DataFrame, suppliers: DataFrame
) -> RiskModel:
    """Fit the model on lines with a ``product_id``, positive ``requested_qty`` and ``is_short``."""
    group_counts = ScratchTable(
        history.groupBy("product_id", _size_band().alias("size_band")).agg(
            count("*").alias("lines"), count_if("is_short").alias("short")
        ),
        lines=total("lines"),
        short=total("short"),
    )
    # Laplace smoothing keeps the rate strictly between 0 and 1, even with no history.
    overall_rate = (group_counts.measures["short"] + 1) / (
        group_counts.measures["lines"] + 2
    )

    product_suppliers = join(
        get_primary_suppliers(products),
        get_max_lead_times(suppliers),
        "supplier_id",
        "left",
    )
    product_counts = group_counts.rows.groupBy("product_id").agg(*_count_aggregates())
    product_stats = materialize(
        product_suppliers.join(product_counts, "product_id", "full").withColumn(
            "lead_band", floor(log2(col("lead_time_days") + 1.0))
        )
    )
    with_rates = product_stats.withColumn("rate", lit(overall_rate))
    for level, prior_weight in (
        ("lead_band", LEAD_TIME_PRIOR_LINES),
        ("supplier_id", SUPPLIER_PRIOR_LINES),
    ):
        peer_counts = product_stats.groupBy(level).agg(*_count_aggregates("peer_"))
        with_rates = (
            join(with_rates, peer_counts, level, "left")
            .withColumn("rate", _smoothed_rate("peer_", col("rate"), prior_weight))
            .drop("peer_lines", "peer_short")
        )
    size_rate = _smoothed_rate("", lit(overall_rate), SIZE_PRIOR_LINES)
    size_effect = _logit(size_rate) - math.log(overall_rate / (1 - overall_rate))
    size_counts = group_counts.rows.groupBy("size_band").agg(*_count_aggregates())
    return RiskModel(
        overall_rate,
        with_rates.select(
            "product_id",
            _smoothed_rate("", col("rate"), PRODUCT_PRIOR_LINES).alias("rate"),
        ),
        size_counts.select("size_band", size_effect.alias("size_effect")),
    )


def score_upcoming_lines(
    tables: Tables, as_of: datetime = REPORTING_WEEK.start
) -> DataFrame:
    """Fit on lines due before ``as_of`` and score the rest, keeping their actual ``is_short``."""
    valid_lines = filter_has_product(tables["order_lines"]).filter(
        (col("requested_qty") > 0) & col("allocated_qty").isNotNull()
    )
    lines = join_due_times(valid_lines, tables["sales_orders"]).withColumn(
        "is_short", is_short()
    )
    is_past = col("due_at") < lit(as_of)
    model = fit_risk_model(
        lines.filter(is_past), tables["products"], tables["suppliers"]
    )
    output_columns = (
        "order_line_id",
        "order_id",
        "product_id",
        "requested_qty",
        "is_short",
    )
    return model.score(lines.filter(~is_past).select(*output_columns))


def _size_band() -> Column:
    return floor(log2("requested_qty"))


def _count_aggregates(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("lines", "short")]


def _smoothed_rate(prefix: str, prior_rate: Column, prior_weight: int) -> Column:
    short_count = zero_if_null(f"{prefix}short")
    line_count = zero_if_null(f"{prefix}lines")
    return (short_count + prior_rate * prior_weight) / (line_count + prior_weight)


def _logit(rate: Column) -> Column:
    return log(rate / (1 - rate))
