"""Explain changes in partner sales with a monthly GMV bridge and weekly top store movers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import (
    COPIES,
    as_double,
    or_zero,
    safe_divide,
    sum_copies,
)
from tallyhaul.functions.periods import month_label, month_of
from tallyhaul.operators.windows import top_n_per_group
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, get_partner_stores
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.tables import Sources

MOVERS_PER_DIRECTION = 5


def compute_gmv_bridge(
    orders: DataFrame, stores: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Decompose each partner's month-over-month GMV change into four additive components.

    Stores with sales in only one of the two months count as gained or lost. For the others, the change in order
    count is valued at the previous month's average order value, and the remainder is attributed to order value.
    """
    store_months = (
        delivered(orders)
        .filter(F.col("order_created_date").between(start_date, end_date))
        .groupBy("provider_id", month_of("order_created_date").alias("month"))
        .agg(*named(orders=F.count("*"), gmv=or_zero(F.sum("order_gmv"))))
    )
    # Emit each store-month twice: as the "after" side of its own month and the "before" side of the next.
    exploded = store_months.withColumn("months_back", F.explode(F.lit([0, 1])))
    pivot_exprs = [
        F.sum(F.when(F.col("months_back") == offset, F.col(name))).alias(
            f"{name}_{suffix}"
        )
        for name in ("orders", "gmv")
        for suffix, offset in (("before", 1), ("after", 0))
    ]
    month_pairs = exploded.groupBy(
        "provider_id", F.add_months("month", "months_back").alias("month")
    ).agg(*pivot_exprs)

    volume_effect = (F.col("orders_after") - F.col("orders_before")) * safe_divide(
        "gmv_before", "orders_before"
    )
    components = {
        "gmv_before": F.col("gmv_before"),
        "from_gained_stores": F.when(
            F.col("orders_before").isNull(), F.col("gmv_after")
        ),
        "from_lost_stores": F.when(
            F.col("orders_after").isNull(), -F.col("gmv_before")
        ),
        "from_order_count": volume_effect,
        "from_order_value": F.col("gmv_after") - F.col("gmv_before") - volume_effect,
        "gmv_after": F.col("gmv_after"),
    }
    return (
        month_pairs.filter((F.col("month") > start_date) & (F.col("month") <= end_date))
        .join(get_partner_stores(stores), "provider_id")
        .groupBy(*PARTNER_KEYS, "month")
        .agg(
            *(
                as_double(or_zero(sum_copies(expr))).alias(name)
                for name, expr in components.items()
            )
        )
        .select(*PARTNER_KEYS, month_label("month").alias("period"), *components)
    )


def find_top_movers(
    orders: DataFrame,
    stores: DataFrame,
    end_date: date,
    top_n: int = MOVERS_PER_DIRECTION,
) -> DataFrame:
    """Return each partner's top stores by week-over-week GMV gain and loss, for the week ending on ``end_date``."""
    order_date = F.col("order_created_date")
    in_last_week = order_date > end_date - timedelta(weeks=1)
    week_filters = {"gmv_before": ~in_last_week, "gmv_after": in_last_week}
    gmv_change = F.col("gmv_after") - F.col("gmv_before")
    movers = (
        delivered(orders)
        .filter((order_date > end_date - timedelta(weeks=2)) & (order_date <= end_date))
        .groupBy("provider_id")
        .agg(
            *(
                or_zero(F.sum(F.when(in_week, F.col("order_gmv")))).alias(name)
                for name, in_week in week_filters.items()
            )
        )
        .filter(gmv_change != 0)
        .join(get_partner_stores(stores), "provider_id")
        .withColumns({name: F.col(name) * F.col(COPIES) for name in week_filters})
        .withColumn("direction", F.when(gmv_change > 0, "up").otherwise("down"))
    )
    ranked = top_n_per_group(
        movers,
        [*PARTNER_KEYS, "direction"],
        [F.abs(gmv_change).desc(), "provider_id"],
        top_n,
        "mover_rank",
    )
    gmv_columns = named(
        **{name: as_double(name) for name in week_filters},
        gmv_change=as_double(gmv_change),
    )
    return ranked.select(
        *PARTNER_KEYS, "direction", "mover_rank", "provider_id", *gmv_columns
    )


def gmv_bridge_monthly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return each partner's monthly GMV change, split into gained stores, lost stores, order count and order value."""
    sources = Sources.at(spark, data_dir)
    return compute_gmv_bridge(
        sources.orders, sources.stores, settings.data_start, settings.data_end
    )


def store_movers_weekly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return each partner's top five stores by GMV gain and top five by GMV loss in the last complete week."""
    sources = Sources.at(spark, data_dir)
    return find_top_movers(sources.orders, sources.stores, settings.weekly_end)
