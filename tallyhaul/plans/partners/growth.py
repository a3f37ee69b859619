"""Month-over-month and year-over-year sales growth per partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhaul.functions.measures import as_double, percent
from tallyhaul.functions.periods import month_from_number, month_label, month_number
from tallyhaul.operators.series import fill_gaps
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, aggregate_by_partner
from tallyhaul.sources.tables import Sources


def compute_monthly_growth(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute GMV, its running total and growth rates for every month from a partner's first sale to its last."""
    delivered_orders = delivered(orders, "order_created_date").withColumn(
        "month", month_number("order_created_date")
    )
    monthly_totals = aggregate_by_partner(
        delivered_orders, stores, ["month"], orders=F.count("*"), gmv=F.sum("order_gmv")
    )
    partner_window = Window.partitionBy(*PARTNER_KEYS).orderBy("month")

    def compute_growth_pct(lag_months: int) -> Column:
        previous_gmv = F.lag("gmv", lag_months).over(partner_window)
        return percent(F.col("gmv") - previous_gmv, previous_gmv)

    return fill_gaps(monthly_totals, PARTNER_KEYS, "month").select(
        *PARTNER_KEYS,
        month_label(month_from_number("month")).alias("period"),
        "orders",
        as_double("gmv").alias("gmv_local"),
        as_double(F.sum("gmv").over(partner_window)).alias("gmv_to_date"),
        compute_growth_pct(1).alias("gmv_mom_pct"),
        compute_growth_pct(12).alias("gmv_yoy_pct"),
    )


def partner_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's monthly GMV with its running total and month-over-month and year-over-year growth."""
    sources = Sources.at(spark, data_dir)
    return compute_monthly_growth(sources.orders, sources.stores)
