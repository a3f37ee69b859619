"""Load orders enriched with partner and period columns into a data mart, quarantining invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions.measures import sum_columns, as_double
from tallyhaul.functions.periods import day_label, month_label, week_of
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.operators.writing import repartition_by_key_range
from tallyhaul.plans.catalogue import PARTNER_KEYS
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.schemas import (
    MERCHANT_SPEND_COLUMNS,
    ORDERS_SCHEMA,
    PLATFORM_SPEND_COLUMNS,
)
from tallyhaul.sources.scratch import new_scratch_folder
from tallyhaul.sources.tables import Sources

LOADED = "loaded"
QUARANTINED = NO_DATE, UNKNOWN_STORE, AMBIGUOUS_STORE = (
    "no_date",
    "unknown_store",
    "ambiguous_store",
)
ADDED_COLUMNS = (
    *PARTNER_KEYS,
    "order_month",
    "order_week",
    "platform_spend_eur",
    "merchant_spend_eur",
)


def classify_orders(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per order with its ``outcome``. ``ADDED_COLUMNS`` are populated only for ``loaded`` orders.

    A store is ambiguous if its catalogue rows have conflicting country or group values.
    """
    partner_key = F.struct(*PARTNER_KEYS)
    partner_lookup = stores.groupBy("provider_id").agg(
        F.min(partner_key).alias("owner"),
        (F.min(partner_key) != F.max(partner_key)).alias("ambiguous"),
    )
    outcome = (
        F.when(F.col("order_created_date").isNull(), NO_DATE)
        .when(F.col("owner").isNull(), UNKNOWN_STORE)
        .when(F.col("ambiguous"), AMBIGUOUS_STORE)
        .otherwise(LOADED)
    )
    derived_exprs = {
        **{name: F.col("owner")[name] for name in PARTNER_KEYS},
        "order_month": month_label("order_created_date"),
        "order_week": day_label(week_of("order_created_date")),
        "platform_spend_eur": as_double(sum_columns(PLATFORM_SPEND_COLUMNS)),
        "merchant_spend_eur": as_double(sum_columns(MERCHANT_SPEND_COLUMNS)),
    }
    classified_orders = skew_safe_join(
        orders, partner_lookup, ["provider_id"], "left"
    ).withColumn("outcome", outcome)
    derived_columns = [
        F.when(F.col("outcome") == LOADED, derived_exprs[name]).alias(name)
        for name in ADDED_COLUMNS
    ]
    return classified_orders.select(*orders.columns, "outcome", *derived_columns)


class OrderMart:
    """The order mart, partitioned by month, and its quarantine, partitioned by outcome.

    Valid orders are stored in ``<output_dir>/outcome=loaded/order_month=<month>``, and the other ``outcome``
    partitions form the quarantine. A single write produces both.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = OutputTable(spark, output_dir, split_by=["outcome", "order_month"])

    def load(self, orders: DataFrame, stores: DataFrame) -> None:
        """Classify ``orders`` and overwrite both the mart and the quarantine."""
        self.table.replace(
            repartition_by_key_range(
                classify_orders(orders, stores),
                self.table,
                "order_created_date",
                "order_id",
            )
        )

    def loaded(self) -> DataFrame:
        """Return the orders that passed validation."""
        return self.table.read([LOADED]).drop("outcome")

    def quarantined(self) -> DataFrame:
        """Return the quarantined orders, with the rejection reason in ``outcome``."""
        return self.table.read(QUARANTINED).select(*ORDERS_SCHEMA.names, "outcome")


def orders_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order mart and its quarantine, and return each order's outcome and derived columns."""
    sources = Sources.at(spark, data_dir)
    mart = OrderMart(spark, new_scratch_folder(spark, "mart"))
    mart.load(sources.orders, sources.stores)
    return mart.table.read().select("order_id", "outcome", *ADDED_COLUMNS)
