"""Customer recovery after failed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_delivered, is_true, present
from tallyhaul.operators.windows import with_previous_non_null
from tallyhaul.sources.tables import Sources

RECOVERY_DAYS = 28


def find_order_recoveries(
    orders: DataFrame, within_days: int = RECOVERY_DAYS
) -> DataFrame:
    """Return each failed order with the customer's next delivered order at any store, if within ``within_days``."""
    valid_orders = orders.filter(
        present("user_id", "order_created_date", "order_state")
    ).select(
        "order_id",
        "user_id",
        "provider_id",
        *named(day=F.col("order_created_date"), delivered=is_delivered()),
    )
    delivery = F.when(F.col("delivered"), F.struct("order_id", "day", "provider_id"))
    with_next_delivery = with_previous_non_null(
        valid_orders, ["user_id"], [F.desc("day"), F.desc("order_id")], delivery, "next"
    )

    days_to_next = F.datediff("next.day", "day")
    recovery_exprs = {
        "next_order_id": F.col("next.order_id"),
        "days_to_next": days_to_next,
        "same_store": is_true(F.col("next.provider_id") == F.col("provider_id")),
    }
    recovery_cols = [
        F.when(days_to_next <= within_days, expr).alias(name)
        for name, expr in recovery_exprs.items()
    ]
    return with_next_delivery.filter(~F.col("delivered")).select(
        "order_id", "user_id", *recovery_cols
    )


def failed_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, how soon and where each failed order was followed by a delivery to the same customer."""
    return find_order_recoveries(Sources.at(spark, data_dir).orders)
