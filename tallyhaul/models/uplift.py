"""Incremental orders per euro of campaign spend, by partner and campaign type.

Spend per order is not randomised, so this uses a two-way fixed-effects model: a store's weeks are compared with its
own other weeks, controlling for the partner's other stores in the same week. Each partner is fitted independently.
Spend is measured per order, because total spend rises with orders even when a campaign has no effect. Its
coefficient on log orders is then the number of incremental orders per euro.

A campaign that ran in all of a partner's stores at once is confounded with seasonality and gets no estimate. Other
estimates are causal only if campaigns were not timed to store-specific changes in demand. For campaigns with holdout
stores, :mod:`tallyhaul.models.holdouts` measures the effect without that assumption.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import sum_columns, as_double, safe_divide
from tallyhaul.functions.periods import week_of
from tallyhaul.models.verdicts import with_verdict
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.plans.catalogue import PARTNER_KEYS, delivered, get_partner_stores
from tallyhaul.sources.schemas import CAMPAIGN_TYPES
from tallyhaul.sources.scratch import stash
from tallyhaul.sources.tables import Sources

# Minimum number of stores needed to estimate standard errors from between-store variation.
MIN_STORES = 4
# An effect is identified if more than this share of the squared spend remains after removing store and week effects.
MIN_VARIATION = 1e-3

_STORE_KEYS = [*PARTNER_KEYS, "provider_id"]
_VARIABLES = [
    *(f"{campaign_type}_per_order" for campaign_type in CAMPAIGN_TYPES),
    "log_orders",
]


def estimate_uplift_by_type(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate incremental orders and GMV per euro, with significance, for each partner and campaign type with spend.

    Standard errors are clustered by store, using a leave-one-store-out jackknife. Incremental orders are valued at the
    partner's typical order value. Estimates are null where the verdict is ``too_little_data`` or ``not_identified``.
    """
    panel = _build_store_week_panel(orders, stores)
    # The panel is unbalanced (stores open and close), so removing one fixed effect partly reintroduces the other.
    for _ in range(2):
        panel = _demean_by_store(_demean_by_week(panel))
    cross_products = [
        F.sum(F.col("weight") * F.col(a) * F.col(b))
        for a, b in combinations_with_replacement(_VARIABLES, 2)
    ]
    aggregates = named(
        products=F.array(*cross_products),
        scales=F.array(
            *(
                F.sum(F.col("weight") * safe_divide(campaign_type, "orders") ** 2)
                for campaign_type in CAMPAIGN_TYPES
            )
        ),
        spends=F.array(*map(F.sum, CAMPAIGN_TYPES)),
        store_weeks=F.count("*"),
        stores=F.round(
            F.sum(F.when(F.col("weeks") > 1, 1 / F.col("weeks")).otherwise(0))
        ),
        freedom=F.sum(1 - 1 / F.col("weeks") - 1 / F.col("peers")),
        order_value=F.percentile_approx("order_value", 0.5),
    )
    panel = stash(panel)
    partner_stats = stash(
        panel.groupBy(*PARTNER_KEYS)
        .agg(*aggregates)
        .withColumn("effects", _solve_slopes(F.col("products")))
    )

    store_stats = panel.groupBy(*_STORE_KEYS).agg(F.array(*cross_products).alias("own"))
    joined = skew_safe_join(
        stash(store_stats),
        partner_stats.select(*PARTNER_KEYS, "products", "scales", "effects"),
        PARTNER_KEYS,
    )
    refits = F.posexplode(
        _solve_slopes(
            F.zip_with(
                "products",
                "own",
                lambda partner_sum, store_sum: partner_sum - store_sum,
            )
        )
    )
    jackknife = joined.select(
        *PARTNER_KEYS, "effects", refits.alias("type_no", "refit")
    )
    deviation = F.col("refit") - F.get("effects", "type_no")
    std_error = F.when(
        F.count("refit") == F.count("*"),
        F.sqrt(F.sum(deviation**2) * (1 - 1 / F.count("*"))),
    )
    fits = partner_stats.join(
        jackknife.groupBy(*PARTNER_KEYS, "type_no").agg(std_error.alias("error")),
        list(PARTNER_KEYS),
    )

    insufficient_data = (F.col("stores") < MIN_STORES) | (
        F.col("freedom") <= len(_VARIABLES)
    )
    failure_reason = F.when(insufficient_data, "too_little_data").when(
        F.col("error").isNull(), "not_identified"
    )
    effect = F.when(failure_reason.isNull(), F.get("effects", "type_no"))
    spend = F.round(F.get("spends", "type_no"), 2)
    metrics = named(
        campaign_type=F.get(F.lit(list(CAMPAIGN_TYPES)), "type_no"),
        store_weeks=F.col("store_weeks"),
        spend_eur=spend,
        extra_orders_per_eur=effect,
        standard_error=F.when(failure_reason.isNull(), F.col("error")),
        extra_gmv_per_eur=effect * F.col("order_value"),
        extra_orders=effect * spend,
        verdict=failure_reason,
    )
    estimates = fits.where(spend != 0).select(*PARTNER_KEYS, *metrics, "stores")
    return with_verdict(
        estimates, *map(F.col, ("extra_orders_per_eur", "standard_error", "stores"))
    ).drop("stores")


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incremental orders and GMV per euro spent, by partner and campaign type."""
    sources = Sources.at(spark, data_dir)
    return estimate_uplift_by_type(sources.orders, sources.stores)


def _build_store_week_panel(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Build one row per partner, store and week with orders. High-volume stores are less noisy, so get more weight."""
    spends = {
        campaign_type: F.sum(
            sum_columns(
                as_double(f"{payer}_spend_{campaign_type}")
                for payer in ("platform", "provider")
            )
        )
        for campaign_type in CAMPAIGN_TYPES
    }
    store_window = Window.partitionBy(*_STORE_KEYS)
    return (
        delivered(orders, "order_created_date")
        .groupBy("provider_id", week_of("order_created_date").alias("week"))
        .agg(*named(orders=F.count("*"), order_value=F.avg("order_gmv_eur"), **spends))
        .join(get_partner_stores(stores), "provider_id")
        .withColumns(
            {
                "log_orders": F.ln("orders"),
                **{f"{name}_per_order": safe_divide(name, "orders") for name in spends},
            }
        )
        .withColumns(
            {
                "weight": F.avg("orders").over(store_window),
                "weeks": F.count("*").over(store_window),
            }
        )
    )


def _demean_by_store(panel: DataFrame) -> DataFrame:
    store_window = Window.partitionBy(*_STORE_KEYS)
    return panel.withColumns(
        {name: F.col(name) - F.avg(name).over(store_window) for name in _VARIABLES}
    )


def _demean_by_week(panel: DataFrame) -> DataFrame:
    panel = stash(panel.drop("peers"))
    week_keys = [*PARTNER_KEYS, "week"]
    means = {
        f"mean_{name}": F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
        for name in _VARIABLES
    }
    with_means = skew_safe_join(
        panel,
        stash(panel.groupBy(*week_keys).agg(*named(**means, peers=F.count("*")))),
        week_keys,
    )
    return with_means.withColumns(
        {name: F.col(name) - F.col(f"mean_{name}") for name in _VARIABLES}
    ).drop(*means)


def _solve_slopes(cross_products: Column) -> Column:
    """Solve each campaign type's least-squares slope from the upper triangle of cross products; null if not identified."""
    size = len(_VARIABLES)
    min_variation = MIN_VARIATION

    def solve(upper_triangle: np.ndarray, scales: np.ndarray) -> list[float | None]:
        moments = np.zeros((size, size))
        moments[np.triu_indices(size)] = upper_triangle
        moments += np.triu(moments, 1).T
        norms = np.sqrt(np.where(scales > 0, scales, 1))
        inverse = np.linalg.inv(
            moments[:-1, :-1] / np.outer(norms, norms) + 1e-9 * np.eye(size - 1)
        )
        slopes = inverse @ (moments[:-1, -1] / norms) / norms
        # The reciprocal of a diagonal entry is the share of a type's squared spend not explained by the other terms.
        return [
            float(slope) if 1 / entry > min_variation else None
            for slope, entry in zip(slopes, np.diag(inverse))
        ]

    @F.pandas_udf("array<double>")
    def solve_batch(upper_triangles: pd.Series, scales: pd.Series) -> pd.Series:
        return pd.Series(list(map(solve, upper_triangles, scales)), dtype=object)

    return solve_batch(cross_products, "scales")
