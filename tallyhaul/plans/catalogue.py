"""Attribute facts to partners and countries using the store catalogue, which may have several rows per store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import is_delivered, present
from tallyhaul.functions.measures import COPIES, sum_copies
from tallyhaul.operators.joins import skew_safe_join

PARTNER_KEYS = ("country_code", "group_name")


def delivered(orders: DataFrame, *required_cols: str) -> DataFrame:
    """Return delivered orders with no nulls in ``required_cols``."""
    return orders.filter(
        is_delivered() & present(*required_cols) if required_cols else is_delivered()
    )


def get_partner_stores(stores: DataFrame, *columns: str) -> DataFrame:
    """Return one row per store, partner and value of ``columns``, with its catalogue row count in ``copies``.

    A partner is a group of stores in one country. Independent stores have no partner and are excluded.
    """
    return (
        stores.filter(present(*PARTNER_KEYS))
        .groupBy("provider_id", *PARTNER_KEYS, *columns)
        .agg(F.count("*").alias(COPIES))
    )


def aggregate_by_partner(
    rows: DataFrame, stores: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute sums and counts per partner and ``keys``, counting each row once per matching catalogue row.

    Rows are pre-aggregated so that the catalogue join sees one row per store and key, even for high-volume stores.
    """
    per_store = (
        rows.groupBy("provider_id", *keys)
        .agg(*named(**aggregates))
        .join(get_partner_stores(stores), "provider_id")
    )
    return per_store.groupBy(*PARTNER_KEYS, *keys).agg(
        *(sum_copies(name).alias(name) for name in aggregates)
    )


def with_partner(rows: DataFrame, stores: DataFrame, *columns: str) -> DataFrame:
    """Join ``rows`` to :func:`get_partner_stores`, returning each row once per partner of its store."""
    return skew_safe_join(rows, get_partner_stores(stores, *columns), ["provider_id"])


def with_country(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``country_code``, returning each row once per country in which its store is listed."""
    store_countries = (
        stores.filter(present("country_code"))
        .select("provider_id", "country_code")
        .distinct()
    )
    return skew_safe_join(rows, store_countries, ["provider_id"])
