"""Standalone queries for each report section, for a single partner and run date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.plans.catalogue import delivered
from tallyhaul.plans.report import kpis, layout, store_lists
from tallyhaul.plans.report.scope import MONTHLY, WEEKLY, ReportScope, DateRange
from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.tables import Sources


def _build_period_sections(
    grain: DateRange,
) -> dict[str, tuple[layout.Section, Callable[[ReportScope], DataFrame]]]:
    def make_sales_query(
        get_measures: Callable[[], kpis.Measures],
    ) -> Callable[[ReportScope], DataFrame]:
        return lambda scope: kpis.compute_order_kpis(
            scope, delivered(scope.sources.orders), [get_measures()], grain
        )

    def compute_failure_kpis(scope: ReportScope) -> DataFrame:
        return kpis.compute_order_kpis(
            scope, scope.sources.orders, [kpis.failure_measures()], grain
        )

    sections = {
        "financial": (layout.FINANCIAL, make_sales_query(kpis.financial_measures)),
        "operational": (
            layout.OPERATIONAL,
            make_sales_query(kpis.operational_measures),
        ),
        "failed_orders": (layout.FAILED_ORDERS, compute_failure_kpis),
        "failed_reasons": (
            layout.FAILED_REASONS,
            lambda scope: kpis.failed_reasons(scope, grain),
        ),
        "campaigns": (layout.CAMPAIGNS, make_sales_query(kpis.campaign_measures)),
        "quality": (layout.QUALITY, lambda scope: kpis.quality(scope, grain)),
    }
    return {f"{name}_{grain.name}": section for name, section in sections.items()}


# Maps each section name to its layout and the function that computes its rows.
SECTIONS = {
    **_build_period_sections(MONTHLY),
    **_build_period_sections(WEEKLY),
    "quality_current": (layout.CURRENT_QUALITY, kpis.current_quality),
    "top_stores": (layout.TOP_STORES, store_lists.best_sellers),
    "network_stores": (layout.NETWORK_STORES, store_lists.network),
    "store_weekly": (layout.STORE_SALES, store_lists.store_sales),
    "store_quality_weekly": (layout.STORE_QUALITY, store_lists.store_quality),
    "store_ratings_weekly": (layout.STORE_RATINGS, store_lists.store_ratings),
    "customer_reviews": (layout.CUSTOMER_REVIEWS, store_lists.newest_reviews),
    "store_panel": (layout.STORE_PANEL, store_lists.panel),
}


def build_report_section(
    sources: Sources, name: str, settings: ReportSettings
) -> DataFrame:
    """Compute the section ``name`` from files or a catalog, opening only the tables it needs."""
    if name not in SECTIONS:
        raise ValueError(
            f"There is no report section {name!r}; choose from {', '.join(SECTIONS)}"
        )
    section, compute = SECTIONS[name]
    return section.present(compute(ReportScope(sources, {0: settings})))


def financial_monthly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's sales, order value, customers, refunds and exchange rate for each complete month."""
    return build_report_section(
        Sources.at(spark, data_dir), "financial_monthly", settings
    )


def financial_weekly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's weekly sales, order value, customers, refunds and exchange rate for the last four weeks."""
    return build_report_section(
        Sources.at(spark, data_dir), "financial_weekly", settings
    )


def operational_monthly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's selling stores, order quality, lateness and delivery times for each complete month."""
    return build_report_section(
        Sources.at(spark, data_dir), "operational_monthly", settings
    )


def operational_weekly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's weekly selling stores, order quality, lateness and delivery times for the last four weeks."""
    return build_report_section(
        Sources.at(spark, data_dir), "operational_weekly", settings
    )


def failed_orders_monthly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's placed, delivered and failed order counts for each complete month."""
    return build_report_section(
        Sources.at(spark, data_dir), "failed_orders_monthly", settings
    )


def failed_orders_weekly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's weekly placed, delivered and failed order counts for the last four weeks."""
    return build_report_section(
        Sources.at(spark, data_dir), "failed_orders_weekly", settings
    )


def failed_reasons_monthly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's failed orders by reason and resolving party for each complete month."""
    return build_report_section(
        Sources.at(spark, data_dir), "failed_reasons_monthly", settings
    )


def failed_reasons_weekly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's weekly failed orders by reason and resolving party for the last four weeks."""
    return build_report_section(
        Sources.at(spark, data_dir), "failed_reasons_weekly", settings
    )


def campaigns_monthly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's discounts and campaign spend (platform and merchant) for each complete month."""
    return build_report_section(
        Sources.at(spark, data_dir), "campaigns_monthly", settings
    )


def campaigns_weekly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's weekly discounts and campaign spend (platform and merchant) for the last four weeks."""
    return build_report_section(
        Sources.at(spark, data_dir), "campaigns_weekly", settings
    )


def quality_current(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return one row with a partner's acceptance, availability and rating since seven days before the run date."""
    return build_report_section(
        Sources.at(spark, data_dir), "quality_current", settings
    )


def quality_monthly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's acceptance, availability and rating for each complete month."""
    return build_report_section(
        Sources.at(spark, data_dir), "quality_monthly", settings
    )


def quality_weekly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's acceptance, availability and rating for each metric date in the last four weeks."""
    return build_report_section(Sources.at(spark, data_dir), "quality_weekly", settings)


def top_stores(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's top 15 stores by sales in the last complete month."""
    return build_report_section(Sources.at(spark, data_dir), "top_stores", settings)


def network_stores(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's live stores (active and ready for work), sorted by name."""
    return build_report_section(Sources.at(spark, data_dir), "network_stores", settings)


def store_weekly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's weekly orders and sales per live store for the last four weeks."""
    return build_report_section(Sources.at(spark, data_dir), "store_weekly", settings)


def store_quality_weekly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's availability, acceptance and rating per live store for the last four weeks."""
    return build_report_section(
        Sources.at(spark, data_dir), "store_quality_weekly", settings
    )


def store_ratings_weekly(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's weekly average rating and review and comment counts per live store for the last four weeks."""
    return build_report_section(
        Sources.at(spark, data_dir), "store_ratings_weekly", settings
    )


def store_panel(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return a partner's weekly sales, quality and ratings per live store, including weeks without orders."""
    return build_report_section(Sources.at(spark, data_dir), "store_panel", settings)


def customer_reviews(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_REPORT
) -> DataFrame:
    """Return the latest 2000 reviews with comments for a partner's live stores in the last four weeks."""
    return build_report_section(
        Sources.at(spark, data_dir), "customer_reviews", settings
    )
