"""Export reviews as JSON Lines for consumers that support only numbers, strings and nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.functions.json_forms import KEEP_NULLS, cast_for_export
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.sources.output import OutputTable
from tallyhaul.sources.scratch import new_scratch_folder
from tallyhaul.sources.tables import Sources


def review_export(spark: SparkSession, output_dir: str) -> OutputTable:
    """Return the JSON table stored directly in ``output_dir``. Reads use the schema it was written with."""
    return OutputTable(
        spark,
        output_dir,
        file_format="json",
        options={**KEEP_NULLS, "encoding": "UTF-8"},
    )


def export_reviews(reviews: DataFrame, orders: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the export with one record per review, including its order's reference ID and GMV, and return it."""
    order_details = orders.select("order_id", "order_reference_id", "order_gmv")
    enriched_reviews = skew_safe_join(reviews, order_details, ["order_id"], "left")
    table = review_export(reviews.sparkSession, output_dir)
    table.replace(
        enriched_reviews.select(
            *cast_for_export(
                enriched_reviews.schema, identifiers={"order_id", "provider_id"}
            )
        )
    )
    return table.read()


def export_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every review as a JSON record with floats and ISO 8601 strings, and return the records as read back."""
    sources = Sources.at(spark, data_dir)
    return export_reviews(
        sources.reviews, sources.orders, new_scratch_folder(spark, "review-export")
    )
