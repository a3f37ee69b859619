"""Data quality checks that count source rows that would be dropped from a report or distort it."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.conditions import has_valid_stars, present
from tallyhaul.functions.measures import or_zero
from tallyhaul.functions.periods import week_of
from tallyhaul.operators.joins import union_by_name
from tallyhaul.sources.tables import Sources


@dataclass(frozen=True)
class TableCheck:
    """Validation rules evaluated in a single scan of ``table``, grouped by ``key``.

    ``row_rules`` fail a row when their condition is true. ``known`` maps each referential integrity rule to its
    valid keys and fails unmatched rows. With ``unique``, the ``repeated_key`` rule fails all rows that share a key.
    """

    table: str
    key: str
    row_rules: dict[str, Column] = field(default_factory=dict)
    known: dict[str, DataFrame] = field(default_factory=dict)
    unique: bool = False


def validate(sources: Sources) -> DataFrame:
    """Count checked and failed rows per table and rule. Nulls fail only the ``missing_key`` rule.

    Raises ``SchemaMismatchError`` if a table does not match its declared schema.
    """
    store_fk_rules = {"unknown_store": sources.stores.select("provider_id").distinct()}
    order_fk_rules = {"unknown_order": sources.orders.select("order_id")}
    metric_timestamp = F.col("metric_timestamp_local")
    order_rules = {
        "missing_key": ~present("provider_id", "order_created_date", "order_state"),
        "negative_gmv": F.col("order_gmv") < 0,
        "refund_above_gmv": F.col("total_refunded_amount") > F.col("order_gmv"),
    }
    metric_rules = {
        "missing_key": ~present("provider_id", "metric_timestamp_local"),
        "off_monday": metric_timestamp
        != week_of(metric_timestamp).cast("timestamp_ntz"),
        "rate_out_of_range": ~F.col("acceptance_value").between(0, 1)
        | ~F.col("active_value").between(0, 1),
    }
    review_rules = {
        "missing_key": ~present("provider_id", "created_date"),
        "rating_out_of_range": ~has_valid_stars(),
    }
    checks = [
        TableCheck("orders_fact", "provider_id", order_rules, store_fk_rules),
        TableCheck(
            "stores_dim",
            "provider_id",
            {"missing_key": ~present("country_code", "group_name")},
            unique=True,
        ),
        TableCheck(
            "order_resolution",
            "order_id",
            {"missing_key": ~present("order_id")},
            order_fk_rules,
        ),
        TableCheck("store_weekly_metrics", "provider_id", metric_rules, store_fk_rules),
        TableCheck("rating_history", "provider_id", review_rules, store_fk_rules),
        TableCheck("rating_history", "order_id", known=order_fk_rules, unique=True),
    ]
    return union_by_name(
        *(_run_check(check, sources.table(check.table)) for check in checks)
    )


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the five report sources and count the rows that violate each of the 17 rules."""
    return validate(Sources.at(spark, data_dir))


def _run_check(check: TableCheck, df: DataFrame) -> DataFrame:
    # Pre-aggregate so the joins see one row per key, regardless of key skew.
    row_rule_counts = {
        rule: F.count_if(condition) for rule, condition in check.row_rules.items()
    }
    counts_by_key = df.groupBy(check.key).agg(
        F.count("*").alias("rows"), *named(**row_rule_counts)
    )
    key_rules = {"repeated_key": F.col("rows") > 1} if check.unique else {}
    for rule, valid_keys in check.known.items():
        counts_by_key = counts_by_key.join(
            valid_keys.withColumn(f"{rule}_found", F.lit(True)), check.key, "left"
        )
        key_rules[rule] = F.col(f"{rule}_found").isNull()

    failure_counts = {rule: F.col(rule) for rule in row_rule_counts}
    failure_counts |= {
        rule: F.when(present(check.key) & is_violated, F.col("rows"))
        for rule, is_violated in key_rules.items()
    }
    agg_exprs = {
        name: or_zero(F.sum(count))
        for name, count in {"rows_checked": F.col("rows"), **failure_counts}.items()
    }
    rule_results = counts_by_key.agg(*named(**agg_exprs)).unpivot(
        "rows_checked", list(failure_counts), "rule_name", "rows_failed"
    )
    return rule_results.select(
        F.lit(check.table).alias("table_name"),
        "rule_name",
        "rows_checked",
        "rows_failed",
    )
