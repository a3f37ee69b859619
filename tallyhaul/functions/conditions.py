"""Row predicates for marketplace data. String comparisons are exact, so ``Delivered`` does not match ``delivered``."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(*column_names: str) -> Column:
    """Check that all the named columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_delivered() -> Column:
    """Check whether the order was delivered."""
    return F.col("order_state") == "delivered"


def is_failed() -> Column:
    """Check whether the order has any state other than delivered. A null state is neither delivered nor failed."""
    return ~is_delivered()


def is_live_store() -> Column:
    """Check whether the store is active and ready for work."""
    return (F.col("provider_status") == "active") & (
        F.col("lifecycle_status") == "ready_for_work"
    )


def is_counted_review() -> Column:
    """Check that the review is not flagged as ignored. Reviews with a null flag are counted."""
    return F.col("ignore_rating").isNull() | ~F.col("ignore_rating")


def has_comment() -> Column:
    """Check whether the comment is non-empty after trimming spaces. Tabs and line breaks count as content."""
    return F.trim("comment") != ""


def has_valid_stars() -> Column:
    """Check whether the rating is between one and five stars."""
    return F.col("rating_value").between(1, 5)


def has_low_stars() -> Column:
    """Check whether the rating is one or two stars, which classifies the review as a complaint."""
    return F.col("rating_value").between(1, 2)


def has_high_stars() -> Column:
    """Check whether the rating is four or five stars."""
    return F.col("rating_value").between(4, 5)
