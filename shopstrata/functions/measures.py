"""Business measures shared by marts, fact tables, reports and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstrata.functions.conversions import as_number

PURCHASED_AT = "order_purchase_timestamp"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

MAX_NEGATIVE_SCORE = 2


def sale_date(purchased_at: str = PURCHASED_AT) -> Column:
    """Return the purchase date. Payments and reviews are also attributed to this date rather than their own."""
    return F.col(purchased_at).cast("date")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(date_col, "month")


def delivery_days(end: str = DELIVERED_AT, start: str = PURCHASED_AT) -> Column:
    """Return the calendar days between two timestamps, so 23:59 to 00:01 counts as one day. May be negative."""
    return F.datediff(end, start)


def late_flag(
    actual: str = DELIVERED_AT, deadline: str = ESTIMATED_DELIVERY_AT
) -> Column:
    """Return whether ``actual`` is strictly later than ``deadline``. False if either timestamp is null."""
    return F.coalesce(F.col(actual) > F.col(deadline), F.lit(False))


def review_score() -> Column:
    """Parse the review score, which silver stores as a string."""
    return as_number(F.col("review_score"))


def installments() -> Column:
    """Parse the payment installment count, which silver stores as a string."""
    return as_number(F.col("payment_installments"))


def negative_flag(score: Column, threshold: float = MAX_NEGATIVE_SCORE) -> Column:
    """Return whether a review is negative (score at or below ``threshold``). False if the score is null."""
    return F.coalesce(score <= threshold, F.lit(False))


def round_to_cents(amount: Column) -> Column:
    """Round an amount to cents, treating null as zero."""
    return F.round(F.coalesce(amount, F.lit(0.0)), 2)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, to two places. Uses decimals for exact half-up rounding."""
    return F.round(F.try_divide(part.cast("decimal(19,0)") * 100, total), 2).cast(
        "double"
    )
