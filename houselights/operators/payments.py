"""Build the payment table from payment orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import HISTORY, TIME_ZONE
from houselights.functions.numbers import cents_to_units
from houselights.functions.platforms import PAYMENT_PLATFORMS, platform_code
from houselights.functions.text import null_to_empty
from houselights.functions.times import epoch_parts
from houselights.operators.filters import filter_epoch_days
from houselights.operators.quality import TableRules

COMPLETED_STATUS = "3"

PAYMENT_RULES = TableRules(
    columns={
        "date": "int",
        "bid": "string",
        "hour": "int",
        "minute": "int",
        "product_id": "string",
        "title": "string",
        "uuid": "string",
        "money": "bigint",
    },
    widths={"title": 100, "uuid": 50},
)


def filter_paid_orders(
    orders: DataFrame, platforms: Mapping[str, str] = PAYMENT_PLATFORMS
) -> DataFrame:
    """Filter to completed orders on known platforms with a non-zero amount, including refunds."""
    return orders.filter(
        (F.col("order_status") == COMPLETED_STATUS)
        & F.col("platform_id").isin(*platforms)
        & (F.col("paid_amount") != 0)
    )


def payment_candidates(
    orders: DataFrame,
    days: Days = HISTORY,
    time_zone: str = TIME_ZONE,
    platforms: Mapping[str, str] = PAYMENT_PLATFORMS,
) -> DataFrame:
    """Return the payments for the given days with their validation results, raw timestamp and amount in cents."""
    paid_orders = filter_epoch_days(
        filter_paid_orders(orders, platforms), "create_time", days, time_zone
    )
    payments = paid_orders.select(
        *epoch_parts("create_time", time_zone),
        platform_code("platform_id", platforms).alias("bid"),
        null_to_empty(F.nullifzero("product_id").cast("string")).alias("product_id"),
        null_to_empty("title").alias("title"),
        null_to_empty("pay_account").alias("uuid"),
        cents_to_units(F.col("paid_amount")).alias("money"),
        "create_time",
        "paid_amount",
    )
    return PAYMENT_RULES.check(payments.withColumn("load_date", F.col("date")))


def payment_events(
    orders: DataFrame, days: Days = HISTORY, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Return the valid rows for the payment table, with amounts in whole currency units."""
    return PAYMENT_RULES.accepted(payment_candidates(orders, days, time_zone))
