"""Member-order reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.aggregates import group_count
from tidewater.session import load_table

GROUP_KEYS = ["area", "member_type", "product", "price"]

PRICE_FUNCTION = "price_times_ten"

# A SQL function: stays inside generated code, unlike a Python function.
PRICE_FUNCTION_DDL = (f"CREATE OR REPLACE TEMPORARY FUNCTION {PRICE_FUNCTION}(price INT) "
                      "RETURNS INT RETURN price * 10")

MEMBER_PRICE_COUNTS_SQL = f"""
SELECT area, member_type, product, {PRICE_FUNCTION}(price) AS price10, count(*) AS orders
FROM member_orders
GROUP BY area, member_type, product, {PRICE_FUNCTION}(price)
"""


def member_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per (area, member type, product, price); nulls are own groups."""
    return group_count(load_table(spark, tables_dir, "member_orders"), GROUP_KEYS, "orders")


def member_price_udf_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts grouped by a registered SQL function of price (× 10)."""
    spark.sql(PRICE_FUNCTION_DDL)
    load_table(spark, tables_dir, "member_orders").createOrReplaceTempView("member_orders")
    return spark.sql(MEMBER_PRICE_COUNTS_SQL)


# Reference SQL (DuckDB dialect).
MEMBER_ORDER_COUNTS_SQL = """
SELECT area, member_type, product, price, count(*) AS orders
FROM member_orders GROUP BY area, member_type, product, price
"""

MEMBER_PRICE10_COUNTS_SQL = """
SELECT area, member_type, product, price * 10 AS price10, count(*) AS orders
FROM member_orders GROUP BY area, member_type, product, price * 10
"""
