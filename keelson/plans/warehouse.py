"""Warehouse report jobs over customers and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import reports
from keelson.runtime import read_table
from keelson.sources.catalog import sql_over_views


def top_balance_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding the highest balance of their market segment, ties kept."""
    c = read_table(spark, tables_dir, "customer")
    return reports.rows_at_group_max(c, "c_mktsegment", "c_acctbal").select("c_custkey", "c_name", "c_mktsegment", "c_acctbal")


TOP_BALANCE_BY_SEGMENT_SQL = """
SELECT c_custkey, c_name, c_mktsegment, c_acctbal FROM customer c
WHERE c_mktsegment IS NOT NULL AND c_acctbal IS NOT NULL
  AND c_acctbal = (SELECT max(c_acctbal) FROM customer m WHERE m.c_mktsegment = c.c_mktsegment)
"""


def high_balance_self_join(spark: SparkSession, tables_dir: str, above: float = 9000.0) -> DataFrame:
    """Customers above a balance joined back to all customers of equal segment and balance."""
    c = read_table(spark, tables_dir, "customer")
    return reports.threshold_self_join(c, "c_mktsegment", "c_acctbal", above, "c_custkey", "c_name")


HIGH_BALANCE_SELF_JOIN_SQL = """
SELECT l.c_custkey AS left_custkey, l.c_mktsegment, l.c_acctbal, r.c_custkey AS right_custkey, r.c_name AS right_name
FROM (SELECT * FROM customer WHERE c_acctbal > 9000) l
LEFT JOIN customer r ON l.c_mktsegment = r.c_mktsegment AND l.c_acctbal = r.c_acctbal
"""


def nth_highest_balance(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Customers whose balance is the n-th highest distinct balance."""
    c = read_table(spark, tables_dir, "customer")
    return reports.nth_highest(c, "c_acctbal", n).select("c_custkey", "c_name", "c_acctbal")


NTH_HIGHEST_BALANCE_SQL = """
SELECT c_custkey, c_name, c_acctbal FROM customer
WHERE c_acctbal = (SELECT c_acctbal FROM (SELECT DISTINCT c_acctbal FROM customer WHERE c_acctbal IS NOT NULL)
                   ORDER BY c_acctbal DESC LIMIT 1 OFFSET 2)
"""


def balance_dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of balance within each market segment, highest first."""
    c = read_table(spark, tables_dir, "customer").select("c_custkey", "c_mktsegment", "c_acctbal")
    return reports.dense_rank_desc(c, "c_mktsegment", "c_acctbal").select("c_custkey", "c_mktsegment", "c_acctbal", "rank")


BALANCE_DENSE_RANK_SQL = """
SELECT c_custkey, c_mktsegment, c_acctbal,
       CAST(dense_rank() OVER (PARTITION BY c_mktsegment ORDER BY c_acctbal DESC NULLS LAST) AS INTEGER) AS rank
FROM customer
"""


def orders_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders left-joined to their customers."""
    o = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    c = read_table(spark, tables_dir, "customer").select("c_custkey", "c_name", "c_mktsegment")
    return reports.left_join(o, c, "o_custkey", "c_custkey").select("o_orderkey", "o_custkey", "o_totalprice", "c_name", "c_mktsegment")


ORDERS_WITH_CUSTOMER_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, c_name, c_mktsegment FROM orders LEFT JOIN customer ON o_custkey = c_custkey
"""

# Orders per market segment; the same text runs on the registered views.
SEGMENT_ORDER_TOTALS_SQL = """
SELECT c_mktsegment, count(*) AS orders, sum(o_totalprice) AS total_price
FROM orders JOIN customer ON o_custkey = c_custkey
GROUP BY c_mktsegment
"""


def segment_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and value per market segment, through registered views and SQL."""
    views = {
        "orders": read_table(spark, tables_dir, "orders"),
        "customer": read_table(spark, tables_dir, "customer"),
    }
    return sql_over_views(spark, views, SEGMENT_ORDER_TOTALS_SQL)
