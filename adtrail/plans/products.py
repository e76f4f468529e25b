"""Grouped products over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import products
from adtrail.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "lineitem", spread=spread)


def product_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined remaining price factor (1 - discount) of each order's lines."""
    return products.product_double(_lines(spark, tables_dir), ["l_orderkey"], 1 - F.col("l_discount"))


def product_integral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact product of each order's line numbers as a bigint, NULL on overflow."""
    return products.product_integral(_lines(spark, tables_dir), ["l_orderkey"], F.col("l_linenumber"))


def product_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact product of each order's (1 - discount) factors as decimal(5,2), typed decimal(15,2)."""
    factor = F.round(1 - F.col("l_discount"), 2).cast("decimal(5,2)")
    return products.product_decimal(_lines(spark, tables_dir, spread=True), ["l_orderkey"], factor)


# Reference SQL (DuckDB); compare within floating-point rounding.
ORDER_DISCOUNT_PRODUCT_SQL = """
SELECT l_orderkey, product(1 - l_discount) AS product FROM lineitem GROUP BY l_orderkey
"""

# Exact folds in 128-bit integers; the order-line groups here hold at most a few dozen factors.
LINE_NUMBER_PRODUCT_SQL = """
WITH g AS (SELECT l_orderkey, list(CAST(l_linenumber AS HUGEINT)) FILTER (WHERE l_linenumber IS NOT NULL) AS xs
           FROM lineitem GROUP BY l_orderkey)
SELECT l_orderkey,
       CASE WHEN xs IS NULL OR len(xs) = 0 THEN NULL
            WHEN list_contains(xs, 0) THEN CAST(0 AS BIGINT)
            ELSE TRY_CAST(list_reduce(xs, lambda a, b: a * b) AS BIGINT) END AS product
FROM g
"""

DISCOUNT_FACTOR_PRODUCT_SQL = """
WITH f AS (SELECT l_orderkey,
                  CAST(round(CAST(1 - l_discount AS DECIMAL(18, 12)), 2) * 100 AS HUGEINT) AS u
           FROM lineitem),
     g AS (SELECT l_orderkey, list(u) FILTER (WHERE u IS NOT NULL) AS us FROM f GROUP BY l_orderkey),
     p AS (SELECT l_orderkey, len(us) AS n, CASE WHEN len(us) > 0 THEN list_reduce(us, lambda a, b: a * b) END AS prod
           FROM g),
     r AS (SELECT l_orderkey, prod,
                  (abs(prod) + 5 * pow(10, 2 * n - 3)::HUGEINT) // pow(10, 2 * n - 2)::HUGEINT AS q
           FROM p WHERE n > 1
           UNION ALL SELECT l_orderkey, prod, abs(prod) FROM p WHERE n = 1)
SELECT g.l_orderkey,
       CASE WHEN r.q IS NULL OR r.q >= 1000000000000000 THEN NULL
            ELSE CAST(sign(r.prod) * r.q AS DECIMAL(15, 2)) / 100 END AS product
FROM g LEFT JOIN r USING (l_orderkey)
"""
