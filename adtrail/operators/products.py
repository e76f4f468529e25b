"""Grouped products.

- :func:`product_double`: Spark's ``product`` aggregate (floating point).
- :func:`product_integral`: the exact product as a 64-bit integer, NULL on
  overflow.  Built from plain aggregates: counts of zeros and of factors of
  magnitude 2 or more decide most groups; only groups with at most 63 such
  factors (the only ones whose product can fit) collect those factors and fold
  them with overflow-checked multiplication.  No group ever collects more than
  63 values, however large it is.
- :func:`product_decimal`: the exact product of a decimal column, rounded
  once.  Rows are counted per group and factor before the shuffle, so a group
  of any size comes down to its few distinct factors and how often each occurs.
"""

from __future__ import annotations

import math
from decimal import MAX_EMAX, MIN_EMIN, ROUND_FLOOR, Decimal, Overflow, localcontext

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Factors of magnitude >= 2 that a 64-bit product can hold: 2**63 needs 63.
_MAX_BIG_FACTORS = 63


def product_double(df: DataFrame, keys: list[str], value: Column, name: str = "product") -> DataFrame:
    """Floating-point product per group; NULLs skipped, all-NULL gives NULL."""
    return df.groupBy(*keys).agg(F.product(value).alias(name))


def product_integral(df: DataFrame, keys: list[str], value: Column, name: str = "product") -> DataFrame:
    """Exact product per group as bigint: 0 if any factor is 0, NULL if it leaves the 64-bit range."""
    x = value.cast("bigint")
    rows = df.select(*keys, x.alias("_x"))
    big = F.abs(F.col("_x")) >= 2
    stats = rows.groupBy(*keys).agg(
        F.count("_x").alias("_n"),
        F.count_if(F.col("_x") == 0).alias("_zeros"),
        F.count_if(F.col("_x") == -1).alias("_minus_ones"),
        F.count_if(big).alias("_big"),
    )
    foldable = stats.where((F.col("_zeros") == 0) & (F.col("_big") <= _MAX_BIG_FACTORS) & (F.col("_big") > 0))
    factors = (
        rows.where(big)
        .join(foldable.select(*keys), on=keys, how="left_semi")
        .groupBy(*keys)
        .agg(F.collect_list("_x").alias("_fs"))
    )
    joined = stats.join(factors, on=keys, how="left")
    start = F.when(F.col("_minus_ones") % 2 == 1, F.lit(-1)).otherwise(F.lit(1)).cast("bigint")
    folded = F.aggregate(F.coalesce(F.col("_fs"), F.array().cast("array<bigint>")), start,
                         lambda acc, v: F.try_multiply(acc, v))
    result = (
        F.when(F.col("_n") == 0, F.lit(None).cast("bigint"))
        .when(F.col("_zeros") > 0, F.lit(0).cast("bigint"))
        .when(F.col("_big") > _MAX_BIG_FACTORS, F.lit(None).cast("bigint"))
        .otherwise(folded)
    )
    return joined.select(*keys, result.alias(name))


def _rounded_product(factors: list[tuple[int, int]], scale: int, limit: int) -> Decimal | None:
    """The product of unscaled factors, each as often as counted, rounded half up to ``scale``; None from ``limit`` on.

    A hundred digits decide the rounding, unless the product lies too close to a
    half; only then is it worked out in full.
    """
    n = sum(count for _, count in factors)
    negative = sum(count for u, count in factors if u < 0) % 2 == 1
    with localcontext(prec=100, Emax=MAX_EMAX, Emin=MIN_EMIN) as context:
        context.traps[Overflow] = False
        product = Decimal(1)
        for u, count in factors:
            product *= Decimal(abs(u)) ** count
        shifted = product.scaleb(scale - scale * n)  # in units of the result's last digit
        if shifted >= limit:
            return None
        whole = shifted.to_integral_value(ROUND_FLOOR)
        if abs(shifted - whole - Decimal("0.5")) > Decimal("1e-40") * (1 + whole):
            result = int(whole) + (shifted - whole > Decimal("0.5"))
        else:
            exact, unit = math.prod(abs(u) ** count for u, count in factors), 10 ** (scale * (n - 1))
            result = (2 * exact + unit) // (2 * unit)
    return None if result >= limit else Decimal(-result if negative else result).scaleb(-scale)


def product_decimal(df: DataFrame, keys: list[str], value: Column, name: str = "product",
                    extra_precision: int = 10) -> DataFrame:
    """Exact product per group of a ``decimal(p,s)`` column, rounded once half up to scale ``s``.

    The result type is ``decimal(min(p + extra_precision, 38), s)``; a product
    needing more integer digits than that type holds is NULL.  The result does
    not depend on row order or partitioning.  The input precision must be at
    most 18 so unscaled factors fit 64 bits.
    """
    dtype = df.select(value.alias("_v")).schema["_v"].dataType
    if not isinstance(dtype, T.DecimalType) or dtype.precision > 18:
        raise ValueError(f"product_decimal needs a decimal of precision <= 18, got {dtype}")
    scale = dtype.scale
    out_type = T.DecimalType(min(dtype.precision + extra_precision, 38), scale)
    limit = 10**out_type.precision

    @F.pandas_udf(out_type)
    def multiply(factors: pd.Series) -> pd.Series:
        return factors.map(lambda f: _rounded_product([(r["u"], r["n"]) for r in f], scale, limit) if len(f) else None)

    rows = df.select(*keys, (value * F.lit(10**scale)).cast("decimal(38,0)").cast("bigint").alias("u"))
    counted = rows.groupBy(*keys, "u").agg(F.count(F.lit(1)).alias("n"))
    lists = counted.groupBy(*keys).agg(F.collect_list(F.when(F.col("u").isNotNull(), F.struct("u", "n"))).alias("_factors"))
    return lists.select(*keys, multiply("_factors").alias(name))
