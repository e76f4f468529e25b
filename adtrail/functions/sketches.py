"""Distinct-count sketches.

Spark's DataSketches HLL aggregate keeps a compact, mergeable sketch per group
(exact for small sets, about 0.8% relative standard error at lgK 14).  It takes
strings and integers directly; other types are mapped injectively to integers
first (days, microseconds) or, for floating and other values, to a 64-bit
hash whose collisions are negligible at any table size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the sketch's register count.
SKETCH_LG_K = 14


def sketch_input(c: Column, dtype: T.DataType) -> Column:
    """A value the HLL sketch accepts, NULL exactly where ``c`` is NULL."""
    if isinstance(dtype, (T.StringType, T.IntegerType, T.LongType, T.BinaryType)):
        return c
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return c.cast("int")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(c.cast("timestamp"))
    return F.when(c.isNotNull(), F.xxhash64(c))


def approx_distinct(c: Column, dtype: T.DataType, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` (an aggregate).

    The sketch skips empty strings, so those are counted beside it.
    """
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(c, dtype), lg_k)), F.lit(0)).cast("bigint")
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        estimate = estimate + F.coalesce(F.max((F.length(c) == 0).cast("int")), F.lit(0))
    return estimate
