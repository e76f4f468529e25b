from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from adtrail.operators.products import product_decimal, product_double, product_integral
from adtrail.plans import products


def _by_key(rows):
    return {r[0]: r[1] for r in rows}


def test_fixture_values(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 3), (2, None), (2, 2), (2, 3), (3, None), (3, None),
         (4, 9007199254740993), (4, 1), (5, 2**62), (5, 4), (6, 2**62), (6, 4), (6, 0),
         (7, -(2**62)), (7, 2), (8, 2**62), (8, -2), (8, -1)],
        "k int, v bigint",
    )
    got = _by_key(product_integral(df, ["k"], F.col("v")).collect())
    assert got == {1: 6, 2: 6, 3: None, 4: 9007199254740993, 5: None, 6: 0, 7: -(2**63), 8: None}
    dbl = _by_key(product_double(df.where("k <= 3"), ["k"], F.col("v").cast("double")).collect())
    assert dbl == {1: 6.0, 2: 6.0, 3: None}


def test_decimal_fixture(spark):
    df = spark.createDataFrame([(1, "1.50"), (1, "2.00"), (2, None), (3, "0.05"), (3, "0.50"), (4, "-0.05"), (4, "0.50")],
                               "k int, v string")
    out = product_decimal(df, ["k"], F.col("v").cast("decimal(5,2)")).collect()
    got = _by_key(out)
    assert got == {1: Decimal("3.00"), 2: None, 3: Decimal("0.03"), 4: Decimal("-0.03")}
    assert str(product_decimal(df, ["k"], F.col("v").cast("decimal(5,2)")).schema["product"].dataType) == "DecimalType(15,2)"


def test_decimal_overflow_gives_null(spark):
    rows = [(1, "999.99")] * 6
    df = spark.createDataFrame(rows, "k int, v string")
    assert product_decimal(df, ["k"], F.col("v").cast("decimal(5,2)")).first()["product"] is None


def test_lineitem_matches_brute_force_and_partitioning(spark, odd):
    rows = pq.read_table(f"{odd}/lineitem.parquet", columns=["l_orderkey", "l_linenumber", "l_discount"]).to_pylist()
    exp_int, exp_dec = {}, {}
    for r in rows:
        k = r["l_orderkey"]
        exp_int.setdefault(k, [])
        exp_dec.setdefault(k, [])
        if r["l_linenumber"] is not None:
            exp_int[k].append(r["l_linenumber"])
        if r["l_discount"] is not None:
            f = (Decimal(1) - Decimal(repr(r["l_discount"]))).quantize(Decimal("0.01"), ROUND_HALF_UP)
            exp_dec[k].append(f)

    def iprod(xs):
        if not xs:
            return None
        p = 1
        for x in xs:
            p *= x
        return p if -(2**63) <= p < 2**63 else None

    def dprod(xs):
        if not xs:
            return None
        p = Decimal(1)
        for x in xs:
            p *= x
        return p.quantize(Decimal("0.01"), ROUND_HALF_UP)

    assert _by_key(products.product_integral(spark, odd).collect()) == {k: iprod(v) for k, v in exp_int.items()}
    assert _by_key(products.product_decimal(spark, odd).collect()) == {k: dprod(v) for k, v in exp_dec.items()}
    lines = spark.read.parquet(f"{odd}/lineitem.parquet")
    factor = F.round((1 - F.col("l_discount")).cast("decimal(10,4)"), 2).cast("decimal(5,2)")
    shuffled = _by_key(product_decimal(lines.repartition(7), ["l_orderkey"], factor).collect())
    assert shuffled == {k: dprod(v) for k, v in exp_dec.items()}
