"""Property tests: generated inputs, evaluated in one Spark job per example batch."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtrail.functions.strings import clean_string
from adtrail.functions.urls import parse_query, query_fields, url_section
from adtrail.operators.products import product_integral
from tests import reference as ref

QUERY_TEXT = st.text(alphabet="ab=&? \t%#", max_size=14)
PATHS = st.one_of(st.none(), st.text(alphabet="/ab-12 ", max_size=12).map(lambda s: s.replace("a", "account", 1)),
                  st.sampled_from(["/", "/marketplace/1-x/y", "/alpha-picks/p", "/https:/h/x/y", "x/y"]))
SETTINGS = settings(max_examples=15, deadline=None)


@SETTINGS
@given(st.lists(st.one_of(st.none(), QUERY_TEXT), min_size=1, max_size=40))
def test_query_parse_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    f = query_fields("q", ["a", "b"])
    rows = df.select(parse_query("q").alias("p"), f["malformed"].alias("bad"), f["a"].alias("a"), f["b"].alias("b")).collect()
    for t, r in zip(texts, rows):
        params, bad = ref.parse_query(t)
        assert r.p.params == params and r.p.malformed == bad == r.bad, t
        good = params if params is not None and not bad else {}
        assert (r.a, r.b) == (good.get("a"), good.get("b")), t


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\nnul[]xN", max_size=8)), min_size=1, max_size=40))
def test_cleaning_matches_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(clean_string("s").alias("c"), clean_string(clean_string("s")).alias("cc")).collect()
    for t, r in zip(texts, rows):
        assert r.c == ref.clean(t) == r.cc, repr(t)


@SETTINGS
@given(st.lists(st.tuples(PATHS, st.sampled_from([None, "Desktop", "Mobile Apps iOS"])), min_size=1, max_size=30))
def test_sections_match_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "p string, c string")
    rows = df.select(url_section("p", "c").alias("s")).collect()
    for (p, c), r in zip(pairs, rows):
        assert r.s == ref.section(p, c), (p, c)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-9, 9), st.sampled_from([2**31, -(2**40)]))),
                min_size=1, max_size=40),
       st.integers(1, 5))
def test_integral_product_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, v bigint")
    one = {r.k: r.product for r in product_integral(df.coalesce(1), ["k"], F.col("v")).collect()}
    many = {r.k: r.product for r in product_integral(df.repartition(parts), ["k"], F.col("v")).collect()}
    assert one == many
    for k in one:
        vals = [v for kk, v in rows if kk == k and v is not None]
        exact = None
        if vals:
            exact = 1
            for v in vals:
                exact *= v
            exact = exact if -(2**63) <= exact < 2**63 else None
        assert one[k] == exact
