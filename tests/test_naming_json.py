import pyarrow.parquet as pq
from pyspark.sql import types as T

from adtrail.functions.json import infer_json_schema, json_drop_keys, json_path, json_to_columns
from adtrail.functions.naming import camel_case, camel_name, snake_case, snake_name
from adtrail.plans import naming, reports
from adtrail.plans.report_specs import KEYWORDS

NAMES = ["costMicros", "p25", "Leading", "already_snake", "a", "", "adGroupCriterion", "x9Y"]


def test_snake_python_and_column_agree(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "n string")
    got = [r.s for r in df.select(snake_case("n").alias("s")).collect()]
    assert got == [snake_name(n) for n in NAMES]
    assert snake_name("costMicros") == "cost_micros" and snake_name("p25") == "p_2_5" and snake_name("Leading") == "_leading"


def test_camel_rules_and_round_trip(spark):
    cases = ["cost_micros", "this_is_a_1_test", "date_", "a__b", "_x", "plain", ""]
    df = spark.createDataFrame([(c,) for c in cases], "n string")
    got = [r.c for r in df.select(camel_case("n").alias("c")).collect()]
    assert got == [camel_name(c) for c in cases]
    assert camel_name("this_is_a_1_test") == "thisIsA1Test" and camel_name("date_") == "date_"
    for original in ["costMicros", "historicalQualityScore", "adGroupCriterion", "p25"]:
        assert camel_name(snake_name(original)) == original


def test_columns_to_snake_covers_every_field(spark, tiny):
    rows = {r.path: r.snake_name for r in naming.columns_to_snake(spark, tiny).collect()}
    assert rows["adGroupCriterion.keyword.matchType"] == "match_type"
    assert rows["metrics.costMicros"] == "cost_micros"
    schema = pq.read_schema(f"{tiny}/keyword_report.parquet")
    assert set(schema.names) <= set(rows)
    camel = {r.snake_name: r.camel_name for r in naming.columns_to_camel(spark, tiny).collect()}
    assert set(camel) == set(KEYWORDS.output_columns) and camel["cost_micros"] == "costMicros"


def test_json_operators(spark):
    # Made-up JSON objects, one of them invalid.
    df = spark.createDataFrame(
        [('{"a": 1, "b": "x", "c": 1.5}',), ('{"a": 2, "e": {"f": 1}}',), ("not json",), (None,)], "j string"
    )
    schema = infer_json_schema(df, "j", drop_keys=["b"])
    assert schema.fieldNames() == ["a", "c", "e"]
    assert isinstance(schema["a"].dataType, T.LongType) and isinstance(schema["c"].dataType, T.DoubleType)
    out = json_to_columns(df, "j", {"a_num": (["a", "alias_of_a"], T.LongType()), "c_val": (["c"], T.DoubleType())}).collect()
    assert [(r.a_num, r.c_val) for r in out] == [(1, 1.5), (2, None), (None, None), (None, None)]
    paths = [r.v for r in df.select(json_path("j", "$.e.f").alias("v")).collect()]
    assert paths == [None, "1", None, None]
    dropped = [r.v for r in df.select(json_drop_keys("j", ["a"]).alias("v")).collect()]
    assert dropped[0] == '{"b":"x","c":"1.5"}' and dropped[2] is None and dropped[3] is None


def test_params_columns_from_table(spark, odd):
    df = reports.url_params_columns(spark, odd)
    assert "expanded_final_url" in df.columns and all(c.startswith("param_") for c in df.columns[2:])
    assert df.count() == reports.normalized(spark, odd, "landing_page_report").select("expanded_final_url", "url_params").distinct().count()
