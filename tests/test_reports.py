import datetime as dt
import json
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.operators.conform import declared_leaves
from adtrail.operators.reports import ReportSpec, normalize_report
from adtrail.plans import reports
from adtrail.plans.report_specs import REPORTS
from tests import reference as ref

EXPECTED_WIDTH = {
    "campaign_report": 22, "ad_group_report": 25, "gender_report": 11,
    "geo_report": 21, "keyword_report": 35, "landing_page_report": 33,
}


def _leaf(row, root, path):
    v = row.get(root)
    for step in path:
        if not isinstance(v, dict):
            return None
        v = v.get(step)
    return v


def brute_force(row, spec):
    """One flat report row from one raw export row, by the written rules."""
    out = {}
    for lf in spec.leaves + list(spec.tail_leaves):
        v = _leaf(row, lf.root, lf.path)
        t = lf.dtype
        if isinstance(t, T.LongType):
            v = ref.to_integral(v, "bigint")
        elif isinstance(t, T.IntegerType):
            v = ref.to_integral(v, "int")
        elif isinstance(t, T.FloatType):
            v = ref.to_float32(v)
        elif isinstance(t, T.ArrayType):
            v = None if v is None else json.dumps(list(v), separators=(",", ":"), ensure_ascii=False)
        out[lf.name] = v
    for z in spec.zero_fill:
        if out[z] is None:
            out[z] = 0
    out["date_"] = ref.parse_date(out.pop("date"))
    out["account_id"] = row["account_id"]
    if spec.name == "campaigns":
        out["hour"] = None if out["hour"] is None else "%02d" % out["hour"]
    if spec.name == "geo":
        out["campaign_start_date"] = ref.parse_date(out["campaign_start_date"])
    if spec.name == "landing_pages":
        url = out["expanded_final_url"]
        params, _ = ref.parse_query(ref.url_query(url))
        p = params or {}
        out["traffic_source_param"] = p.get("source")
        for k in ("utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content"):
            out[k] = p.get(k)
        out["url_first_level"] = ref.section(ref.url_path(url))
        out["url_params"] = ref.leftover_json(params)
    return {k: (ref.clean(v) if isinstance(v, str) else v) for k, v in out.items()}


def _norm(v):
    if isinstance(v, float):
        return round(v, 4)
    return v


@pytest.mark.parametrize("table", sorted(REPORTS))
def test_report_matches_brute_force(spark, odd, table):
    spec = REPORTS[table]
    got = reports.normalized(spark, odd, table)
    assert len(got.columns) == EXPECTED_WIDTH[table]
    assert got.columns == spec.output_columns
    raw = pq.read_table(f"{odd}/{table}.parquet").to_pylist()
    exp = sorted((tuple(_norm(brute_force(r, spec)[c]) for c in spec.output_columns) for r in raw), key=repr)
    have = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=repr)
    assert have == exp


def test_report_written_and_read_back(spark, tiny):
    df = reports.report_campaigns(spark, tiny)
    raw_rows = pq.read_metadata(f"{tiny}/campaign_report.parquet").num_rows
    assert df.count() == raw_rows
    assert dict(df.dtypes)["hour"] == "string"
    assert df.where(F.length("hour") == 1).count() == 0


def test_fixture_rules(spark):
    spec = REPORTS["campaign_report"]
    schema = ("account_id string, campaign struct<id:bigint, name:string, labels:array<string>>, "
              "metrics struct<clicks:bigint, conversions:double, costMicros:string>, "
              "segments struct<date:string, hour:bigint>")
    # made-up export rows for the test
    rows = [
        ("1", (7, " x ", ["a", "b"]), (None, 2.7, "12"), ("2024-01-05", 0)),
        ("1", (8, "\t", []), (3, None, " 12.9 "), ("junk", 7)),
        ("1", (9, "null", None), (None, -2.7, "1e3"), ("2024-02-30", 123)),
        ("1", (10, "NULL", None), (None, None, "--"), (None, None)),
        ("1", (11, "{}", None), (None, None, None), ("2024-01-05", None)),
    ]
    out = normalize_report(spark.createDataFrame(rows, schema), spec).collect()
    assert [r.id for r in out] == ["7", "8", "9", "10", "11"]
    assert [r.name for r in out] == ["x", None, None, "NULL", "{}"]
    assert [r.labels for r in out] == ['["a","b"]', None, None, None, None]
    assert [r.clicks for r in out] == [None, 3, None, None, None]
    assert [r.conversions for r in out] == [2, 0, -2, 0, 0]
    assert [r.cost_micros for r in out] == [12, 12, None, None, None]
    assert [r.date_ for r in out] == [dt.date(2024, 1, 5), None, None, None, dt.date(2024, 1, 5)]
    assert [r.hour for r in out] == ["00", "07", "123", None, None]
    assert [r.amount_micros for r in out] == [None] * 5
    assert out[0].all_conversions == 0 and out[0].search_impression_share == 0.0


def test_colliding_names_rejected():
    schema = T.StructType([
        T.StructField("campaign", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("adGroup", T.StructType([T.StructField("id", T.StringType())])),
    ])
    with pytest.raises(ValueError):
        declared_leaves(schema)
    with pytest.raises(ValueError):
        ReportSpec(name="bad", schema=schema)


def test_normalize_is_one_narrow_stage(spark, tiny):
    from adtrail.sources.tables import read_parquet_merged

    raw = read_parquet_merged(spark, f"{tiny}/landing_page_report.parquet")
    df = normalize_report(raw, REPORTS["landing_page_report"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
