import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtrail.functions.urls import leftover_params_json, parse_query, url_path, url_query, url_section
from adtrail.plans import traffic
from tests import reference as ref

QUERY_CASES = [
    (None, None),
    ("?", None),
    ("a=1&b=2", {"a": "1", "b": "2"}),
    ("/p?a=x%20y", {"a": "x%20y"}),
    ("a=1?", {"a": "1"}),
    ("a=", {"a": ""}),
    ("a=1#top", {"a": "1#top"}),
    ("a=1&a=2", {"url_params_row": "a=1&a=2"}),
    ("a=1&flag", {"url_params_row": "a=1&flag"}),
    ("a=1=2", {"url_params_row": "a=1=2"}),
    ("a=1&", {"url_params_row": "a=1&"}),
    (" a = 1 & b=2 ", {"a ": " 1", "b": "2"}),
    ("??", {"url_params_row": "??"}),
    ("  x", None),
    ("A=1&a=2", {"A": "1", "a": "2"}),
]

SECTION_CASES = [
    ("/", "any", "home"),
    ("/news/1", "any", "news"),
    ("news/1", "any", None),
    ("/account/settings", "any", "settings"),
    ("/account", "any", None),
    ("/marketplace/12-x/reviews", "any", "marketplace:reviews"),
    ("/marketplace/x-12/reviews", "any", "marketplace"),
    ("/marketplace/12-x", "any", "marketplace"),
    ("/alpha-picks/about", "any", "alpha-picks:about"),
    ("/https://example.com/news", "any", "news"),
    ("/news?a=1", "any", "news?a=1"),
    (None, "any", None),
    (None, "Mobile Apps iOS", "home"),
    (None, "mobile apps ios", None),
    ("/ null /x", "any", None),
    ("/ News /x", "any", "News"),
    ("/null/x", "any", None),
]


def test_query_cases(spark):
    df = spark.createDataFrame([(q,) for q, _ in QUERY_CASES], "q string")
    got = [r.p for r in df.select(parse_query("q")["params"].alias("p")).collect()]
    assert got == [exp for _, exp in QUERY_CASES]


def test_section_cases(spark):
    df = spark.createDataFrame([(p, c) for p, c, _ in SECTION_CASES], "p string, c string")
    got = [r.s for r in df.select(url_section("p", "c").alias("s")).collect()]
    assert got == [exp for _, _, exp in SECTION_CASES]
    assert [ref.section(p, c) for p, c, _ in SECTION_CASES] == [exp for _, _, exp in SECTION_CASES]


def test_landing_url_end_to_end(spark):
    url = "https://example.com/news/1?z=9&source=ad&utm_medium=cpc&b=2"
    df = spark.createDataFrame([(url,)], "u string")
    parsed = parse_query(url_query("u"))
    row = df.select(
        url_section(url_path("u")).alias("section"),
        parsed["params"]["source"].alias("source"),
        parsed["params"]["utm_medium"].alias("medium"),
        leftover_params_json(parsed["params"]).alias("rest"),
    ).first()
    assert (row.section, row.source, row.medium, row.rest) == ("news", "ad", "cpc", '{"b":"2","z":"9"}')


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_url_params_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.url_params: r.params for r in traffic.url_params(spark, tables).collect()}
    values = set(pq.read_table(f"{tables}/page_events.parquet", columns=["url_params"]).column(0).to_pylist())
    assert set(got) == values
    for q in values:
        assert got[q] == ref.parse_query(q)[0], q


def test_leftover_and_split_match_brute_force(spark, odd):
    got = {r.url_params_in: r.url_params for r in traffic.url_params_leftover(spark, odd).collect()}
    for q, js in got.items():
        assert js == ref.leftover_json(ref.parse_query(q)[0]), q
    split = traffic.split_landing_url(spark, odd).collect()
    for r in split:
        assert (r.path, r.query) == (ref.url_path(r.expanded_final_url), ref.url_query(r.expanded_final_url))


def test_attribution_rows(spark, odd):
    rows = traffic.url_attribution(spark, odd).collect()
    events = pq.read_table(f"{odd}/page_events.parquet", columns=["event_id", "url_params"]).to_pylist()
    assert len(rows) == len(events)
    by_id = {}
    for e in events:
        by_id.setdefault(e["event_id"], e["url_params"])
    for r in rows:
        params, bad = ref.parse_query(by_id[r.event_id])
        params = params or {}
        assert r.url_params_row == (by_id[r.event_id] if bad else None)
        assert r.traffic_source_param == params.get("source") == r.source
        assert r.utm_source == params.get("utm_source")
        assert r.utm_content == params.get("utm_content")


def test_quarantine_counts(spark, odd):
    got = {r.url_params: (r.events, r.first_date, r.last_date)
           for r in traffic.malformed_query_quarantine(spark, odd).collect()}
    rows = pq.read_table(f"{odd}/page_events.parquet", columns=["url_params", "date_"]).to_pylist()
    exp = {}
    for r in rows:
        if ref.parse_query(r["url_params"])[1]:
            n, lo, hi = exp.get(r["url_params"], (0, r["date_"], r["date_"]))
            exp[r["url_params"]] = (n + 1, min(lo, r["date_"]), max(hi, r["date_"]))
    assert got == exp


def test_param_keys_count_events(spark, tiny):
    got = {r.key_name: (r.value_type, r.events) for r in traffic.url_param_keys(spark, tiny).collect()}
    exp = {}
    for q in pq.read_table(f"{tiny}/page_events.parquet", columns=["url_params"]).column(0).to_pylist():
        for k in (ref.parse_query(q)[0] or {}):
            exp[k] = exp.get(k, 0) + 1
    assert got == {k: ("string", n) for k, n in exp.items()}


def test_overlay_expanded_wins(spark):
    from adtrail.functions.urls import overlay_maps

    df = spark.createDataFrame(
        [({"a": "1", "b": "2"}, {"b": "3"}), (None, {"c": "4"}), ({"d": "5"}, None), (None, None)],
        "base map<string,string>, top map<string,string>",
    )
    got = [r.m for r in df.select(overlay_maps("base", "top").alias("m")).collect()]
    assert got == [{"a": "1", "b": "3"}, {"c": "4"}, {"d": "5"}, None]


def test_traffic_rollup_counts_distinct_events(spark, tiny):
    df = traffic.traffic_by_section_daily(spark, tiny)
    total = df.agg(F.sum("events")).first()[0]
    events = pq.read_table(f"{tiny}/page_events.parquet", columns=["event_id"]).column(0).to_pylist()
    assert total == len(set(events))
