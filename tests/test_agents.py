import pyarrow.parquet as pq
from pyspark.sql import Observation

from adtrail.functions.agents import AGENT_FIELDS, classify_agent, family_fields, resolve_agent
from adtrail.plans import agents
from adtrail.sources.csv_lines import read_csv_typed, read_csv_valid_rows
from tests import reference as ref

FAMILY_CASES = [
    ("demo-android-wrapper/2.1.0 (Android; Acme/Model X (5G); OS 12)", "demo-android-wrapper", "2.1.0", "Android", "12"),
    ("demo-ios-wrapper/2.3.4 (iPod touch; iPod9,1; iOS/15.3)", "demo-ios-wrapper", "2.3.4", "iOS", "15.3"),
    ("com.example.webwrapper/1.8.0(42) (Linux; U; Android Mobile 9; en-us; X1)", "com.example.webwrapper", "1.8.0", "Android", "9"),
    ("Mozilla/5.0 (iPhone DemoPhoneApp; U; iPhone9,1; en-US) IOS/13.1 USERID/0 DEVICETOKEN/0 VER/1.2.3 KIND/reader",
     "reader", "1.2.3", "iOS", "13.1"),
]

# Made-up CSV lines for the test, one per rule of the decoder.
CSV_LINES = [
    '1,"Mozilla/5.0 (X11)"',
    '2,"say ""hi"""',
    '3,""',
    "4,",
    "5,plain agent",
    "-6,x",
    " 7,x",
    "x8,x",
    '9,"unclosed',
    '10,"a"b',
    '11,"a",b',
    "12",
    "99999999999999999999,x",
    '13,a"b',
    "",
]


def test_family_fixture_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in FAMILY_CASES] + [("DemoApp/1",), ("",), (None,)], "ua string")
    rows = df.select(family_fields("ua").alias("f")).collect()
    for (ua, name, version, os_name, os_version), r in zip(FAMILY_CASES, rows):
        assert (r.f.agent_name, r.f.agent_version, r.f.operating_system_name, r.f.operating_system_version) == (
            name, version, os_name, os_version), ua
        assert r.f.agent_name_version == r.f.agent_name_version_major == f"{name} {version}"
    too_few = rows[4].f
    assert too_few.family == "legacy_app" and too_few.agent_name is None
    assert rows[5].f.family == "other" and rows[6].f.family == "other"
    resolved = df.select(resolve_agent("ua").alias("r")).collect()
    assert all(getattr(resolved[i].r, f) is None for i in (5, 6) for f in AGENT_FIELDS)
    assert resolved[4].r.agent_class == "Mobile App"


def test_families_match_brute_force(spark, odd):
    got = {r.user_agent: r for r in agents.ua_app_families(spark, odd).collect()}
    lines = pq.read_table(f"{odd}/agent_lines.parquet").to_pylist()
    agents_seen = {ref.decode_csv_line(r["line"])[1] for r in lines if r["line"] != ""}
    exp = {a for a in agents_seen if a is not None and ref.agent_family(a) != "other"}
    assert set(got) == exp
    for ua, r in got.items():
        fam, fields = ref.family_fields(ua)
        assert r.family == fam
        assert {k: getattr(r, k) for k in fields} == fields, ua


def test_csv_decoder_rules(spark):
    lines = spark.createDataFrame(list(enumerate(CSV_LINES)), "line_id bigint, line string")
    got = {r.line_id: (r.id, r.user_agent, r.malformed) for r in read_csv_typed(lines).collect()}
    exp = {i: ref.decode_csv_line(l) for i, l in enumerate(CSV_LINES) if l != ""}
    assert got == exp
    assert got[1] == (2, 'say "hi"', False) and got[2] == (3, "", False) and got[3] == (4, None, False)
    obs = Observation("lines")
    valid = read_csv_valid_rows(lines, observation=obs).collect()
    assert len(valid) == sum(1 for v in exp.values() if not v[2])
    assert obs.get["skipped_lines"] == len(CSV_LINES) - len(valid)


def test_csv_matches_brute_force_on_table(spark, odd):
    got = {r.line_id: (r.id, r.user_agent, r.malformed) for r in agents.read_csv_typed(spark, odd).collect()}
    lines = pq.read_table(f"{odd}/agent_lines.parquet").to_pylist()
    assert got == {r["line_id"]: ref.decode_csv_line(r["line"]) for r in lines if r["line"] != ""}


def test_sorted_preview(spark, odd):
    rows = agents.agent_sorted_preview(spark, odd).collect()
    valid = [(r.id, r.user_agent) for r in agents.read_csv_valid_rows(spark, odd).collect()]
    valid.sort(key=lambda x: (x[0], x[1] is not None, x[1] or ""))
    assert [(r.id, r.user_agent) for r in rows] == valid[:20]
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_enrich_joins_back_every_row(spark, tiny):
    df = agents.ua_enrich_page_events(spark, tiny)
    n = pq.read_metadata(f"{tiny}/page_events.parquet").num_rows
    assert df.count() == n
    assert set(AGENT_FIELDS) <= set(df.columns)


def test_classifier_examples(spark):
    # Made-up agents of common shapes.
    cases = [
        ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/108.0.0.0 Safari/537.36 Edg/108.0.6363.0",
         "Browser", "Edge", "Desktop", "Windows NT"),
        ("Mozilla/5.0 (iPhone; CPU iPhone OS 14_5 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/14.0 Mobile/15E148 Safari/604.1",
         "Browser", "Safari", "Phone", "iOS"),
        ("Mozilla/5.0 (compatible; DemoBot/2.8; +http://www.example.com/bot.html)", "Robot", "DemoBot", "Robot", "Cloud"),
        ("Mozilla/5.0 (X11; Linux x86_64; rv:110.0) Gecko/20100101 Firefox/110.0", "Browser", "Firefox", "Desktop", "Linux"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ua string")
    for case, r in zip(cases, df.select(classify_agent("ua").alias("c")).collect()):
        assert (r.c.agent_class, r.c.agent_name, r.c.device_class, r.c.operating_system_name) == case[1:]


def test_app_version_adoption_matches_brute_force(spark, odd):
    got = {(r.date_, r.family, r.agent_name, r.agent_version): (r.events, r.users)
           for r in agents.app_version_adoption(spark, odd).collect()}
    rows = pq.read_table(f"{odd}/page_events.parquet", columns=["date_", "event_id", "user_id", "user_agent"]).to_pylist()
    groups = {}
    for r in rows:
        fam, fields = ref.family_fields(r["user_agent"])
        if fam == "other" or fields["agent_name"] is None:
            continue
        key = (r["date_"], fam, fields["agent_name"], fields["agent_version"])
        ev, us = groups.setdefault(key, (set(), set()))
        ev.add(r["event_id"])
        if r["user_id"] is not None and r["user_id"] > 0:
            us.add(r["user_id"])
    assert got == {k: (len(e), len(u)) for k, (e, u) in groups.items()}
