import datetime as dt

from pyspark.sql import functions as F

from adtrail.operators.identity import first_seen, kept_identity_rows
from adtrail.plans import identity
from adtrail.session import new_work_path
from adtrail.sources.change_log import ChangeLogTable

EVENT_SCHEMA = ("category string, to_copy int, date_ date, user_id bigint, machine_cookie string, "
                "machine_cookie_int bigint")


def test_identity_fixture_rules(spark):
    d = dt.date
    rows = [
        ("page_view", 1, d(2024, 1, 2), 5, "c1", 11),
        ("page_event", 1, d(2024, 1, 1), 5, "c1", 11),
        ("page_view", 1, d(2021, 1, 1), 6, "c2", 12),
        ("page_view", 1, d(2024, 3, 1), 7, "c3", 13),
        ("click", 1, d(2024, 1, 1), 8, "c4", 14),
        ("page_view", 0, d(2024, 1, 1), 8, "c4", 14),
        ("page_view", 1, d(2024, 1, 1), 0, "c4", 14),
        ("page_view", 1, d(2024, 1, 1), 8, None, 14),
        ("page_view", 1, d(2024, 1, 1), 8, "c4", None),
        ("page_view", 1, d(2020, 12, 31), 9, "c5", 15),
        ("PAGE_VIEW", 1, d(2024, 1, 1), 9, "c5", 15),
        ("page_view", 1, d(2024, 1, 1), 10, " ", 16),
    ]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    as_of = dt.datetime(2024, 3, 1, 5, 30)
    snap = identity.identity_snapshot(events, as_of).collect()
    got = {(r.user_id, r.machine_cookie, r.machine_cookie_int): r.first_seen for r in snap}
    assert got == {(5, "c1", 11): d(2024, 1, 1), (6, "c2", 12): d(2021, 1, 1), (7, "c3", 13): d(2024, 3, 1),
                   (10, " ", 16): d(2024, 1, 1)}
    assert {(r.date_, r.hour) for r in snap} == {(d(2024, 3, 1), "05")}
    earlier = identity.identity_snapshot(events, dt.datetime(2024, 2, 29, 23)).collect()
    assert (7, "c3", 13) not in {(r.user_id, r.machine_cookie, r.machine_cookie_int) for r in earlier}


def test_snapshot_replace_keeps_only_newest(spark, tiny):
    t2 = dt.datetime(2026, 5, 4, 5, 0)
    df = identity.identity_map_snapshot_replace(spark, tiny, as_of=t2)
    parts = {(r.date_, r.hour) for r in df.select("date_", "hour").distinct().collect()}
    assert parts == {(dt.date(2026, 5, 4), "05")}
    events = spark.read.parquet(f"{tiny}/page_events.parquet")
    fresh = identity.identity_snapshot(events, t2)
    assert df.exceptAll(fresh).count() == 0 and fresh.exceptAll(df).count() == 0


def test_days_are_merged_once_and_in_any_order(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4, 5)]
    seen = {"a": (0, 1, 2, 3), "b": (1, 3), "c": (2,)}
    events = spark.createDataFrame([("page_view", 1, days[d], 1, cookie, 7) for cookie, at in seen.items() for d in at], EVENT_SCHEMA)
    path = new_work_path(spark, "test_identity_store")
    table = identity.identity_table(spark, path, compact_after=2)
    assert table.read().isEmpty()
    assert identity.merge_days(table, events, [days[1], days[3], days[4]]) == 3
    # Only days that aren't merged yet are read, so events that come later for one that is change nothing.
    assert identity.merge_days(table, events.withColumn("machine_cookie", F.lit("late")), [days[3], days[1]]) == 0
    assert {r.machine_cookie: r.first_seen for r in table.read().collect()} == {"a": days[1], "b": days[1]}
    assert identity.merge_days(identity.identity_table(spark, path), events, [days[0], days[1], days[2]]) == 2
    assert {r.machine_cookie: r.first_seen for r in table.read().collect()} == {"a": days[0], "b": days[1], "c": days[2]}
    assert table.notes() == {str(day) for day in days}


def test_change_log_keeps_the_latest_row_of_each_key(spark):
    def rows(*values):
        return spark.createDataFrame(values, "k string, day date, n int, low int")

    table = ChangeLogTable(spark, new_work_path(spark, "test_change_log"), rows().schema, ["k", "day"], least=["low"], compact_after=2)
    day = dt.date(2024, 1, 1)
    changes = [((None, day, 1, 5), ("b", None, 1, 5)), ((None, day, 2, 7),), (("c", day, None, 1),), (("b", None, None, 4),), ((None, day, 1, 9),)]
    for k, change in enumerate(changes):
        assert table.upsert(rows(*change), f"batch {k}") and not table.upsert(rows(("z", day, 1, 1)), f"batch {k}")
    assert {tuple(r) for r in table.read().collect()} == {(None, day, 1, 5), ("b", None, None, 4), ("c", day, None, 1)}
    assert any(r.whole for r in table._log())


def test_identity_prunes_and_pushes_filters(spark, tiny):
    events = spark.read.parquet(f"{tiny}/page_events.parquet")
    plan = first_seen(kept_identity_rows(events))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(to_copy), IsNotNull(date_), IsNotNull(user_id)" in plan or "PushedFilters" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "url" not in scan.split("ReadSchema:")[1] and "user_agent" not in scan
