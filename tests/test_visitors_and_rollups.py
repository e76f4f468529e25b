"""Event resolution, changes of user, key ranges and keyword folding on small rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from adtrail.plans.ad_rollups import fold_keyword
from adtrail.plans.agents import agent_family_daily
from adtrail.plans.identity import identity_map_incremental
from adtrail.plans.visitors import campaign_touches, identity_map_by_range, resolve_users, user_changes


def test_key_ranges_follow_the_order_of_keys(spark, odd):
    rows = [tuple(r) for r in identity_map_by_range(spark, odd).collect()]
    assert sorted(r[:4] for r in rows) == sorted(tuple(r) for r in identity_map_incremental(spark, odd).collect())
    ordered = sorted(rows, key=lambda r: (r[0], r[1].encode()))
    assert [r[4] for r in ordered] == sorted(r[4] for r in rows)
    assert all(a[4] == b[4] for a, b in zip(ordered, ordered[1:]) if a[:2] == b[:2])
    assert {r[4] for r in rows} <= set(range(24))


def test_agents_of_each_day_hold_all_events(spark, odd):
    events = spark.read.parquet(f"{odd}/page_events.parquet")
    found = agent_family_daily(spark, odd).groupBy("date_").agg(F.sum("events")).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, events.groupBy("date_").agg(F.count_distinct("event_id")).collect()))


def test_guests_take_the_only_user_of_their_cookie(spark):
    events = spark.createDataFrame([(1, 7, "a"), (2, 0, "a"), (2, 0, "a"), (3, None, "b"), (4, -1, None), (5, 0, "A")],
                                   "event_id long, user_id long, machine_cookie string")
    pairs = spark.createDataFrame([(7, "a"), (7, "a"), (8, "b"), (9, "b")], "user_id long, machine_cookie string")
    found = {r.event_id: (r.resolved_user_id, r.resolved_by) for r in resolve_users(events, pairs).collect()}
    assert found == {1: (7, "login"), 2: (7, "cookie"), 3: (None, None), 4: (None, None), 5: (None, None)}


def test_touches_take_each_query_string_apart_once(spark, capsys):
    texts = F.array(*map(F.lit, ("?utm_source= a &utm_medium=null", "utm_source=null&utm_medium=b", "utm_medium=b", "utm_source=", None)))
    touches = campaign_touches(spark.range(5).select(
        F.col("id").alias("event_id"), F.lit("2024-01-01").alias("event_ts"), F.lit("c").alias("machine_cookie"), F.col("id").alias("user_id"),
        F.get(texts, F.col("id").cast("int")).alias("url_params")))
    assert [(r.event_id, r.utm_source, r.utm_medium, r.utm_campaign) for r in touches.collect()] == [(0, "a", None, None)]
    touches.where("user_id > 0").explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and not any("regexp" in line for line in filters)


def test_user_changes_within_and_across_days(spark):
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour)

    seen = [(1, at(1, 1), 5), (2, at(1, 2), 6), (2, at(1, 2), 6), (4, at(3, 1), 6), (3, at(3, 1), 5), (5, at(4, 0), 6)]
    events = spark.createDataFrame([(e, t, t.date(), "page_view", 1, u, "c", 1) for e, t, u in seen],
                                   "event_id long, event_ts timestamp_ntz, date_ date, category string, to_copy int, "
                                   "user_id long, machine_cookie string, machine_cookie_int long")
    found = sorted((r.event_id, r.change_date.day, r.previous_user_id, r.user_id) for r in user_changes(events).collect())
    assert found == [(2, 1, 5, 6), (3, 3, 6, 5), (4, 3, 5, 6)]


def test_folded_keywords(spark):
    texts = {"+Red  +Shoes": "red shoes", "c++ book": "c++ book", " + ++": None, "a + +B": "a b", "\tÉté ": "été", "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    once = rows.select("text", fold_keyword("text").alias("folded"))
    assert {r.text: r.folded for r in once.collect()} == texts
    assert all(r.folded == r.again for r in once.select("folded", fold_keyword("folded").alias("again")).collect())
