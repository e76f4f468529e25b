"""Groups, visits and segments of users on made-up events and by the laws they obey."""

import datetime as dt

import numpy as np

from adtrail.functions.json import json_object
from adtrail.plans import user_activity


def test_users_are_linked_through_chains_of_cookies(spark):
    pairs = [(u, f"c{u}") for u in range(1, 41)] + [(u + 1, f"c{u}") for u in range(1, 40)] + [(90, "x"), (90, "x"), (91, "y"), (92, "y"), (93, "Y")]
    found = {r.user_id: tuple(r)[1:] for r in user_activity.link_users(spark.createDataFrame(pairs, "user_id long, machine_cookie string")).collect()}
    assert found == {**{u: (1, 40, 40) for u in range(1, 41)}, 90: (90, 1, 1), 91: (91, 2, 1), 92: (91, 2, 1), 93: (93, 1, 1)}


def test_visits_go_on_over_midnight_and_end_after_a_pause(spark):
    cookie, start = "a" * 32, dt.datetime(2024, 1, 1, 23, 50)
    minutes = [0, 5, 20, 50, 81, 81]  # the fifth event is 31 minutes after the fourth
    rows = [(cookie, start + dt.timedelta(minutes=m), k, k % 3, "/news/1", "Desktop", "utm_source=a") for k, m in enumerate(minutes)]
    rows += [rows[0], ("A" * 32, start, 10, None, None, None, None), ("undefined", start, 11, 5, "/", None, None), (None, start, 12, 5, "/", None, None)]
    events = spark.createDataFrame(rows, "machine_cookie string, event_ts timestamp_ntz, event_id long, user_id long, url string, client_type string, url_params string")
    found = sorted((r.machine_cookie, r.started_at, r.ended_at, r.events, r.users, r.entry_section) for r in user_activity.visits(events).collect())
    at = [start + dt.timedelta(minutes=m) for m in minutes]
    assert found == [("A" * 32, start, start, 1, 0, None), (cookie, at[0], at[3], 4, 2, "news"), (cookie, at[4], at[5], 2, 2, "news")]


def test_segments_obey_the_laws_of_k_means(spark, tiny):
    rows = user_activity.user_segments(spark, tiny).collect()
    counts = np.array([[r.events, r.active_days, r.sections, r.campaign_events] for r in rows], float)
    logs = np.log1p(counts)
    spread = logs.std(axis=0, ddof=1)
    scaled = np.where(spread > 0, (logs - logs.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    segment = np.array([r.segment for r in rows])
    centres = {r.segment: np.array(r.centre) for r in rows}
    assert set(segment) == {0, 1} and (counts[:, 0] > 0).all()
    far = np.stack([((scaled - centres[k]) ** 2).sum(axis=1) for k in (0, 1)], axis=1)
    assert (far[np.arange(len(rows)), segment] <= far.min(axis=1) + 1e-6).all()
    assert all(np.allclose(scaled[segment == k].mean(axis=0), centres[k], atol=0.01) for k in (0, 1))
    again = {r.user_id: r.segment for r in user_activity.user_segments(spark, tiny).collect()}
    assert again == {r.user_id: r.segment for r in rows}


def test_only_one_whole_json_object_counts(spark):
    # Texts that lenient parsers take for objects.
    bad = ["{'source':'x'}", '{"source":"x"}] junk', '{"source":"x"}}', '{"a":1},"b":{}', '{"a":1} {"b":2}', '{"a":1', "[]", "null", "", "1", '[{"a":1}]', None]
    good = ['{"source":"x"}', ' {"a":{"b":[1, 2]}} \n', "{}"]
    df = spark.createDataFrame([(t,) for t in bad + good], "t string")
    assert [r[0] for r in df.select(json_object("t")).collect()] == [None] * len(bad) + good
