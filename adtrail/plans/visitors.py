"""Who is behind an event: anonymous events resolved by their cookie, first touches,
changes of user on shared devices, and the identity map laid out for lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions.json import json_object, json_path, json_to_columns
from adtrail.functions.strings import clean_string, strip_blanks
from adtrail.functions.urls import query_fields
from adtrail.operators.identity import event_window, first_seen, identified, kept_identity_rows
from adtrail.plans.identity import FIRST_SEEN_PAIRS_SQL, MAP_SCHEMA
from adtrail.plans.traffic import URL_ATTRIBUTION_SQL
from adtrail.session import new_work_path
from adtrail.sources.tables import read_table
from adtrail.sql_snippets import clean_sql

TOUCH_UTM = ("utm_source", "utm_medium", "utm_campaign")


def resolve_users(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each distinct event with ``resolved_user_id`` and ``resolved_by``.

    A signed-in event keeps its user ('login').  Any other takes the user of its
    cookie if ``pairs`` of user and cookie tie that to one user only ('cookie').
    Repeated deliveries of an event must be equal.  Signed-in events take no
    part in the lookup, so their cookies aren't shuffled.
    """
    signed_in = F.coalesce(F.col("user_id") > 0, F.lit(False))
    owners = (pairs.groupBy("machine_cookie").agg(F.min("user_id").alias("owner"), F.max("user_id").alias("other"))
              .where("owner = other").select("machine_cookie", "owner"))
    named = events.where(signed_in).dropDuplicates(["event_id"])
    guests = events.where(~signed_in).dropDuplicates(["event_id"]).join(owners, "machine_cookie", "left")
    return named.withColumns({"resolved_user_id": F.col("user_id"), "resolved_by": F.lit("login")}).unionByName(
        guests.withColumns({"resolved_user_id": F.col("owner"), "resolved_by": F.when(F.col("owner").isNotNull(), "cookie")})
        .drop("owner"))


def resolve_anonymous_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page events with the signed-in user, or the one user that their cookie belongs to."""
    events = read_table(spark, tables_dir, "page_events")
    resolved = resolve_users(events.select("event_id", "date_", "machine_cookie", "user_id"), first_seen(kept_identity_rows(events)))
    return resolved.select("event_id", "date_", "machine_cookie", "resolved_user_id", "resolved_by")


def campaign_touches(events: DataFrame) -> DataFrame:
    """Events whose query string names a utm source, with the cleaned utm columns.

    A filter on ``utm_source`` would be moved below the projections, and the
    query string taken apart again for each use of it there.  Rows without a
    source are dropped by ``inline`` instead, so each string is parsed once.
    """
    columns, fields = ["event_id", "event_ts", "machine_cookie", "user_id"], query_fields("url_params", TOUCH_UTM)
    read = events.select(*columns, *[fields[k].alias(k) for k in TOUCH_UTM])
    cleaned = read.select(*columns, *[clean_string(k).alias(k) for k in TOUCH_UTM])
    return cleaned.select(*columns, F.inline(F.when(F.col("utm_source").isNotNull(), F.array(F.struct(*TOUCH_UTM)))))


def user_first_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The utm source, medium and campaign that first brought each user, visits before signing in included."""
    events = read_table(spark, tables_dir, "page_events", spread=True)
    resolved = resolve_users(campaign_touches(events), first_seen(kept_identity_rows(events)))
    first = F.min(F.struct("event_ts", "event_id", "resolved_by", *TOUCH_UTM))
    users = resolved.where("resolved_user_id IS NOT NULL").groupBy(F.col("resolved_user_id").alias("user_id"))
    return users.agg(first.alias("first"), F.count("*").alias("touches")).select(
        "user_id", "first.event_id", "first.event_ts", "first.resolved_by", *[f"first.{k}" for k in TOUCH_UTM], "touches")


def user_changes(events: DataFrame) -> DataFrame:
    """Events whose signed-in user differs from that of the event before on the same cookie.

    A cookie's events are compared day by day, and only the first and last event
    of each day across days, so a busy public device is spread over many tasks.
    Equal copies of an event have equal users and change nothing.
    """
    kept = events.where(event_window() & identified()).select(
        "machine_cookie", F.to_date("event_ts").alias("change_date"), "event_ts", "event_id", "user_id")
    columns = ["event_id", "machine_cookie", "change_date", "previous_user_id", "user_id"]

    within = Window.partitionBy("machine_cookie", "change_date").orderBy("event_ts", "event_id")
    same_day = kept.withColumn("previous_user_id", F.lag("user_id").over(within))

    event = F.struct("event_ts", "event_id", "user_id")
    days = kept.groupBy("machine_cookie", "change_date").agg(F.min(event).alias("first"), F.max(event).alias("last"))
    across = Window.partitionBy("machine_cookie").orderBy("change_date")
    next_day = days.withColumn("previous_user_id", F.lag("last.user_id").over(across)).select(
        "machine_cookie", "change_date", "previous_user_id", "first.event_id", "first.user_id")
    return same_day.select(*columns).unionByName(next_day).where("previous_user_id != user_id").select(*columns)


def cookie_user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the signed-in user on a shared device's cookie, with its day."""
    return user_changes(read_table(spark, tables_dir, "shared_device_events"))


def identity_map_by_range(spark: SparkSession, tables_dir: str, ranges: int = 24) -> DataFrame:
    """The first-seen map written in ``ranges`` key ranges of user and cookie, one folder each.

    Spark samples the keys to cut ranges of about equal size.  A lookup of one
    user reads the folder of one range, or of two where a cut divides a user.
    """
    path = new_work_path(spark, "identity_map_by_range")
    pairs = first_seen(kept_identity_rows(read_table(spark, tables_dir, "page_events")))
    placed = pairs.repartitionByRange(ranges, "user_id", "machine_cookie").withColumn("range_no", F.spark_partition_id())
    placed.write.partitionBy("range_no").parquet(path)
    return spark.read.schema(f"{MAP_SCHEMA.toDDL()}, range_no int").parquet(path)


def _number(text: Column) -> Column:
    """Numeric text without padding; NULL for anything else."""
    text = strip_blanks(text)
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text)


def device_event_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source, device kind and system, attempts and battery level from the JSON properties of device events.

    Texts that aren't one whole JSON object give NULL in every column.
    """
    events = read_table(spark, tables_dir, "shared_device_events").select("event_id", json_object("props").alias("props"))
    return events.select(
        "event_id",
        json_path("props", "$.source", checked=True).alias("traffic_source_param"),
        json_path("props", "$.device.kind", checked=True).alias("device_kind"),
        json_path("props", "$.device.os", checked=True).alias("device_os"),
        _number(json_path("props", "$.attempts", checked=True)).try_cast("decimal(38,10)").try_cast("bigint").alias("attempts"),
        _number(json_path("props", "$.battery", checked=True)).try_cast("double").alias("battery"),
    )


def shared_device_traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events, users and guest events of shared devices per device kind and traffic source.

    Some clients send the source under an earlier name of its key.
    """
    events = read_table(spark, tables_dir, "shared_device_events").select("date_", "event_id", "user_id", "props")
    named = json_to_columns(events, "props", {"traffic_source_param": (["source", "Source"], T.StringType())})
    rows = named.withColumn("device_kind", json_path("props", "$.device.kind"))
    return rows.groupBy("date_", "device_kind", "traffic_source_param").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct(F.when(F.col("user_id") > 0, F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(F.col("user_id") == 0, F.col("event_id"))).alias("guest_events"))


# Reference SQL (DuckDB).
_RESOLVED_SQL = f"""
SELECT e.*, CASE WHEN e.user_id > 0 THEN e.user_id ELSE o.owner END AS resolved_user_id,
       CASE WHEN e.user_id > 0 THEN 'login' WHEN o.owner IS NOT NULL THEN 'cookie' END AS resolved_by
FROM (SELECT DISTINCT * FROM page_events) e
LEFT JOIN (SELECT machine_cookie, min(user_id) AS owner FROM ({FIRST_SEEN_PAIRS_SQL})
           GROUP BY machine_cookie HAVING count(DISTINCT user_id) = 1) o ON e.machine_cookie = o.machine_cookie
"""

RESOLVED_EVENTS_SQL = f"SELECT event_id, date_, machine_cookie, resolved_user_id, resolved_by FROM ({_RESOLVED_SQL})"

USER_FIRST_TOUCH_SQL = f"""
WITH utm AS (SELECT DISTINCT event_id, {', '.join(f"{clean_sql(k)} AS {k}" for k in TOUCH_UTM)} FROM ({URL_ATTRIBUTION_SQL})),
     touches AS (SELECT r.resolved_user_id AS user_id, r.event_id, r.event_ts, r.resolved_by, u.utm_source, u.utm_medium, u.utm_campaign
                 FROM ({_RESOLVED_SQL}) r JOIN utm u USING (event_id)
                 WHERE u.utm_source IS NOT NULL AND r.resolved_user_id IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY user_id) AS touches FROM touches
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) = 1
"""

COOKIE_USER_CHANGES_SQL = """
WITH kept AS (
  SELECT DISTINCT event_id, machine_cookie, event_ts, user_id FROM shared_device_events
  WHERE category IN ('page_view', 'page_event') AND to_copy = 1 AND date_ >= DATE '2021-01-01'
    AND user_id > 0 AND machine_cookie IS NOT NULL AND machine_cookie_int IS NOT NULL),
     ordered AS (
  SELECT *, lag(user_id) OVER (PARTITION BY machine_cookie ORDER BY event_ts, event_id) AS previous_user_id FROM kept)
SELECT event_id, machine_cookie, CAST(event_ts AS DATE) AS change_date, previous_user_id, user_id
FROM ordered WHERE previous_user_id <> user_id
"""

DEVICE_EVENT_PROPS_SQL = """
WITH p AS (SELECT event_id, CASE WHEN json_valid(props) THEN CASE WHEN json_type(props) = 'OBJECT' THEN props END END AS j
           FROM shared_device_events)
SELECT event_id, j->>'$.source' AS traffic_source_param, j->>'$.device.kind' AS device_kind, j->>'$.device.os' AS device_os,
       CAST(trunc(TRY_CAST(trim(j->>'$.attempts') AS DOUBLE)) AS BIGINT) AS attempts,
       TRY_CAST(trim(j->>'$.battery') AS DOUBLE) AS battery
FROM p
"""

SHARED_DEVICE_TRAFFIC_SQL = """
WITH p AS (SELECT *, CASE WHEN json_valid(props) THEN CASE WHEN json_type(props) = 'OBJECT' THEN props END END AS j FROM shared_device_events)
SELECT date_, j->>'$.device.kind' AS device_kind, coalesce(j->>'$.source', j->>'$.Source') AS traffic_source_param,
       count(DISTINCT event_id) AS events, count(DISTINCT CASE WHEN user_id > 0 THEN user_id END) AS users,
       count(DISTINCT CASE WHEN user_id = 0 THEN event_id END) AS guest_events
FROM p GROUP BY ALL
"""
