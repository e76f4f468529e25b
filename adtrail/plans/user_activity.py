"""What signed-in users and visitors do over time: groups linked by shared cookies,
visits, weekly retention, and segments by use of the site."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions.strings import clean_string
from adtrail.functions.urls import query_fields, url_section
from adtrail.operators.components import connected_components
from adtrail.operators.identity import kept_identity_rows
from adtrail.plans.identity import FIRST_SEEN_PAIRS_SQL
from adtrail.plans.models import SEED
from adtrail.plans.traffic import page_events
from adtrail.sources.tables import read_table
from adtrail.sql_snippets import clean_sql, query_fields_sql, section_sql

#: A whole cookie; other values, such as 'undefined', stand for nobody.
WHOLE_COOKIE = r"^[0-9A-Fa-f]{32}\z"
#: A pause of more than this ends a visit.
VISIT_PAUSE = "30 minutes"


def link_users(pairs: DataFrame) -> DataFrame:
    """Each user of ``pairs`` (``user_id``, ``machine_cookie``) with the group of users that shared cookies connect them to.

    Every user of a cookie is linked to its least one, so a cookie that very
    many share makes as many links and not all pairs.
    """
    pairs = pairs.select("user_id", "machine_cookie").distinct()
    cookies = pairs.groupBy("machine_cookie").agg(F.min("user_id").alias("least"))
    links = pairs.join(cookies, "machine_cookie").where("user_id != least").select("user_id", "least").distinct()
    found = connected_components(links).select(F.col("id").alias("user_id"), F.col("component").alias("group_id"))
    users = pairs.select("user_id").distinct().join(found, "user_id", "left").select("user_id", F.coalesce("group_id", "user_id").alias("group_id"))
    # A cookie belongs to the group of its least user.
    held = cookies.join(users, F.col("least") == F.col("user_id")).groupBy("group_id").agg(F.count(F.lit(1)).alias("cookies"))
    sizes = users.groupBy("group_id").agg(F.count(F.lit(1)).alias("users")).join(held, "group_id")
    return users.join(sizes, "group_id").select("user_id", "group_id", "users", "cookies")


def linked_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of signed-in users whom shared cookies connect, over page events and events of shared devices."""
    events = [kept_identity_rows(read_table(spark, tables_dir, t)).where(F.col("machine_cookie").rlike(WHOLE_COOKIE))
              for t in ("page_events", "shared_device_events")]
    return link_users(events[0].unionByName(events[1]))


def visits(events: DataFrame) -> DataFrame:
    """Visits of each cookie: a pause of more than ``VISIT_PAUSE`` starts a new one.

    Events are first cut into stretches within each day, and only these are
    joined across days, so a cookie with very many events is spread over tasks.
    Sections and sources are worked out for the first and last event only.
    """
    rows = events.where(F.col("machine_cookie").rlike(WHOLE_COOKIE)).select(
        "machine_cookie", "event_ts", "event_id", "user_id", "url", "client_type", "url_params").dropDuplicates(["event_id"])
    pause = F.expr(f"INTERVAL {VISIT_PAUSE}")

    def numbered(df: DataFrame, keys: list[str], start: str, end: str, order: list[str]) -> DataFrame:
        """``df`` with ``part``, which goes up at each row that begins long after the one before it ended."""
        along = Window.partitionBy(*keys).orderBy(*order)
        new = F.coalesce(F.col(start) > F.lag(end).over(along) + pause, F.lit(True)).cast("int")
        return df.withColumn("_new", new).withColumn("part", F.sum("_new").over(along)).drop("_new")

    event = F.struct("event_ts", "event_id", "url", "client_type", "url_params")
    daily = numbered(rows.withColumn("day", F.to_date("event_ts")), ["machine_cookie", "day"], "event_ts", "event_ts", ["event_ts", "event_id"])
    stretches = daily.groupBy("machine_cookie", "day", "part").agg(
        F.min(event).alias("first"), F.max(event).alias("last"), F.count(F.lit(1)).alias("events"),
        F.collect_set(F.when(F.col("user_id") > 0, F.col("user_id"))).alias("users"))
    stretches = stretches.drop("part").withColumns({"started_at": F.col("first.event_ts"), "ended_at": F.col("last.event_ts")})
    whole = numbered(stretches, ["machine_cookie"], "started_at", "ended_at", ["started_at", "first.event_id"]).groupBy("machine_cookie", "part").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("users")))).cast("long").alias("users"))
    return whole.select(
        "machine_cookie", F.col("first.event_ts").alias("started_at"), F.col("last.event_ts").alias("ended_at"), "events", "users",
        url_section("first.url", "first.client_type").alias("entry_section"), url_section("last.url", "last.client_type").alias("exit_section"),
        clean_string(query_fields("first.url_params", ["utm_source"])["utm_source"]).alias("utm_source"))


def page_event_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's page events cut into visits, with length, sections and source."""
    return visits(read_table(spark, tables_dir, "page_events"))


def user_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each weekly cohort, by the week they were first seen, are active in later weeks."""
    rows = kept_identity_rows(read_table(spark, tables_dir, "page_events"))
    weeks = rows.select("user_id", F.to_date(F.date_trunc("week", "date_")).alias("week")).distinct()
    active = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counted = active.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("users"))
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counted.withColumn("cohort_users", cohort).withColumn("retention", F.col("users") / F.col("cohort_users"))


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two k-means segments of signed-in users by events, active days, sections and visits from campaigns."""
    counts = ["events", "active_days", "sections", "campaign_events"]
    rows = page_events(spark, tables_dir).where("user_id > 0").select(
        "user_id", "event_id", "date_", url_section("url", "client_type").alias("section"),
        query_fields("url_params", ["utm_source"])["utm_source"].alias("source"))
    users = rows.groupBy("user_id").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("date_").alias("active_days"), F.count_distinct("section").alias("sections"),
        F.count_distinct(F.when(F.col("source").isNotNull(), F.col("event_id"))).alias("campaign_events"))
    logs = users.withColumns({f"log_{c}": F.log1p(c) for c in counts})
    # The order of users decides where k-means starts, so it has to be the same in every run.
    raw = VectorAssembler(inputCols=[f"log_{c}" for c in counts], outputCol="raw").transform(logs).repartition("user_id").sortWithinPartitions("user_id")
    empty = "user_id long, events long, active_days long, sections long, campaign_events long, segment int, centre array<double>"
    if raw.isEmpty():
        return spark.createDataFrame([], empty)
    points = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(raw).transform(raw).persist()
    model = KMeans(k=2, seed=SEED, maxIter=100, tol=1e-9).fit(points)
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in centre]) for centre in model.clusterCenters()])
    segment = F.col("prediction").cast("int")
    return model.transform(points).select("user_id", *counts, segment.alias("segment"), centres[segment].alias("centre"))


# Reference SQL (DuckDB).
RETENTION_SQL = f"""
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date_) AS DATE) AS week FROM page_events
               WHERE (user_id, machine_cookie, machine_cookie_int) IN (SELECT (user_id, machine_cookie, machine_cookie_int) FROM ({FIRST_SEEN_PAIRS_SQL}))
                 AND category IN ('page_view', 'page_event') AND to_copy = 1 AND date_ >= DATE '2021-01-01'),
     cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
     sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, count(*) AS users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL
"""

SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM page_events WHERE regexp_full_match(machine_cookie, '[0-9A-Fa-f]{{32}}')),
     o AS (SELECT *, lag(event_ts) OVER (PARTITION BY machine_cookie ORDER BY event_ts, event_id) AS before FROM e),
     n AS (SELECT *, sum(CASE WHEN before IS NULL OR event_ts > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                       OVER (PARTITION BY machine_cookie ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS visit
           FROM ({query_fields_sql('o', ('utm_source',))})),
     s AS (SELECT *, {section_sql('url', 'client_type')} AS section FROM n)
SELECT machine_cookie, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS events,
       count(DISTINCT CASE WHEN user_id > 0 THEN user_id END) AS users,
       (array_agg(section ORDER BY event_ts, event_id))[1] AS entry_section, (array_agg(section ORDER BY event_ts, event_id))[-1] AS exit_section,
       (array_agg({clean_sql('utm_source')} ORDER BY event_ts, event_id))[1] AS utm_source
FROM s GROUP BY machine_cookie, visit
"""

_LINKED_PAIRS = " UNION ".join(
    f"SELECT user_id, machine_cookie FROM {t} WHERE category IN ('page_view', 'page_event') AND to_copy = 1 AND date_ >= DATE '2021-01-01' "
    f"AND user_id > 0 AND machine_cookie_int IS NOT NULL AND regexp_full_match(machine_cookie, '[0-9A-Fa-f]{{32}}')"
    for t in ("page_events", "shared_device_events"))
LINKED_USERS_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({_LINKED_PAIRS}),
     steps AS MATERIALIZED (SELECT DISTINCT a.user_id AS x, b.user_id AS y FROM pairs a JOIN pairs b USING (machine_cookie)),
     reached(x, y) AS (SELECT x, y FROM steps UNION SELECT r.x, s.y FROM reached r JOIN steps s ON r.y = s.x),
     grouped AS (SELECT x AS user_id, min(y) AS group_id FROM reached GROUP BY x)
SELECT g.user_id, g.group_id, t.users, t.cookies
FROM grouped g JOIN (SELECT group_id, count(DISTINCT user_id) AS users, count(DISTINCT machine_cookie) AS cookies
                     FROM grouped JOIN pairs USING (user_id) GROUP BY group_id) t USING (group_id)
"""
