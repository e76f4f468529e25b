"""Page-event traffic jobs: query-string parsing, attribution, site sections,
quarantine of malformed queries, string cleaning and daily traffic rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions.sketches import approx_distinct
from adtrail.functions.urls import (
    MALFORMED_KEY,
    SOURCE_KEY,
    TRAFFIC_SOURCE_COLUMN,
    UTM_KEYS,
    leftover_params_json,
    overlay_maps,
    parse_query,
    query_fields,
    url_path,
    url_query,
    url_section,
)
from adtrail.operators.conform import clean_all_strings
from adtrail.operators.gaps import daily_gaps
from adtrail.session import new_work_path
from adtrail.sql_snippets import clean_sql, query_fields_sql, strip_sql
from adtrail.sources.tables import read_table


def page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_events", spread=True)


def with_section_and_utm(events: DataFrame) -> DataFrame:
    """Add ``url_first_level`` (site section) and the utm source and medium to page events."""
    fields = query_fields("url_params", ["utm_source", "utm_medium"])
    return events.withColumns(
        {"url_first_level": url_section("url", "client_type"), "utm_source": fields["utm_source"],
         "utm_medium": fields["utm_medium"]}
    )


def url_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct query string with its parsed key-value map (malformed ones as one raw entry)."""
    q = page_events(spark, tables_dir).select("url_params").distinct()
    return q.select("url_params", parse_query("url_params")["params"].alias("params"))


def url_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic source and the five utm parameters of every page event."""
    ev = page_events(spark, tables_dir)
    f = query_fields("url_params", [SOURCE_KEY, *UTM_KEYS])
    return ev.select(
        "event_id",
        F.when(f["malformed"], F.col("url_params")).alias(MALFORMED_KEY),
        f[SOURCE_KEY].alias("source"),
        f[SOURCE_KEY].alias(TRAFFIC_SOURCE_COLUMN),
        *[f[k].alias(k) for k in UTM_KEYS],
    )


def url_section_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site section of each distinct (page path, client type)."""
    pairs = page_events(spark, tables_dir).select("url", "client_type").distinct()
    return pairs.select("url", "client_type", url_section("url", "client_type").alias("url_first_level"))


def url_params_leftover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct query string rewritten as sorted JSON of its keys not promoted to columns."""
    q = page_events(spark, tables_dir).select(F.col("url_params").alias("url_params_in")).distinct()
    return q.select("url_params_in", leftover_params_json(query_map("url_params_in")).alias("url_params"))


def query_map(c: str):
    return parse_query(F.col(c))["params"]


def url_param_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query keys carried by page events, how many events carry each, and the inferred value type.

    Keys are exploded per event and counted with a partial aggregate, so a hot
    key is combined map-side before the shuffle.
    """
    ev = page_events(spark, tables_dir).select(query_map("url_params").alias("m"))
    kv = ev.select(F.explode("m").alias("key_name", "value"))
    return kv.groupBy("key_name").agg(
        F.max(F.typeof("value")).alias("value_type"), F.count(F.lit(1)).alias("events")
    )


def overlay_url_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unexpanded-URL parameters overlaid by expanded-URL parameters, per distinct URL pair."""
    raw = read_table(spark, tables_dir, "landing_page_report")
    pairs = raw.select(
        F.col("landingPageView.unexpandedFinalUrl").alias("unexpanded_final_url"),
        F.col("expandedLandingPageView.expandedFinalUrl").alias("expanded_final_url"),
    ).distinct()
    base = parse_query(url_query("unexpanded_final_url"))["params"]
    top = parse_query(url_query("expanded_final_url"))["params"]
    return pairs.select("unexpanded_final_url", "expanded_final_url", overlay_maps(base, top).alias("params"))


def split_landing_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site path and raw query text of each distinct expanded landing-page URL."""
    raw = read_table(spark, tables_dir, "landing_page_report")
    urls = raw.select(F.col("expandedLandingPageView.expandedFinalUrl").alias("expanded_final_url")).distinct()
    u = F.col("expanded_final_url")
    return urls.select("expanded_final_url", url_path(u).alias("path"), url_query(u).alias("query"))


def malformed_queries(events: DataFrame) -> DataFrame:
    """Distinct malformed query strings with their event count and first and last day."""
    flagged = events.select("url_params", "date_", query_fields("url_params", [])["malformed"].alias("bad"))
    return (
        flagged.where("bad")
        .groupBy("url_params")
        .agg(F.count(F.lit(1)).alias("events"), F.min("date_").alias("first_date"), F.max("date_").alias("last_date"))
    )


def malformed_query_quarantine(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the malformed page-event query strings to their own table and return it."""
    path = out_path or new_work_path(spark, "query_quarantine")
    malformed_queries(page_events(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def traffic_by_section_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct events and signed-in users per site section, utm source and utm medium."""
    ev = with_section_and_utm(page_events(spark, tables_dir))
    keys = ["date_", "url_first_level", "utm_source", "utm_medium"]
    return ev.groupBy(*keys).agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("user_id") > 0, F.col("user_id"))).alias("users"),
    )


def approx_section_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct signed-in users per day and site section (mergeable HLL sketches)."""
    ev = page_events(spark, tables_dir).withColumn("url_first_level", url_section("url", "client_type"))
    users = F.when(F.col("user_id") > 0, F.col("user_id"))
    return ev.groupBy("date_", "url_first_level").agg(
        F.count(F.lit(1)).alias("events"), approx_distinct(users, T.LongType()).alias("users_estimate")
    )


def approx_daily_cookies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct cookies per day (mergeable HLL sketches)."""
    return page_events(spark, tables_dir).groupBy("date_").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        approx_distinct(F.col("machine_cookie"), T.StringType()).alias("cookies_estimate"),
    )


def clean_page_event_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of page events trimmed, with empty-like sentinels turned into NULL."""
    return clean_all_strings(page_events(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition day: rows, rows filed after their event day, and the largest lag in days."""
    ev = page_events(spark, tables_dir)
    lag = F.datediff("date_", F.to_date("event_ts"))
    return ev.groupBy("date_").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 0).alias("late_rows"),
        F.coalesce(F.max(F.greatest(lag, F.lit(0))), F.lit(0)).cast("int").alias("max_lag_days"),
    )


def user_activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks in each signed-in user's daily activity: last active day before, and next active day after."""
    ev = page_events(spark, tables_dir).where(F.col("user_id") > 0)
    return daily_gaps(ev, ["user_id"], "date_", with_next=True)


# Reference SQL (DuckDB) of queries above, over the tables as views.
LATE_EVENT_REPORT_SQL = """
SELECT date_,
       count(*) AS rows,
       count(*) FILTER (WHERE date_ > CAST(event_ts AS DATE)) AS late_rows,
       CAST(greatest(max(date_diff('day', CAST(event_ts AS DATE), date_)), 0) AS INTEGER) AS max_lag_days
FROM page_events
GROUP BY date_
"""

USER_ACTIVITY_GAPS_SQL = """
WITH days AS (SELECT DISTINCT user_id, date_ FROM page_events WHERE user_id > 0),
     nxt AS (SELECT user_id, date_ AS last_date,
                    lead(date_) OVER (PARTITION BY user_id ORDER BY date_) AS next_date
             FROM days)
SELECT user_id, last_date, next_date FROM nxt WHERE date_diff('day', last_date, next_date) > 1
"""

CLEAN_PAGE_EVENT_STRINGS_SQL = f"""
SELECT event_id, event_ts, date_, {clean_sql('category')} AS category, to_copy, user_id,
       {clean_sql('machine_cookie')} AS machine_cookie, machine_cookie_int, {clean_sql('url')} AS url,
       {clean_sql('url_params')} AS url_params, {clean_sql('client_type')} AS client_type,
       {clean_sql('user_agent')} AS user_agent
FROM page_events
"""

URL_SECTION_SQL = f"""
WITH pairs AS (SELECT DISTINCT url, client_type FROM page_events),
     parts AS (SELECT url, client_type, string_split(url, '/') AS s FROM pairs),
     ruled AS (
       SELECT url, client_type,
              CASE WHEN {clean_sql('s[1]')} IS NOT NULL THEN NULL
                   WHEN s[2] = 'account' THEN s[3]
                   WHEN s[2] = 'marketplace'
                        AND regexp_full_match(split_part(s[3], '-', 1), '[\\x00-\\x20]*[+-]?[0-9]+[\\x00-\\x20]*')
                        AND s[4] IS NOT NULL THEN 'marketplace:' || s[4]
                   WHEN s[2] = 'alpha-picks' AND s[3] IS NOT NULL THEN 'alpha-picks:' || s[3]
                   WHEN s[2] = 'https:' THEN s[5]
                   WHEN url = '/' THEN 'home'
                   WHEN url IS NULL AND starts_with(client_type, 'Mobile Apps') THEN 'home'
                   ELSE s[2] END AS v
       FROM parts)
SELECT url, client_type, {clean_sql('v')} AS url_first_level FROM ruled
"""

_UTM = ("source", "utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content")

URL_ATTRIBUTION_SQL = f"""
SELECT event_id, CASE WHEN malformed THEN url_params END AS url_params_row, source,
       source AS traffic_source_param, utm_source, utm_medium, utm_campaign, utm_term, utm_content
FROM ({query_fields_sql('page_events', _UTM)})
"""

MALFORMED_QUERIES_SQL = f"""
SELECT url_params, count(*) AS events, min(date_) AS first_date, max(date_) AS last_date
FROM ({query_fields_sql('page_events', ())}) WHERE malformed GROUP BY url_params
"""

SECTION_TRAFFIC_DAILY_SQL = f"""
WITH sections AS ({URL_SECTION_SQL}),
     attributed AS ({query_fields_sql('page_events', ('utm_source', 'utm_medium'))})
SELECT a.date_, s.url_first_level, a.utm_source, a.utm_medium,
       count(DISTINCT a.event_id) AS events,
       count(DISTINCT CASE WHEN a.user_id > 0 THEN a.user_id END) AS users
FROM attributed a
JOIN sections s ON a.url IS NOT DISTINCT FROM s.url AND a.client_type IS NOT DISTINCT FROM s.client_type
GROUP BY a.date_, s.url_first_level, a.utm_source, a.utm_medium
"""

QUERY_KEY_COUNTS_SQL = f"""
WITH parsed AS ({query_fields_sql('page_events', ())}),
     keyed AS (
       SELECT CASE WHEN malformed THEN ['url_params_row']
                   ELSE list_transform(string_split(regexp_replace(
                          {strip_sql("regexp_extract(url_params, '([^?]+)[?]*$', 1)")},
                          '[\\x00-\\x20]*&[\\x00-\\x20]*', '&', 'g'), '&'), lambda e: split_part(e, '=', 1)) END AS ks
       FROM parsed WHERE NOT blank)
SELECT k AS key_name, 'string' AS value_type, count(*) AS events FROM (SELECT unnest(ks) AS k FROM keyed) GROUP BY k
"""
