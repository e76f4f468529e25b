"""User-agent jobs: decode the agent CSV export, read the project's app
families, classify agents, and enrich traffic with the agent columns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions.agents import (
    AGENT_FIELDS,
    APPLE_DEVICE,
    FAMILY_FIELDS,
    agent_family,
    classify_agent,
    with_family_fields,
    with_resolved_agent,
)
from adtrail.sources.csv_lines import read_csv_typed as decode_lines
from adtrail.sources.csv_lines import read_csv_valid_rows as valid_lines
from adtrail.sources.tables import read_table

log = logging.getLogger(__name__)

APP_FAMILIES = ("app", "web_wrapper", "legacy_app")


def read_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty agent CSV line, decoded with the declared schema and flagged when malformed."""
    return decode_lines(read_table(spark, tables_dir, "agent_lines"))


def _valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_lines(read_table(spark, tables_dir, "agent_lines"))


def count_lines(lines: DataFrame) -> dict[str, int]:
    """How many agent CSV lines there are, and how many don't decode to an id and an agent."""
    observation = Observation()
    valid_lines(lines, observation=observation).write.format("noop").mode("overwrite").save()
    return observation.get


def read_csv_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent CSV lines that decode to an id and an agent; the rest are skipped, and their number is logged."""
    counts = count_lines(read_table(spark, tables_dir, "agent_lines"))
    log.warning("agent CSV: skipped %s of %s lines", counts["skipped_lines"], counts["read_lines"])
    return _valid_rows(spark, tables_dir)


def agent_sorted_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` decoded agent rows by id, then agent text (NULL first), with their 1-based rank.

    ``orderBy().limit()`` plans a top-k per partition and a final merge of
    at most ``n`` rows per task.
    """
    order = [F.col("id").asc(), F.col("user_agent").asc_nulls_first()]
    top = _valid_rows(spark, tables_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "user_agent")


def _distinct_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid_rows(spark, tables_dir).where(F.col("user_agent").isNotNull()).select("user_agent").distinct()


def ua_app_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App name, version and OS of each distinct decoded agent of the project's app families."""
    agents = with_family_fields(_distinct_agents(spark, tables_dir))
    return agents.where(F.col("family").isin(*APP_FAMILIES)).select("user_agent", "family", *FAMILY_FIELDS)


def ua_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser or robot, device and operating system of each distinct page-event agent."""
    agents = read_table(spark, tables_dir, "page_events", spread=True).select("user_agent").distinct()
    return agents.select("user_agent", classify_agent("user_agent").alias("c")).select(
        "user_agent", *[f"c.{c}" for c in AGENT_FIELDS]
    )


def ua_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct page-event agent with its fourteen resolved columns: the general
    classification overlaid by the app-family fields."""
    agents = read_table(spark, tables_dir, "page_events", spread=True).select("user_agent").distinct()
    return with_resolved_agent(agents).select("user_agent", *AGENT_FIELDS)


def enrich_agents(df: DataFrame, agent_col: str = "user_agent") -> DataFrame:
    """Add the fourteen agent columns to ``df``, classifying each distinct agent once.

    Distinct agents are classified (a partial aggregate shrinks repeated agents
    before the shuffle) and joined back on the agent text.  Adaptive execution
    broadcasts the classified side when its measured size is small and splits
    a skewed agent's partition otherwise.  NULL agents get NULL columns.
    """
    agents = df.select(agent_col).where(F.col(agent_col).isNotNull()).distinct()
    classified = with_resolved_agent(agents, agent_col).select(agent_col, *AGENT_FIELDS)
    return df.join(classified, on=agent_col, how="left")


def ua_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded (id, agent) CSV row as the id plus the fourteen agent, device and OS columns."""
    rows = _valid_rows(spark, tables_dir)
    return enrich_agents(rows).select("id", *AGENT_FIELDS)


def ua_enrich_page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page events with the fourteen agent columns (each distinct agent classified once)."""
    events = read_table(spark, tables_dir, "page_events", spread=True)
    return enrich_agents(events).select(*events.columns, *AGENT_FIELDS)


def agent_family_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page events and signed-in users per agent family."""
    ev = read_table(spark, tables_dir, "page_events", spread=True)
    return ev.groupBy(agent_family("user_agent").alias("family")).agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("user_id") > 0, F.col("user_id"))).alias("users"),
    )


def agent_family_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct page events per agent class, device class and operating system.

    Events are counted per day and agent first, so only these counts meet the
    classified agents.
    """
    ev = read_table(spark, tables_dir, "page_events")
    counts = ev.groupBy("date_", "user_agent").agg(F.count_distinct("event_id").alias("events"))
    return enrich_agents(counts).groupBy("date_", "agent_class", "device_class", "operating_system_name").agg(
        F.sum("events").alias("events"))


def app_version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct events and signed-in users per app family, app name and app version."""
    ev = with_family_fields(read_table(spark, tables_dir, "page_events", spread=True).select("date_", "event_id", "user_id", "user_agent"))
    kept = ev.where(F.col("family").isin(*APP_FAMILIES) & F.col("agent_name").isNotNull())
    return kept.groupBy("date_", "family", "agent_name", "agent_version").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("user_id") > 0, F.col("user_id"))).alias("users"),
    )


def device_version_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct page events and signed-in users per device version that the agent names, such as 'iPhone12,4'."""
    named = {name: F.coalesce(F.nullif(F.regexp_extract("user_agent", APPLE_DEVICE, group), F.lit("")), F.lit("Unknown"))
             for group, name in enumerate(("device_name", "device_version"), 1)}
    ev = read_table(spark, tables_dir, "page_events").select("date_", "event_id", "user_id", *[c.alias(name) for name, c in named.items()])
    return ev.groupBy("date_", *named).agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("user_id") > 0, F.col("user_id"))).alias("users"),
    )


# Reference SQL (DuckDB).
DEVICE_VERSION_DAILY_SQL = """
WITH v AS (SELECT *, regexp_extract(user_agent, '(iPhone|iPad|iPod)([0-9]+,[0-9]+)', ['name', 'version']) AS device FROM page_events)
SELECT date_, coalesce(nullif(device.name, ''), 'Unknown') AS device_name, coalesce(nullif(device.version, ''), 'Unknown') AS device_version,
       count(DISTINCT event_id) AS events, count(DISTINCT CASE WHEN user_id > 0 THEN user_id END) AS users
FROM v GROUP BY ALL
"""

AGENT_FAMILY_TRAFFIC_SQL = """
SELECT family, count(DISTINCT event_id) AS events,
       count(DISTINCT CASE WHEN user_id > 0 THEN user_id END) AS users
FROM (SELECT event_id, user_id,
             CASE WHEN regexp_matches(user_agent, '(?s)^demo-.*-wrapper') THEN 'app'
                  WHEN contains(user_agent, 'com.example.webwrapper') THEN 'web_wrapper'
                  WHEN regexp_matches(user_agent, '(?s)Demo.*App') THEN 'legacy_app'
                  ELSE 'other' END AS family
      FROM page_events)
GROUP BY family
"""

# A well-formed agent CSV line: id, comma, then a quoted ("" escapes a quote) or unquoted agent.
_CSV_LINE = r'^(-?[0-9]+),(?:"((?:[^"]|"")*)"|([^",]*))$'

DECODED_CSV_LINES_SQL = f"""
WITH m AS (
  SELECT line_id, line,
         regexp_full_match(line, '{_CSV_LINE[1:-1]}') AS shaped,
         TRY_CAST(regexp_extract(line, '{_CSV_LINE}', 1) AS BIGINT) AS parsed_id
  FROM agent_lines WHERE line <> '')
SELECT line_id,
       CASE WHEN shaped AND parsed_id IS NOT NULL THEN parsed_id END AS id,
       CASE WHEN shaped AND parsed_id IS NOT NULL THEN
            CASE WHEN regexp_matches(line, '^-?[0-9]+,"')
                 THEN replace(regexp_extract(line, '{_CSV_LINE}', 2), '""', '"')
                 ELSE nullif(regexp_extract(line, '{_CSV_LINE}', 3), '') END END AS user_agent,
       NOT (shaped AND parsed_id IS NOT NULL) AS malformed
FROM m
"""

VALID_CSV_ROWS_SQL = f"SELECT id, user_agent FROM ({DECODED_CSV_LINES_SQL}) WHERE NOT malformed"

SORTED_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id, user_agent NULLS FIRST) AS INTEGER) AS rank, id, user_agent
FROM ({VALID_CSV_ROWS_SQL}) ORDER BY id, user_agent NULLS FIRST LIMIT 20
"""


def _unknown_sql(expr: str) -> str:
    return f"CASE WHEN {expr} = '??' THEN 'Unknown' ELSE {expr} END"


APP_FAMILY_FIELDS_SQL = f"""
WITH a AS (SELECT DISTINCT user_agent FROM ({VALID_CSV_ROWS_SQL}) WHERE user_agent IS NOT NULL),
     f AS (SELECT user_agent,
                  CASE WHEN regexp_matches(user_agent, '(?s)^demo-.*-wrapper') THEN 'app'
                       WHEN contains(user_agent, 'com.example.webwrapper') THEN 'web_wrapper'
                       WHEN regexp_matches(user_agent, '(?s)Demo.*App') THEN 'legacy_app' END AS family,
                  string_split(rtrim(user_agent, ' '), ' ') AS t
           FROM a),
     v AS (SELECT user_agent, family, t, len(t) AS n, starts_with(t[1], 'demo-android-wrapper') AS android FROM f
           WHERE family IS NOT NULL),
     x AS (SELECT user_agent, family,
                  CASE family WHEN 'app' THEN (CASE WHEN android THEN n >= 2 ELSE n >= 1 END)
                              WHEN 'web_wrapper' THEN n >= 6 ELSE n >= 11 END AS ok,
                  CASE WHEN family = 'legacy_app' THEN split_part(t[11], '/', -1)
                       ELSE lower(split_part(t[1], '/', 1)) END AS name,
                  CASE WHEN family = 'legacy_app' THEN split_part(t[10], '/', -1)
                       ELSE split_part(split_part(t[1], '/', -1), '(', 1) END AS version,
                  CASE family WHEN 'app' THEN (CASE WHEN android THEN split_part(split_part(t[2], '(', -1), ';', 1)
                                                    ELSE split_part(t[n], '/', 1) END)
                              WHEN 'web_wrapper' THEN t[4]
                              ELSE (CASE lower(split_part(t[7], '/', 1)) WHEN 'ios' THEN 'iOS' WHEN 'android' THEN 'Android'
                                         ELSE split_part(t[7], '/', 1) END) END AS os_name,
                  CASE family WHEN 'app' THEN (CASE WHEN android THEN split_part(t[n], ')', 1)
                                                    ELSE split_part(split_part(t[n], '/', -1), ')', 1) END)
                              WHEN 'web_wrapper' THEN split_part(t[6], ';', 1)
                              ELSE split_part(t[7], '/', -1) END AS os_version
           FROM v)
SELECT user_agent, family,
       CASE WHEN ok THEN {_unknown_sql('name')} END AS agent_name,
       CASE WHEN ok THEN {_unknown_sql('version')} END AS agent_version,
       CASE WHEN ok THEN {_unknown_sql("name || ' ' || version")} END AS agent_name_version,
       CASE WHEN ok THEN {_unknown_sql("name || ' ' || version")} END AS agent_name_version_major,
       CASE WHEN ok THEN {_unknown_sql('os_name')} END AS operating_system_name,
       CASE WHEN ok THEN {_unknown_sql('os_version')} END AS operating_system_version,
       CASE WHEN ok AND family = 'legacy_app' THEN {_unknown_sql('os_version')} END AS operating_system_version_major
FROM x
"""

APP_VERSION_ADOPTION_SQL = f"""
WITH fields AS ({APP_FAMILY_FIELDS_SQL.replace(
    f"SELECT DISTINCT user_agent FROM ({VALID_CSV_ROWS_SQL}) WHERE user_agent IS NOT NULL",
    "SELECT DISTINCT user_agent FROM page_events WHERE user_agent IS NOT NULL")})
SELECT e.date_, f.family, f.agent_name, f.agent_version, count(DISTINCT e.event_id) AS events,
       count(DISTINCT CASE WHEN e.user_id > 0 THEN e.user_id END) AS users
FROM page_events e JOIN fields f ON e.user_agent = f.user_agent
WHERE f.agent_name IS NOT NULL
GROUP BY e.date_, f.family, f.agent_name, f.agent_version
"""
